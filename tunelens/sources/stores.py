"""Pluggable stores for the classified catalog, the history and the reports.

A store is a format name, a location and options. Files (Parquet, JSON, CSV) are the
default and what the tests use; ``mongodb`` and ``kafka`` go through Spark's connectors,
which must be on the classpath, with their options passed through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FILE_FORMATS = ("parquet", "json", "csv", "orc", "text")


@dataclass(frozen=True)
class Store:
    """A table that jobs read from and write to."""

    location: str | None = None
    format: str = "parquet"
    options: dict = field(default_factory=dict)
    partition_by: tuple = ()

    @property
    def is_files(self) -> bool:
        return self.format in FILE_FORMATS

    def _reader(self, spark: SparkSession, schema: T.StructType | None = None):
        reader = spark.read.format(self.format).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """Scan the store; a declared schema skips inference."""
        reader = self._reader(spark, schema)
        return reader.load(self.location) if self.is_files else reader.load()

    def _writer(self, df: DataFrame, mode: str):
        if self.partition_by and self.is_files:
            # Group rows by partition value before writing, so each task writes few
            # partition folders; adaptive execution splits a hot value over several tasks
            # and merges small ones, keeping files near the advisory size.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.format(self.format).mode(mode).options(**self.options)
        if self.partition_by and self.is_files:
            writer = writer.partitionBy(*self.partition_by)
        return writer

    def _save(self, writer) -> None:
        if self.is_files:
            writer.save(self.location)
        else:
            writer.save()

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole store."""
        self._save(self._writer(df, "overwrite"))

    def append(self, df: DataFrame) -> None:
        """Add rows, keeping what the store holds."""
        self._save(self._writer(df, "append"))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions ``df`` has rows for (a rerun replaces its own).

        On connector stores, which have no partitions, rows are appended.
        """
        if not (self.is_files and self.partition_by):
            self.append(df)
            return
        writer = self._writer(df, "overwrite").option("partitionOverwriteMode", "dynamic")
        self._save(writer)


def kafka_topic(servers: str, topic: str, **options) -> Store:
    """A Kafka topic as a store (value and optional key columns)."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic, **options}
    return Store(format="kafka", options=opts)


def mongodb_collection(uri: str, database: str, collection: str, **options) -> Store:
    """A MongoDB collection through the MongoDB Spark connector."""
    opts = {
        "connection.uri": uri,
        "database": database,
        "collection": collection,
        **options,
    }
    return Store(format="mongodb", options=opts)
