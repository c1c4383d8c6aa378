"""A table of Parquet files that jobs add to and correct over many runs.

Files are written once and never changed. A log beside them tells which belong to the table:
each commit adds one small JSON file that names what came and what went. So a commit shows as a
whole or not at all, readers of an earlier version keep their files, and a step that was committed
under a name is not done twice. One job at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG = "version long, kind string, name string, there boolean"


def _matches(on: Iterable[str]) -> Column:
    """Rows that agree in all columns of ``on``, NULL with NULL."""
    same = F.lit(True)
    for column in on:
        same &= F.col(column).eqNullSafe(F.col(f"_key_{column}"))
    return same


@dataclass(frozen=True)
class LastingTable:
    """The table at ``location``; its columns may include those that name its partition folders."""

    spark: SparkSession
    location: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG).json(f"{self.location}/log")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG)

    def version(self) -> int:
        """The number of the last commit, 0 before the first."""
        return self._log().agg(F.max("version")).first()[0] or 0

    def files(self, version: int | None = None) -> list[str]:
        """The files of the table, as of the last or an earlier commit."""
        log = self._log().where("kind = 'file'")
        if version is not None:
            log = log.where(F.col("version") <= version)
        newest = log.groupBy("name").agg(F.max_by("there", "version").alias("there"))
        return sorted(row["name"] for row in newest.where("there").collect())

    def done(self, step: str) -> bool:
        """Whether a commit was made under the name ``step``."""
        return not self._log().where((F.col("kind") == "step") & (F.col("name") == step)).isEmpty()

    def _scan(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schema).withColumn("_file", F.lit(""))
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        found = reader.parquet(*(f"{self.location}/{name}" for name in files))
        return found.select(*self.schema.names, F.col("_metadata.file_path").alias("_file"))

    def read(self, files: list[str] | None = None) -> DataFrame:
        """The table's rows, or those of some of its files."""
        return self._scan(self.files() if files is None else files).drop("_file")

    def _name(self, path: str) -> str:
        """A file's place in the table, from the encoded path that Spark reports."""
        return "part=" + unquote(path).rpartition("/part=")[2]

    def write(self, rows: DataFrame) -> list[str]:
        """Write rows into new files, which belong to the table once they are committed."""
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        return self._write(rows)

    def _write(self, rows: DataFrame) -> list[str]:
        folder = f"{self.location}/part={uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.partitionBy(*self.partition_by).parquet(folder)
        written = self.spark.read.schema(self.schema).parquet(folder).inputFiles()
        return sorted(self._name(path) for path in written)

    def commit(self, come: Iterable[str] = (), go: Iterable[str] = (), step: str | None = None) -> None:
        """Let files come and go in one change; without either, nothing is written."""
        version = self.version() + 1
        changes = [(version, "file", name, True) for name in come] + [(version, "file", name, False) for name in go]
        if step is not None:
            changes.append((version, "step", step, True))
        if changes:
            self.spark.createDataFrame(changes, _LOG).coalesce(1).write.mode("append").json(f"{self.location}/log")

    def append(self, rows: DataFrame, step: str | None = None) -> list[str]:
        """Add rows, once only for each ``step``; returns the new files."""
        if step is not None and self.done(step):
            return []
        new = self.write(rows)
        self.commit(new, step=step)
        return new

    def _without(self, keys: DataFrame, on: list[str]) -> tuple[list[str], list[str]]:
        """Files that hold rows with one of ``keys``, and new ones with their other rows."""
        keys = keys.select(*(F.col(column).alias(f"_key_{column}") for column in on)).distinct()
        found = self._scan(self.files()).join(keys, _matches(on), "left_semi").select("_file").distinct()
        old = sorted(self._name(row["_file"]) for row in found.collect())
        return old, self.write(self.read(old).join(keys, _matches(on), "left_anti")) if old else []

    def erase(self, keys: DataFrame, on: list[str]) -> list[str]:
        """Leave out all rows that agree with one of ``keys`` in ``on``; returns the files replaced.

        Only files that hold such rows are written anew. The old ones stay on disk for readers of
        earlier versions; ``superseded`` lists them for whoever may delete them.
        """
        old, rest = self._without(keys, on)
        self.commit(rest, old)
        return old

    def replace(self, rows: DataFrame, on: list[str], keys: DataFrame | None = None) -> list[str]:
        """Put ``rows`` in the place of all that agree with them, or with ``keys``, in ``on``.

        Returns the new rows' files. All other rows stay as they are.
        """
        new = self.write(rows)
        old, rest = self._without(self.read(new) if keys is None else keys, on)
        self.commit([*new, *rest], old)
        return new

    def file_counts(self) -> DataFrame:
        """The partition columns with their ``rows`` and ``files``, as of now."""
        counts = self._scan(self.files()).groupBy(*self.partition_by)
        return counts.agg(F.count("*").alias("rows"), F.count_distinct("_file").alias("files"))

    def merge_files(self, rows_a_file: int = 1_000_000) -> list[str]:
        """Merge small files: a partition keeps one, and one more for every ``rows_a_file`` rows.

        Partitions with no more files than that are left alone, so a second run changes nothing.
        Returns the files replaced; readers of the version before still find them.
        """
        by = list(self.partition_by)
        wanted = (1 + F.floor(F.col("rows") / rows_a_file)).alias("wanted")
        many = self.file_counts().select(*(F.col(c).alias(f"_key_{c}") for c in by), "files", wanted).where("files > wanted")
        rows = self._scan(self.files()).join(F.broadcast(many), _matches(by))
        old = sorted(self._name(row["_file"]) for row in rows.select("_file").distinct().collect())
        if old:
            hashed = [f.name for f in self.schema.fields if not isinstance(f.dataType, T.MapType)]
            dealt = self._scan(old).join(F.broadcast(many), _matches(by))
            dealt = dealt.repartition(*by, F.pmod(F.xxhash64(*hashed), F.col("wanted")))
            self.commit(self._write(dealt), old)
        return old

    def superseded(self) -> list[str]:
        """Files that earlier versions had and the last one has not."""
        named = self._log().where("kind = 'file'").select("name").distinct()
        return sorted({row["name"] for row in named.collect()} - set(self.files()))
