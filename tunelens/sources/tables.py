"""The listening tables, stored as Parquet: one file or folder per table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelens.sources.stores import Store

TABLES = (
    "listeners",
    "track_catalog",
    "audio_features",
    "player_polls",
    "play_messages",
    "listening_history",
    "update_messages",
    "weekly_reports",
)


def table_path(data_dir: str, name: str) -> str:
    """The location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; later selects and filters are pushed into the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_topic(data_dir: str, name: str) -> Store:
    """A table offered to a streaming file source as a topic: its file, or all files of its folder.

    A streaming source takes a plain path for a folder. The pattern matches the table's own
    path only, whichever of the two it is.
    """
    return Store(location=f"{data_dir.rstrip('/')}/{name}[.]parquet")
