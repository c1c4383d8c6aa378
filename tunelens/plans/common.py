"""Shared pieces of the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelens.session import run_dir
from tunelens.sources.stores import Store
from tunelens.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of ``data_dir``."""
    return read_table(spark, data_dir, name)


def scratch_store(spark: SparkSession, job: str, part: str, **kwargs) -> Store:
    """A Parquet store for one run of ``job`` under the shared checkpoint folder."""
    return Store(location=f"{run_dir(spark, job)}/{part}", **kwargs)
