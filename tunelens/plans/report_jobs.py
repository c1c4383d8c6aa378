"""Report jobs: serving and checking the stored weekly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.operators import reports as ops
from tunelens.plans.common import scratch_store, table


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "weekly_reports")


def _listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "listeners")


def latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most recent stored report."""
    return ops.latest_report(_reports(spark, data_dir))


def explode_mood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per mood entry of every stored report."""
    return ops.explode_mood_counts(_reports(spark, data_dir))


def mood_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mood's share of every stored report's plays, to 0.1."""
    return ops.mood_shares(_reports(spark, data_dir))


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest report minutes and dominant mood per listener."""
    return ops.weekly_summary(_reports(spark, data_dir), _listeners(spark, data_dir))


def weekly_stats_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mood shares, minutes and dominant mood of each listener's latest report."""
    return ops.weekly_stats(_reports(spark, data_dir), _listeners(spark, data_dir))


def for_users(spark: SparkSession, data_dir: str, user_ids: list[str] | None = None) -> DataFrame:
    """Reports of the given users; by default, of every premium listener."""
    if user_ids is None:
        users = _listeners(spark, data_dir).filter(F.col("product") == "premium")
    else:
        users = spark.createDataFrame([(u,) for u in user_ids], "user_id string")
    return ops.for_users(_reports(spark, data_dir), users)


def merge_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reruns and write the result as the report store keyed by (user, as_of)."""
    merged = ops.merge_reports(_reports(spark, data_dir))
    store = scratch_store(spark, "merge_reports", "reports")
    store.overwrite(merged)
    return store.read(spark)


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every report; failing ones go to a quarantine folder with their problems."""
    checked = ops.report_problems(_reports(spark, data_dir))
    scratch_store(spark, "validate_reports", "quarantine").overwrite(checked.filter(~F.col("valid")))
    return checked.select("report_id", "user_id", "valid", "problems")


def mood_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week mood shares per user, reruns merged."""
    return ops.mood_share_trend(_reports(spark, data_dir))
