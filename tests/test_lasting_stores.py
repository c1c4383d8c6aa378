"""Stores that one job writes and the next one reads, and rankings that must not lose rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.compare import rows_of
from tunelens.operators import history, reports
from tunelens.operators.ordered import rank_within
from tunelens.plans import history_jobs
from tunelens.sources.stores import Store
from tunelens.sources.tables import read_table
from tunelens.streaming.play_stream import history_rows

AS_OF = "2026-11-30 00:00:00"


def test_stream_history_feeds_the_report_and_its_latest_view(spark, sf001, tmp_path):
    stored = read_table(spark, sf001, "listening_history")
    played = Store(location=str(tmp_path / "history"), partition_by=("play_date",))
    history_rows(stored).write.partitionBy("play_date").parquet(played.location)
    report = history_jobs.weekly_report_from_store(spark, played, AS_OF)
    direct = history.weekly_report(stored, AS_OF)
    columns = sorted(set(report.columns) & set(direct.columns))
    same = [df.select(columns).toPandas() for df in (report, direct)]
    assert rows_of(same[0]) == rows_of(same[1]) and len(same[1]) > 0

    store = history_jobs.report_store(str(tmp_path / "reports"))
    for _ in range(2):
        history_jobs.append_reports(report, store)
    kept = history_jobs.read_reports(spark, store)
    assert kept.count() == direct.count()
    latest = reports.latest_report(kept)
    assert latest.count() == direct.where("user_id is not null").count()


def test_ranks_are_complete_with_a_column_that_is_no_sort_key(spark, tmp_path):
    rows = spark.range(200_000).select((F.col("id") % 2).alias("g"), F.hash("id").alias("x"), "id", F.rand(1).alias("extra"))
    rows.write.parquet(str(tmp_path / "rows"))
    ranked = rank_within(spark.read.parquet(str(tmp_path / "rows")), ["g"], [F.col("x").asc(), F.col("id").asc()], partitions=9)
    for row in ranked.groupBy("g").agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank"), F.countDistinct("id")).collect():
        assert tuple(row)[1:] == (100_000, 100_000, 1, 100_000, 100_000)
