"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tunelens.plans import catalog_jobs, history_jobs, poll_jobs


def formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_week_filter_reaches_the_scan(spark, sf001):
    plan = formatted(spark, history_jobs.user_totals(spark, sf001))
    assert "GreaterThanOrEqual(timestamp,2026-11-23 00:00:00)" in plan
    assert "LessThan(timestamp,2026-11-30 00:00:00)" in plan
    assert "recommendations" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_top_k_cut_before_the_shuffle(spark, sf001):
    plan = formatted(spark, catalog_jobs.mood_recommendations(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_weekly_report_scans_once_without_python(spark, sf001):
    from tunelens.operators.history import weekly_report

    history = spark.read.parquet(f"{sf001}/listening_history.parquet")
    plan = formatted(spark, weekly_report(history))
    tree = plan.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert marker not in plan


@pytest.mark.parametrize(
    "job",
    [
        history_jobs.user_mood_transitions,
        poll_jobs.listening_sessions,
        catalog_jobs.ranked_tracks,
        history_jobs.personal_recommendations,
    ],
)
def test_no_python_in_the_plan(spark, sf001, job):
    plan = formatted(spark, job(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert marker not in plan


def test_filtered_updates_parsed_once(spark, sf001):
    from tunelens.operators.updates import latest_updates

    messages = spark.read.parquet(f"{sf001}/update_messages.parquet")
    plan = formatted(spark, latest_updates(messages))
    assert plan.count("from_json(") == 1


def test_large_group_ranking_is_range_partitioned(spark, sf001):
    from tunelens.operators.ordered import sorted_ranges

    catalog = spark.read.parquet(f"{sf001}/track_catalog.parquet")
    keys = [F.col("playlist_genre").asc_nulls_first(), F.col("track_id").asc()]
    assert "rangepartitioning" in formatted(spark, sorted_ranges(catalog, keys, 8)).lower()
    plan = formatted(spark, catalog_jobs.ranked_tracks(spark, sf001))
    assert "_rank_pid" in plan and "BroadcastHashJoin" in plan


def test_common_ranks_are_broadcast(spark, sf001):
    plan = formatted(spark, history_jobs.personal_recommendations(spark, sf001))
    assert "_rank_pid" in plan and "BroadcastHashJoin" in plan


def test_sessions_window_by_key_and_bucket(spark, sf001):
    plan = formatted(spark, poll_jobs.listening_sessions(spark, sf001))
    assert "_b" in plan and "Window" in plan


def test_store_week_prunes_date_partitions(spark, sf001):
    from tunelens.operators.history import weekly_report

    typed = history_jobs.history_to_partitions(spark, sf001)
    location = typed.inputFiles()[0].rsplit("/play_date=", 1)[0]
    store = history_jobs.Store(location=location, partition_by=("play_date",))
    report = history_jobs.weekly_report_from_store(spark, store)
    plan = formatted(spark, report)
    assert "PartitionFilters: [isnotnull(play_date" in plan
    assert "play_date#" in plan.split("PartitionFilters:")[1].splitlines()[0]
    key = lambda r: tuple(str(v) for v in r)
    history = spark.read.parquet(f"{sf001}/listening_history.parquet")
    assert sorted(map(key, report.collect())) == sorted(map(key, weekly_report(history).collect()))


def test_transitions_read_the_history_once(spark, sf001):
    df = history_jobs.user_mood_transitions(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final


def test_artist_polls_reduced_before_the_shuffle(spark, sf001):
    plan = formatted(spark, poll_jobs.artist_listening_share(spark, sf001))
    tree, details = plan.split("\n\n", 1)
    assert "partial_count(1)" in details
    assert "Subquery" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scan = details.split("ReadSchema:")[1].splitlines()[0]
    assert "device" not in scan and "progress_ms" not in scan


def test_volume_quartiles_without_python(spark, sf001):
    plan = formatted(spark, poll_jobs.volume_by_mood(spark, sf001))
    assert "partial_percentile" in plan
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert marker not in plan


def test_artist_chart_cut_before_the_shuffle(spark, sf001):
    plan = formatted(spark, poll_jobs.weekly_artist_chart(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
