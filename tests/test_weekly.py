"""Weekly reports against a pandas reading of the history, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tunelens.operators import history as ops
from tunelens.plans import history_jobs

DATASETS = ["sf001", "odd"]


def expected_reports(history: pd.DataFrame, as_of: dt.datetime) -> dict:
    h = history.copy()
    h["t"] = pd.to_datetime(h["timestamp"], format="%Y-%m-%d %H:%M:%S", errors="coerce")
    w = h[(h["t"] >= as_of - dt.timedelta(days=7)) & (h["t"] < as_of)]
    out = {}
    for user, g in w.groupby("user_id", dropna=False):
        user = None if pd.isna(user) else user
        counts = g["mood"].value_counts().to_dict()
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        total = g["duration_ms"].dropna()
        ms = int(total.sum()) if len(total) else None
        out[user] = {
            "track_count": len(g),
            "total_duration_ms": ms,
            "mood_counts": counts,
            "most_common_mood": top[0],
            "most_common_mood_count": top[1],
            "total_duration_min": None if ms is None else ms / 60000,
            "mood_variety": len(counts),
        }
    return out


def _check(rows, want):
    got = {r["user_id"]: r for r in rows}
    assert set(got) == set(want)
    for user, e in want.items():
        r = got[user]
        for k, v in e.items():
            if k == "total_duration_min" and v is not None:
                assert r[k] == pytest.approx(v)
            else:
                assert r[k] == v, (user, k, r[k], v)
        assert sum(r["mood_counts"].values()) == r["track_count"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_weekly_report_job(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    history = pd.read_parquet(f"{d}/listening_history.parquet")
    as_of = dt.datetime(2026, 11, 30)
    rows = [r.asDict() for r in history_jobs.weekly_report_job(spark, d).collect()]
    _check(rows, expected_reports(history, as_of))
    assert all(r["as_of"] == as_of for r in rows)


@pytest.mark.parametrize("dataset", DATASETS)
def test_weekly_report_series(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    history = pd.read_parquet(f"{d}/listening_history.parquet")
    rows = [r.asDict() for r in history_jobs.weekly_report_series(spark, d).collect()]
    for monday in history_jobs.ACTIVE_PERIOD_MONDAYS:
        as_of = dt.datetime.strptime(monday, "%Y-%m-%d %H:%M:%S")
        _check([r for r in rows if r["as_of"] == as_of], expected_reports(history, as_of))


def test_report_rerun_replaces_its_partition(spark, sf001, tmp_path):
    history = spark.read.parquet(f"{sf001}/listening_history.parquet")
    store = history_jobs.report_store(str(tmp_path / "reports"))
    for as_of in ("2026-11-23 00:00:00", "2026-11-30 00:00:00", "2026-11-30 00:00:00"):
        history_jobs.append_reports(ops.weekly_report(history, as_of), store)
    stored = history_jobs.read_reports(spark, store)
    per_week = {r["as_of"]: r["count"] for r in stored.groupBy("as_of").count().collect()}
    fresh = ops.weekly_report(history, "2026-11-30 00:00:00").count()
    assert per_week[dt.datetime(2026, 11, 30)] == fresh
    assert dt.datetime(2026, 11, 23) in per_week


def test_hand_built_week(spark):
    # Made-up history rows around the window bounds, with ties and missing durations.
    rows = [
        ("u1", "Happy", 180000, "2026-11-23 00:00:00"),
        ("u1", "Happy", 180000, "2026-11-23 00:00:10"),
        ("u1", "Sad", 90000, "2026-11-29 12:00:00"),
        ("u1", "Rap", 60000, "2026-11-22 23:59:59"),
        ("u2", "Dance", 120000, "2026-11-24 08:00:00"),
        ("u2", "Calm", None, "2026-11-25 08:00:00"),
        ("u3", "Mixed", None, "2026-11-26 08:00:00"),
        ("u4", "Sad", 60000, None),
        ("u4", "Sad", 60000, "2026-11-26T08:00:00"),
        ("u5", "Chill", 60000, "2026-11-30 00:00:00"),
        (None, "Dance", 1000, "2026-11-27 01:00:00"),
    ]
    df = spark.createDataFrame(rows, "user_id string, mood string, duration_ms int, timestamp string")
    df = df.withColumn("track_id", F.lit("t")).withColumn("track_name", F.lit("n")).withColumn(
        "recommendations", F.lit(None).cast("array<struct<track_name:string,track_artist:string>>")
    )
    got = {r.user_id: r for r in ops.weekly_report(df, "2026-11-30 00:00:00").collect()}
    assert set(got) == {"u1", "u2", "u3", None}
    assert (got["u1"].track_count, got["u1"].total_duration_ms, got["u1"].most_common_mood) == (3, 450000, "Happy")
    assert got["u1"].total_duration_min == 7.5
    assert got["u1"].mood_counts == {"Happy": 2, "Sad": 1}
    assert (got["u2"].most_common_mood, got["u2"].most_common_mood_count) == ("Calm", 1)
    assert got["u2"].total_duration_ms == 120000
    assert got["u3"].total_duration_ms is None and got["u3"].total_duration_min is None
    assert got[None].track_count == 1


def test_total_does_not_wrap(spark):
    # Made-up rows: 11,000 plays of 200,000 ms pass the INT range when summed.
    df = spark.range(11000).select(
        F.lit("u").alias("user_id"),
        F.lit("Dance").alias("mood"),
        F.lit(200000).cast("int").alias("duration_ms"),
        F.lit("2026-11-25 10:00:00").alias("timestamp"),
        F.lit("t").alias("track_id"),
        F.lit("n").alias("track_name"),
        F.lit(None).cast("array<struct<track_name:string,track_artist:string>>").alias("recommendations"),
    )
    r = ops.weekly_report(df).first()
    assert r.total_duration_ms == 2_200_000_000


@pytest.mark.parametrize("dataset", DATASETS)
def test_assembled_parts_equal_the_report(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    history = spark.read.parquet(f"{d}/listening_history.parquet")
    parts = ops.assemble_report(
        ops.user_totals(history),
        ops.user_mood_map(ops.user_mood_counts(history)),
        ops.dominant_mood(history),
    )
    whole = ops.weekly_report(history).drop("as_of")
    assert [(f.name, f.dataType.simpleString()) for f in parts.schema] == [
        (f.name, f.dataType.simpleString()) for f in whole.schema
    ]
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(key, parts.collect())) == sorted(map(key, whole.collect()))


def test_report_laws(spark, sf001):
    history = spark.read.parquet(f"{sf001}/listening_history.parquet")
    for r in ops.weekly_report(history).collect():
        assert sum(r.mood_counts.values()) == r.track_count
        assert max(r.mood_counts.values()) == r.most_common_mood_count
        assert r.mood_counts[r.most_common_mood] == r.most_common_mood_count
        assert r.mood_variety == len(r.mood_counts)


def test_rolling_window_without_as_of(spark):
    import datetime as dt

    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    fmt = "%Y-%m-%d %H:%M:%S"
    # Made-up rows: one in the last week, one in the future (counted), one too old.
    rows = [
        ("u", "Dance", 1000, (now - dt.timedelta(days=2)).strftime(fmt)),
        ("u", "Sad", 1000, (now + dt.timedelta(days=3)).strftime(fmt)),
        ("u", "Rap", 1000, (now - dt.timedelta(days=9)).strftime(fmt)),
    ]
    df = spark.createDataFrame(rows, "user_id string, mood string, duration_ms int, timestamp string")
    df = df.withColumn("track_id", F.lit("t")).withColumn("track_name", F.lit("n")).withColumn(
        "recommendations", F.lit(None).cast("array<struct<track_name:string,track_artist:string>>")
    )
    r = ops.weekly_report(df, None).first()
    assert r.track_count == 2 and r.mood_counts == {"Dance": 1, "Sad": 1}
