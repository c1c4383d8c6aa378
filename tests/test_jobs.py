"""Remaining jobs against pandas brute force, round trips and their laws."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tunelens.operators import catalog as catalog_ops
from tunelens.operators.ordered import rank_within
from tunelens.plans import catalog_jobs, history_jobs, poll_jobs

DATASETS = ["sf001", "odd"]


def _rows(df):
    return Counter(tuple(str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("dataset", DATASETS)
def test_validate_catalog(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    cat = pd.read_parquet(f"{d}/track_catalog.parquet")
    want = []
    for rec in cat.to_dict("records"):
        problems = [
            c for c in brute.FEATURES
            if rec[c] is None or pd.isna(rec[c]) or not (0 <= rec[c] <= 1)
        ]
        if rec["duration_ms"] is None or pd.isna(rec["duration_ms"]) or rec["duration_ms"] <= 0:
            problems.append("duration_ms")
        want.append((rec["track_id"], not problems, tuple(problems)))
    got = [(r.track_id, r.valid, tuple(r.problems)) for r in catalog_jobs.validate_catalog(spark, d).collect()]
    assert Counter(got) == Counter(want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_catalog_distinct_tracks(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    cat = pd.read_parquet(f"{d}/track_catalog.parquet")
    got = {r.track_id: r for r in catalog_jobs.catalog_distinct_tracks(spark, d).collect()}
    assert len(got) == cat["track_id"].nunique()
    for tid, g in cat.groupby("track_id"):
        r = got[tid]
        assert r.lines == len(g)
        assert list(r.genres) == sorted(g["playlist_genre"].dropna().unique())
        pop = g["track_popularity"].max()
        assert r.track_popularity == (None if pd.isna(pop) else pop)
        candidates = g if pd.isna(pop) else g[g["track_popularity"] == pop]
        assert (r.track_name, r.track_artist) in set(
            zip(candidates["track_name"].where(candidates["track_name"].notna(), None),
                candidates["track_artist"].where(candidates["track_artist"].notna(), None))
        )


def test_catalog_mood_job_publishes(spark, sf001):
    stored = catalog_jobs.catalog_mood_job(spark, sf001)
    table = spark.read.parquet(f"{sf001}/track_catalog.parquet")
    assert stored.columns == [*catalog_ops.ANALYSIS_COLUMNS, "mood"]
    assert _rows(stored) == _rows(catalog_ops.classify_catalog(table))


@pytest.mark.parametrize("dataset", DATASETS)
def test_history_to_partitions_and_dedupe(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    history = spark.read.parquet(f"{d}/listening_history.parquet")
    typed = history_jobs.history_to_partitions(spark, d)
    assert _rows(typed.select(*history.columns)) == _rows(history)
    bad = typed.filter(
        F.col("timestamp").isNotNull()
        & (F.date_format("played_at", "yyyy-MM-dd HH:mm:ss") != F.col("timestamp"))
    )
    assert bad.count() == 0
    assert typed.filter(F.col("played_at").isNotNull() & (F.to_date("played_at") != F.col("play_date"))).count() == 0
    deduped = history_jobs.dedupe_history(spark, d)
    assert deduped.agg(F.sum("copies")).first()[0] == history.count()
    assert deduped.count() == history.distinct().count()


@pytest.mark.parametrize("dataset", DATASETS)
def test_encode_updates_round_trip(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    hist = pd.read_parquet(f"{d}/listening_history.parquet")
    got = history_jobs.encode_updates(spark, d).toPandas()
    assert len(got) == len(hist)
    decoded = Counter()
    for key, value in zip(got["key"], got["value"]):
        obj = json.loads(value)
        assert all(v is not None for v in obj.values())
        assert key == obj.get("user_id")
        recs = obj.get("recommendations")
        recs = None if recs is None else tuple((r.get("track_name"), r.get("track_artist")) for r in recs)
        decoded[(obj.get("user_id"), obj.get("track_id"), obj.get("track_name"), obj.get("duration_ms"),
                 obj.get("mood"), recs, obj.get("timestamp"))] += 1
    want = Counter()
    for rec in hist.to_dict("records"):
        recs = rec["recommendations"]
        recs = None if recs is None else tuple((r["track_name"], r["track_artist"]) for r in recs)
        dur = rec["duration_ms"]
        want[(rec["user_id"], rec["track_id"], rec["track_name"], None if pd.isna(dur) else int(dur),
              rec["mood"], recs, rec["timestamp"])] += 1
    assert decoded == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_player_poll_producer_round_trip(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    events = poll_jobs.player_poll_producer(spark, d).toPandas()
    for rec in events.to_dict("records"):
        obj = json.loads(bytes(rec["value"]).decode("utf-8"))
        for k in ("user_id", "track_id", "track_name", "timestamp"):
            assert obj.get(k) == rec[k]
        assert obj.get("duration_ms") == (None if pd.isna(rec["duration_ms"]) else rec["duration_ms"])


@pytest.mark.parametrize("dataset", DATASETS)
def test_history_backfill(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    polls = pd.read_parquet(f"{d}/player_polls.parquet")
    feats = pd.read_parquet(f"{d}/audio_features.parquet").set_index("track_id")
    hist = pd.read_parquet(f"{d}/listening_history.parquet")
    known = set(zip(hist["user_id"], hist["track_id"], hist["timestamp"]))
    want = set()
    for rec in polls.to_dict("records"):
        item = rec["item"]
        if item is None or item.get("type") != "track" or item.get("id") not in feats.index:
            continue
        ts = rec["polled_at"].tz_convert("UTC").strftime("%Y-%m-%d %H:%M:%S")
        key = (rec["user_id"], item["id"], ts)
        if key not in known:
            want.add(key)
    got = poll_jobs.history_backfill(spark, d)
    keys = [(r.user_id, r.track_id, r.timestamp) for r in got.collect()]
    assert len(keys) == len(set(keys))
    assert set(keys) == want
    f = got.join(spark.read.parquet(f"{d}/audio_features.parquet"), "track_id")
    for r in f.collect():
        assert r.mood == brute.mood({k: r[k] for k in brute.FEATURES})


@pytest.mark.parametrize("dataset", DATASETS)
def test_personal_recommendations(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    hist = pd.read_parquet(f"{d}/listening_history.parquet")
    lines = pq.read_table(f"{d}/track_catalog.parquet").to_pylist()
    cat = pd.DataFrame(lines)
    cat["mood"] = [brute.mood(r) for r in lines]
    cand = cat.groupby(["mood", "track_name", "track_artist"], dropna=False)["track_popularity"].max().reset_index()
    t = pd.to_datetime(hist["timestamp"], format="%Y-%m-%d %H:%M:%S", errors="coerce")
    week = hist[(t >= "2026-11-23") & (t < "2026-11-30") & hist["user_id"].notna()]
    got = {}
    for r in history_jobs.personal_recommendations(spark, d).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.mood, r.track_name, r.track_artist))
    want = {}
    for user, g in week.groupby("user_id"):
        counts = g["mood"].value_counts()
        mood = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        played = set(hist.loc[hist["user_id"] == user, "track_name"].dropna())
        c = cand[(cand["mood"] == mood) & ~cand["track_name"].isin(played)]
        c = c.assign(
            p=c["track_popularity"].fillna(-1),
            n=c["track_name"].map(lambda s: (not isinstance(s, str), s.encode() if isinstance(s, str) else b"")),
            a=c["track_artist"].map(lambda s: (not isinstance(s, str), s.encode() if isinstance(s, str) else b"")),
        ).sort_values(["p", "n", "a"], ascending=[False, True, True])
        fix = lambda v: v if isinstance(v, str) else None
        rows = [(i + 1, mood, fix(n), fix(a)) for i, (n, a) in enumerate(zip(c["track_name"], c["track_artist"]))][:3]
        if rows:
            want[user] = rows
    assert {u: sorted(v) for u, v in got.items()} == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_listens_weekly_report(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    sessions = poll_jobs.listening_sessions(spark, d).toPandas()
    feats = pq.read_table(f"{d}/audio_features.parquet").to_pylist()
    mood_of = {r["track_id"]: brute.mood(r) for r in feats}
    start = pd.Timestamp("2026-11-23")
    s = sessions[(sessions["started_at"] >= start) & (sessions["started_at"] < pd.Timestamp("2026-11-30"))]
    got = {r.user_id: r for r in poll_jobs.listens_weekly_report(spark, d).collect()}
    assert set(got) == set(s["user_id"])
    for user, g in s.groupby("user_id"):
        moods = Counter(mood_of.get(t, "Mixed") for t in g["track_id"])
        r = got[user]
        assert r.listens == len(g)
        assert dict(r.mood_counts) == dict(moods)
        assert r.most_common_mood == sorted(moods.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        heard = g["heard_ms"].dropna()
        assert (r.heard_min is None) == (len(heard) == 0)
        if len(heard):
            assert r.heard_min == pytest.approx(heard.sum() / 60000)


def test_rank_within_matches_row_number(spark):
    # Made-up rows: one group holds most rows, and ties on the first order key.
    rows = [("big", i % 7, f"n{i:04d}") for i in range(3000)] + [("small", i, f"m{i}") for i in range(5)]
    df = spark.createDataFrame(rows, "g string, score int, name string")
    ranked = rank_within(df, ["g"], [F.col("score").desc(), F.col("name").asc()], partitions=16)
    pdf = ranked.toPandas().sort_values(["g", "rank"])
    for g, part in pdf.groupby("g"):
        expect = part.sort_values(["score", "name"], ascending=[False, True])
        assert list(part["name"]) == list(expect["name"])
        assert list(part["rank"]) == list(range(1, len(part) + 1))


def test_catalog_job_from_csv(spark, odd, tmp_path):
    from tunelens.sources.catalog_csv import write_catalog_csv
    from tunelens.sources.stores import Store

    table = spark.read.parquet(f"{odd}/track_catalog.parquet")
    write_catalog_csv(table, str(tmp_path / "catalog_csv"))
    stored = catalog_jobs.catalog_mood_job_from_csv(
        spark, str(tmp_path / "catalog_csv"), str(tmp_path / "json"), Store(location=str(tmp_path / "store"))
    )
    assert _rows(stored) == _rows(catalog_ops.classify_catalog(table))
    assert spark.read.json(str(tmp_path / "json")).count() == table.count()


def test_mood_runs_across_single_listen_days(spark):
    from tunelens.operators.polls import mood_sequence_patterns

    # Made-up polls: one listen on each of two days, then two listens on a third day.
    polls = spark.createDataFrame(
        [
            ("u", "2026-11-01 10:00:00", "a"),
            ("u", "2026-11-02 10:00:00", "b"),
            ("u", "2026-11-03 10:00:00", "c"),
            ("u", "2026-11-03 10:00:10", "c"),
            ("u", "2026-11-03 11:00:00", "d"),
        ],
        "user_id string, at string, track string",
    ).select(
        "user_id",
        F.to_timestamp("at").alias("polled_at"),
        F.struct(
            F.col("track").alias("id"),
            F.col("track").alias("name"),
            F.lit("track").alias("type"),
            F.lit(1000).cast("bigint").alias("duration_ms"),
        ).alias("item"),
        F.lit(500).cast("bigint").alias("progress_ms"),
    )
    # Made-up features: a is Dance, b Happy, c Sad; d has no row, so it is Mixed.
    features = spark.createDataFrame(
        [("a", 0.8, 0.8, 0.8, 0.1, 0.1, 0.1), ("b", 0.8, 0.6, 0.1, 0.1, 0.1, 0.1), ("c", 0.1, 0.1, 0.1, 0.1, 0.1, 0.1)],
        "track_id string, valence double, energy double, danceability double, acousticness double, instrumentalness double, speechiness double",
    )
    got = {(r.mood_1, r.mood_2, r.mood_3): (r.runs, r.users) for r in mood_sequence_patterns(polls, features).collect()}
    assert got == {("Dance", "Happy", "Sad"): (1, 1), ("Happy", "Sad", "Mixed"): (1, 1)}


def test_recommendation_variety_odd_lists(spark):
    from tunelens.operators.history import recommendation_variety

    # Made-up history rows: a NULL list, an empty list, a NULL entry and repeated pairs.
    rows = [
        ("Happy", [("x", "A"), ("y", "B")]),
        ("Happy", [("x", "A")]),
        ("Happy", None),
        ("Happy", []),
        ("Sad", [None, ("z", "C")]),
        ("Mixed", None),
    ]
    history = spark.createDataFrame(
        rows, "mood string, recommendations array<struct<track_name:string, track_artist:string>>"
    )
    got = {r.mood: tuple(r)[1:] for r in recommendation_variety(history).collect()}
    assert got == {
        "Happy": (4, 2, 3, 2, pytest.approx(200 / 3)),
        "Sad": (1, 1, 2, 2, 50.0),
        "Mixed": (1, 0, 0, 0, None),
    }
