"""Artist shares and charts, volume quartiles and listen completion on hand-built polls."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelens.operators.polls import artist_listening_share, listen_completion_by_mood, volume_by_mood

POLL_SCHEMA = (
    "user_id string, polled_at timestamp, is_playing boolean, progress_ms bigint, "
    "currently_playing_type string, item struct<id:string, name:string, type:string, "
    "duration_ms:bigint, explicit:boolean, artists:array<struct<id:string, name:string>>, "
    "album:struct<name:string, release_date:string>>, "
    "device struct<type:string, volume_percent:int>"
)
FEATURE_SCHEMA = (
    "track_id string, valence double, energy double, danceability double, "
    "acousticness double, instrumentalness double, speechiness double"
)

# Made-up credit lists: several artists, an artist credited twice, a NULL artist id,
# an empty list and a NULL list.
CREDITS = {
    "t1": [("a1", "Ann")],
    "t2": [("a1", "Ann"), ("a2", "Bo")],
    "t3": [("a2", "Bo"), ("a2", "Bo"), ("a3", "Cy")],
    "t4": [(None, "Nameless"), ("a3", "Cy")],
    "t5": [],
    "t6": None,
    None: [("a4", "Di")],
}
DEVICES = ["Speaker", "TV", None]


def _made_up_polls(seed: int):
    """Made-up polls: random users, tracks, gaps, devices and volumes, plus ads and idle polls."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 11, 1, 12, 0, 0)
    rows = []
    for user in ("u1", "u2", "u3"):
        at = start
        for _ in range(120):
            at += dt.timedelta(seconds=rng.choice([10, 10, 10, 25, 45, 600]))
            device = (rng.choice(DEVICES), rng.choice([None, 0, 15, 40, 40, 77, 100]))
            kind = rng.random()
            if kind < 0.08:
                item = None
            elif kind < 0.14:
                item = (None, "ad", "ad", None, False, [], None)
            else:
                track = rng.choice(list(CREDITS))
                item = (track, f"name {track}", "track", 200000, rng.random() < 0.3, CREDITS[track], ("album", "2001"))
            rows.append((user, at, True, rng.randrange(0, 200000), "track", item, device))
    rows += rows[:5]
    return rows


def _listens_per_track(rows) -> Counter:
    times = defaultdict(list)
    for user, at, _, _, _, item, _ in rows:
        if item is not None and item[2] == "track" and item[0] is not None:
            times[(user, item[0])].append(at)
    out = Counter()
    for (_, track), ts in times.items():
        ts.sort()
        out[track] += 1 + sum(1 for a, b in zip(ts, ts[1:]) if (b - a).total_seconds() > 30)
    return out


def _brute_artists(rows) -> dict:
    polls, names, tracks = Counter(), defaultdict(set), defaultdict(set)
    total = 0
    for *_, item, _ in rows:
        if item is None or item[2] != "track":
            continue
        total += 1
        for artist_id, name in item[5] or []:
            names[artist_id].add(name)
            tracks[artist_id].add(item[0])
        for artist_id in {a for a, _ in item[5] or []}:
            polls[artist_id] += 1
    per_track = _listens_per_track(rows)
    all_listens = sum(per_track.values())
    out = {}
    for artist_id, n in polls.items():
        listens = sum(per_track[t] for t in tracks[artist_id] if t is not None)
        out[artist_id] = (min(names[artist_id]), n, listens, 100.0 * n / total, 100.0 * listens / all_listens)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_artist_listening_share_matches_python(spark, seed):
    rows = _made_up_polls(seed)
    polls = spark.createDataFrame(rows, POLL_SCHEMA).repartition(3)
    got = {
        r.artist_id: (r.artist_name, r.polls, r.listens, r.poll_share_pct, r.listen_share_pct)
        for r in artist_listening_share(polls).collect()
    }
    want = _brute_artists(rows)
    assert set(got) == set(want)
    for key, (name, n, listens, poll_pct, listen_pct) in want.items():
        assert got[key][:3] == (name, n, listens)
        assert got[key][3] == pytest.approx(poll_pct)
        assert got[key][4] == pytest.approx(listen_pct)


@pytest.mark.parametrize("seed", [3, 4])
def test_volume_by_mood_matches_python(spark, seed):
    rows = _made_up_polls(seed)
    polls = spark.createDataFrame(rows, POLL_SCHEMA).repartition(4)
    # Made-up features: t1 is Dance, t2 Sad; every other track has no row, so it is Mixed.
    features = spark.createDataFrame(
        [("t1", 0.8, 0.8, 0.8, 0.1, 0.1, 0.1), ("t2", 0.1, 0.1, 0.1, 0.1, 0.1, 0.1)], FEATURE_SCHEMA
    )
    moods = {"t1": "Dance", "t2": "Sad"}
    groups = defaultdict(list)
    for *_, item, device in rows:
        if item is not None and item[2] == "track":
            groups[(device[0], moods.get(item[0], "Mixed"))].append(device[1])
    got = {(r.device_type, r.mood): r for r in volume_by_mood(polls, features).collect()}
    assert set(got) == set(groups)
    for key, volumes in groups.items():
        known = [v for v in volumes if v is not None]
        row = got[key]
        assert (row.polls, row.volume_polls) == (len(volumes), len(known))
        if not known:
            assert row.mean_volume is None and row.median_volume is None
            continue
        q1, median, q3 = np.percentile(known, [25, 50, 75])
        assert row.mean_volume == pytest.approx(sum(known) / len(known))
        assert (row.q1_volume, row.median_volume, row.q3_volume) == pytest.approx((q1, median, q3))


def test_listen_completion_tenths(spark):
    # Made-up polls, one listen per track: (track, duration_ms, progress of each poll).
    listens = [
        ("a", 200000, [10000, 20000]),
        ("b", 200000, [199999]),
        ("c", 200000, [250000]),
        ("d", None, [5000]),
        ("e", 0, [5000]),
        ("f", 100000, [None, None]),
        ("g", 100000, [-4000]),
        ("h", 100000, [30000, 40000]),
    ]
    rows = []
    start = dt.datetime(2026, 11, 1, 8, 0, 0)
    for n, (track, duration, progress) in enumerate(listens):
        for i, heard in enumerate(progress):
            rows.append(("u", start + dt.timedelta(hours=n, seconds=10 * i), track, duration, heard))
    polls = spark.createDataFrame(rows, "user_id string, polled_at timestamp, track string, duration bigint, heard bigint").select(
        "user_id",
        "polled_at",
        F.struct(
            F.col("track").alias("id"),
            F.col("track").alias("name"),
            F.lit("track").alias("type"),
            F.col("duration").alias("duration_ms"),
        ).alias("item"),
        F.col("heard").alias("progress_ms"),
    )
    # Made-up features: only h has a row, and it is Sad; the rest are Mixed.
    features = spark.createDataFrame([("h", 0.1, 0.1, 0.1, 0.1, 0.1, 0.1)], FEATURE_SCHEMA)
    got = {(r.mood, r.tenth): (r.listens, r.mood_share_pct) for r in listen_completion_by_mood(polls, features).collect()}
    assert got == {
        ("Mixed", 1): (1, pytest.approx(100 / 7)),
        ("Mixed", 9): (2, pytest.approx(200 / 7)),
        ("Mixed", None): (3, pytest.approx(300 / 7)),
        ("Mixed", 0): (1, pytest.approx(100 / 7)),
        ("Sad", 4): (1, 100.0),
    }


def _brute_chart(rows, n):
    credits, names, times = defaultdict(set), defaultdict(set), defaultdict(list)
    for user, at, _, _, _, item, _ in rows:
        if item is None or item[2] != "track" or item[0] is None:
            continue
        for artist_id, name in item[5] or []:
            credits[item[0]].add(artist_id)
            names[artist_id].add(name)
        times[(user, item[0])].append(at)
    listens, users = Counter(), defaultdict(set)
    for (user, track), ts in times.items():
        ts.sort()
        starts = [ts[0]] + [b for a, b in zip(ts, ts[1:]) if (b - a).total_seconds() > 30]
        for start in starts:
            week = start.date() - dt.timedelta(days=start.weekday())
            for artist_id in credits[track]:
                listens[(week, artist_id)] += 1
                users[(week, artist_id)].add(user)
    out = {}
    for week in {w for w, _ in listens}:
        cells = [(a, c) for (w, a), c in listens.items() if w == week]
        cells.sort(key=lambda x: (-x[1], x[0] is None, x[0] or ""))
        for rank, (artist_id, count) in enumerate(cells[:n], start=1):
            out[(week, rank)] = (artist_id, min(names[artist_id]), count, len(users[(week, artist_id)]))
    return out


def test_weekly_artist_chart_matches_python(spark):
    from tunelens.operators.polls import weekly_artist_chart

    rows = _made_up_polls(5)
    # Move one user's polls a week later and another's six days later, so weeks differ.
    shifted = [
        (r[0], r[1] + dt.timedelta(days={"u2": 7, "u3": 6}.get(r[0], 0)), *r[2:]) for r in rows
    ]
    polls = spark.createDataFrame(shifted, POLL_SCHEMA).repartition(3)
    got = {
        (r.week_start, r.rank): (r.artist_id, r.artist_name, r.listens, r.listeners)
        for r in weekly_artist_chart(polls, n=3).collect()
    }
    assert got == _brute_chart(shifted, 3)
