"""Recommendations made a week ago, on made-up plays of which one follows them."""

from __future__ import annotations

from tunelens.functions.moods import FEATURES
from tunelens.operators.history import recommendation_backtest


def test_counts_recommended_tracks_that_were_played_since(spark):
    dance = {name: 0.8 for name in FEATURES}
    lines = [dance | {"track_name": f"song {i}", "track_artist": "a", "track_popularity": 90 - i} for i in range(5)]
    plays = [
        ("u", "song 0", "2026-11-20 10:00:00"),
        ("u", "song 2", "2026-11-25 10:00:00"),
        ("u", "song 2", "2026-11-25 10:00:10"),
        ("u", "song 4", "2026-11-25 11:00:00"),
        ("u", "song 1", "2026-11-30 00:00:00"),
        ("later", "song 1", "2026-11-25 10:00:00"),
    ]
    history = spark.createDataFrame(
        [(user, name, name, 1, "Dance", None, time) for user, name, time in plays],
        "user_id string, track_id string, track_name string, duration_ms int, mood string, "
        "recommendations array<struct<track_name:string,track_artist:string>>, timestamp string",
    )
    # Recommended: songs 1 to 3, of which song 2 was played within the week.
    got = [tuple(row) for row in recommendation_backtest(history, spark.createDataFrame(lines)).collect()]
    assert got == [("Dance", 1, 3, 1, 100 / 3)]
