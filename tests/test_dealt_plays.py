"""Plays are dealt to tasks before they are grouped, so no task holds an unpacked file split."""

from __future__ import annotations

from tunelens.functions.codecs import RECOMMENDATIONS
from tunelens.operators import history as ops

_SCHEMA = f"user_id string, track_id string, track_name string, duration_ms int, mood string, recommendations {RECOMMENDATIONS.simpleString()}, timestamp string"
_PLAY = ("ann", "t1", "One", 60_000, "Calm", [("Two", "Bea")], "2026-11-29 10:00:00")


def _grouped_before_dealt(df) -> bool:
    """Whether the plan, whose first steps come last, aggregates ahead of its first shuffle."""
    return "Aggregate" in df._jdf.queryExecution().sparkPlan().toString().rpartition("Exchange")[2]


def test_copies_are_counted_after_the_shuffle(spark):
    history = spark.createDataFrame([_PLAY, _PLAY, (*_PLAY[:5], None, None), (None,) * 7], _SCHEMA)
    copies = ops.dedupe_history(history)
    assert sorted(r["copies"] for r in copies.collect()) == [1, 1, 2]
    assert not _grouped_before_dealt(copies)


def test_moments_are_grouped_after_the_shuffle(spark):
    history = spark.createDataFrame([_PLAY, (*_PLAY[:4], "Angry", None, _PLAY[6]), (None, *_PLAY[1:])], _SCHEMA)
    plays = ops._shown_plays(history)
    assert [(r["mood"], r["shown"]) for r in plays.collect()] == [("Angry", True)]
    assert not _grouped_before_dealt(plays)
