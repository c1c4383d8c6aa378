"""Results do not depend on input order or partition counts; enrichment keeps row counts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tunelens.operators import catalog as catalog_ops
from tunelens.operators import history as history_ops
from tunelens.operators import polls as poll_ops


def _rows(df):
    return Counter(tuple(str(v) for v in r) for r in df.collect())


CASES = {
    "ranked_tracks": lambda t: catalog_ops.ranked_tracks(t["track_catalog"]),
    "weekly_report": lambda t: history_ops.weekly_report(t["listening_history"]),
    "transitions": lambda t: history_ops.user_mood_transitions(t["listening_history"]),
    "streaks": lambda t: history_ops.listening_streaks(t["listening_history"]),
    "personal": lambda t: history_ops.personal_recommendations(t["listening_history"], t["track_catalog"]),
    "sessions": lambda t: poll_ops.listening_sessions(t["player_polls"]),
    "artist_share": lambda t: poll_ops.artist_listening_share(t["player_polls"]),
    "artist_chart": lambda t: poll_ops.weekly_artist_chart(t["player_polls"]),
    "variety": lambda t: history_ops.recommendation_variety(t["listening_history"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_result_for_any_partitioning(spark, odd, name):
    names = ("track_catalog", "listening_history", "player_polls")
    tables = {n: spark.read.parquet(f"{odd}/{n}.parquet") for n in names}
    baseline = _rows(CASES[name](tables))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for shuffle, split in ((3, 5), (17, 1), (64, 11)):
            spark.conf.set("spark.sql.shuffle.partitions", str(shuffle))
            shuffled = {n: df.repartition(split).orderBy(F.rand(seed=shuffle)) for n, df in tables.items()}
            assert _rows(CASES[name](shuffled)) == baseline, (shuffle, split)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
