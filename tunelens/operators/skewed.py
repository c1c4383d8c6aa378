"""Joins to a lookup table when some keys may hold a large share of the rows.

A shuffle join sends all rows of a key to one task. Here the keys are counted first: those that
hold at least one in ``most`` of all rows can be no more than ``most`` in number, so their lookup
rows are broadcast and their rows stay where they are. Only the others are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(rows: DataFrame, lookup: DataFrame, on: list[str], most: int = 10_000) -> DataFrame:
    """Inner join of ``rows`` to ``lookup``, which has one row for each value of ``on``.

    NULL keys match nothing. The rows are checkpointed, as they are read once to count the keys
    and once for each part of the join.
    """
    stored = rows.checkpoint()
    least = max(2, stored.count() / most)
    heavy = stored.groupBy(*on).agg(F.count("*").alias("_n")).where(F.col("_n") >= least).drop("_n").checkpoint()
    common = stored.join(F.broadcast(heavy.join(lookup, on)), on)
    # Heavy keys without a lookup row leave here too, so that they are not shuffled either.
    rest = stored.join(F.broadcast(heavy), on, "left_anti").join(lookup, on)
    return common.unionByName(rest)
