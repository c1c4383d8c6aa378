"""Ranks and next rows inside groups that may be too large for one task.

``row_number().over(Window.partitionBy(g))`` sorts each group in a single task, so one
group holding a third of the data becomes a third of the work on one executor. Here the
rows are instead range-partitioned on (group, order keys): a large group is spread over
many partitions, each sorted locally. A row's number is its position in its partition
plus the number of rows of its group in earlier partitions. Those counts come from a
table with one row per (partition, group) pair; since groups are contiguous in the sort,
it has at most (groups + partitions) rows, so it is broadcast.

Both the counts and the rows read one checkpointed copy of the sorted rows: Spark samples
range boundaries anew for every exchange, so a second sort could cut them elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_rank_pid"
_POS = "_rank_pos"


def sorted_ranges(df: DataFrame, keys: list[Column], partitions: int) -> DataFrame:
    """``df`` sorted over range partitions, each row with its partition and position there."""
    return (
        df.repartitionByRange(partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        # monotonically_increasing_id is (partition << 33) + row index in the partition.
        .withColumn(
            _POS,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33),
        )
    )


def rank_within(
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based, gap-free row number per group in ``order``.

    ``order`` holds sort expressions (``F.col("x").desc_nulls_last()``). Rows tied on
    every key get consecutive numbers in an arbitrary order, so callers order by keys
    that are unique within a group. The number of distinct groups should be modest
    (the per-partition count table is broadcast).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = sorted_ranges(df, keys, n).checkpoint()
    counts = ranged.groupBy(_PID, *groups).agg(
        F.min(_POS).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    ).select(
        F.col(_PID).alias("_o_pid"),
        *[F.col(g).alias(f"_o_{g}") for g in groups],
        "_first",
        "_before",
    )
    cond = F.col(_PID) == F.col("_o_pid")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    joined = ranged.join(F.broadcast(offsets), cond, "inner")
    rank = (F.col("_before") + F.col(_POS) - F.col("_first") + 1).cast("int")
    return joined.withColumn(name, rank).drop(
        _PID, _POS, "_o_pid", "_first", "_before", *[f"_o_{g}" for g in groups]
    )


def with_next(df: DataFrame, groups: list[str], order: list[Column], value: str, name: str = "next") -> DataFrame:
    """Add the struct ``name``, which holds ``value`` of the next row of the group in ``order``.

    It is NULL for a group's last row. A group may run over many range partitions. Inside each, a
    window finds the next row; the last row there takes the first one of the group's next
    partition. At most one group crosses from a partition to the next, so the table of such
    crossings is smaller than the number of partitions and is broadcast.
    """
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = sorted_ranges(df, keys, partitions).checkpoint()
    held = F.struct(F.col(value).alias(value))
    pieces = ranged.groupBy(_PID, *groups).agg(F.min_by(held, _POS).alias("_head"), F.max(_POS).alias("_end"))
    later = F.lead("_head").over(Window.partitionBy(*groups).orderBy(_PID))
    crossings = (
        pieces.withColumn("_across", later)
        .where("_across is not null")
        .select(F.col(_PID).alias("_c_pid"), F.col("_end").alias("_c_pos"), "_across")
    )
    inside = F.lead(held).over(Window.partitionBy(_PID, *groups).orderBy(_POS))
    at_edge = (F.col(_PID) == F.col("_c_pid")) & (F.col(_POS) == F.col("_c_pos"))
    return (
        ranged.withColumn("_inside", inside)
        .join(F.broadcast(crossings), at_edge, "left")
        .withColumn(name, F.coalesce("_inside", "_across"))
        .drop(_PID, _POS, "_inside", "_c_pid", "_c_pos", "_across")
    )
