"""Groups and keys that hold a large share of the rows are spread over many tasks."""

from __future__ import annotations

from statistics import median

from pyspark.sql import functions as F

from tunelens.operators.ordered import with_next
from tunelens.operators.skewed import join_lookup


def test_a_key_with_half_of_all_rows_is_not_sent_to_one_task(spark):
    rows = spark.range(40_000).repartition(8).select("id", F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"))
    lookup = rows.select("k").distinct().withColumn("v", F.length("k")).where("k not like '%7'")
    # These few bytes would all be merged into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = join_lookup(rows, lookup, ["k"], most=100)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 3 * median(sizes)
    want = {(i, k, len(k)) for i in range(40_000) for k in ["hot" if i % 2 == 0 else str(i)] if not k.endswith("7")}
    got = joined.select("id", "k", "v").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_missing_keys_match_nothing(spark):
    rows = spark.createDataFrame([(1, None), (2, None), (3, "a"), (4, "b"), (5, "b")], "id int, k string")
    lookup = spark.createDataFrame([(None, 0), ("a", 1), ("b", 2)], "k string, v int")
    assert sorted(r["id"] for r in join_lookup(rows, lookup, ["k"]).collect()) == [3, 4, 5]
    assert join_lookup(rows.limit(0), lookup, ["k"]).count() == 0


def test_the_next_row_is_found_across_partitions(spark):
    users = ["a"] * 5_000 + ["b", None, "c"] * 300 + ["d"]
    rows = spark.createDataFrame([(u, i, i * 7 % 10) for i, u in enumerate(users)], "user string, at int, v int")
    got = {(r["user"], r["at"]): r["next"] and r["next"]["v"] for r in with_next(rows, ["user"], [F.col("at").asc()], "v").collect()}
    want = {}
    for user in set(users):
        times = [i for i, u in enumerate(users) if u == user]
        want |= {(user, at): later and later * 7 % 10 for at, later in zip(times, [*times[1:], None])}
    assert got == want
