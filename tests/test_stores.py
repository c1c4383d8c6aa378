"""Stores: file round trips, partition replacement and connector options."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tunelens.session import run_dir
from tunelens.sources.stores import Store, kafka_topic, mongodb_collection
from tunelens.streaming.play_stream import PlayStreamLayout, await_play_stream, run_play_stream


def test_connector_options():
    kafka = kafka_topic("broker:9092", "plays", **{"kafka.security.protocol": "SSL"})
    assert kafka.format == "kafka" and not kafka.is_files
    assert kafka.options == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "plays",
        "kafka.security.protocol": "SSL",
    }
    mongo = mongodb_collection("mongodb://db:27017", "music", "recommendations")
    assert mongo.format == "mongodb"
    assert mongo.options["collection"] == "recommendations"


@pytest.mark.parametrize("fmt", ["parquet", "json", "orc"])
def test_file_store_round_trip(spark, tmp_path, fmt):
    df = spark.range(50).select(F.col("id"), (F.col("id") % 3).alias("part"))
    store = Store(location=str(tmp_path / fmt), format=fmt, partition_by=("part",))
    store.overwrite(df)
    store.append(df.filter("id < 5"))
    assert store.read(spark).count() == 55
    store.replace_partitions(df.filter("part = 1"))
    counts = {r.part: r["count"] for r in store.read(spark).groupBy("part").count().collect()}
    assert counts == {0: 17 + 2, 1: 17, 2: 16 + 1}


def test_fan_out_stops_both_sinks(spark, odd):
    folder = run_dir(spark, "fan-out")
    topic = Store(location=f"{folder}/topic")
    spark.read.parquet(f"{odd}/play_messages.parquet").write.parquet(topic.location)
    layout = PlayStreamLayout.under(f"{folder}/job")
    catalog = spark.read.parquet(f"{odd}/track_catalog.parquet")
    queries = run_play_stream(spark, topic, catalog, layout)
    assert all(q.isActive for q in queries)
    queries[0].processAllAvailable()
    queries[1].stop()
    assert await_play_stream(spark, queries, timeout_s=60)
    assert not any(q.isActive for q in queries)
