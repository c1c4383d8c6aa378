"""The play-stream job: enrich live plays and fan them out to two sinks.

Each play message is decoded, labelled with a mood and given its mood's
recommendations; the rows are appended to the history store (partitioned by UTC play
date) and published as keyed update messages. The recommendation table (one row per
mood) is computed once when the job starts and stored, so both sinks see the same lists
and no micro-batch rescans the catalog. Each sink has its own query and checkpoint; the
file sinks are exactly-once, and a restart resumes from the committed offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelens.functions import times
from tunelens.functions.codecs import HISTORY_COLUMNS
from tunelens.operators import catalog as catalog_ops
from tunelens.operators import plays as play_ops
from tunelens.sources.stores import Store
from tunelens.streaming.sources import PLAY_MESSAGE_SCHEMA, read_topic, trigger_args, write_batch


@dataclass(frozen=True)
class PlayStreamLayout:
    """Where the play-stream job keeps its state and output."""

    recommendations: str
    history: str
    updates: str
    history_checkpoint: str
    updates_checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "PlayStreamLayout":
        return cls(
            recommendations=f"{folder}/recommendations",
            history=f"{folder}/history",
            updates=f"{folder}/update_topic",
            history_checkpoint=f"{folder}/checkpoints/history",
            updates_checkpoint=f"{folder}/checkpoints/updates",
        )


def snapshot_recommendations(spark: SparkSession, catalog: DataFrame, location: str) -> DataFrame:
    """Store the per-mood recommendation lists once and return the stored copy.

    An existing snapshot is reused, so a restarted job keeps the lists it started with.
    """
    store = Store(location=location)
    try:
        return store.read(spark).select("mood", "recommendations")
    except AnalysisException:
        store.overwrite(catalog_ops.recommendation_lists(catalog))
        return store.read(spark).select("mood", "recommendations")


def enrich_play_stream(messages: DataFrame, recommendations: DataFrame) -> DataFrame:
    """The stateless enrichment: one history row per message, batch or streaming."""
    return play_ops.enrich_plays(messages, recommendations)


def history_rows(enriched: DataFrame) -> DataFrame:
    """History columns plus the UTC ``play_date`` used to partition the store."""
    played_at = times.parse_history_time("timestamp")
    return enriched.select(*HISTORY_COLUMNS, times.utc_date(played_at).alias("play_date"))


def start_history_sink(
    enriched: DataFrame, layout: PlayStreamLayout, available_now: bool = False
) -> StreamingQuery:
    """Append history rows to the Parquet history store, partitioned by play date."""
    return (
        history_rows(enriched)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", layout.history_checkpoint)
        .partitionBy("play_date")
        .trigger(**trigger_args(available_now))
        .start(layout.history)
    )


def start_update_sink(
    enriched: DataFrame,
    layout: PlayStreamLayout,
    available_now: bool = False,
    kafka: Store | None = None,
) -> StreamingQuery:
    """Publish each row as a JSON update keyed by user (Kafka, or files offline)."""
    messages = play_ops.encode_updates(enriched).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )
    writer = (
        messages.writeStream.outputMode("append")
        .option("checkpointLocation", layout.updates_checkpoint)
        .trigger(**trigger_args(available_now))
    )
    if kafka is not None:
        return writer.format("kafka").options(**kafka.options).start()
    return writer.format("parquet").start(layout.updates)


def start_refreshing_history_sink(
    messages: DataFrame, layout: PlayStreamLayout, available_now: bool = False
) -> StreamingQuery:
    """History sink that rereads the stored recommendation table in every micro-batch.

    A rebuilt catalog then shows up in the next batch. Each batch writes its own
    ``batch_id`` folder (partitioned by play date), replacing a failed earlier attempt.
    """
    spark = messages.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        recs = Store(location=layout.recommendations).read(spark).select("mood", "recommendations")
        write_batch(history_rows(enrich_play_stream(batch, recs)), layout.history, batch_id, ("play_date",))

    return (
        messages.writeStream.foreachBatch(write)
        .option("checkpointLocation", layout.history_checkpoint)
        .trigger(**trigger_args(available_now))
        .start()
    )


def run_play_stream(
    spark: SparkSession,
    topic: Store,
    catalog: DataFrame,
    layout: PlayStreamLayout,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    update_topic: Store | None = None,
    refresh: bool = False,
) -> list[StreamingQuery]:
    """Start both sink queries; with ``available_now`` wait until the topic is drained.

    Without it, the queries keep running on a 15-second trigger; callers wait with
    ``await_play_stream``, so a failing sink stops the job. With ``refresh`` the history
    sink rereads the stored recommendation table in every batch instead of using the
    snapshot taken at start (the update sink keeps the snapshot).
    """
    recs = snapshot_recommendations(spark, catalog, layout.recommendations)
    messages = read_topic(spark, topic, PLAY_MESSAGE_SCHEMA, max_files_per_trigger)
    enriched = enrich_play_stream(messages, recs)
    history_query = (
        start_refreshing_history_sink(messages, layout, available_now)
        if refresh
        else start_history_sink(enriched, layout, available_now)
    )
    queries = [
        history_query,
        start_update_sink(enriched, layout, available_now, update_topic),
    ]
    if available_now:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
    return queries


def read_history_store(spark: SparkSession, layout: PlayStreamLayout) -> DataFrame:
    """The history rows the sink has committed."""
    return spark.read.parquet(layout.history).select(*HISTORY_COLUMNS)


def read_update_store(spark: SparkSession, layout: PlayStreamLayout) -> DataFrame:
    """The update messages the sink has committed."""
    return spark.read.parquet(layout.updates)


def stream_updates(spark: SparkSession, layout: PlayStreamLayout) -> DataFrame:
    """The update topic that the file sink writes, as a stream; files have no offsets."""
    sent = spark.readStream.schema("key binary, value binary").parquet(layout.updates)
    return sent.select(
        F.lit(None).cast("long").alias("msg_offset"), F.col("key").alias("msg_key"), F.col("value").alias("msg_value")
    )


def await_play_stream(
    spark: SparkSession, queries: list[StreamingQuery], timeout_s: float | None = None
) -> bool:
    """Wait until either sink query stops, then stop the other and surface any failure.

    The two sinks commit separately; stopping both when one ends keeps them from drifting
    apart, and the checkpoints let a restart continue both. Returns False on timeout.
    """
    if timeout_s is None:
        spark.streams.awaitAnyTermination()
        ended = True
    else:
        ended = spark.streams.awaitAnyTermination(timeout_s)
    if not ended:
        return False
    failure = next((q.exception() for q in queries if q.exception() is not None), None)
    for q in queries:
        if q.isActive:
            q.stop()
    spark.streams.resetTerminated()
    if failure is not None:
        raise failure
    return True
