"""History jobs: reports and listening statistics over the listening history table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelens import DEFAULT_AS_OF
from tunelens.functions import times
from tunelens.functions.codecs import RECOMMENDATIONS
from tunelens.operators import history as ops
from tunelens.operators import plays as play_ops
from tunelens.plans.common import scratch_store, table
from tunelens.sources.stores import Store

# The Mondays of the active period, as a weekly scheduler runs the report.
ACTIVE_PERIOD_MONDAYS = (
    "2026-10-12 00:00:00",
    "2026-10-19 00:00:00",
    "2026-10-26 00:00:00",
    "2026-11-02 00:00:00",
    "2026-11-09 00:00:00",
    "2026-11-16 00:00:00",
    "2026-11-23 00:00:00",
    "2026-11-30 00:00:00",
)

# The report store keeps as_of as UTC text, so the partition path never depends on the
# session time zone; readers turn it back into a timestamp.
REPORT_STORE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("track_count", T.IntegerType()),
        T.StructField("total_duration_ms", T.LongType()),
        T.StructField("mood_counts", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("most_common_mood", T.StringType()),
        T.StructField("most_common_mood_count", T.IntegerType()),
        T.StructField("total_duration_min", T.DoubleType()),
        T.StructField("mood_variety", T.IntegerType()),
        T.StructField("report_id", T.StringType()),
        T.StructField("as_of", T.StringType()),
    ]
)

HISTORY_STORE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("mood", T.StringType()),
        T.StructField("recommendations", RECOMMENDATIONS),
        T.StructField("timestamp", T.StringType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("play_date", T.DateType()),
    ]
)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "listening_history")


def report_store(location: str) -> Store:
    """The report store at ``location``, partitioned by as_of."""
    return Store(location=location, partition_by=("as_of",))


def with_report_id(report: DataFrame) -> DataFrame:
    """Reports with a ``report_id`` of 24 hex digits, the first eight the time of writing.

    So ids sort in the order of insertion.
    """
    written = F.lpad(F.lower(F.hex(F.unix_timestamp())), 8, "0")
    own = F.lpad(F.lower(F.hex(F.xxhash64("user_id", "as_of"))), 16, "0")
    return report.withColumn("report_id", F.concat(written, own))


def append_reports(report: DataFrame, store: Store) -> None:
    """Write reports into their as_of partitions; a rerun replaces its own weeks only."""
    store.replace_partitions(with_report_id(report).withColumn("as_of", times.utc_text("as_of")))


def read_reports(spark: SparkSession, store: Store) -> DataFrame:
    """Stored reports with as_of turned back into a timestamp."""
    stored = store.read(spark, REPORT_STORE_SCHEMA)
    return stored.withColumn("as_of", times.parse_history_time("as_of"))


def read_history_window(spark: SparkSession, store: Store, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Rows of the typed history store with ``as_of - days <= played_at < as_of``.

    The store is partitioned by UTC play date, so the date bounds prune whole partitions
    before any file is opened, and the time bounds are pushed into the Parquet scan.
    """
    end = times.as_datetime(as_of)
    start = end - dt.timedelta(days=days)
    typed = store.read(spark, HISTORY_STORE_SCHEMA)
    # The play stream stores no parsed time; its rows get it from their text.
    typed = typed.withColumn("played_at", F.coalesce("played_at", times.parse_history_time("timestamp")))
    return typed.filter(
        (F.col("play_date") >= F.lit(start.date()))
        & (F.col("play_date") <= F.lit(end.date()))
        & (F.col("played_at") >= times.utc_literal(start))
        & (F.col("played_at") < times.utc_literal(end))
    )


def weekly_report_from_store(spark: SparkSession, store: Store, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The weekly report over the typed, date-partitioned history store."""
    rows = read_history_window(spark, store, as_of)
    return ops.report_from_rows(rows, as_of)


def weekly_report_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the week's reports, write them to the report store, return that partition."""
    store = report_store(scratch_store(spark, "weekly_report_job", "reports").location)
    append_reports(ops.weekly_report(_history(spark, data_dir), as_of), store)
    stored = read_reports(spark, store)
    return stored.filter(F.col("as_of") == times.utc_literal(as_of)).drop("report_id")


def weekly_report_series(
    spark: SparkSession, data_dir: str, as_ofs: tuple[str, ...] = ACTIVE_PERIOD_MONDAYS
) -> DataFrame:
    """Reports for each week ending at ``as_ofs`` (by default every Monday of the active
    period), each week in its own partition of the report store."""
    store = report_store(scratch_store(spark, "weekly_report_series", "reports").location)
    series = ops.weekly_report_series(_history(spark, data_dir), list(as_ofs))
    append_reports(series, store)
    stored = read_reports(spark, store)
    return stored.select("user_id", "as_of", *[c for c in ops.REPORT_COLUMNS if c != "user_id"])


def filter_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows of the week before as_of, with their parsed time."""
    return ops.filter_recent(_history(spark, data_dir))


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and total duration per user over the week before as_of."""
    return ops.user_totals(_history(spark, data_dir))


def user_mood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per user and mood over the week before as_of."""
    return ops.user_mood_counts(_history(spark, data_dir))


def dominant_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most frequent mood over the week before as_of."""
    return ops.dominant_mood(_history(spark, data_dir))


def global_mood_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners, minutes and share per mood over all history."""
    return ops.global_mood_stats(_history(spark, data_dir))


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, distinct listeners and minutes per UTC day."""
    return ops.daily_active_listeners(_history(spark, data_dir))


def hourly_mood_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per UTC hour of day and mood, with hour shares."""
    return ops.hourly_mood_heatmap(_history(spark, data_dir))


def top_tracks_per_mood_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played tracks of each mood in each week."""
    return ops.top_tracks_per_mood_weekly(_history(spark, data_dir))


def user_mood_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mood changes between consecutive plays of a user."""
    return ops.user_mood_transitions(_history(spark, data_dir))


def dominant_mood_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """This week's against last week's dominant mood per user."""
    return ops.dominant_mood_change(_history(spark, data_dir))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's longest run of consecutive active days."""
    return ops.listening_streaks(_history(spark, data_dir))


def personal_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three unplayed tracks of each user's recent dominant mood."""
    return ops.personal_recommendations(
        _history(spark, data_dir), table(spark, data_dir, "track_catalog")
    )


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last week's recommendations per mood and how many the users then played."""
    return ops.recommendation_backtest(_history(spark, data_dir), table(spark, data_dir, "track_catalog"))


def mood_after_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often listeners stay in a mood after a listen that carried recommendations."""
    return ops.mood_after_recommendation(_history(spark, data_dir))


def user_mood_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, shares and minutes per user and mood over all history."""
    return ops.user_mood_profile(_history(spark, data_dir))


def inactive_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners without a play in the week before as_of."""
    return ops.inactive_listeners(table(spark, data_dir, "listeners"), _history(spark, data_dir))


def dedupe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse replayed rows, write the clean history to its store, return the rows."""
    deduped = ops.dedupe_history(_history(spark, data_dir))
    store = scratch_store(spark, "dedupe_history", "history")
    store.overwrite(deduped)
    return store.read(spark)


def history_to_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history as a typed store partitioned by UTC play date; read it back."""
    store = scratch_store(spark, "history_to_partitions", "history", partition_by=("play_date",))
    store.overwrite(ops.typed_history(_history(spark, data_dir)))
    return store.read(spark, HISTORY_STORE_SCHEMA)


def encode_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode history rows as keyed update messages and write them to the update sink."""
    updates = play_ops.encode_updates(_history(spark, data_dir))
    sink = scratch_store(spark, "encode_updates", "update_topic")
    sink.overwrite(updates.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")))
    return updates


def country_mood_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mood shares of registered listeners' plays per country, over the whole history."""
    return ops.country_mood_shares(_history(spark, data_dir), table(spark, data_dir, "listeners"))


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often recommended tracks are played within a week, per mood."""
    return ops.recommendation_uptake(_history(spark, data_dir))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup-week cohorts and the share of each still playing in each later week."""
    return ops.listener_retention(table(spark, data_dir, "listeners"), _history(spark, data_dir))


def recommendation_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """How varied the recommendations shown with each mood's plays are."""
    return ops.recommendation_variety(_history(spark, data_dir))


def product_mood_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mood shares of registered listeners' plays per product, over the whole history."""
    return ops.product_mood_shares(_history(spark, data_dir), table(spark, data_dir, "listeners"))
