"""Player-poll jobs: from raw snapshots to play events, listens and backfilled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions import times
from tunelens.functions.codecs import HISTORY_COLUMNS
from tunelens.functions.moods import FEATURES, mood_column
from tunelens.operators import catalog as catalog_ops
from tunelens.operators import plays as play_ops
from tunelens.operators import polls as ops
from tunelens.plans.common import scratch_store, table
from tunelens.sources.stores import Store


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "player_polls")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "audio_features")


def filter_track_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls showing a music track, flattened."""
    return ops.filter_track_snapshots(_polls(spark, data_dir))


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track polls with their six classifier features."""
    featured = ops.attach_features(_polls(spark, data_dir), _features(spark, data_dir))
    return featured.select("user_id", "polled_at", "track_id", *FEATURES)


def plays_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played track ids the feature table lacks."""
    return ops.plays_missing_features(_polls(spark, data_dir), _features(spark, data_dir))


def snapshots_to_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featured track polls as 11-field play events."""
    return ops.snapshots_to_plays(_polls(spark, data_dir), _features(spark, data_dir))


def publish_to_topic(values: DataFrame, topic: Store) -> None:
    """Publish ``value`` rows, with no key, to the play topic (a file store offline)."""
    topic.append(values.select("value"))


def player_poll_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn featured track polls into play events and publish them to the play topic.

    The events are stored first, so that the polls are joined with their features once.
    """
    events = scratch_store(spark, "player_poll_producer", "events")
    events.overwrite(ops.publish_plays(ops.snapshots_to_plays(_polls(spark, data_dir), _features(spark, data_dir))))
    stored = events.read(spark)
    publish_to_topic(stored, scratch_store(spark, "player_poll_producer", "play_topic"))
    return stored


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls collapsed into listens."""
    return ops.listening_sessions(_polls(spark, data_dir))


def listens_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week before as_of per user, counted in listens."""
    return ops.listens_weekly_report(_polls(spark, data_dir), _features(spark, data_dir))


def backfill_candidates(polls: DataFrame, features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Featured track polls enriched like the play stream, one per (user, track, second)."""
    featured = ops.attach_features(polls, features)
    recs = catalog_ops.recommendation_lists(catalog)
    labelled = featured.select(
        "user_id",
        "track_id",
        "track_name",
        F.col("duration_ms").try_cast("int").alias("duration_ms"),
        mood_column().alias("mood"),
        times.utc_text("polled_at").alias("timestamp"),
    ).dropDuplicates(["user_id", "track_id", "timestamp"])
    return play_ops.attach_recommendations(labelled, recs).select(*HISTORY_COLUMNS)


def new_history_rows(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Candidates whose (user, track, timestamp) the history lacks (NULL never matches)."""
    known = history.select("user_id", "track_id", "timestamp").filter(
        F.col("user_id").isNotNull() & F.col("track_id").isNotNull() & F.col("timestamp").isNotNull()
    ).distinct()
    return candidates.join(known, ["user_id", "track_id", "timestamp"], "left_anti").select(
        *HISTORY_COLUMNS
    )


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich polls that became plays and append those the history lacks to its store."""
    candidates = backfill_candidates(
        _polls(spark, data_dir), _features(spark, data_dir), table(spark, data_dir, "track_catalog")
    )
    fresh = new_history_rows(candidates, table(spark, data_dir, "listening_history"))
    store = scratch_store(spark, "history_backfill", "history")
    store.append(fresh)
    return store.read(spark)


def skip_rate_by_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listens heard for under 30 seconds, per mood of the track."""
    return ops.skip_rate_by_mood(_polls(spark, data_dir), _features(spark, data_dir))


def mood_sequence_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each run of three consecutive listen moods occurs, and for how many users."""
    return ops.mood_sequence_patterns(_polls(spark, data_dir), _features(spark, data_dir))


def device_mood_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track polls per device type and mood, with shares per device."""
    return ops.device_mood_share(_polls(spark, data_dir), _features(spark, data_dir))


def release_year_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mood shares of track polls per album release year."""
    return ops.release_year_moods(_polls(spark, data_dir), _features(spark, data_dir))


def explicit_share_by_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of polls of explicit tracks per mood."""
    return ops.explicit_share_by_mood(_polls(spark, data_dir), _features(spark, data_dir))


def volume_by_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player volume per device type and mood: mean and quartiles."""
    return ops.volume_by_mood(_polls(spark, data_dir), _features(spark, data_dir))


def artist_listening_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track polls and listens per credited artist, with their shares of all of them."""
    return ops.artist_listening_share(_polls(spark, data_dir))


def listen_completion_by_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far into their tracks listens get, in tenths, per mood."""
    return ops.listen_completion_by_mood(_polls(spark, data_dir), _features(spark, data_dir))


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten artists with the most listens in each week."""
    return ops.weekly_artist_chart(_polls(spark, data_dir))
