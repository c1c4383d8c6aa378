"""Operators over the update topic: decoding and the per-user now-playing view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.codecs import UPDATE_FIELDS, utf8_text, with_decoded

UPDATE_COLUMNS = (
    "user_id",
    "track_id",
    "track_name",
    "duration_ms",
    "mood",
    "recommendations",
    "timestamp",
)


def decode_updates(messages: DataFrame) -> DataFrame:
    """One row per message: offset, key text and the decoded update fields.

    The duration is read from ``duration_ms`` and, for messages of the older writer,
    from ``col4``. An undecodable value keeps its row with NULL fields.
    """
    data = F.col("_msg")
    return with_decoded(messages, "msg_value", UPDATE_FIELDS).select(
        "msg_offset",
        utf8_text("msg_key").alias("key"),
        data["user_id"].alias("user_id"),
        data["track_id"].alias("track_id"),
        data["track_name"].alias("track_name"),
        F.coalesce(data["duration_ms"], data["col4"]).alias("duration_ms"),
        data["mood"].alias("mood"),
        data["recommendations"].alias("recommendations"),
        data["timestamp"].alias("timestamp"),
    )


def recency_key() -> F.Column:
    """Order of updates within a user: timestamp text, then track id, then offset.

    NULL timestamp or track id ranks below every value. Duration and name decide where a topic
    keeps no offsets.
    """
    return F.struct(
        F.col("timestamp").isNotNull(),
        F.coalesce(F.col("timestamp"), F.lit("")),
        F.col("track_id").isNotNull(),
        F.coalesce(F.col("track_id"), F.lit("")),
        F.col("msg_offset"),
        F.col("duration_ms"),
        F.col("track_name"),
    )


def latest_updates(messages: DataFrame) -> DataFrame:
    """Each user's latest decodable update (rows with NULL user are skipped).

    ``max_by`` aggregates partially in every task, so a very active user costs one
    row per task in the shuffle.
    """
    decoded = decode_updates(messages).filter(F.col("user_id").isNotNull())
    row = F.struct(*[c for c in UPDATE_COLUMNS if c != "user_id"], "msg_offset")
    latest = decoded.groupBy("user_id").agg(F.max_by(row, recency_key()).alias("_u"))
    return latest.select("user_id", "_u.*").select("user_id", *UPDATE_COLUMNS[1:], "msg_offset")


def now_playing(latest: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """The now-playing view of each user's latest update, with defaults for gaps.

    Missing mood and name become '', a missing or out-of-range duration 0 and missing
    recommendations an empty list. ``users`` (a ``user_id`` column) restricts the output.
    """
    if users is not None:
        latest = latest.join(users.select("user_id").distinct(), "user_id", "left_semi")
    duration = F.coalesce(F.col("duration_ms").try_cast("int"), F.lit(0))
    empty = F.array().cast("array<struct<track_name:string,track_artist:string>>")
    return latest.select(
        "user_id",
        "timestamp",
        F.coalesce("mood", F.lit("")).alias("mood"),
        F.coalesce("track_name", F.lit("")).alias("track_name"),
        duration.alias("duration_ms"),
        F.coalesce("recommendations", empty).alias("recommendations"),
        (duration / F.lit(60000.0)).alias("duration_min"),
    )
