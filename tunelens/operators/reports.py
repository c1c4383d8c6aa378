"""Operators over stored weekly reports: latest, merged, exploded, shares and checks.

Stored reports carry ``report_id`` (24 hex digits that start with the insert time, so
text order is insert order) and ``as_of`` (the end of the week reported; NULL for rows
of an older job). A rerun for the same user and week appears as a later report_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STORED_REPORT_COLUMNS = (
    "report_id",
    "user_id",
    "as_of",
    "track_count",
    "total_duration_ms",
    "mood_counts",
    "most_common_mood",
    "most_common_mood_count",
    "total_duration_min",
    "mood_variety",
)


def _newest_first_key() -> Column:
    """Report recency: as_of (NULL lowest), then report_id."""
    return F.struct(
        F.col("as_of").isNotNull(),
        F.coalesce(F.col("as_of"), F.timestamp_seconds(F.lit(0))),
        F.col("report_id"),
    )


def latest_report(reports: DataFrame) -> DataFrame:
    """Each user's most recent report, all columns unchanged (NULL users ignored).

    ``max_by`` merges partially in each task, so a user with many reports is not
    gathered into one group.
    """
    rest = [c for c in STORED_REPORT_COLUMNS if c != "user_id"]
    picked = (
        reports.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max_by(F.struct(*rest), _newest_first_key()).alias("_r"))
    )
    return picked.select("user_id", *[F.col(f"_r.{c}").alias(c) for c in rest])


def merge_reports(reports: DataFrame) -> DataFrame:
    """One report per (user_id, as_of), the last inserted run winning; NULLs group."""
    rest = [c for c in STORED_REPORT_COLUMNS if c not in ("user_id", "as_of")]
    picked = reports.groupBy("user_id", "as_of").agg(
        F.max_by(F.struct(*rest), F.col("report_id")).alias("_r")
    )
    return picked.select("user_id", "as_of", *[F.col(f"_r.{c}").alias(c) for c in rest])


def explode_mood_counts(reports: DataFrame) -> DataFrame:
    """One row per entry of each report's mood map (none for a NULL or empty map)."""
    return reports.select(
        "report_id", "user_id", "as_of", F.explode("mood_counts").alias("mood", "count")
    )


def map_total(m: Column | str) -> Column:
    """Sum of a map's non-null values, computed inside the row."""
    m = F.col(m) if isinstance(m, str) else m
    return F.aggregate(F.map_values(m), F.lit(0).cast("bigint"), lambda acc, v: acc + F.coalesce(v, F.lit(0)))


def share_pct(count: Column, total: Column, digits: int | None = 1) -> Column:
    """``100 * count / total``, rounded half away from zero; 0 for an empty total."""
    raw = F.lit(100.0) * count / total
    value = F.round(raw, digits) if digits is not None else raw
    return F.when((total == 0) | count.isNull(), F.lit(0.0)).otherwise(value)


def mood_shares(reports: DataFrame) -> DataFrame:
    """Each mood entry of each report with its share of the report's plays, to 0.1."""
    with_total = reports.select(
        "report_id", "user_id", "as_of", map_total("mood_counts").alias("_total"), "mood_counts"
    )
    return with_total.select(
        "report_id", "user_id", "as_of", "_total", F.explode("mood_counts").alias("mood", "count")
    ).select(
        "report_id",
        "user_id",
        "as_of",
        "mood",
        "count",
        share_pct(F.col("count"), F.col("_total")).alias("share_pct"),
    )


def _listed_latest(reports: DataFrame, listeners: DataFrame) -> DataFrame:
    latest = latest_report(reports)
    return listeners.select("user_id").join(latest, "user_id", "left")


def weekly_summary(reports: DataFrame, listeners: DataFrame) -> DataFrame:
    """Per listed user: latest report minutes to 0.1 (0 if none) and dominant mood."""
    rows = _listed_latest(reports, listeners)
    return rows.select(
        "user_id",
        F.coalesce(F.round("total_duration_min", 1), F.lit(0.0)).alias("minutes"),
        "most_common_mood",
    )


def weekly_stats(reports: DataFrame, listeners: DataFrame) -> DataFrame:
    """Per listed user and mood of their latest report: count and share, plus minutes.

    A user without a report, or whose report has no map, gets one row with mood NULL.
    """
    rows = _listed_latest(reports, listeners).select(
        "user_id",
        F.coalesce(F.round("total_duration_min", 1), F.lit(0.0)).alias("minutes"),
        "most_common_mood",
        map_total("mood_counts").alias("_total"),
        "mood_counts",
    )
    exploded = rows.select(
        "user_id", "minutes", "most_common_mood", "_total", F.explode_outer("mood_counts").alias("mood", "count")
    )
    share = F.when(F.col("mood").isNull(), F.lit(None).cast("double")).otherwise(
        share_pct(F.col("count"), F.col("_total"))
    )
    return exploded.select("user_id", "minutes", "most_common_mood", "mood", "count", share.alias("share_pct"))


def served_stats(reports: DataFrame) -> DataFrame:
    """Per user with a report and mood of the latest one: count and share, plus minutes to 0.1."""
    rows = latest_report(reports).select(
        "user_id",
        "as_of",
        F.coalesce(F.round(F.col("total_duration_ms") / F.lit(60000.0), 1), F.lit(0.0)).alias("minutes"),
        "most_common_mood",
        map_total("mood_counts").alias("_total"),
        F.explode("mood_counts").alias("mood", "count"),
    )
    return rows.withColumn("share_pct", share_pct(F.col("count"), F.col("_total"))).drop("_total")


def for_users(reports: DataFrame, users: DataFrame) -> DataFrame:
    """Reports whose user_id is one of ``users.user_id`` (exact text, no repeats)."""
    return reports.join(users.select("user_id").distinct(), "user_id", "left_semi").select(
        *STORED_REPORT_COLUMNS
    )


def report_problems(reports: DataFrame) -> DataFrame:
    """Append ``problems`` (failed report laws, in a fixed order) and ``valid``."""
    largest = F.array_max(F.map_values("mood_counts"))
    mood, top_count = F.col("most_common_mood"), F.col("most_common_mood_count")
    known = F.col("mood_counts").isNotNull() & largest.isNotNull() & mood.isNotNull() & top_count.isNotNull()
    dominant_bad = known & (
        (top_count != largest)
        | ~F.coalesce(F.try_element_at("mood_counts", mood) == largest, F.lit(False))
    )
    expected_ms = F.round(F.col("total_duration_min") * F.lit(60000.0)).cast("bigint")
    checks = [
        F.when(F.col("user_id").isNull(), F.lit("no_user")),
        F.when(F.col("as_of").isNull(), F.lit("no_period")),
        F.when(F.col("mood_counts").isNull(), F.lit("no_map")),
        F.when(map_total("mood_counts") != F.col("track_count"), F.lit("map_sum")),
        F.when(
            F.col("mood_counts").isNotNull() & (F.size("mood_counts") != F.col("mood_variety")),
            F.lit("variety"),
        ),
        F.when(dominant_bad, F.lit("dominant")),
        F.when(F.col("total_duration_ms").cast("bigint") != expected_ms, F.lit("wrapped")),
    ]
    problems = F.filter(F.array(*checks), lambda p: p.isNotNull())
    return reports.withColumn("problems", problems).withColumn("valid", F.size("problems") == 0)


def validate_reports(reports: DataFrame) -> DataFrame:
    """Per report: valid and the list of broken laws."""
    return report_problems(reports).select("report_id", "user_id", "valid", "problems")


def mood_share_trend(reports: DataFrame) -> DataFrame:
    """Per user, week and mood: share of the week's plays and change since last report.

    Reruns are merged first. The previous report of a user comes from a window over that
    user's weekly reports (one row per week), and its shares are joined on
    (user, previous as_of, mood).
    """
    merged = merge_reports(
        reports.filter(F.col("user_id").isNotNull() & F.col("as_of").isNotNull())
    )
    w = Window.partitionBy("user_id").orderBy("as_of")
    weeks = merged.withColumn("_prev", F.lag("as_of").over(w)).select(
        "user_id", "as_of", "_prev", map_total("mood_counts").alias("_total"), "mood_counts"
    )
    shares = weeks.select(
        "user_id", "as_of", "_prev", "_total", F.explode("mood_counts").alias("mood", "count")
    ).withColumn("share_pct", share_pct(F.col("count"), F.col("_total"), None))
    earlier = shares.select(
        "user_id",
        F.col("as_of").alias("_prev"),
        "mood",
        F.col("share_pct").alias("_prev_share"),
    )
    joined = shares.join(earlier, ["user_id", "_prev", "mood"], "left")
    change = F.when(F.col("_prev").isNull(), F.lit(None).cast("double")).otherwise(
        F.col("share_pct") - F.coalesce("_prev_share", F.lit(0.0))
    )
    return joined.select("user_id", "as_of", "mood", "count", "share_pct", change.alias("change_pct"))
