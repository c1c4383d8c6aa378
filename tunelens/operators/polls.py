"""Operators over raw player polls: track filtering, features, play events, listens and poll reports.

A poll is one snapshot of a user's player, about every 10 seconds. It shows nothing,
an episode, an ad or a track; only track polls become plays. A listen is a run of polls
of the same user and track with no gap over 30 seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens import DEFAULT_AS_OF
from tunelens.functions import times
from tunelens.functions.codecs import PLAY_FIELDS
from tunelens.functions.moods import FEATURES, mood_column
from tunelens.operators.sessions import sessionize

LISTEN_GAP_SECONDS = 30


def track_polls(polls: DataFrame) -> DataFrame:
    """Polls whose item is a music track (``item.type`` exactly 'track')."""
    return polls.filter(F.col("item").isNotNull() & (F.col("item.type") == "track"))


def filter_track_snapshots(polls: DataFrame) -> DataFrame:
    """Track polls flattened to user, time, track id, name, duration and progress."""
    return track_polls(polls).select(
        "user_id",
        "polled_at",
        F.col("item.id").alias("track_id"),
        F.col("item.name").alias("track_name"),
        F.col("item.duration_ms").alias("duration_ms"),
        "progress_ms",
    )


def attach_features(polls: DataFrame, features: DataFrame) -> DataFrame:
    """Track polls joined to their six classifier features; tracks without a row drop.

    The feature table has one row per track; Spark picks the join strategy from its
    runtime size (adaptive execution broadcasts it when it is small).
    """
    snaps = filter_track_snapshots(polls)
    feats = features.select("track_id", *FEATURES)
    return snaps.join(feats, "track_id")


def plays_missing_features(polls: DataFrame, features: DataFrame) -> DataFrame:
    """Played track ids the feature table lacks: polls, users, a name, first and last."""
    snaps = filter_track_snapshots(polls).filter(F.col("track_id").isNotNull())
    missing = snaps.join(features.select("track_id"), "track_id", "left_anti")
    return missing.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_distinct("user_id").alias("users"),
        F.max("track_name").alias("track_name"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )


def snapshots_to_plays(polls: DataFrame, features: DataFrame) -> DataFrame:
    """The 11-field play event of each featured track poll; time as epoch-second text."""
    featured = attach_features(polls, features)
    return featured.select(
        "user_id",
        "track_id",
        "track_name",
        *FEATURES,
        "duration_ms",
        times.instant_to_epoch_text("polled_at").alias("timestamp"),
    )


def publish_plays(plays: DataFrame) -> DataFrame:
    """Append ``value``: the UTF-8 JSON bytes of the 11 play fields (NULLs left out).

    Features that are NaN or infinite stand bare, as numbers; in quotes they would be text.
    """
    names = [f.name for f in PLAY_FIELDS.fields]
    quoted = f'"({"|".join(FEATURES)})":"(NaN|-?Infinity)"'
    value = F.regexp_replace(F.to_json(F.struct(*names)), quoted, '"$1":$2')
    return plays.withColumn("value", value.cast("binary"))


def listening_sessions(polls: DataFrame) -> DataFrame:
    """One row per listen: user, track, first and last poll, polls, heard and duration."""
    snaps = filter_track_snapshots(polls).filter(F.col("track_id").isNotNull())
    listens = sessionize(
        snaps,
        ["user_id", "track_id"],
        "polled_at",
        LISTEN_GAP_SECONDS,
        {"heard_ms": "progress_ms", "duration_ms": "duration_ms"},
    )
    return listens.select(
        "user_id",
        "track_id",
        "started_at",
        "ended_at",
        F.col("events").alias("polls"),
        "heard_ms",
        "duration_ms",
    )


def listens_weekly_report(
    polls: DataFrame, features: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Per user: listens started in the window, minutes heard and mood histogram.

    Listens are found over all polls (a listen that starts in the window may run past
    its end), then kept when their first poll falls in the window.
    """
    end = times.as_datetime(as_of)
    start = end - dt.timedelta(days=days)
    listens = listening_sessions(polls).filter(
        (F.col("started_at") >= times.utc_literal(start)) & (F.col("started_at") < times.utc_literal(end))
    )
    moods = features.select("track_id", mood_column().alias("mood"))
    labelled = listens.join(moods, "track_id", "left").withColumn(
        "mood", F.coalesce("mood", F.lit("Mixed"))
    )
    per_mood = labelled.groupBy("user_id", "mood").agg(
        F.count(F.lit(1)).alias("n"), F.sum("heard_ms").alias("heard")
    )
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("mood").alias("mood")))
    return per_mood.groupBy("user_id").agg(
        F.sum("n").alias("listens"),
        (F.sum("heard") / F.lit(60000.0)).alias("heard_min"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("mood", F.col("n").cast("int"))))).alias("mood_counts"),
        top.alias("_top"),
    ).select("user_id", "listens", "heard_min", "mood_counts", F.col("_top.mood").alias("most_common_mood"))


SKIP_MS = 30_000


def skip_rate_by_mood(polls: DataFrame, features: DataFrame) -> DataFrame:
    """Per mood: listens, listens heard for under 30 seconds, and their share.

    A listen's mood comes from its track's analysed features (Mixed without a row); a
    listen whose progress is unknown is not counted as skipped.
    """
    listens = listening_sessions(polls)
    moods = features.select("track_id", mood_column().alias("mood"))
    labelled = listens.join(moods, "track_id", "left").withColumn(
        "mood", F.coalesce("mood", F.lit("Mixed"))
    )
    per_mood = labelled.groupBy("mood").agg(
        F.count(F.lit(1)).alias("listens"),
        F.count(F.when(F.col("heard_ms") < SKIP_MS, 1)).alias("skipped"),
    )
    return per_mood.withColumn("skip_pct", F.lit(100.0) * F.col("skipped") / F.col("listens"))


def _listen_moods(polls: DataFrame, features: DataFrame) -> DataFrame:
    """Listens with the mood of their track's features (Mixed without a features row)."""
    moods = features.select("track_id", mood_column().alias("mood"))
    return (
        listening_sessions(polls)
        .join(moods, "track_id", "left")
        .select("user_id", "track_id", "started_at", F.coalesce("mood", F.lit("Mixed")).alias("mood"))
    )


def mood_sequence_patterns(polls: DataFrame, features: DataFrame) -> DataFrame:
    """Counts of each run of three consecutive listen moods, with distinct users.

    A user's listens are ordered by start time, then track id. To keep a heavy user out
    of a single task, runs inside a UTC day come from a window over (user, day); runs
    that start before a day's first listen take their first moods from the last two
    listens of the user's previous one or two active days, found from a table with the
    first two and last two listens of each (user, day), taken from the same window pass.
    """
    listens = _listen_moods(polls, features).withColumn("day", times.utc_date("started_at"))
    key = F.struct("started_at", "track_id", "mood")
    forward = Window.partitionBy("user_id", "day").orderBy("started_at", "track_id")
    # One window pass gives each listen its two predecessors, its position and the day's
    # listen count; the day's first and last two listens come from the same pass.
    windowed = (
        listens.withColumn("m1", F.lag("mood", 2).over(forward))
        .withColumn("m2", F.lag("mood", 1).over(forward))
        .withColumn("_pos", F.row_number().over(forward))
        .withColumn("_count", F.count(F.lit(1)).over(Window.partitionBy("user_id", "day")))
    )
    inside = windowed.filter(F.col("m1").isNotNull()).select("user_id", "m1", "m2", F.col("mood").alias("m3"))
    edge = windowed.filter((F.col("_pos") <= 2) | (F.col("_pos") > F.col("_count") - 2))
    ends = edge.groupBy("user_id", "day").agg(
        F.sort_array(F.collect_list(F.when(F.col("_pos") <= 2, key))).alias("first_two"),
        F.sort_array(F.collect_list(F.when(F.col("_pos") > F.col("_count") - 2, key))).alias("last_two"),
    )
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(-2, -1)
    before = F.flatten(F.collect_list("last_two").over(earlier))
    prefix = F.reverse(F.slice(F.reverse(before), 1, 2))
    days = ends.select(
        "user_id",
        F.concat(
            F.transform(prefix, lambda e: e["mood"]), F.transform("first_two", lambda e: e["mood"])
        ).alias("seq"),
        F.size(prefix).alias("p"),
    )
    starts = F.filter(
        F.sequence(F.lit(0), F.greatest(F.size("seq") - 3, F.lit(0))),
        lambda i: (i + 3 <= F.size("seq")) & (i < F.col("p")) & (i + 2 >= F.col("p")),
    )
    crossing = days.select("user_id", "seq", F.explode(starts).alias("i")).select(
        "user_id",
        F.element_at("seq", F.col("i") + 1).alias("m1"),
        F.element_at("seq", F.col("i") + 2).alias("m2"),
        F.element_at("seq", F.col("i") + 3).alias("m3"),
    )
    runs = inside.unionByName(crossing)
    per_user = runs.groupBy("m1", "m2", "m3", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy(
        F.col("m1").alias("mood_1"), F.col("m2").alias("mood_2"), F.col("m3").alias("mood_3")
    ).agg(F.sum("n").alias("runs"), F.count(F.lit(1)).alias("users"))


def device_mood_share(polls: DataFrame, features: DataFrame) -> DataFrame:
    """Track polls per player device type and mood, with each mood's share of the device.

    The mood comes from the track's analysed features (Mixed without a row); a NULL
    device type is a group of its own.
    """
    labelled = _track_poll_moods(polls, features, F.col("device.type").alias("device_type"))
    cells = labelled.groupBy("device_type", "mood").agg(F.count(F.lit(1)).alias("polls"))
    total = F.sum("polls").over(Window.partitionBy("device_type"))
    return cells.withColumn("share_pct", F.lit(100.0) * F.col("polls") / total)


def _track_poll_moods(polls: DataFrame, features: DataFrame, *columns) -> DataFrame:
    """Track polls with ``columns`` and the mood of the track (Mixed without features)."""
    moods = features.select("track_id", mood_column().alias("mood"))
    snaps = track_polls(polls).select(F.col("item.id").alias("track_id"), *columns)
    return snaps.join(moods, "track_id", "left").withColumn("mood", F.coalesce("mood", F.lit("Mixed")))


def release_year_moods(polls: DataFrame, features: DataFrame) -> DataFrame:
    """Track polls per album release year and mood, with each mood's share of the year.

    The year is the leading four digits of the album's release date (dates may be a
    year, a month or a day); anything else is a NULL year, a group of its own.
    """
    released = F.col("item.album.release_date")
    year = F.when(released.rlike(r"^[0-9]{4}"), F.substring(released, 1, 4).cast("int"))
    rows = _track_poll_moods(polls, features, year.alias("release_year"))
    cells = rows.groupBy("release_year", "mood").agg(F.count(F.lit(1)).alias("polls"))
    total = F.sum("polls").over(Window.partitionBy("release_year"))
    return cells.withColumn("year_share_pct", F.lit(100.0) * F.col("polls") / total)


def explicit_share_by_mood(polls: DataFrame, features: DataFrame) -> DataFrame:
    """Per mood: track polls, polls of explicit tracks and their share (unknown is not explicit)."""
    rows = _track_poll_moods(polls, features, F.col("item.explicit").alias("explicit"))
    per_mood = rows.groupBy("mood").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("explicit"), 1)).alias("explicit_polls"),
    )
    return per_mood.withColumn("explicit_pct", F.lit(100.0) * F.col("explicit_polls") / F.col("polls"))


def volume_by_mood(polls: DataFrame, features: DataFrame) -> DataFrame:
    """Per device type and mood: track polls, polls reporting a volume, mean and quartiles.

    Quartiles are exact (linear interpolation between ranks). Spark's percentile keeps a
    count per distinct value, and a volume takes at most 101 values, so each group's
    buffer stays small and merges map-side however many polls the group holds. A NULL
    device type is a group of its own; polls without a volume count only in ``polls``.
    """
    rows = _track_poll_moods(
        polls,
        features,
        F.col("device.type").alias("device_type"),
        F.col("device.volume_percent").alias("volume"),
    )
    quartiles = F.percentile("volume", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    cells = rows.groupBy("device_type", "mood").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count("volume").alias("volume_polls"),
        F.avg("volume").alias("mean_volume"),
        quartiles.alias("_q"),
    )
    return cells.select(
        "device_type",
        "mood",
        "polls",
        "volume_polls",
        "mean_volume",
        F.col("_q")[0].alias("q1_volume"),
        F.col("_q")[1].alias("median_volume"),
        F.col("_q")[2].alias("q3_volume"),
    )


def artist_listening_share(polls: DataFrame) -> DataFrame:
    """Per credited artist: track polls, listens, and their shares of all of them.

    A track with several artists counts for each, so shares add up to over 100 when
    tracks have several artists; an artist credited twice on one track counts once. A
    listen counts for every artist that a poll of its track credits. A NULL artist id is
    a group of its own; polls that credit nobody count only in the totals.

    Polls are first reduced to one row per distinct (track, credit list), which Spark
    aggregates map-side, so a hot track or artist adds one row per task to the shuffle;
    listens are counted per track before they meet the credits. The totals are scalar
    subqueries: one value each, computed once and passed to every task. Without any
    listen the listen shares are NULL.
    """
    lists = (
        track_polls(polls)
        .select(F.col("item.id").alias("track_id"), F.col("item.artists").alias("artists"))
        .groupBy("track_id", "artists")
        .agg(F.count(F.lit(1)).alias("polls"))
    )
    ids = F.array_distinct(F.transform("artists", lambda a: a["id"]))
    credits = lists.select("track_id", "polls", "artists", F.explode(ids).alias("artist_id"))
    same_artist = F.filter("artists", lambda a: a["id"].eqNullSafe(F.col("artist_id")))
    credits = credits.select(
        "track_id",
        "polls",
        "artist_id",
        F.array_min(F.transform(same_artist, lambda a: a["name"])).alias("artist_name"),
    )
    per_artist = credits.groupBy("artist_id").agg(
        F.sum("polls").alias("polls"), F.min("artist_name").alias("artist_name")
    )
    per_track = listening_sessions(polls).groupBy("track_id").agg(F.count(F.lit(1)).alias("listens"))
    heard = (
        credits.select("track_id", "artist_id")
        .distinct()
        .join(per_track, "track_id")
        .groupBy("artist_id")
        .agg(F.sum("listens").alias("listens"))
        .withColumnRenamed("artist_id", "_heard_id")
    )
    total_polls = lists.agg(F.sum("polls")).scalar()
    total_listens = per_track.agg(F.sum("listens")).scalar()
    joined = per_artist.join(heard, per_artist["artist_id"].eqNullSafe(heard["_heard_id"]), "left")
    listens = F.coalesce(F.col("listens"), F.lit(0)).cast("long")
    return joined.select(
        "artist_id",
        "artist_name",
        "polls",
        listens.alias("listens"),
        F.try_divide(F.lit(100.0) * F.col("polls"), total_polls).alias("poll_share_pct"),
        F.try_divide(F.lit(100.0) * listens, total_listens).alias("listen_share_pct"),
    )


def listen_completion_by_mood(polls: DataFrame, features: DataFrame) -> DataFrame:
    """Per mood and tenth of the track heard: listens, and their share of the mood.

    A listen's tenth is ``10 * heard_ms div duration_ms`` (integer division), held to
    0..9 so a listen heard to the end or past it falls in tenth 9. A listen with no
    progress or no positive duration has a NULL tenth, a group of its own. Counts are
    exact; the grid has at most eleven cells per mood, so the share window is small.
    """
    listens = listening_sessions(polls)
    moods = features.select("track_id", mood_column().alias("mood"))
    labelled = listens.join(moods, "track_id", "left").withColumn(
        "mood", F.coalesce("mood", F.lit("Mixed"))
    )
    known = F.col("heard_ms").isNotNull() & (F.col("duration_ms") > 0)
    tenth = F.when(
        known,
        F.least(F.greatest(F.expr("(heard_ms * 10) div duration_ms"), F.lit(0)), F.lit(9)).cast("int"),
    )
    cells = labelled.groupBy("mood", tenth.alias("tenth")).agg(F.count(F.lit(1)).alias("listens"))
    total = F.sum("listens").over(Window.partitionBy("mood"))
    return cells.withColumn("mood_share_pct", F.lit(100.0) * F.col("listens") / total)


def weekly_artist_chart(polls: DataFrame, n: int = 10) -> DataFrame:
    """The n artists with the most listens in each Monday-to-Monday UTC week.

    A listen belongs to the week of its first poll and counts for every artist that a
    poll of its track credits; ``listeners`` counts distinct users. Listens are counted
    per (week, track, user) before they meet the (track, artist) credits, and the cut to
    n rows per week (``row_number() <= n``, ties to the smaller artist id, NULL ids
    last) is applied by Spark in each task before the shuffle. An artist's name is the
    smallest name any poll gives its id.
    """
    credits = (
        track_polls(polls)
        .filter(F.col("item.id").isNotNull())
        .select(F.col("item.id").alias("track_id"), F.explode("item.artists").alias("a"))
        .groupBy("track_id", F.col("a.id").alias("artist_id"))
        .agg(F.min("a.name").alias("artist_name"))
    )
    names = credits.groupBy(F.col("artist_id").alias("_name_id")).agg(
        F.min("artist_name").alias("artist_name")
    )
    listens = listening_sessions(polls).withColumn(
        "week_start", times.monday_on_or_before(times.utc_date("started_at"))
    )
    per_track = listens.groupBy("week_start", "track_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_artist = (
        per_track.join(credits.select("track_id", "artist_id"), "track_id")
        .groupBy("week_start", "artist_id")
        .agg(F.sum("n").alias("listens"), F.count_distinct("user_id").alias("listeners"))
    )
    w = Window.partitionBy("week_start").orderBy(F.col("listens").desc(), F.col("artist_id").asc_nulls_last())
    chart = per_artist.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    named = chart.join(names, chart["artist_id"].eqNullSafe(names["_name_id"]), "left")
    return named.select("week_start", "rank", "artist_id", "artist_name", "listens", "listeners")
