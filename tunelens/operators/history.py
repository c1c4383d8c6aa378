"""Operators over the listening history: weekly reports and listening statistics.

History rows are enriched plays, one per poll of the player, so a three-minute listen is
about eighteen rows. Reports count rows, as the stored reports always have; the
listen-based report lives with the poll operators.

Time is the ``timestamp`` text (``yyyy-MM-dd HH:mm:ss`` UTC). That format sorts in time
order and the parser accepts only that exact form, so a reporting window is filtered
twice: first on the text, which Parquet can use to skip row groups, then on the parsed
time, which drops text in the range that does not parse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens import DEFAULT_AS_OF
from tunelens.functions import times
from tunelens.functions.codecs import HISTORY_COLUMNS
from tunelens.functions.moods import MOODS
from tunelens.operators.catalog import popularity_order, distinct_tracks_per_mood
from tunelens.operators.ordered import rank_within, with_next
from tunelens.operators.sessions import sessionize
from tunelens.operators.skewed import join_lookup

AsOf = str | dt.datetime


def with_played_at(history: DataFrame) -> DataFrame:
    """Append ``played_at``: the parsed UTC play time, NULL for any other text."""
    return history.withColumn("played_at", times.parse_history_time("timestamp"))


def timed(history: DataFrame) -> DataFrame:
    """Rows whose time parses, with ``played_at``."""
    return with_played_at(history).filter(F.col("played_at").isNotNull())


def in_window(history: DataFrame, start: AsOf, end: AsOf) -> DataFrame:
    """Rows with ``start <= played_at < end``, with ``played_at``."""
    lo, hi = times.history_text(start), times.history_text(end)
    prefiltered = history.filter((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    return timed(prefiltered)


def filter_recent(history: DataFrame, as_of: AsOf | None = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """History rows of the ``days`` days before ``as_of`` (as_of excluded).

    With ``as_of=None`` the window is rolling: the last ``days`` days up to the time of
    the call, with no upper bound, so rows stamped in the future also count.
    """
    if as_of is None:
        start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(days=days)
        rows = timed(history.filter(F.col("timestamp") >= times.history_text(start)))
        return rows.filter(F.col("played_at") >= times.utc_literal(start)).select(
            *HISTORY_COLUMNS, "played_at"
        )
    end = times.as_datetime(as_of)
    return in_window(history, end - dt.timedelta(days=days), end).select(
        *HISTORY_COLUMNS, "played_at"
    )


def user_totals(history: DataFrame, as_of: AsOf = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per user: rows and 64-bit duration total over the window (NULL if none known)."""
    return filter_recent(history, as_of, days).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("track_count"),
        F.sum("duration_ms").alias("total_duration_ms"),
    )


def user_mood_counts(history: DataFrame, as_of: AsOf = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per user and mood: rows over the window."""
    return filter_recent(history, as_of, days).groupBy("user_id", "mood").agg(
        F.count(F.lit(1)).alias("count")
    )


def dominant_of(counts: DataFrame, keys: list[str], count_col: str = "count") -> DataFrame:
    """Per ``keys``: the mood with the largest count, ties to the first in binary order."""
    top = F.min(F.struct((-F.col(count_col)).alias("neg"), F.col("mood").alias("mood")))
    return counts.groupBy(*keys).agg(top.alias("_top")).select(
        *keys,
        F.col("_top.mood").alias("most_common_mood"),
        (-F.col("_top.neg")).alias("most_common_mood_count"),
    )


def dominant_mood(history: DataFrame, as_of: AsOf = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per user: the most frequent mood over the window and its count."""
    return dominant_of(user_mood_counts(history, as_of, days), ["user_id"])


def user_mood_map(counts: DataFrame) -> DataFrame:
    """Fold per-(user, mood) counts into one map per user; moods not heard are absent.

    Each user collects at most one entry per distinct mood, so the list is bounded.
    """
    entries = F.sort_array(F.collect_list(F.struct("mood", "count")))
    return counts.groupBy("user_id").agg(F.map_from_entries(entries).alias("mood_counts"))


def narrow_mood_counts(report: DataFrame) -> DataFrame:
    """Mood maps with 32-bit counts (``MAP<STRING, INT>``); a NULL map stays NULL."""
    return report.withColumn("mood_counts", F.col("mood_counts").cast("map<string,int>"))


def duration_minutes(
    df: DataFrame, source: str = "total_duration_ms", name: str = "total_duration_min"
) -> DataFrame:
    """Milliseconds as unrounded minutes (a double)."""
    return df.withColumn(name, F.col(source) / F.lit(60000.0))


def mood_variety(report: DataFrame) -> DataFrame:
    """The number of different moods in a report's map (NULL for a NULL map)."""
    return report.withColumn(
        "mood_variety", F.when(F.col("mood_counts").isNotNull(), F.size("mood_counts"))
    )


def conform_types(report: DataFrame) -> DataFrame:
    """Report columns in their stored types: counts as INT, the total as 64-bit, minutes as
    DOUBLE. A count outside the INT range becomes NULL rather than wrapping."""
    return report.select(
        "user_id",
        F.col("track_count").try_cast("int").alias("track_count"),
        F.col("total_duration_ms").cast("bigint").alias("total_duration_ms"),
        "mood_counts",
        "most_common_mood",
        F.col("most_common_mood_count").try_cast("int").alias("most_common_mood_count"),
        F.col("total_duration_min").cast("double").alias("total_duration_min"),
        F.col("mood_variety").cast("int").alias("mood_variety"),
    )


def assemble_report(totals: DataFrame, maps: DataFrame, dominant: DataFrame) -> DataFrame:
    """The weekly report from its three parts, joined one-to-one on user.

    The joins match NULL user ids too (null-safe), so the NULL user is an ordinary group.
    ``weekly_report`` computes the same rows from one scan without joins; this form
    serves callers that already hold the parts.
    """

    def keyed(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnRenamed("user_id", f"{prefix}_user")

    maps_k, dom_k = keyed(maps, "_m"), keyed(dominant, "_d")
    joined = totals.join(maps_k, totals["user_id"].eqNullSafe(maps_k["_m_user"]), "left").join(
        dom_k, totals["user_id"].eqNullSafe(dom_k["_d_user"]), "left"
    )
    report = joined.drop("_m_user", "_d_user")
    report = mood_variety(narrow_mood_counts(duration_minutes(report)))
    return conform_types(report)


def _reports(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The weekly report per ``keys`` from windowed rows.

    Two stacked aggregations: per (keys, mood) the row count and duration sum, then per
    keys the totals, the sorted mood map and the dominant mood. Both aggregate partially
    before their shuffle, so a heavy user costs a few rows per task.
    """
    per_mood = rows.groupBy(*keys, "mood").agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_ms").alias("ms")
    )
    return _fold_moods(per_mood, keys)


def _fold_moods(per_mood: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """The report per ``keys`` from the rows ``n`` and duration ``ms`` of each mood."""
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("mood").alias("mood")))
    entries = F.sort_array(F.collect_list(F.struct("mood", F.col("n").cast("int"))))
    report = per_mood.groupBy(*keys).agg(
        F.sum("n").alias("track_count"),
        F.sum("ms").alias("total_duration_ms"),
        F.map_from_entries(entries).alias("mood_counts"),
        top.alias("_top"),
        *more,
    )
    return report.select(
        *keys,
        F.col("track_count").cast("int").alias("track_count"),
        F.col("total_duration_ms").cast("bigint").alias("total_duration_ms"),
        "mood_counts",
        F.col("_top.mood").alias("most_common_mood"),
        (-F.col("_top.neg")).cast("int").alias("most_common_mood_count"),
        (F.col("total_duration_ms") / F.lit(60000.0)).alias("total_duration_min"),
        F.size("mood_counts").alias("mood_variety"),
        *report.columns[len(keys) + 4 :],
    )


REPORT_COLUMNS = (
    "user_id",
    "track_count",
    "total_duration_ms",
    "mood_counts",
    "most_common_mood",
    "most_common_mood_count",
    "total_duration_min",
    "mood_variety",
)


def weekly_report(history: DataFrame, as_of: AsOf | None = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Each user's report for the ``days`` days before ``as_of``, stamped with as_of.

    A NULL user_id is a group of its own. Rows are polls, not listens: a repeated poll
    counts again, as in every stored report. ``as_of=None`` reports the rolling window
    up to now (see ``filter_recent``) and stamps the time of the call.
    """
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        return report_from_rows(filter_recent(history, None, days), as_of)
    return report_from_rows(filter_recent(history, as_of, days), as_of)


def report_from_rows(rows: DataFrame, as_of: AsOf) -> DataFrame:
    """The weekly report of rows already restricted to the week, stamped with as_of."""
    report = _reports(rows, ["user_id"])
    return report.select(*REPORT_COLUMNS, times.utc_literal(as_of).alias("as_of"))


def weekly_report_series(history: DataFrame, as_ofs: list[AsOf], days: int = 7) -> DataFrame:
    """Reports for several ``as_of`` values from one scan and one aggregation.

    Each row is tagged with every as_of whose window holds it (one when the windows tile
    time), then the report groups by (user, as_of).
    """
    ends = sorted(times.as_datetime(a) for a in as_ofs)
    span = dt.timedelta(days=days)
    rows = in_window(history, ends[0] - span, ends[-1])
    windows = F.array(
        *[F.struct(times.utc_literal(e - span).alias("s"), times.utc_literal(e).alias("e")) for e in ends]
    )
    holding = F.filter(windows, lambda w: (F.col("played_at") >= w["s"]) & (F.col("played_at") < w["e"]))
    tagged = rows.withColumn("_w", F.explode(holding)).withColumn("as_of", F.col("_w.e"))
    report = _reports(tagged, ["user_id", "as_of"])
    return report.select("user_id", "as_of", *REPORT_COLUMNS[1:])


def restated_reports(plays: DataFrame) -> DataFrame:
    """Reports that plays published at ``as_of`` or later belong to, built from all their plays.

    ``plays`` have ``user_id``, ``mood``, ``duration_ms``, ``published_at`` and ``as_of``. The old
    columns give the count (0 if none) and dominant mood (NULL if none) without the late ones.
    Both come from one aggregation, so the plays are read once.
    """
    keys = ["user_id", "as_of"]
    on_time = F.when(F.col("published_at") < F.col("as_of"), 1)
    counted = plays.groupBy(*keys, "mood").agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_ms").alias("ms"), F.count(on_time).alias("old")
    )
    before = F.min(F.when(F.col("old") > 0, F.struct((-F.col("old")).alias("neg"), F.col("mood").alias("mood"))))
    report = _fold_moods(counted, keys, F.sum("old").cast("int").alias("old_track_count"), before["mood"].alias("old_most_common_mood"))
    return report.where("track_count > old_track_count")


def _minutes() -> Column:
    return F.sum("duration_ms") / F.lit(60000.0)


def global_mood_stats(history: DataFrame) -> DataFrame:
    """Per mood over all history: plays, distinct listeners, minutes and share of plays."""
    per_mood = history.groupBy("mood").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        _minutes().alias("minutes"),
    )
    # One row per mood reaches this window.
    total = F.sum("plays").over(Window.partitionBy())
    return per_mood.withColumn("share_pct", F.lit(100.0) * F.col("plays") / total)


def daily_active_listeners(history: DataFrame) -> DataFrame:
    """Per UTC play date: plays, distinct listeners and minutes."""
    return (
        timed(history)
        .withColumn("play_date", times.utc_date("played_at"))
        .groupBy("play_date")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            _minutes().alias("minutes"),
        )
    )


def hourly_mood_heatmap(history: DataFrame) -> DataFrame:
    """Plays per (UTC hour of day, mood) and the share of that hour's plays."""
    cells = (
        timed(history)
        .withColumn("hour", times.utc_hour("played_at"))
        .groupBy("hour", "mood")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    total = F.sum("plays").over(Window.partitionBy("hour"))
    return cells.withColumn("hour_share_pct", F.lit(100.0) * F.col("plays") / total)


def top_tracks_per_mood_weekly(history: DataFrame, n: int = 10) -> DataFrame:
    """The n most played tracks of each mood in each Monday-to-Monday week."""
    rows = timed(history.filter(F.col("track_id").isNotNull())).withColumn(
        "week_start", times.monday_on_or_before(times.utc_date("played_at"))
    )
    plays = rows.groupBy("week_start", "mood", "track_id").agg(
        F.count(F.lit(1)).alias("plays"), F.max("track_name").alias("track_name")
    )
    w = Window.partitionBy("week_start", "mood").orderBy(
        F.col("plays").desc(), F.col("track_id").asc()
    )
    return (
        plays.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("week_start", "mood", "rank", "track_id", "plays", "track_name")
    )


def user_mood_transitions(history: DataFrame, bucket: str = "day") -> DataFrame:
    """Counts of mood changes between consecutive plays of a user, with distinct users.

    Rows are ordered by time, mood, then track id. To keep a heavy user's rows out of a
    single task, each user's rows are split by UTC day: pairs inside a day come from a
    window over (user, day); the pair that crosses from one active day to the next links
    the last row of a day to the first row of the user's next active day, found from a
    table with one row per (user, day) taken from the same window pass.
    """
    rows = timed(history.filter(F.col("user_id").isNotNull())).select(
        "user_id", "played_at", "mood", "track_id"
    ).withColumn("_d", F.date_trunc(bucket, times.utc_wall_clock("played_at")))
    order = [
        F.col("played_at").asc_nulls_first(),
        F.col("mood").asc_nulls_first(),
        F.col("track_id").asc_nulls_first(),
    ]
    w = Window.partitionBy("user_id", "_d").orderBy(*order)
    whole_day = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One window pass gives each row its predecessor and the day's first and last mood;
    # both branches below share its shuffle, so the history is read once.
    windowed = (
        rows.withColumn("from_mood", F.lag("mood").over(w))
        .withColumn("_first", F.row_number().over(w) == 1)
        .withColumn("last_mood", F.last("mood").over(whole_day))
    )
    inner = windowed.filter(F.col("from_mood").isNotNull()).select(
        "user_id", "from_mood", F.col("mood").alias("to_mood")
    )
    ends = windowed.filter("_first").select(
        "user_id", "_d", F.col("mood").alias("first_mood"), "last_mood"
    )
    across_days = Window.partitionBy("user_id").orderBy("_d")
    crossing = (
        ends.withColumn("from_mood", F.lag("last_mood").over(across_days))
        .filter(F.col("from_mood").isNotNull())
        .select("user_id", "from_mood", F.col("first_mood").alias("to_mood"))
    )
    pairs = inner.unionByName(crossing).filter(F.col("from_mood") != F.col("to_mood"))
    per_user = pairs.groupBy("from_mood", "to_mood", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("from_mood", "to_mood").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("users")
    )


def dominant_mood_change(history: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Each user's dominant mood this week and last week, and whether it changed."""
    end = times.as_datetime(as_of)
    mid = end - dt.timedelta(days=7)
    rows = in_window(history, end - dt.timedelta(days=14), end).withColumn(
        "week", F.when(F.col("played_at") >= times.utc_literal(mid), "current").otherwise("previous")
    )
    counts = rows.groupBy("user_id", "week", "mood").agg(F.count(F.lit(1)).alias("count"))
    dominant = dominant_of(counts, ["user_id", "week"])
    both = dominant.groupBy("user_id").agg(
        F.max(F.when(F.col("week") == "previous", F.col("most_common_mood"))).alias("previous_mood"),
        F.max(F.when(F.col("week") == "current", F.col("most_common_mood"))).alias("current_mood"),
    )
    return both.withColumn("changed", F.col("previous_mood") != F.col("current_mood"))


def listening_streaks(history: DataFrame) -> DataFrame:
    """Per user: active days, the longest run of consecutive active days and its start.

    Rows are first reduced to distinct (user, day), so the window sees one row per
    active day however many plays a user has.
    """
    days = (
        timed(history.filter(F.col("user_id").isNotNull()))
        .select("user_id", times.utc_date("played_at").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("user_id").orderBy("day")
    runs = days.withColumn("_grp", F.date_sub("day", F.row_number().over(w)))
    streaks = runs.groupBy("user_id", "_grp").agg(
        F.count(F.lit(1)).alias("len"), F.min("day").alias("start")
    )
    best = F.min(F.struct((-F.col("len")).alias("neg"), F.col("start").alias("start")))
    return streaks.groupBy("user_id").agg(
        F.sum("len").cast("int").alias("active_days"), best.alias("_b")
    ).select(
        "user_id",
        "active_days",
        (-F.col("_b.neg")).cast("int").alias("longest_streak_days"),
        F.col("_b.start").alias("streak_start"),
    )


def personal_recommendations(
    history: DataFrame, catalog: DataFrame, as_of: AsOf = DEFAULT_AS_OF, k: int = 3
) -> DataFrame:
    """Per user: k catalog tracks of their recent dominant mood they never played.

    Candidates are the distinct (name, artist) of a mood at their top popularity, ranked
    once per mood. A user can lose at most ``r`` of them, where ``r`` counts the mood's
    candidates whose name the user played, so ranks 1..k+r of the mood hold the answer.
    Each user is expanded to exactly those ranks and joined on (mood, rank): the work is
    k + r rows per user, never users times candidates. Many users ask for a mood's first
    ranks and have played its best-known names, so both joins set apart their heavy keys.
    """
    ranked = rank_within(distinct_tracks_per_mood(catalog), ["mood"], popularity_order())
    moods = dominant_mood(history, as_of).filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("most_common_mood").alias("mood")
    )
    played = (
        history.filter(F.col("user_id").isNotNull() & F.col("track_name").isNotNull())
        .select("user_id", "track_name")
        .distinct()
    )
    namesakes = ranked.groupBy("mood", "track_name").agg(F.count(F.lit(1)).alias("_tracks"))
    lost = (
        join_lookup(moods.join(played, "user_id"), namesakes, ["mood", "track_name"])
        .groupBy("user_id")
        .agg(F.sum("_tracks").alias("_lost"))
    )
    need = moods.join(lost, "user_id", "left").select(
        "user_id", "mood", F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce("_lost", F.lit(0)).cast("int"))).alias("rank")
    )
    candidates = join_lookup(need, ranked.select("mood", "rank", "track_name", "track_artist"), ["mood", "rank"])
    shortlist = candidates.join(played, ["user_id", "track_name"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("rank")
    return (
        shortlist.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("user_id", "rank", "mood", "track_name", "track_artist")
    )


def recommendation_backtest(
    history: DataFrame, catalog: DataFrame, as_of: AsOf = DEFAULT_AS_OF, days: int = 7, k: int = 3
) -> DataFrame:
    """Per mood: recommendations made ``days`` days before ``as_of``, and how many were played since.

    They are made from the plays before that time alone. A user belongs to the mood they had
    then, also when it left nothing to recommend. Only dated plays count.
    """
    end = times.as_datetime(as_of)
    cutoff = end - dt.timedelta(days=days)
    before = timed(history.filter(F.col("timestamp") < times.history_text(cutoff)))
    users = dominant_mood(before, cutoff).filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("most_common_mood").alias("mood")
    )
    recommended = personal_recommendations(before, catalog, cutoff, k).select("user_id", "track_name")
    since = in_window(history, cutoff, end).select("user_id", "track_name", F.lit(1).alias("_played")).distinct()
    hits = (
        recommended.join(since, ["user_id", "track_name"], "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("recommended"), F.count("_played").alias("played"))
    )
    per_mood = users.join(hits, "user_id", "left").groupBy("mood").agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("recommended"), F.lit(0)).alias("recommended"),
        F.coalesce(F.sum("played"), F.lit(0)).alias("played"),
    )
    share = F.when(F.col("recommended") > 0, F.lit(100.0) * F.col("played") / F.col("recommended"))
    return per_mood.withColumn("played_pct", share)


def _shown_plays(history: DataFrame) -> DataFrame:
    """Each user's plays of a track at one moment as one row, with whether recommendations were shown.

    Few plays repeat, so they are dealt before they are grouped: else one task would hold and
    sort a whole file split, unpacked.
    """
    plays = timed(history.filter(F.col("user_id").isNotNull() & F.col("track_id").isNotNull())).select(
        "user_id", "track_id", "played_at", "mood", F.coalesce(F.size("recommendations") > 0, F.lit(False)).alias("shown")
    )
    moment = ["user_id", "track_id", "played_at"]
    return plays.repartition(*moment).groupBy(*moment).agg(F.min("mood").alias("mood"), F.max("shown").alias("shown"))


def mood_after_recommendation(history: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Per mood: listens that carried recommendations, and how often the next one has that mood.

    Rows of one user and track up to ``gap_seconds`` apart are one listen, with the mood of its
    first row. Repeated rows change nothing.
    """
    rows = _shown_plays(history)
    listens = sessionize(
        rows, ["user_id", "track_id"], "played_at", gap_seconds, {"shown": "shown"}, first_cols={"mood": "mood"}
    ).select("user_id", "track_id", "started_at", "mood", "shown")
    followed = with_next(listens, ["user_id"], [F.col("started_at").asc(), F.col("track_id").asc()], "mood")
    counts = followed.filter("shown").groupBy("mood").agg(
        F.count(F.lit(1)).alias("listens"),
        F.count("next").alias("followed"),
        F.count(F.when(F.col("next.mood") == F.col("mood"), 1)).alias("stayed"),
    )
    share = F.when(F.col("followed") > 0, F.lit(100.0) * F.col("stayed") / F.col("followed"))
    return counts.withColumn("stayed_pct", share)


def user_mood_profile(history: DataFrame) -> DataFrame:
    """Per user and mood over all history: plays, share of the user's plays, minutes."""
    cells = history.filter(F.col("user_id").isNotNull()).groupBy("user_id", "mood").agg(
        F.count(F.lit(1)).alias("plays"), _minutes().alias("minutes")
    )
    total = F.sum("plays").over(Window.partitionBy("user_id"))
    return cells.select(
        "user_id", "mood", "plays", (F.lit(100.0) * F.col("plays") / total).alias("share_pct"), "minutes"
    )


def inactive_listeners(
    listeners: DataFrame, history: DataFrame, as_of: AsOf = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Listed users with no play in the window, with their last play time before as_of.

    One aggregation over the history gives both each user's last play before as_of and
    whether any play fell in the window.
    """
    end = times.as_datetime(as_of)
    start_lit, end_lit = times.utc_literal(end - dt.timedelta(days=days)), times.utc_literal(end)
    before = timed(
        history.filter(F.col("user_id").isNotNull() & (F.col("timestamp") < times.history_text(end)))
    )
    per_user = before.groupBy("user_id").agg(
        F.max("played_at").alias("last_played_at"),
        F.max(F.col("played_at") >= start_lit).alias("_recent"),
    )
    known = listeners.select("user_id", "product").join(per_user, "user_id", "left")
    return known.filter(~F.coalesce(F.col("_recent"), F.lit(False))).select(
        "user_id", "product", "last_played_at"
    )


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per distinct history row (NULLs equal) with the number of copies.

    Few rows are copies, so they are dealt by their values first: counting before the shuffle
    would hold nearly all of a packed file split, unpacked, in the memory of one task.
    """
    return history.repartition(*HISTORY_COLUMNS).groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def typed_history(history: DataFrame) -> DataFrame:
    """The seven columns plus ``played_at`` and its UTC ``play_date`` for partitioning."""
    return with_played_at(history).withColumn("play_date", times.utc_date("played_at"))


def mood_vector(history: DataFrame) -> DataFrame:
    """Per user: plays of each of the eight moods over all history.

    Other mood text is ignored, so a user who played only such rows has a zero vector
    rather than no row.
    """
    rows = history.filter(F.col("user_id").isNotNull())
    counts = [F.count(F.when(F.col("mood") == m, 1)).alias(m) for m in MOODS]
    return rows.groupBy("user_id").agg(*counts)


def country_mood_shares(history: DataFrame, listeners: DataFrame) -> DataFrame:
    """Per listener country and mood: plays, listeners and share of the country's plays.

    Plays of users who are not registered listeners are left out; a NULL country is a
    group of its own. History is reduced to one row per (user, mood) before the join, so
    the join and the country aggregation see at most eight rows per user.
    """
    return _listener_mood_shares(history, listeners, "country")


def product_mood_shares(history: DataFrame, listeners: DataFrame) -> DataFrame:
    """Per listener product (free, premium) and mood: plays, listeners and share.

    Built like ``country_mood_shares``: unregistered users are left out, a NULL product
    is a group of its own, and the history meets the listeners as (user, mood) counts.
    """
    return _listener_mood_shares(history, listeners, "product")


def _listener_mood_shares(history: DataFrame, listeners: DataFrame, attribute: str) -> DataFrame:
    """Plays, listeners and share of plays per (listener ``attribute``, mood)."""
    per_user = history.filter(F.col("user_id").isNotNull()).groupBy("user_id", "mood").agg(
        F.count(F.lit(1)).alias("n")
    )
    located = per_user.join(listeners.select("user_id", attribute), "user_id")
    cells = located.groupBy(attribute, "mood").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners")
    )
    total = F.sum("plays").over(Window.partitionBy(attribute))
    return cells.withColumn("share_pct", F.lit(100.0) * F.col("plays") / total)


def recommendation_uptake(history: DataFrame, days: int = 7) -> DataFrame:
    """Per mood: recommended (user, track name) pairs and how many the user then played.

    A pair counts as taken when the user plays that track name within ``days`` days after
    it was first recommended to them (inclusive). Recommendations are reduced to their
    first time per (user, name, mood) and plays to their first and last time per (user,
    name, UTC day); a day holds a play inside the window exactly when its last play is
    not before the window's start and its first play is not after its end, since a
    window of whole days cuts at most one end of any single day. So no step gathers a
    user's plays of one track into a single group.
    """
    dated = timed(history.filter(F.col("user_id").isNotNull()))
    recs = (
        dated.select("user_id", "mood", "played_at", F.explode("recommendations").alias("r"))
        .select("user_id", "mood", "played_at", F.col("r.track_name").alias("track_name"))
        .filter(F.col("track_name").isNotNull())
        .groupBy("user_id", "track_name", "mood")
        .agg(F.min("played_at").alias("first_at"))
    )
    plays = (
        dated.filter(F.col("track_name").isNotNull())
        .groupBy("user_id", "track_name", times.utc_date("played_at").alias("day"))
        .agg(F.min("played_at").alias("lo"), F.max("played_at").alias("hi"))
    )
    span = F.make_dt_interval(days=F.lit(days))
    inside = (F.col("hi") >= F.col("first_at")) & (F.col("lo") <= F.col("first_at") + span)
    pairs = (
        recs.join(plays, ["user_id", "track_name"], "left")
        .groupBy("user_id", "track_name", "mood")
        .agg(F.max(F.coalesce(inside, F.lit(False))).alias("_taken"))
    )
    return pairs.groupBy("mood").agg(
        F.count(F.lit(1)).alias("recommended"), F.count(F.when(F.col("_taken"), 1)).alias("taken")
    ).withColumn("uptake_pct", F.lit(100.0) * F.col("taken") / F.col("recommended"))


def listener_retention(listeners: DataFrame, history: DataFrame) -> DataFrame:
    """Weekly signup cohorts and the share of each cohort playing in each later week.

    Cohorts are the Monday-to-Monday UTC weeks of ``signed_up_at``; a member is active in
    a week with at least one play. Activity is first reduced to distinct (user, week),
    so a heavy user adds one row per week whatever their number of plays.
    """
    members = listeners.filter(F.col("signed_up_at").isNotNull()).select(
        "user_id", times.monday_on_or_before(times.utc_date("signed_up_at")).alias("cohort_week")
    )
    sizes = members.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        timed(history.filter(F.col("user_id").isNotNull()))
        .select("user_id", times.monday_on_or_before(times.utc_date("played_at")).alias("week"))
        .distinct()
    )
    offsets = active.join(members, "user_id").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / F.lit(7)).cast("int")
    ).filter(F.col("week_offset") >= 0)
    counts = offsets.groupBy("cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("active_listeners")
    )
    return counts.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_listeners",
        (F.lit(100.0) * F.col("active_listeners") / F.col("cohort_size")).alias("retention_pct"),
    )


def recommendation_variety(history: DataFrame) -> DataFrame:
    """Per mood: plays, plays that carried recommendations, and how varied those were.

    ``recommendation_slots`` counts every recommended entry shown, ``distinct_recommended``
    the distinct (name, artist) pairs among them, and ``top_item_share_pct`` the share of
    slots taken by the mood's most shown pair (NULL when the mood showed none). Entries
    are counted per (mood, pair) first, which Spark aggregates map-side, so a mood that
    holds a third of all plays adds one row per pair and task to the shuffle.
    """
    per_mood = history.groupBy("mood").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.size("recommendations") > 0, 1)).alias("plays_with_recommendations"),
    )
    entries = history.select("mood", F.explode("recommendations").alias("r"))
    per_item = entries.groupBy("mood", F.col("r.track_name"), F.col("r.track_artist")).agg(
        F.count(F.lit(1)).alias("n")
    )
    shown = per_item.groupBy("mood").agg(
        F.sum("n").alias("slots"), F.count(F.lit(1)).alias("items"), F.max("n").alias("top")
    )
    joined = per_mood.join(shown, "mood", "left")
    return joined.select(
        "mood",
        "plays",
        "plays_with_recommendations",
        F.coalesce("slots", F.lit(0)).alias("recommendation_slots"),
        F.coalesce("items", F.lit(0)).alias("distinct_recommended"),
        (F.lit(100.0) * F.col("top") / F.col("slots")).alias("top_item_share_pct"),
    )
