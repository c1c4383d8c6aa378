"""Operators over the track catalog: projection, mood labels, checks and rankings.

The catalog is the combined playlist file: one line per (track, playlist), so a track
can repeat with another genre or popularity, and exact repeats occur. Unless an
operator says otherwise, every line counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.codecs import RECOMMENDATIONS
from tunelens.functions.moods import FEATURES, mood_column
from tunelens.operators.ordered import rank_within

# The 13 columns the mood analysis keeps from a catalog line, in output order.
ANALYSIS_COLUMNS = (
    "track_name",
    "track_artist",
    "track_popularity",
    "valence",
    "energy",
    "danceability",
    "tempo",
    "acousticness",
    "instrumentalness",
    "speechiness",
    "liveness",
    "loudness",
    "duration_ms",
)

def popularity_order() -> list:
    """Recommendation order: most popular first, then name and artist in binary order."""
    return [
        F.col("track_popularity").desc_nulls_last(),
        F.col("track_name").asc_nulls_last(),
        F.col("track_artist").asc_nulls_last(),
    ]


def project_catalog(catalog: DataFrame) -> DataFrame:
    """Keep the 13 analysis columns of every line, repeats included."""
    return catalog.select(*ANALYSIS_COLUMNS)


def classify(catalog: DataFrame) -> DataFrame:
    """Append ``mood`` to each line (any columns kept)."""
    return catalog.withColumn("mood", mood_column())


def classify_catalog(catalog: DataFrame) -> DataFrame:
    """The classified catalog: the 13 analysis columns, then mood."""
    return classify(project_catalog(catalog))


def mood_labels(catalog: DataFrame) -> DataFrame:
    """Each line's id, name, artist, six classifier features and mood."""
    return catalog.select(
        "track_id", "track_name", "track_artist", *FEATURES, mood_column().alias("mood")
    )


def _problem(column: str, bad) -> F.Column:
    return F.when(bad, F.lit(column))


def catalog_problems(catalog: DataFrame) -> DataFrame:
    """Each line with ``valid`` and the list of its unusable columns.

    A classifier feature must be a non-null, non-NaN number in [0, 1]; the duration must
    be present and positive. ``problems`` names failing columns in a fixed order.
    """
    checks = [
        _problem(c, F.col(c).isNull() | F.isnan(c) | (F.col(c) < 0) | (F.col(c) > 1))
        for c in FEATURES
    ]
    checks.append(
        _problem("duration_ms", F.col("duration_ms").isNull() | (F.col("duration_ms") <= 0))
    )
    problems = F.filter(F.array(*checks), lambda p: p.isNotNull())
    return catalog.withColumn("problems", problems).withColumn(
        "valid", F.size("problems") == 0
    )


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Per line: track_id, name, artist, valid and problems."""
    return catalog_problems(catalog).select(
        "track_id", "track_name", "track_artist", "valid", "problems"
    )


def split_valid(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable lines, quarantined lines with their problems)."""
    checked = catalog_problems(catalog)
    good = checked.filter("valid").drop("valid", "problems")
    bad = checked.filter(~F.col("valid"))
    return good, bad


def _with_total_share(df: DataFrame, count_col: str, name: str, by: list[str] | None = None):
    """``100 * count / total`` where total sums ``count_col`` over ``by`` (all rows if none).

    Applied to already-aggregated rows, so the window sees one row per group.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return df.withColumn(name, F.lit(100.0) * F.col(count_col) / F.sum(count_col).over(w))


def catalog_mood_counts(catalog: DataFrame) -> DataFrame:
    """Per mood: lines, distinct track ids and share of all lines (unrounded)."""
    counts = classify(catalog).groupBy("mood").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("track_id").alias("tracks")
    )
    return _with_total_share(counts, "lines", "share_pct")


def tracks_by_mood(catalog: DataFrame) -> DataFrame:
    """Every (mood, name, artist) with the number of lines carrying it."""
    return (
        classify(catalog)
        .groupBy("mood", "track_name", "track_artist")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def top_lines_per_mood(classified: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` lines of each mood in recommendation order, repeats allowed.

    ``row_number() <= k`` lets Spark keep only k rows per mood in each task before the
    shuffle, so the exchange moves at most k rows per mood and task.
    """
    w = Window.partitionBy("mood").orderBy(*popularity_order())
    return (
        classified.select("mood", "track_name", "track_artist", "track_popularity")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
    )


def mood_recommendations(catalog: DataFrame, k: int = 3) -> DataFrame:
    """Per mood and rank 1..k: the recommended track name and artist."""
    return top_lines_per_mood(classify(catalog), k).select(
        "mood", "rank", "track_name", "track_artist"
    )


def recommendation_lists(catalog: DataFrame, k: int = 3) -> DataFrame:
    """Per mood, the array of its first k (track_name, track_artist) in rank order.

    At most one row per mood and k entries per array, so it is safe to broadcast.
    """
    top = top_lines_per_mood(classify(catalog), k)
    entries = F.struct("rank", "track_name", "track_artist")
    return top.groupBy("mood").agg(
        F.transform(
            F.sort_array(F.collect_list(entries)),
            lambda e: F.struct(
                e["track_name"].alias("track_name"), e["track_artist"].alias("track_artist")
            ),
        )
        .cast(RECOMMENDATIONS)
        .alias("recommendations")
    )


def distinct_tracks_per_mood(catalog: DataFrame) -> DataFrame:
    """Distinct (mood, name, artist), each at its largest non-null popularity."""
    return (
        classify(catalog)
        .groupBy("mood", "track_name", "track_artist")
        .agg(F.max("track_popularity").alias("track_popularity"))
    )


def distinct_mood_recommendations(catalog: DataFrame, k: int = 3) -> DataFrame:
    """Per mood and rank 1..k: the most popular distinct tracks."""
    w = Window.partitionBy("mood").orderBy(*popularity_order())
    return (
        distinct_tracks_per_mood(catalog)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("mood", "rank", "track_name", "track_artist", "track_popularity")
    )


def ranked_tracks(catalog: DataFrame) -> DataFrame:
    """Every distinct track of each mood with its 1-based popularity rank.

    A mood can hold a large share of the catalog, so the ranking uses the range-partitioned
    ``rank_within`` instead of one window task per mood.
    """
    ranked = rank_within(distinct_tracks_per_mood(catalog), ["mood"], popularity_order())
    return ranked.select("mood", "rank", "track_name", "track_artist", "track_popularity")


def preview_catalog(catalog: DataFrame, n: int = 20) -> DataFrame:
    """The first n classified lines by name, artist, mood and duration (nulls first)."""
    order = [
        F.col(c).asc_nulls_first() for c in ("track_name", "track_artist", "mood", "duration_ms")
    ]
    top = classify(catalog).select("track_name", "track_artist", "mood", "duration_ms").orderBy(*order).limit(n)
    # The window sees at most n rows.
    position = F.row_number().over(Window.orderBy(*order))
    return top.select(position.alias("position"), "track_name", "track_artist", "mood", "duration_ms")


def catalog_distinct_tracks(catalog: DataFrame) -> DataFrame:
    """One row per track id: lines, sorted distinct genres and the top popularity."""
    rank_key = F.coalesce(F.col("track_popularity"), F.lit(-(2**31)))
    best = F.max_by(F.struct("track_name", "track_artist"), rank_key)
    agg = catalog.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sort_array(F.collect_set("playlist_genre")).alias("genres"),
        F.max("track_popularity").alias("track_popularity"),
        best.alias("_best"),
    )
    return agg.select(
        "track_id",
        "lines",
        "genres",
        "track_popularity",
        F.col("_best.track_name").alias("track_name"),
        F.col("_best.track_artist").alias("track_artist"),
    )


def artist_mood_profile(catalog: DataFrame) -> DataFrame:
    """Per artist: distinct tracks, dominant mood (by distinct tracks) and mood count."""
    lines = classify(catalog).filter(F.col("track_artist").isNotNull())
    per_mood = (
        lines.select("track_artist", "mood", "track_id")
        .groupBy("track_artist", "mood")
        .agg(F.count_distinct("track_id").alias("n"))
    )
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("mood").alias("mood")))
    dominant = per_mood.groupBy("track_artist").agg(
        top.alias("_top"), F.count(F.lit(1)).cast("int").alias("moods")
    )
    tracks = lines.groupBy("track_artist").agg(F.count_distinct("track_id").alias("tracks"))
    return tracks.join(dominant, "track_artist").select(
        "track_artist",
        "tracks",
        F.col("_top.mood").alias("dominant_mood"),
        (-F.col("_top.neg")).alias("dominant_tracks"),
        "moods",
    )


def _mean_ignoring_nan(c: str) -> F.Column:
    return F.avg(F.when(~F.isnan(c), F.col(c)))


def mood_feature_profile(catalog: DataFrame) -> DataFrame:
    """Per mood: lines and the mean of each feature, ignoring null and NaN."""
    cols = ("valence", "energy", "danceability", "acousticness", "instrumentalness", "speechiness", "tempo")
    return classify(catalog).groupBy("mood").agg(
        F.count(F.lit(1)).alias("lines"), *[_mean_ignoring_nan(c).alias(f"avg_{c}") for c in cols]
    )


def genre_mood_matrix(catalog: DataFrame) -> DataFrame:
    """Lines per (playlist genre, mood) and the share of the genre's lines."""
    cells = classify(catalog).groupBy("playlist_genre", "mood").agg(F.count(F.lit(1)).alias("lines"))
    return _with_total_share(cells, "lines", "genre_share_pct", ["playlist_genre"])


def catalog_features_disagreement(catalog: DataFrame, features: DataFrame) -> DataFrame:
    """Catalog lines whose mood differs from the mood of the track's analysed features."""
    lines = catalog.select("track_id", "track_name", mood_column().alias("catalog_mood"))
    analysed = features.select("track_id", mood_column().alias("features_mood"))
    return lines.join(analysed, "track_id").filter(
        F.col("catalog_mood") != F.col("features_mood")
    ).select("track_id", "track_name", "catalog_mood", "features_mood")


def catalog_duplicate_names(catalog: DataFrame) -> DataFrame:
    """Track ids that share an exact name and artist with another id.

    One row per such (name, artist, track_id): its catalog lines, its top popularity and
    how many ids share the name and artist. Lines without a name or artist are left out.
    Per-id rows are joined to a per-(name, artist) id count, so a pair with many ids is
    counted by partial aggregation rather than sorted in one task.
    """
    named = catalog.filter(F.col("track_name").isNotNull() & F.col("track_artist").isNotNull())
    per_id = named.groupBy("track_name", "track_artist", "track_id").agg(
        F.count(F.lit(1)).alias("lines"), F.max("track_popularity").alias("track_popularity")
    )
    shared = per_id.groupBy("track_name", "track_artist").agg(F.count(F.lit(1)).alias("ids"))
    return per_id.join(shared.filter(F.col("ids") >= 2), ["track_name", "track_artist"]).select(
        "track_name", "track_artist", "track_id", "lines", "track_popularity", "ids"
    )
