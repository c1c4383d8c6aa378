"""Sound-alike tracks, sound clusters and listeners with similar taste."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.moods import FEATURES, MOODS
from tunelens.operators.history import mood_vector
from tunelens.operators.neighbors import exact_neighbors_deduplicated


def feature_points(features: DataFrame) -> DataFrame:
    """Analysed tracks whose six classifier features are all present and not NaN."""
    ok = None
    for c in FEATURES:
        test = F.col(c).isNotNull() & ~F.isnan(c)
        ok = test if ok is None else ok & test
    return features.filter(ok).select("track_id", *FEATURES)


def similar_tracks(features: DataFrame, k: int = 10) -> DataFrame:
    """Per analysed track: its k nearest tracks by Euclidean distance of the features.

    Exact, ties by neighbour id; tracks with identical features are searched once.
    """
    near = exact_neighbors_deduplicated(feature_points(features), "track_id", list(FEATURES), k=k)
    return near.select(
        F.col("id").alias("track_id"), "rank", "neighbor_id", F.col("score").alias("distance")
    )


def feature_clusters(features: DataFrame, k: int = 8, seeds: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Eight sound clusters from Spark MLlib k-means, run to convergence.

    Several k-means|| seedings run and the lowest within-cluster sum of squares wins.
    Iterations continue until no centre moves, so each point sits with its nearest centre
    and each centre is the mean of its points. Every iteration reads all points, so they are
    dealt evenly over the cores first, however few files hold them.
    """
    points = feature_points(features)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(points)
    cores = features.sparkSession.sparkContext.defaultParallelism
    vectors = vectors.select("track_id", "features").repartition(cores).cache()
    best, best_cost = None, None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=500, tol=0.0, initMode="k-means||", solver="block").fit(vectors)
        cost = model.summary.trainingCost
        if best_cost is None or cost < best_cost:
            best, best_cost = model, cost
    return best.transform(vectors).select("track_id", F.col("prediction").cast("int").alias("cluster"))


def similar_listeners(history: DataFrame, k: int = 5) -> DataFrame:
    """Per user: the k users whose all-time mood mix has the highest cosine similarity.

    Exact (ties by user id): candidates from the curve search bound how far a
    closer user can be, and a scan of the cells within that distance finds every one; users with the
    same mood counts are searched once.
    """
    vectors = mood_vector(history).select(
        "user_id", *[F.col(m).cast("double").alias(m) for m in MOODS]
    )
    near = exact_neighbors_deduplicated(vectors, "user_id", list(MOODS), k=k, cosine=True)
    similarity = F.greatest(F.least(F.lit(1.0) - F.col("score"), F.lit(1.0)), F.lit(0.0))
    return near.select(
        F.col("id").alias("user_id"), "rank", F.col("neighbor_id").alias("other_user_id"), similarity.alias("similarity")
    )
