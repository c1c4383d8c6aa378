"""Collaborative recommendations: learned user and track factors from play counts.

1. Play counts per (user, track) are the implicit feedback.
2. Users and tracks get dense integer ids from a distributed ranking (no driver-side
   indexer), and Spark MLlib's ALS (implicit preferences) learns their factors.
3. The best tracks of a user maximise the inner product of factors, which is at most the
   product of both vectors' lengths. Tracks are dealt to blocks in order of length, and a
   user first meets the blocks of the longest ones, enough to hold ``k`` unplayed tracks.
4. The k-th best score found there rules out every block whose tracks are too short to
   reach it; the user meets all others, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens.operators.ordered import rank_within

TRACKS_PER_BLOCK = 4096
# Users that meet a block in one task, and how many of them are scored at once.
USERS_PER_TASK = 20_000
_USERS_AT_ONCE = 256


def play_counts(history: DataFrame) -> DataFrame:
    """Plays per (user, track) over the whole history."""
    rows = history.filter(F.col("user_id").isNotNull() & F.col("track_id").isNotNull())
    return rows.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).cast("float").alias("plays"))


def dense_ids(values: DataFrame, column: str, name: str) -> DataFrame:
    """A 1-based integer id for each distinct value of ``column``, assigned in parallel."""
    distinct = values.select(column).distinct()
    return rank_within(distinct, [], [F.col(column).asc()], name=name)


def fit_factors(
    counts: DataFrame,
    rank: int = 16,
    iterations: int = 10,
    reg: float = 0.1,
    alpha: float = 1.0,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """ALS factors from play counts: (user_id, uf) and (track_id, tf) as float arrays."""
    users = dense_ids(counts, "user_id", "u")
    tracks = dense_ids(counts, "track_id", "t")
    ratings = counts.join(users, "user_id").join(tracks, "track_id").select("u", "t", "plays")
    model = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        alpha=alpha,
        implicitPrefs=True,
        userCol="u",
        itemCol="t",
        ratingCol="plays",
        seed=seed,
        coldStartStrategy="drop",
    ).fit(ratings)
    user_f = model.userFactors.join(users, F.col("id") == F.col("u")).select("user_id", F.col("features").alias("uf"))
    track_f = model.itemFactors.join(tracks, F.col("id") == F.col("t")).select("track_id", F.col("features").alias("tf"))
    return user_f, track_f


def _norm(c: F.Column) -> F.Column:
    return F.sqrt(F.aggregate(c, F.lit(0.0), lambda acc, v: acc + v * v))


def _best_of_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Each user's k best unplayed tracks of one block, ties by track id."""

    def best(users: pd.DataFrame, tracks: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"user_id": [], "track_id": [], "score": []}).astype({"score": float})]
        if len(users) and len(tracks):
            tracks = tracks.sort_values("track_id")
            ids, factors = tracks["track_id"].to_numpy(), np.stack(tracks["tf"]).astype(np.float64)
            place = pd.Series(np.arange(len(tracks)), tracks["t"].to_numpy())
            for start in range(0, len(users), _USERS_AT_ONCE):
                part = users.iloc[start : start + _USERS_AT_ONCE]
                own = np.stack(part["uf"]).astype(np.float64)
                # Added up one coordinate at a time: equal tracks get equal scores in every block.
                scores = np.zeros((len(own), len(ids)))
                for i in range(own.shape[1]):
                    scores += own[:, i, None] * factors[None, :, i]
                for row, played in enumerate(part["played"]):
                    if played is not None and len(played):
                        scores[row, place[played].to_numpy()] = -np.inf
                least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids)), None]
                more, ties = scores > least, scores == least
                chosen = more | ties & (np.cumsum(ties, axis=1) <= k - more.sum(axis=1, keepdims=True))
                rows, cols = np.nonzero(chosen & np.isfinite(scores))
                found.append(pd.DataFrame({"user_id": part["user_id"].to_numpy()[rows], "track_id": ids[cols], "score": scores[rows, cols]}))
        return pd.concat(found[1:] or found, ignore_index=True)

    return best


def recommend_unplayed(
    counts: DataFrame, user_f: DataFrame, track_f: DataFrame, k: int = 10, tracks_per_block: int = TRACKS_PER_BLOCK
) -> DataFrame:
    """Per user: the k unplayed tracks of largest factor product (user, rank, track, score).

    A user gets fewer only if fewer unplayed tracks exist.
    """
    sized = track_f.withColumn("length", _norm(F.col("tf")))
    tracks = (
        rank_within(sized, [], [F.col("length").desc(), F.col("track_id").asc()], name="t")
        .withColumn("block", F.floor((F.col("t") - 1) / tracks_per_block))
        .checkpoint()
    )
    blocks = F.broadcast(tracks.groupBy(F.col("block").alias("met")).agg(F.max("length").alias("longest")))
    plays = counts.join(tracks.select("track_id", "t", "block"), "track_id")
    played = plays.groupBy("user_id", F.col("block").alias("met")).agg(F.collect_set("t").alias("played"))
    totals = counts.groupBy("user_id").agg(F.count_distinct("track_id").alias("n_played"))
    users = (
        user_f.join(totals, "user_id", "left")
        .withColumn("first", F.ceil((F.coalesce("n_played", F.lit(0)) + k) / tracks_per_block))
        .select("user_id", "uf", "first", _norm(F.col("uf")).alias("reach"))
        .checkpoint()
    )
    parts = math.ceil(max(1, users.count()) / USERS_PER_TASK)

    def search(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select("user_id", "uf", "met", F.pmod(F.xxhash64("user_id"), F.lit(parts)).alias("part"))
        tasks = pairs.select(F.col("met").alias("task_block"), F.col("part").alias("task_part")).distinct()
        left = pairs.join(played, ["user_id", "met"], "left").groupBy("met", "part")
        right = tracks.join(tasks, F.col("block") == F.col("task_block")).groupBy("task_block", "task_part")
        return left.cogroup(right).applyInPandas(_best_of_block(k), "user_id string, track_id string, score double")

    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("track_id").asc())

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)

    near = best(search(users.join(blocks, F.col("met") < F.col("first")))).checkpoint()
    reached = near.filter(F.col("rank") == k).select("user_id", F.col("score").alias("least"))
    # A little above the product of lengths, so that rounding rules out no track.
    bound = F.col("reach") * F.col("longest") * (1 + 1e-9)
    open_ = users.join(reached, "user_id", "left").join(
        blocks, (F.col("met") >= F.col("first")) & (F.col("least").isNull() | (bound >= F.col("least")))
    )
    return best(near.drop("rank").unionByName(search(open_))).select("user_id", "rank", "track_id", "score")


def collaborative_recommendations(history: DataFrame, k: int = 10, **als) -> DataFrame:
    """Per user: k tracks they never played, by predicted preference (user, rank, track, score)."""
    counts = play_counts(history).cache()
    user_f, track_f = fit_factors(counts, **als)
    return recommend_unplayed(counts, user_f, track_f, k)
