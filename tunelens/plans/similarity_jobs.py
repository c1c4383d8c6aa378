"""Similarity and clustering jobs over the feature table and the listening history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelens.operators import collaborative
from tunelens.operators import similarity as ops
from tunelens.plans.common import table


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest analysed tracks of each track, exact."""
    return ops.similar_tracks(table(spark, data_dir, "audio_features"))


def feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight k-means sound clusters of the analysed tracks."""
    return ops.feature_clusters(table(spark, data_dir, "audio_features"))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five listeners with the closest all-time mood mix, exact."""
    return ops.similar_listeners(table(spark, data_dir, "listening_history"))


def collaborative_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unplayed tracks per user from ALS factors learned on play counts."""
    return collaborative.collaborative_recommendations(table(spark, data_dir, "listening_history"))
