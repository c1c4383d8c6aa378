"""Catalog jobs: each reads the catalog table from ``data_dir`` and runs one analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelens.operators import catalog as ops
from tunelens.plans.common import scratch_store, table
from tunelens.session import run_dir
from tunelens.sources.catalog_csv import read_catalog_csv as read_csv
from tunelens.sources.stores import Store


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "track_catalog")


def publish_classified_catalog(
    classified: DataFrame, json_folder: str, store: Store, preview_rows: int = 20
) -> DataFrame:
    """Overwrite the catalog store, then print a preview and overwrite the JSON Lines
    folder from the stored copy, so the catalog is read and classified once.

    The JSON folder is written by all tasks in parallel (one part file per task).
    """
    store.overwrite(classified)
    stored = store.read(classified.sparkSession)
    ops.preview_catalog(stored, preview_rows).show(preview_rows, truncate=False)
    stored.write.mode("overwrite").json(json_folder)
    return stored


def run_catalog_mood_job(
    spark: SparkSession, catalog: DataFrame, json_folder: str, store: Store
) -> DataFrame:
    """Keep the analysis columns, label every line, publish; returns the stored catalog."""
    return publish_classified_catalog(ops.classify_catalog(catalog), json_folder, store)


def catalog_mood_job_from_csv(
    spark: SparkSession, csv_path: str, json_folder: str, store: Store
) -> DataFrame:
    """The catalog job over the combined catalog CSV, columns bound by header name."""
    return run_catalog_mood_job(spark, read_csv(spark, csv_path), json_folder, store)


def catalog_mood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the catalog table and publish it; returns the stored catalog."""
    folder = run_dir(spark, "catalog_mood_job")
    return run_catalog_mood_job(
        spark, _catalog(spark, data_dir), f"{folder}/json", Store(location=f"{folder}/classified")
    )


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The 13 analysis columns of a catalog CSV file, bound by header name."""
    return read_csv(spark, path)


def classify_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog line's id, name, artist, six features and mood."""
    return ops.mood_labels(_catalog(spark, data_dir))


def part_catalog(catalog: DataFrame, usable: Store, quarantine: Store) -> None:
    """Set invalid lines aside with their problems and pass only valid ones on."""
    for lines, store in zip(ops.split_valid(catalog), (usable, quarantine), strict=True):
        store.overwrite(lines)


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part the catalog in valid and invalid lines, and return every line's problems."""
    catalog = _catalog(spark, data_dir)
    part_catalog(catalog, *(scratch_store(spark, "validate_catalog", part) for part in ("usable", "quarantine")))
    return ops.validate_catalog(catalog)


def catalog_mood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines, distinct tracks and share of lines per mood."""
    return ops.catalog_mood_counts(_catalog(spark, data_dir))


def tracks_by_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (mood, track name, artist)."""
    return ops.tracks_by_mood(_catalog(spark, data_dir))


def mood_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three recommended catalog lines of each mood."""
    return ops.mood_recommendations(_catalog(spark, data_dir))


def distinct_mood_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most popular distinct tracks of each mood."""
    return ops.distinct_mood_recommendations(_catalog(spark, data_dir))


def ranked_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct track of each mood with its popularity rank."""
    return ops.ranked_tracks(_catalog(spark, data_dir))


def preview_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed 20-line preview of the classified catalog."""
    return ops.preview_catalog(_catalog(spark, data_dir))


def catalog_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per track id with its genres and top popularity."""
    return ops.catalog_distinct_tracks(_catalog(spark, data_dir))


def artist_mood_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's dominant mood by distinct tracks."""
    return ops.artist_mood_profile(_catalog(spark, data_dir))


def mood_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean audio features of each mood's catalog lines."""
    return ops.mood_feature_profile(_catalog(spark, data_dir))


def genre_mood_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines per playlist genre and mood, with genre shares."""
    return ops.genre_mood_matrix(_catalog(spark, data_dir))


def catalog_features_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines whose mood differs from their analysed features' mood."""
    return ops.catalog_features_disagreement(
        _catalog(spark, data_dir), table(spark, data_dir, "audio_features")
    )




def catalog_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ids sharing an exact name and artist with another id."""
    return ops.catalog_duplicate_names(_catalog(spark, data_dir))
