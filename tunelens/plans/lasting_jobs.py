"""Jobs on tables that last from run to run: the listening history and the weekly reports.

Each takes its tables as arguments and may run again at any time; what it has done, it does not
do twice.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelens.functions import times
from tunelens.functions.codecs import HISTORY_COLUMNS
from tunelens.operators import history as history_ops
from tunelens.operators import plays as play_ops
from tunelens.operators import reports as report_ops
from tunelens.operators.updates import decode_updates
from tunelens.plans.catalog_jobs import catalog_mood_job_from_csv
from tunelens.plans.history_jobs import HISTORY_STORE_SCHEMA, REPORT_STORE_SCHEMA, weekly_report_from_store, with_report_id
from tunelens.sources.lasting import LastingTable
from tunelens.sources.stores import Store
from tunelens.streaming.play_stream import PlayStreamLayout, history_rows, run_play_stream

PLAY_KEY = ("user_id", "track_id", "timestamp")


def history_table(spark: SparkSession, location: str) -> LastingTable:
    """The listening history, in folders by UTC play date."""
    schema = T.StructType([f for f in HISTORY_STORE_SCHEMA.fields if f.name != "played_at"])
    return LastingTable(spark, location, schema, ("play_date",))


def report_table(spark: SparkSession, location: str) -> LastingTable:
    """The weekly reports, one row per user and ``as_of``."""
    fields = [f for f in REPORT_STORE_SCHEMA.fields if f.name != "as_of"]
    return LastingTable(spark, location, T.StructType([*fields, T.StructField("as_of", T.TimestampType())]))


def run_weekly_chain(
    spark: SparkSession, topic: Store, catalog_csv: str, stores: str, as_ofs: Iterable[str]
) -> DataFrame:
    """From the play topic to each user's served statistics, on stores in the folder ``stores``.

    Classifies the catalog file into the catalog store, streams new messages into the history
    store, builds the report of each date from the stored history and puts it in the place of an
    earlier one, and serves from the report store alone. A run without new messages changes
    no figures.
    """
    catalog = catalog_mood_job_from_csv(spark, catalog_csv, f"{stores}/catalog_json", Store(location=f"{stores}/catalog"))
    layout = PlayStreamLayout.under(f"{stores}/plays")
    run_play_stream(spark, topic, catalog, layout, available_now=True)
    reports = report_table(spark, f"{stores}/reports")
    for as_of in as_ofs:
        report = weekly_report_from_store(spark, Store(location=layout.history), as_of)
        date = spark.range(1).select(times.utc_literal(as_of).alias("as_of"))
        reports.replace(with_report_id(report), ["as_of"], date)
    return report_ops.served_stats(reports.read())


def restate_weekly_reports(messages: DataFrame, reports: LastingTable) -> DataFrame:
    """Correct stored reports that were built before all their plays had arrived.

    A report covers the week before its ``as_of``, a Monday 00:00 UTC, and counts what had been
    published by then. Those with later plays are built again and replaced in ``reports``; all
    others stay. Returns the corrected reports beside their former count and dominant mood.
    """
    restated = history_ops.restated_reports(play_ops.arrived_plays(messages))
    new = reports.replace(with_report_id(restated), ["user_id", "as_of"])
    columns = ["user_id", "as_of", "track_count", "total_duration_ms", "mood_counts", "most_common_mood"]
    before = restated.select(F.col("user_id").alias("_user"), F.col("as_of").alias("_as_of"), "old_track_count", "old_most_common_mood")
    same = F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("as_of") == F.col("_as_of"))
    return reports.read(new).join(before, same).select(*columns, "old_track_count", "old_most_common_mood")


def repair_history(updates: DataFrame, history: LastingTable) -> DataFrame:
    """Append plays that reached the update topic but not the history; returns these.

    A play is known by user, track and time text. Of several updates the last one counts. Only
    the history of days that the updates name is read.
    """
    decoded = decode_updates(updates).dropna(subset=list(PLAY_KEY))
    rest = F.struct("track_name", F.col("duration_ms").try_cast("int").alias("duration_ms"), "mood", "recommendations")
    plays = decoded.groupBy(*PLAY_KEY).agg(F.max_by(rest, "msg_offset").alias("play")).select(*PLAY_KEY, "play.*")
    dated = history_rows(plays)
    days = [row["play_date"] for row in dated.select("play_date").distinct().collect()]
    there = F.col("play_date").isin([day for day in days if day is not None])
    known = history.read().where(there | F.col("play_date").isNull() if None in days else there)
    return history.read(history.append(dated.join(known, list(PLAY_KEY), "left_anti"))).select(*HISTORY_COLUMNS)


def compact_history(history: LastingTable, plays_a_file: int = 1_000_000) -> DataFrame:
    """Merge the small files of each play date; returns plays, minutes and files before and after."""
    before = history.file_counts().select(F.col("play_date").alias("_date"), F.col("files").alias("files_before"))
    history.merge_files(plays_a_file)
    after = history.file_counts().select(F.col("play_date").alias("_day"), F.col("files").alias("files_after"))
    totals = history.read().groupBy("play_date").agg(F.count("*").alias("plays"), F.sum("duration_ms").alias("total_duration_ms"))
    return (
        totals.join(before, F.col("play_date").eqNullSafe(F.col("_date")))
        .join(after, F.col("play_date").eqNullSafe(F.col("_day")))
        .select("play_date", "plays", "total_duration_ms", "files_before", "files_after")
    )


def erase_listeners(users: DataFrame, history: LastingTable, reports: LastingTable) -> DataFrame:
    """Erase the rows of ``users`` (column ``user_id``) from both tables and count them.

    One row per distinct id. Files without these users stay as they are. Earlier versions keep
    the erased rows until the files that ``superseded`` lists are deleted.
    """
    ids = users.select("user_id").dropna().distinct()
    counted = ids
    for table, name in ((history, "history_rows"), (reports, "report_rows")):
        rows = table.read().join(ids, "user_id", "left_semi").groupBy("user_id").agg(F.count("*").alias(name))
        counted = counted.join(rows, "user_id", "left")
        table.erase(ids, ["user_id"])
    return counted.fillna(0, ["history_rows", "report_rows"])
