"""Run one job from the command line and write its result.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files tunelens.zip \\
        tunelens/cli.py weekly_report_job --data <data folder> --out <output folder> \\
        [--as-of "2026-11-30 00:00:00"]

or, with PySpark installed locally, ``python -m tunelens.cli ...`` with the same arguments.

The result is written as Parquet to ``--out`` (a new folder), so nothing passes through
the driver. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tunelens.plans import (
    approx_jobs,
    catalog_jobs,
    history_jobs,
    message_jobs,
    poll_jobs,
    report_jobs,
    similarity_jobs,
    stream_jobs,
)

_MODULES = (
    catalog_jobs,
    message_jobs,
    stream_jobs,
    history_jobs,
    report_jobs,
    poll_jobs,
    approx_jobs,
    similarity_jobs,
)


def jobs() -> dict:
    """Every job of the plans modules: functions taking (spark, data_dir, ...)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tunelens", description="Run a listening-analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--data", help="folder holding the tables")
    parser.add_argument("--out", help="new folder for the result (Parquet)")
    parser.add_argument("--as-of", dest="as_of", help="end of the reporting week, UTC, for weekly jobs")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data or not args.out:
        parser.error("a known job, --data and --out are required")
    fn = registry[args.job]
    kwargs = {}
    if args.as_of:
        if "as_of" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no as_of")
        kwargs["as_of"] = args.as_of
    spark = SparkSession.builder.appName(f"tunelens-{args.job}").getOrCreate()
    fn(spark, args.data, **kwargs).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
