"""The command line runs a job and writes its result to a new folder."""

from __future__ import annotations

from tunelens import cli


def test_runs_a_job(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    assert cli.main(["weekly_report_job", "--data", sf001, "--out", out, "--as-of", "2026-11-23 00:00:00"]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and all(str(r.as_of).startswith("2026-11-23") for r in rows)
