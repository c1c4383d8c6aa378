"""Stored-report operators against a pandas reading of the report table."""

from __future__ import annotations

import pandas as pd
import pytest

from tunelens.plans import report_jobs

DATASETS = ["sf001", "odd"]


def _reports(d):
    r = pd.read_parquet(f"{d}/weekly_reports.parquet")
    r["as_of"] = r["as_of"].dt.tz_convert("UTC").dt.tz_localize(None)
    r["mood_counts"] = r["mood_counts"].map(lambda m: None if m is None else dict(m))
    return r


def _key(row):
    as_of = row["as_of"]
    present = not pd.isna(as_of)
    return (present, as_of if present else pd.Timestamp(0), row["report_id"])


@pytest.mark.parametrize("dataset", DATASETS)
def test_latest_report(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    r = _reports(d)
    want = {}
    for _, row in r[r["user_id"].notna()].iterrows():
        best = want.get(row["user_id"])
        if best is None or _key(row) > _key(best):
            want[row["user_id"]] = row
    got = {x.user_id: x for x in report_jobs.latest_report(spark, d).collect()}
    assert {u: g.report_id for u, g in got.items()} == {u: w["report_id"] for u, w in want.items()}


@pytest.mark.parametrize("dataset", DATASETS)
def test_merge_reports_is_idempotent(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    r = _reports(d)
    groups = r.assign(a=r["as_of"].astype(str), u=r["user_id"].astype(str)).groupby(["u", "a"], dropna=False)
    want = sorted(g["report_id"].max() for _, g in groups)
    merged = report_jobs.merge_reports(spark, d)
    assert sorted(x.report_id for x in merged.collect()) == want
    from tunelens.operators.reports import merge_reports

    assert merge_reports(merged).count() == merged.count()


@pytest.mark.parametrize("dataset", DATASETS)
def test_validate_reports(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    got = {x.report_id: (x.valid, list(x.problems)) for x in report_jobs.validate_reports(spark, d).collect()}
    for _, row in _reports(d).iterrows():
        problems = []
        m = row["mood_counts"]
        if row["user_id"] is None:
            problems.append("no_user")
        if pd.isna(row["as_of"]):
            problems.append("no_period")
        if m is None:
            problems.append("no_map")
        else:
            vals = [v for v in m.values() if v is not None]
            if not pd.isna(row["track_count"]) and sum(vals) != row["track_count"]:
                problems.append("map_sum")
            if not pd.isna(row["mood_variety"]) and len(m) != row["mood_variety"]:
                problems.append("variety")
            if vals and not pd.isna(row["most_common_mood_count"]) and row["most_common_mood"] is not None:
                top = max(vals)
                if row["most_common_mood_count"] != top or m.get(row["most_common_mood"]) != top:
                    problems.append("dominant")
        if not pd.isna(row["total_duration_ms"]) and not pd.isna(row["total_duration_min"]):
            if int(row["total_duration_ms"]) != int(round(row["total_duration_min"] * 60000)):
                problems.append("wrapped")
        assert got[row["report_id"]] == (not problems, problems), row["report_id"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_for_users(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    listeners = pd.read_parquet(f"{d}/listeners.parquet")
    premium = set(listeners.loc[listeners["product"] == "premium", "user_id"])
    r = _reports(d)
    want = sorted(r.loc[r["user_id"].isin(premium), "report_id"])
    assert sorted(x.report_id for x in report_jobs.for_users(spark, d).collect()) == want
    some = sorted(premium)[:2] + ["nobody", sorted(premium)[0]]
    got = report_jobs.for_users(spark, d, some).collect()
    assert sorted(x.report_id for x in got) == sorted(r.loc[r["user_id"].isin(some), "report_id"])


@pytest.mark.parametrize("dataset", DATASETS)
def test_mood_share_trend(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    r = _reports(d)
    r = r[r["user_id"].notna() & r["as_of"].notna()]
    r = r.sort_values("report_id").groupby(["user_id", "as_of"]).tail(1)
    want = {}
    for user, g in r.groupby("user_id"):
        prev = None
        for _, row in g.sort_values("as_of").iterrows():
            m = row["mood_counts"] or {}
            total = sum(v for v in m.values() if v is not None)
            shares = {k: (0.0 if total == 0 or v is None else 100.0 * v / total) for k, v in m.items()}
            for k, s in shares.items():
                change = None if prev is None else s - prev.get(k, 0.0)
                want[(user, row["as_of"].to_pydatetime(), k)] = (s, change)
            prev = shares
    got = {(x.user_id, x.as_of, x.mood): (x.share_pct, x.change_pct) for x in report_jobs.mood_share_trend(spark, d).collect()}
    assert set(got) == set(want)
    for k, (s, c) in want.items():
        assert got[k][0] == pytest.approx(s)
        assert (got[k][1] is None) == (c is None)
        if c is not None:
            assert got[k][1] == pytest.approx(c)
