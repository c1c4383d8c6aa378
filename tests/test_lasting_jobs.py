"""Jobs on lasting tables: results against plain Python, and what a second run leaves alone."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute
from tunelens.operators.polls import publish_plays
from tunelens.plans import lasting_jobs as jobs
from tunelens.sources.catalog_csv import write_catalog_csv
from tunelens.sources.lasting import LastingTable
from tunelens.sources.tables import read_table, table_topic
from tunelens.streaming.play_stream import history_rows

WEEK = dt.timedelta(days=7)


def _int(value):
    """A whole number that fits 32 bits, else None."""
    return value if isinstance(value, int) and -(2**31) <= value < 2**31 else None


def _rows(df):
    return Counter(str(row) for row in df.collect())


def _plays(data_dir):
    """The dated plays of the topic: user, mood, duration, play time and publish time."""
    for raw, published in pd.read_parquet(f"{data_dir}/play_messages.parquet")[["msg_value", "published_at"]].itertuples(index=False):
        play = brute.play_fields(raw)
        time = brute.epoch_text(play["timestamp"])
        if time is not None:
            duration = play["duration_ms"]
            yield play["user_id"], brute.mood(play), _int(duration), time, published.tz_convert(None)


def _totals(plays):
    moods = Counter(mood for _, mood, *_ in plays)
    known = [duration for _, _, duration, *_ in plays if duration is not None]
    return len(plays), sum(known) if known else None, dict(moods), min(moods, key=lambda m: (-moods[m], m), default=None)


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _history(spark, data_dir, folder):
    history = jobs.history_table(spark, f"{folder}/history")
    for _ in range(2):
        history.append(history_rows(read_table(spark, data_dir, "listening_history")), step="load")
    return history


def test_the_chain_serves_the_same_after_every_run(spark, data_dir, tmp_path):
    dates = [dt.datetime(2026, 11, 23), dt.datetime(2026, 11, 30)]
    weeks = defaultdict(list)
    for play in _plays(data_dir):
        for date in dates:
            if play[0] is not None and date - WEEK <= play[3] < date:
                weeks[play[0], date].append(play)
    want = {}
    for (user, date), plays in sorted(weeks.items(), key=lambda item: item[0][1]):
        count, duration, moods, top = _totals(plays)
        want = {key: row for key, row in want.items() if key[0] != user}
        want |= {(user, mood): (date, round((duration or 0) / 60000, 1), top, n, round(100 * n / count, 1)) for mood, n in moods.items()}
    csv = str(tmp_path / "csv")
    write_catalog_csv(read_table(spark, data_dir, "track_catalog"), csv)
    for _ in range(2):
        served = jobs.run_weekly_chain(spark, table_topic(data_dir, "play_messages"), csv, str(tmp_path), [str(d) for d in dates])
        got = {(r["user_id"], r["mood"]): (r["as_of"], r["minutes"], r["most_common_mood"], r["count"], r["share_pct"]) for r in served.collect()}
        assert got.keys() == want.keys()
        for key, (date, minutes, top, count, share) in want.items():
            assert got[key][0] == date and got[key][2:4] == (top, count)
            assert abs(got[key][1] - minutes) < 0.11 and abs(got[key][4] - share) < 0.11


def test_late_plays_restate_their_reports_only(spark, data_dir, tmp_path):
    groups = defaultdict(list)
    for play in _plays(data_dir):
        monday = dt.datetime.combine(play[3].date() - dt.timedelta(days=play[3].weekday()), dt.time())
        groups[play[0], monday + WEEK].append(play)
    want = {}
    for (user, as_of), plays in groups.items():
        on_time = [play for play in plays if play[4] < as_of]
        if len(on_time) < len(plays):
            old = _totals(on_time)
            want[user, as_of] = (*_totals(plays), old[0], old[3])
    assert want
    reports = jobs.report_table(spark, str(tmp_path))
    (user, as_of), *_ = want
    stale = spark.createDataFrame([(user, as_of, 1), ("someone", as_of, 2)], "user_id string, as_of timestamp, track_count int")
    missing = [f for f in reports.schema.fields if f.name not in stale.columns]
    for part in (stale.where("track_count = 1"), stale.where("track_count = 2")):
        reports.append(part.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing)))
    untouched = [name for name in reports.files() if reports.read([name]).where("track_count = 2").count()]
    for _ in range(2):
        rows = jobs.restate_weekly_reports(read_table(spark, data_dir, "play_messages"), reports).collect()
        assert {(r["user_id"], r["as_of"]): tuple(r)[2:] for r in rows} == want and len(rows) == len(want)
        assert set(untouched) <= set(reports.files())
        assert reports.read().count() == len(want) + 1


def test_repair_adds_what_the_history_lacks_once(spark, data_dir, tmp_path):
    history = _history(spark, data_dir, tmp_path)
    before = _rows(history.read())
    updates = read_table(spark, data_dir, "update_messages")
    known = {tuple(r) for r in history.read().select(*jobs.PLAY_KEY).collect()}
    want = {}
    for offset, raw in sorted((r["msg_offset"], r["msg_value"]) for r in updates.collect()):
        fields = brute.json_object(raw) or {}
        key = tuple(fields.get(name) for name in jobs.PLAY_KEY)
        if all(isinstance(value, str) for value in key) and key not in known:
            duration = fields["duration_ms"] if fields.get("duration_ms") is not None else fields.get("col4")
            want[key] = (fields.get("track_name"), _int(duration), fields.get("mood"), fields.get("recommendations"))
    found = jobs.repair_history(updates, history).collect()
    assert len(found) == len(want) > 0
    for row in found:
        name, duration, mood, recommendations = want[tuple(row[c] for c in jobs.PLAY_KEY)]
        assert (row["track_name"], row["duration_ms"], row["mood"]) == (name, duration, mood)
        pairs = None if recommendations is None else [(r.get("track_name"), r.get("track_artist")) for r in recommendations]
        assert (None if row["recommendations"] is None else [tuple(r) for r in row["recommendations"]]) == pairs
    assert not before - _rows(history.read())
    assert jobs.repair_history(updates, history).count() == 0


def test_merging_files_keeps_rows_and_earlier_readers(spark, odd, tmp_path):
    history = jobs.history_table(spark, str(tmp_path))
    rows = history_rows(read_table(spark, odd, "listening_history"))
    for part in range(3):
        history.append(rows.where(F.pmod(F.hash("user_id", "timestamp"), F.lit(3)) == part))
    before, version, files = history.read(), history.version(), history.files()
    merged = jobs.compact_history(history).collect()
    assert sum(r["files_before"] for r in merged) == len(files) > len(merged)
    assert all(r["files_after"] == 1 for r in merged) and sum(r["plays"] for r in merged) == rows.count()
    assert _rows(before) == _rows(history.read()) == _rows(rows)
    assert history.files(version) == files and set(history.superseded()) <= set(files)
    after = history.version()
    assert history.merge_files() == [] and history.version() == after


def test_erasing_leaves_all_others(spark, data_dir, tmp_path):
    history = _history(spark, data_dir, tmp_path)
    stored = read_table(spark, data_dir, "weekly_reports")
    reports = LastingTable(spark, f"{tmp_path}/reports", stored.schema)
    reports.append(stored)
    played = history.read().where("user_id is not null").select("user_id").distinct().orderBy("user_id").limit(2)
    users = played.union(played).union(spark.createDataFrame([("nobody",), (None,)], "user_id string"))
    ids = {r["user_id"] for r in users.collect()} - {None}
    want = {user: tuple(table.where(F.col("user_id") == user).count() for table in (history.read(), stored)) for user in ids}
    rest = [_rows(table.where(~F.coalesce(F.col("user_id").isin(*ids), F.lit(False)))) for table in (history.read(), stored)]
    files = set(history.files())
    holding = {r[0] for r in history._scan(history.files()).where(F.col("user_id").isin(*ids)).select("_file").distinct().collect()}
    for expected in (want, dict.fromkeys(ids, (0, 0))):
        rows = jobs.erase_listeners(users, history, reports).collect()
        assert {r["user_id"]: tuple(r)[1:] for r in rows} == expected and len(rows) == len(ids)
        assert [_rows(history.read()), _rows(reports.read())] == rest
        assert len(files - set(history.files())) == len(holding)
