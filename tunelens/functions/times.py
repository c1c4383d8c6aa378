"""Time handling in UTC, independent of the caller's session time zone.

Three forms of time appear in the listening data: epoch seconds as text on the play
topic, ``yyyy-MM-dd HH:mm:ss`` UTC text in the history and update messages, and real
timestamps in the stored tables. The helpers here convert between them without reading
``spark.sql.session.timeZone``, so a job gives the same rows whatever zone the session
uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HISTORY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_PY_FORMAT = "%Y-%m-%d %H:%M:%S"
# A plain decimal number: digits with an optional fraction, no sign or exponent.
PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?$"
# Largest epoch second that a timestamp can hold, which counts microseconds in 64 bits.
_MAX_EPOCH_SECOND = (2**63 - 1) // 10**6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_datetime(value: str | dt.datetime) -> dt.datetime:
    """A naive UTC datetime from ``yyyy-MM-dd HH:mm:ss`` text or a datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return dt.datetime.strptime(value, _PY_FORMAT)


def history_text(value: str | dt.datetime) -> str:
    """A UTC time as history text; history text sorts in time order."""
    return as_datetime(value).strftime(_PY_FORMAT)


def utc_literal(value: str | dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time."""
    return F.to_timestamp(F.lit(history_text(value) + "+0000"), HISTORY_TIME_FORMAT + "Z")


def parse_history_time(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` UTC text strictly; any other form gives NULL."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit("+0000")), F.lit(HISTORY_TIME_FORMAT + "Z"))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time (TIMESTAMP_NTZ) of an instant.

    Built from the instant's microseconds since the epoch, so it never passes through
    the session's local time, which is ambiguous when clocks are turned back.
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def utc_text(ts: Column | str) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` UTC text."""
    return F.date_format(utc_wall_clock(ts), HISTORY_TIME_FORMAT)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day (0..23) of an instant."""
    return F.hour(utc_wall_clock(ts))


def utc_hour_start(ts: Column | str) -> Column:
    """The instant at the start of the UTC hour holding ``ts``."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def monday_on_or_before(d: Column | str) -> Column:
    """The Monday on or before a date (weeks run Monday to Monday)."""
    d = _col(d)
    # dayofweek: Sunday=1 .. Saturday=7, so Monday is 2.
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def next_monday(ts: Column | str) -> Column:
    """The first Monday 00:00 UTC after an instant."""
    week, first_monday = 7 * 86400, 4 * 86400
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs - F.lit(first_monday), F.lit(week)) + week)


def epoch_text_seconds(c: Column | str) -> Column:
    """Whole epoch seconds of plain-number text (fraction truncated), else NULL."""
    c = _col(c)
    secs = F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("bigint")
    ok = c.rlike(PLAIN_NUMBER) & (secs <= F.lit(_MAX_EPOCH_SECOND))
    return F.when(ok, secs)


def epoch_text_time(c: Column | str) -> Column:
    """The instant of plain-number epoch-seconds text, else NULL."""
    return F.timestamp_seconds(epoch_text_seconds(c))


def epoch_text_to_history_text(c: Column | str) -> Column:
    """Epoch-seconds text to ``yyyy-MM-dd HH:mm:ss`` UTC text; NULL if not a number."""
    return utc_text(epoch_text_time(c))


def instant_to_epoch_text(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC of an instant, rounded down, as text."""
    return F.unix_seconds(_col(ts)).cast("string")


def recent_window(as_of: str | dt.datetime, days: int = 7) -> tuple[str, str]:
    """The history-text bounds ``[as_of - days, as_of)`` of a reporting window."""
    end = as_datetime(as_of)
    return history_text(end - dt.timedelta(days=days)), history_text(end)
