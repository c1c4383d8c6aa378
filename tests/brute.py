"""Plain-Python statements of the message and mood rules, for brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FEATURES = ("valence", "energy", "danceability", "acousticness", "instrumentalness", "speechiness")
PLAIN = re.compile(r"[0-9]+(\.[0-9]+)?")


def gt(x, v):
    if x is None:
        return False
    return True if math.isnan(x) else x > v


def lt(x, v):
    if x is None:
        return False
    return False if math.isnan(x) else x < v


def between(x, lo, hi):
    if x is None or math.isnan(x):
        return False
    return lo <= x <= hi


def mood(f: dict) -> str:
    v, e, d = f.get("valence"), f.get("energy"), f.get("danceability")
    a, i, s = f.get("acousticness"), f.get("instrumentalness"), f.get("speechiness")
    if gt(d, 0.7) and gt(e, 0.7):
        return "Dance"
    if gt(v, 0.6) and gt(e, 0.5):
        return "Happy"
    if lt(v, 0.3) and lt(e, 0.4):
        return "Sad"
    if gt(a, 0.6) and gt(i, 0.5):
        return "Chill"
    if gt(s, 0.66):
        return "Rap"
    if gt(a, 0.7) and lt(e, 0.4):
        return "Calm"
    if between(v, 0.3, 0.6) and gt(a, 0.5) and lt(e, 0.5):
        return "Dreamy"
    return "Mixed"


def json_object(raw: bytes | None):
    """The decoded object of a message value, or None when it is not one."""
    if raw is None:
        return None
    try:
        obj = json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def as_double(x):
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def as_long(x):
    return x if isinstance(x, int) and not isinstance(x, bool) else None


def as_text(x):
    if isinstance(x, str):
        return x
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return str(x)
    return None


def play_fields(raw) -> dict:
    obj = json_object(raw) or {}
    out = {k: as_text(obj.get(k)) if isinstance(obj.get(k), str) else None for k in ("user_id", "track_id", "track_name")}
    for k in FEATURES:
        out[k] = as_double(obj.get(k))
    out["duration_ms"] = as_long(obj.get("duration_ms"))
    out["timestamp"] = as_text(obj.get("timestamp"))
    return out


def epoch_text(ts):
    if ts is None or not PLAIN.fullmatch(ts):
        return None
    secs = int(ts.split(".")[0])
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs)
