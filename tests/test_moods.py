"""The mood rules on hand-built feature rows: bounds, precedence, NULL and NaN."""

from __future__ import annotations

import pytest

from tests import brute
from tunelens.functions.moods import MOODS, mood_column

NAN = float("nan")

# Made-up feature rows at the rule bounds: (valence, energy, danceability, acousticness,
# instrumentalness, speechiness, expected mood).
CASES = [
    (0.8, 0.8, 0.8, 0.9, 0.9, 0.9, "Dance"),
    (0.8, 0.8, 0.7, 0.1, 0.1, 0.1, "Happy"),
    (0.5, 0.7, 0.8, 0.1, 0.1, 0.1, "Mixed"),
    (0.6, 0.6, 0.1, 0.1, 0.1, 0.1, "Mixed"),
    (0.8, 0.5, 0.1, 0.1, 0.1, 0.1, "Mixed"),
    (0.2, 0.3, 0.1, 0.9, 0.9, 0.9, "Sad"),
    (0.3, 0.3, 0.1, 0.1, 0.1, 0.1, "Mixed"),
    (0.2, 0.4, 0.1, 0.8, 0.1, 0.1, "Mixed"),
    (0.5, 0.3, 0.1, 0.8, 0.6, 0.9, "Chill"),
    (0.5, 0.6, 0.1, 0.6, 0.9, 0.1, "Mixed"),
    (0.5, 0.3, 0.1, 0.8, 0.1, 0.67, "Rap"),
    (0.5, 0.3, 0.1, 0.8, 0.5, 0.66, "Calm"),
    (0.3, 0.3, 0.1, 0.7, 0.1, 0.1, "Dreamy"),
    (0.6, 0.45, 0.1, 0.55, 0.1, 0.1, "Dreamy"),
    (0.5, 0.45, 0.1, 0.5, 0.1, 0.1, "Mixed"),
    (0.5, 0.5, 0.1, 0.55, 0.1, 0.1, "Mixed"),
    (None, None, None, None, None, None, "Mixed"),
    (0.9, None, 0.9, 0.1, 0.1, 0.9, "Rap"),
    (0.1, NAN, NAN, 0.1, 0.1, 0.1, "Dance"),
    (-1.0, -1.0, 5.0, 0.1, 0.1, 0.1, "Sad"),
    (NAN, 0.3, 0.1, 0.1, 0.1, 0.1, "Mixed"),
    (0.45, 0.2, 0.1, NAN, 0.1, 0.1, "Calm"),
    (0.45, 0.2, 0.1, NAN, 0.6, 0.1, "Chill"),
]

SCHEMA = ", ".join(f"{c} double" for c in brute.FEATURES) + ", expected string"


def test_rule_table(spark):
    df = spark.createDataFrame(CASES, SCHEMA)
    got = [(r.expected, r.mood) for r in df.withColumn("mood", mood_column()).collect()]
    assert all(e == m for e, m in got), got


@pytest.mark.parametrize("case", CASES)
def test_brute_rules_agree(case):
    *features, expected = case
    assert brute.mood(dict(zip(brute.FEATURES, features))) == expected


def test_moods_in_rule_order():
    assert MOODS == ("Dance", "Happy", "Sad", "Chill", "Rap", "Calm", "Dreamy", "Mixed")


from hypothesis import given, settings
from hypothesis import strategies as st

_VALUES = st.one_of(
    st.none(),
    st.just(NAN),
    st.sampled_from([0.0, 0.3, 0.4, 0.5, 0.6, 0.66, 0.7, 1.0, -1.0, 5.0]),
    st.floats(min_value=-2.0, max_value=2.0, allow_nan=False),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(*[_VALUES] * 6), min_size=1, max_size=40))
def test_rules_match_plain_python_on_random_rows(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in brute.FEATURES))
    got = [r.mood for r in df.withColumn("mood", mood_column()).collect()]
    want = [brute.mood(dict(zip(brute.FEATURES, row))) for row in rows]
    assert got == want
