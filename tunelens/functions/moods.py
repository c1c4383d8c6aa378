"""The mood classifier: an ordered rule table over six audio features.

The first rule that holds gives the mood; a track that meets none is ``Mixed``.
Comparisons follow Spark SQL semantics, which are the ones the rules are defined by:
a NULL feature fails only the tests that read it, NaN is larger than every number
(so it passes ``>`` and fails ``<`` and the Dreamy range), and values outside 0..1 are
not checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURES = (
    "valence",
    "energy",
    "danceability",
    "acousticness",
    "instrumentalness",
    "speechiness",
)

# The mood rules, in priority order: (mood, [(feature, operator, threshold), ...]).
# All tests of a rule must hold. Dreamy's valence range includes both ends.
MOOD_RULES = (
    ("Dance", (("danceability", ">", 0.7), ("energy", ">", 0.7))),
    ("Happy", (("valence", ">", 0.6), ("energy", ">", 0.5))),
    ("Sad", (("valence", "<", 0.3), ("energy", "<", 0.4))),
    ("Chill", (("acousticness", ">", 0.6), ("instrumentalness", ">", 0.5))),
    ("Rap", (("speechiness", ">", 0.66),)),
    ("Calm", (("acousticness", ">", 0.7), ("energy", "<", 0.4))),
    (
        "Dreamy",
        (
            ("valence", ">=", 0.3),
            ("valence", "<=", 0.6),
            ("acousticness", ">", 0.5),
            ("energy", "<", 0.5),
        ),
    ),
)
FALLBACK_MOOD = "Mixed"

# Every mood the classifier can return, in rule order.
MOODS = tuple(name for name, _ in MOOD_RULES) + (FALLBACK_MOOD,)

_OPS = {
    ">": lambda c, v: c > v,
    "<": lambda c, v: c < v,
    ">=": lambda c, v: c >= v,
    "<=": lambda c, v: c <= v,
}


def _rule_condition(tests, columns) -> Column:
    cond = None
    for feature, op, threshold in tests:
        test = _OPS[op](columns[feature], F.lit(threshold))
        cond = test if cond is None else cond & test
    return cond


def mood_column(**overrides: Column | str) -> Column:
    """The mood of each row as one CASE WHEN column, folded from ``MOOD_RULES``.

    Features are read from the columns of the same name unless a keyword gives another
    column, e.g. ``mood_column(valence="f.valence")``. The expression stays inside
    whole-stage codegen; no Python runs per row.
    """
    columns = {}
    for name in FEATURES:
        source = overrides.get(name, name)
        columns[name] = F.col(source) if isinstance(source, str) else source
    expr = None
    for mood, tests in MOOD_RULES:
        cond = _rule_condition(tests, columns)
        expr = F.when(cond, F.lit(mood)) if expr is None else expr.when(cond, F.lit(mood))
    return expr.otherwise(F.lit(FALLBACK_MOOD))


def with_mood(df, name: str = "mood", **overrides):
    """Append the mood column to ``df``."""
    return df.withColumn(name, mood_column(**overrides))
