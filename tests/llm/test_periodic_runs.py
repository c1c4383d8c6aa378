"""Repeated stretches against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.rows import frame, odd_texts
from tunelens.llm.periodic_runs import collapse_runs


def plain_runs(words: list[str], periods: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """All runs by trying each period: the longest stretches in which words that far apart agree."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // periods + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at + period == len(words) or words[at] != words[at + period]:
                length = at - start + period
                if length >= max(least, periods * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted((*run, period) for run, period in found.items())


def _texts() -> list[str]:
    """Random words of few kinds, with stretches repeated inside one another; made up for the test."""
    pick, texts = random.Random(5), []
    for number in range(300):
        words = [pick.choice("abc"[: 1 + number % 3]) for _ in range(pick.randrange(60))]
        for _ in range(pick.randrange(4)):
            at, size = pick.randrange(len(words) + 1), pick.randrange(1, 12)
            words[at:at] = words[at : at + size] * pick.randrange(2, 9)
        texts.append(" ".join(words))
    return texts


def test_runs_equal_a_search_of_all_periods(spark):
    texts = dict(enumerate(_texts()))
    rows = {r["doc_id"]: r for r in collapse_runs(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    several = 0
    for key, text in texts.items():
        words = text.split()
        runs = plain_runs(words)
        several += len(runs) > 1
        assert [tuple(run) for run in rows[key]["runs"]] == runs, text
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        assert rows[key]["collapsed"] == " ".join(np.array(words, object)[kept])
    assert several > 50


def test_odd_texts_and_rows(spark):
    texts = odd_texts() | {10: "ha " * 50_000, None: "a b " * 4}
    docs = frame(spark, texts)
    rows = collapse_runs(docs.union(docs)).collect()
    assert len(rows) == 2 * len(texts)
    by_key = {r["doc_id"]: r for r in rows}
    assert all(by_key[key]["runs"] == [] and by_key[key]["collapsed"] == "" for key in (1, 2, 3))
    assert [tuple(run) for run in by_key[10]["runs"]] == [(0, 50_000, 1)] and by_key[10]["collapsed"] == "ha"
    assert [tuple(run) for run in by_key[None]["runs"]] == [(0, 8, 2)] and by_key[None]["collapsed"] == "a b"
    assert collapse_runs(docs.limit(0)).count() == 0
