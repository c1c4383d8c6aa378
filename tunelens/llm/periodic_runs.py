"""Find stretches of text that repeat with a fixed period, and cut them to one period.

A run of period p that begins at word i makes the suffixes at i and i + p agree up to the end
of the run, and unlike words stand before them: they are a maximal pair. So all runs are found
among the maximal pairs whose distance is short against the words they share.

Suffixes that share words form a tree of intervals in the suffix array. It is built from the
longest shared beginnings down; each interval lists its positions in text order, with the class
of the word to their left. When two intervals join, every position of the smaller one looks for
a partner of another class in the larger. Occurrences so close that they overlap by two thirds
lie at even distances, and all but the first follow the same word, so one look to each side is
enough, however often a stretch repeats.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tunelens.llm.texts import keyed_texts, text_lots

_BYTES_AT_ONCE = 4 << 20
_FEW = 8


def _refine(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split groups of suffixes by a second key: their order, new ranks, and who is not alone.

    A rank is the place of a group's first suffix in the suffix array.
    """
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    old = np.append(True, first[1:] != first[:-1])
    new = old | np.append(True, second[1:] != second[:-1])
    place = np.arange(len(order))
    rank = first + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(old, place, 0))
    return order, rank, ~new | np.append(~new[1:], False)


def shared_beginnings(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the suffix array that share at least ``least`` words: both and how many.

    Ranks by 1, 2, 4, ... words are kept, so that shared lengths are read off from the longest
    power down. Suffixes that are already unlike all others drop out of the sorting. The last
    word must occur once only.
    """
    at, levels = np.arange(len(words)), []
    first, second = np.zeros(len(words), np.int64), words
    rank, reach = np.zeros(len(words), np.int32), 1
    while len(at):
        order, ranks, shared = _refine(first, second)
        at = at[order]
        rank = rank.copy()
        rank[at] = ranks
        levels.append(rank)
        at = at[shared]
        first, second = rank[at].astype(np.int64), rank[np.minimum(at + reach, len(words) - 1)]
        reach *= 2
    suffixes = np.empty(len(words), np.int64)
    suffixes[rank] = np.arange(len(words))
    long = levels[min(len(levels) - 1, least.bit_length() - 1)][suffixes]
    place = np.flatnonzero(long[1:] == long[:-1])
    one, other, length = suffixes[place], suffixes[place + 1], np.zeros(len(place), np.int64)
    for power in reversed(range(len(levels))):
        length += (levels[power][one + length] == levels[power][other + length]).astype(np.int64) << power
    enough = length >= least
    return one[enough], other[enough], length[enough]


def find_runs(words: np.ndarray, least_periods: int, least_words: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) of ``words``, in order of start and period.

    The first and the last word must occur once only.
    """
    periods = least_periods - 1
    least = min(max(periods * period, least_words - period) for period in range(1, least_words + 1))
    one, other, shared = shared_beginnings(words, least)
    order = np.argsort(-shared, kind="stable")
    left = {p: w for ends in (one, other) for p, w in zip(ends.tolist(), words[ends - 1].tolist(), strict=True)}
    lists = {p: [p] for p in left}
    found: dict[tuple[int, int], int] = {}
    for a, b, length in zip(one[order].tolist(), other[order].tolist(), shared[order].tolist(), strict=True):
        small, large = lists[a], lists[b]
        if len(small) > len(large):
            small, large = large, small
        reach = length // periods
        for place in small:
            pairs = []
            before, after = bisect_left(large, place - reach), bisect_right(large, place)
            if before < after:
                pairs.append((large[before], place))
            if after < len(large) and large[after] <= place + reach:
                pairs.append((place, large[after]))
            for start, again in pairs:
                period = again - start
                if left[start] != left[again] and length + period >= least_words:
                    run = (start, length + period)
                    found[run] = min(period, found.get(run, period))
        if len(small) <= _FEW:
            for place in small:
                insort(large, place)
        else:
            large += small
            large.sort()
        for place in small:
            lists[place] = large
    return sorted((start, length, period) for (start, length), period in found.items())


def _runs_of_texts(texts: list[list[bytes]], least_periods: int, least_words: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, found for all texts together: no two texts have a word in common."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + 1) - sizes
    stream = np.zeros(int(sizes.sum()) + len(texts) + 1, np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = np.arange(len(text)) + text + 1
    stream[inside] = np.fromiter((hash(word) for words in texts for word in words), np.int64, len(text))
    stream[inside] ^= (text + 1) * np.int64(0x5851F42D4C957F2D)
    ends = np.append(starts - 1, len(stream) - 1)
    stream[ends] = np.random.default_rng(len(ends)).integers(-(2**63), 2**63 - 1, len(ends))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(stream, least_periods, least_words):
        place = int(np.searchsorted(starts, start, "right")) - 1
        runs[place].append((start - int(starts[place]), length, period))
    return runs


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without what any run repeats after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[place] for place in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def collapse_runs(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_periods: int = 4, least_words: int = 6
) -> DataFrame:
    """Each row's key, its ``runs`` and its ``collapsed`` text.

    Words are what ASCII white space separates, numbered from 0. A run is a longest stretch of
    words in which those one period apart are equal; it has ``least_periods`` of its smallest
    period and ``least_words`` words at least. ``runs`` holds ``start``, ``length`` and ``period``
    in order of start and period. ``collapsed`` keeps the first period of every run and all words
    outside, joined by single spaces.

    A NULL, empty or blank text has no runs and an empty ``collapsed``; repeated rows stay, other
    columns are not read, and an empty table gives no rows. Words are compared by 64-bit hashes.
    """
    rows = keyed_texts(docs, key, text)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_lots(batches, _BYTES_AT_ONCE):
            texts = [value.encode("utf-8", "replace").split() for value in batch["text"].to_pylist()]
            runs = _runs_of_texts(texts, least_periods, least_words)
            short = [_collapse(*pair).decode() for pair in zip(texts, runs, strict=True)]
            named = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in found] for found in runs]
            columns = [batch["key"], pa.array(named, pa.list_(run)), pa.array(short, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [key, "runs", "collapsed"])

    kind = rows.schema["key"].dataType.simpleString()
    runs = "array<struct<start:bigint,length:bigint,period:bigint>>"
    return rows.mapInArrow(collapse, f"`{key}` {kind}, runs {runs}, collapsed string")
