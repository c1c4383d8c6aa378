"""Find benchmark items in documents, also with some words changed, added or left out.

An item that may have ``k`` of its words edited is cut into ``k + 1`` pieces. An edit touches one
piece at most, so every copy within the budget holds at least one piece unchanged. Places where
a document has a piece are candidates, and the edit distance in words around them decides. No
copy within the budget is missed, however long the item is and whatever the edits are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.key_index import KeyIndex
from tunelens.llm.texts import free_worker, keyed_texts, split_words, text_lots, words

#: Bytes of text that are searched at once.
_TEXT_AT_ONCE = 1 << 20
_PLACES_AT_ONCE = 1_000_000
_CELLS_AT_ONCE = 1_000_000
_PRIME = 1_000_003


def _sequence_keys(stream: np.ndarray, size: int) -> np.ndarray:
    """A number for the ``size`` words from each place on; equal words have equal numbers."""
    keys = np.zeros(max(0, len(stream) - size + 1), np.int64)
    for offset in range(size):
        keys = keys * _PRIME + stream[offset : offset + len(keys)] + 2
    return keys.view(np.uint64)


def edits_from(items: np.ndarray, regions: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each region holds the item in the same row with at most ``most`` edits.

    Returns the rows that do and, for each place of their regions, the least edit distance
    between the item and any words from that place on.
    """
    rows, items, regions = np.arange(len(items)), items[:, ::-1], regions[:, ::-1]
    steps = np.arange(regions.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(rows), len(steps)), np.int32)
    for i in range(items.shape[1]):
        new = costs + 1
        np.minimum(new[:, 1:], costs[:, :-1] + (regions != items[:, i : i + 1]), out=new[:, 1:])
        costs = np.minimum.accumulate(new - steps, axis=1) + steps
        near = costs.min(axis=1) <= most
        if not near.all():
            rows, items, regions, costs = rows[near], items[near], regions[near], costs[near]
    return rows, costs[:, :0:-1]


class LeakFinder:
    """Searches texts for items given as pairs of item id and text; ids may repeat or be missing.

    ``edit_share`` (below 1) of an item's words may be edited. Items under ``least_words`` words
    are found only word for word, as ordinary text would hold much that is like them.
    """

    def __init__(self, items: Iterable[tuple[int | None, str | None]], edit_share: float = 0.2, least_words: int = 8) -> None:
        split = [(item, found) for item, text in items if (found := words(text))]
        vocabulary = sorted({word for _, found in split for word in found})
        number = {word: place for place, word in enumerate(vocabulary)}
        self.vocabulary = pa.array([w.decode("utf-8", "replace") for w in vocabulary], pa.large_string())
        self.ids = [item for item, _ in split]
        self.items = [np.array([number[w] for w in found]) for _, found in split]
        self.sizes = np.array([len(x) for x in self.items], np.int64)
        self.edits = np.array([int(n * edit_share) if n >= least_words else 0 for n in self.sizes.tolist()], np.int64)
        self.pieces = {}
        piece_sizes = self.sizes // (self.edits + 1)
        for size in np.unique(piece_sizes).tolist():
            own = np.flatnonzero(piece_sizes == size)
            of = np.repeat(own, self.edits[own] + 1)
            offsets = np.concatenate([np.arange(self.edits[item] + 1) * size for item in own])
            keys = np.concatenate([_sequence_keys(self.items[item], size)[:: size][: self.edits[item] + 1] for item in own])
            order = np.argsort(keys, kind="stable")
            distinct, first, times = np.unique(keys[order], return_index=True, return_counts=True)
            self.pieces[size] = KeyIndex(distinct), first, times, of[order], offsets[order]

    def _candidates(self, stream: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Distinct rows of text, item and stretch: where an item may start, in steps of its edits."""
        found = [np.zeros((0, 3), np.int64)]
        for size, (index, first, times, of, offsets) in self.pieces.items():
            piece = index.find(_sequence_keys(stream, size))
            places = np.flatnonzero(piece >= 0)
            piece = piece[places]
            sums = np.cumsum(times[piece])
            cuts = np.searchsorted(sums, np.arange(_PLACES_AT_ONCE, sums[-1] if len(sums) else 0, _PLACES_AT_ONCE))
            for own, at in zip(np.split(piece, cuts), np.split(places, cuts), strict=True):
                n = times[own]
                entry = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
                item, at = of[entry], np.repeat(at, n)
                stretch = (at - offsets[entry]) // (self.edits[item] + 1)
                found.append(np.unique(np.stack([np.searchsorted(stops, at, "right"), item, stretch], 1), axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int]]:
        """(place of the text, item id, edits, first word) of each item that a text holds."""
        flat, sizes = split_words(texts)
        found = pc.index_in(flat, value_set=self.vocabulary)
        stream = pc.fill_null(found, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        stops = np.cumsum(sizes)
        candidates = self._candidates(stream, stops)
        lengths = self.sizes[candidates[:, 1]]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for n in np.unique(lengths).tolist():
            own = candidates[lengths == n]
            edits = int(self.edits[own[0, 1]])
            width = n + 3 * edits
            for part in np.array_split(own, -(-len(own) * width // _CELLS_AT_ONCE)):
                text, item = part[:, 0], part[:, 1]
                places = (part[:, 2] * (edits + 1) - edits)[:, None] + np.arange(width)
                inside = (places >= (stops - sizes)[text][:, None]) & (places < stops[text][:, None])
                regions = np.where(inside, stream[np.where(inside, places, 0)], -1)
                rows, costs = edits_from(np.stack([self.items[i] for i in item]), regions, edits)
                for row, cost in zip(rows.tolist(), costs, strict=True):
                    # Some best copy starts with a word of the item: one before it would be an edit for nothing.
                    starts = (cost == cost.min()) & np.isin(regions[row], self.items[item[row]][: edits + 1])
                    start = int(places[row, np.argmax(starts)] - (stops - sizes)[text[row]])
                    key = int(text[row]), int(item[row])
                    best[key] = min(best.get(key, (n, 0)), (int(cost.min()), start))
        return [(text, self.ids[item], *where) for (text, item), where in sorted(best.items())]


def _finders(benchmark: DataFrame, key: str, text: str, words_at_once: int, **options) -> list[LeakFinder]:
    """Searchers for all items, each for a part of the benchmark of bounded size."""
    rows = keyed_texts(benchmark, key, text).where("text != ''").distinct()
    sizes = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)), F.count("*")).first()
    parts = max(1, -(-sizes[0] // (6 * words_at_once)))
    found = []
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("key", "text"), F.lit(parts)) == part).orderBy("key", "text").collect()
        found.append(LeakFinder([(row["key"], row["text"]) for row in own], **options))
    return found


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    words_at_once: int = 1_000_000,
    **options,
) -> DataFrame:
    """Each document and benchmark item that it holds: both ids, ``edits`` and ``at_word``.

    ``edits`` is the edit distance in words at the best place, which starts at word
    ``at_word`` of the document. Options go to :class:`LeakFinder`. The benchmark is sent to
    the executors in parts of about ``words_at_once`` words, one search for each. NULL and
    empty texts hold nothing; repeated documents appear repeatedly; an item id given with
    several texts has a row for each of them that a document holds.
    """
    rows = keyed_texts(docs, key, text)
    kind = rows.schema["key"].dataType.simpleString()
    result = None
    for finder in _finders(benchmark, item_key, item_text, words_at_once, **options):
        shared = docs.sparkSession.sparkContext.broadcast(finder)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_lots(batches, _TEXT_AT_ONCE):
                found = shared.value.find(batch["text"])
                if found:
                    text_at, items, edits, at = (pa.array(column, pa.int64()) for column in zip(*found, strict=True))
                    columns = [batch["key"].take(text_at), items, edits, at]
                    yield pa.RecordBatch.from_arrays(columns, [key, item_key, "edits", "at_word"])

        part = rows.mapInArrow(search, f"`{key}` {kind}, `{item_key}` long, edits long, at_word long")
        result = part if result is None else result.unionByName(part)
    return result


def _holds_item(shared: Broadcast):
    """A column function: whether a text holds an item of a broadcast searcher."""

    @F.pandas_udf("boolean")
    def holds(texts: pd.Series) -> pd.Series:
        free_worker()
        held, start = np.zeros(len(texts), bool), 0
        rows = pa.RecordBatch.from_arrays([pa.array(texts.fillna(""), pa.large_string())], ["text"])
        for part in text_lots([rows], _TEXT_AT_ONCE):
            held[[start + place for place, *_ in shared.value.find(part["text"])]] = True
            start += part.num_rows
        return pd.Series(held)

    return holds


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text", **options
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    for finder in _finders(benchmark, item_key, item_text, 1_000_000, **options):
        docs = docs.where(~_holds_item(docs.sparkSession.sparkContext.broadcast(finder))(F.col(text)))
    return docs
