"""Byte-level BPE encoding and decoding with a ranked vocabulary.

Waiting merges stand in one bucket per merge rank, each a set of places in a linked list of
text parts. A bitmap marks the ranks whose bucket holds something and a second bitmap the
words of the first, so the next rank is found from two lowest set bits. A merge relinks its
neighbours only; what it outdates stays in the buckets and is skipped when it comes up.

Many pieces of text share one queue, as merges never cross from one to another: a bucket is
taken as a whole, for all pieces and all places in a very long piece.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.key_index import KeyIndex
from tunelens.llm.texts import kept_in_worker, keyed_texts, text_lots

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: A single space between two other characters always begins a piece.
_CHUNKS = re.compile(r"(?<=[^\s\x1c-\x1f])(?= [^\s\x1c-\x1f])").split
_KEPT_BYTES = 100 << 20
_BYTES_A_CHUNK = 200
_CACHED_CHARS = 64
_CHARS_AT_ONCE = 4 << 20


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a base64 token and its rank on each line."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines.splitlines() if line.strip())
    }


class RankQueue:
    """Places by merge rank, lowest rank first."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.bitmaps: dict[int, int] = {}
        self.summary = 0

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
        for rank, start, stop in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
            if rank in self.buckets:
                self.buckets[rank].append(places[start:stop])
                continue
            self.buckets[rank] = [places[start:stop]]
            word = rank >> 8
            self.bitmaps[word] = self.bitmaps.get(word, 0) | 1 << (rank & 255)
            self.summary |= 1 << word

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its places, stale ones included."""
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.bitmaps[word]
        self.bitmaps[word] = bits & (bits - 1)
        if not self.bitmaps[word]:
            self.summary &= self.summary - 1
        rank = (word << 8) + (bits & -bits).bit_length() - 1
        places = self.buckets.pop(rank)
        return rank, np.concatenate(places) if len(places) > 1 else places[0]


class ByteBpe:
    """Encodes and decodes by a vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.cache: dict[str, bytes] = {}
        self.held = 0
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            (ranks[token[:cut]] << 32) + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = KeyIndex(np.fromiter(pairs, np.uint64, len(pairs)))
        self.merged = np.array([*pairs.values(), -1], np.int64)

    def merge(self, pieces: list[bytes], leftmost_only: bool = False) -> list[np.ndarray]:
        """The ids of each piece: the lowest rank merges first, in a rank the leftmost.

        Merging a whole bucket equals that order unless a merge opens a lower rank, which
        ranks not learnt in merge order could do; such pieces are done again with only
        their leftmost place taken at a time.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        size, stops = int(lengths.sum()), np.cumsum(lengths)
        piece_of = np.repeat(np.arange(len(pieces)), lengths)
        token = np.append(self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)], 0)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[stops - 1] = size
        before[stops - lengths] = size
        waits, gone = np.full(size + 1, -1), np.zeros(size + 1, bool)
        queue, again, rank = RankQueue(), [], -1

        def offer(places: np.ndarray) -> None:
            """Queue the merge of each part with the next one, where the vocabulary has it."""
            follows = after[places]
            keys = (token[places] << 32) + token[follows]
            ranks = self.merged[self.pairs.find(keys.view(np.uint64))]
            ranks[follows == size] = -1
            waits[places] = ranks
            there = ranks >= 0
            if there.any():
                queue.push(ranks[there], places[there])
                if not leftmost_only and (lower := ranks[there] < rank).any():
                    again.append(piece_of[places[there][lower]])

        offer(np.arange(size))
        while queue.summary:
            rank, places = queue.pop()
            places = np.sort(places[waits[places] == rank])
            if not len(places):
                continue
            if leftmost_only:
                first = np.append(True, np.diff(piece_of[places]) > 0)
                if not first.all():
                    queue.push(np.full((~first).sum(), rank), places[~first])
                places = places[first]
            elif len(places) > 1:
                chained = np.append(False, after[places[:-1]] == places[1:])
                if chained.any():
                    number = np.arange(len(places))
                    places = places[(number - np.maximum.accumulate(np.where(chained, 0, number))) % 2 == 0]
            middle = after[places]
            after[places] = follows = after[middle]
            before[follows] = places
            token[places], waits[middle], gone[middle] = rank, -1, True
            left = before[places]
            offer(np.concatenate([places, left[(left < size) & ~np.isin(left, places)]]))
        kept = ~gone[:size]
        ids = np.split(token[:size][kept], np.cumsum(np.bincount(piece_of[kept], minlength=len(pieces)))[:-1])
        if again:
            redo = np.unique(np.concatenate(again))
            for place, fixed in zip(redo, self.merge([pieces[i] for i in redo], True), strict=True):
                ids[place] = fixed
        return ids

    def encode_pieces(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """The packed ids of distinct pieces; a piece that is a token stays whole."""
        packed, rest = {}, []
        for piece in pieces:
            if (rank := self.ranks.get(piece)) is None:
                rest.append(piece)
            else:
                packed[piece] = rank.to_bytes(4, "little")
        if rest:
            packed.update(zip(rest, (ids.astype("<u4").tobytes() for ids in self.merge(rest)), strict=True))
        return packed

    def encode_texts(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers, found for a few texts at a time."""
        start, chars = 0, 0
        for place, text in enumerate(texts):
            chars += len(text)
            if chars >= _CHARS_AT_ONCE or place + 1 == len(texts):
                yield from self.encode_together(texts[start : place + 1])
                start, chars = place + 1, 0

    def encode_together(self, texts: list[str]) -> list[bytes]:
        """Each text's packed ids.

        Texts are cut into chunks at single spaces; each distinct chunk is encoded once, and
        the ids of short ones are remembered for later texts. A chunk is known by its words
        without the space before it, or by its whole text and a space behind.
        """
        keys = [text.split(" ") for text in texts]
        for chunks in keys:
            chunks[0] += " "
        new = set().union(*keys).difference(self.cache)
        uneven = {key for key in new if key[-1:] != " " and (not key or key != key.strip())}
        if uneven:
            for place, text in enumerate(texts):
                if not uneven.isdisjoint(keys[place]):
                    keys[place] = [chunk + " " for chunk in _CHUNKS(text)]
            new = set().union(*keys).difference(self.cache)
        parts = {
            key: [p.encode("utf-8", "replace") for p in self.split(key[:-1] if key[-1] == " " else " " + key)]
            for key in new
        }
        pieces = self.encode_pieces({piece for part in parts.values() for piece in part})
        fresh = {key: b"".join([pieces[p] for p in part]) for key, part in parts.items()}
        if self.held > _KEPT_BYTES:
            fresh.update((c, self.cache[c]) for part in keys for c in part if c in self.cache)
            self.cache, self.held = {}, 0
        self.cache.update(fresh)
        self.held += _BYTES_A_CHUNK * len(fresh)
        encoded = [b"".join(map(self.cache.__getitem__, part)) for part in keys]
        for key in fresh:
            if len(key) > _CACHED_CHARS:
                del self.cache[key]
        return encoded

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def worker_encoder(name: str, shared: Broadcast) -> ByteBpe:
    """The encoder of a broadcast vocabulary, built once in each Python worker."""
    return kept_in_worker(name, lambda: ByteBpe(shared.value))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns, per row: the key, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded bytes). A NULL text is
    empty and has no tokens; repeated rows stay, and an empty table gives no rows.
    """
    rows = keyed_texts(docs, key, text)
    name, shared = uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_encoder(name, shared)
        for batch in text_lots(batches, _CHARS_AT_ONCE):
            ids = list(bpe.encode_texts(batch["text"].to_pylist()))
            columns = [
                batch["key"],
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def with_token_ids(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", name: str = "token_ids") -> DataFrame:
    """``docs`` with each text's ids in a last column, an array (NULL text: NULL)."""
    worker, shared = uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def ids(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = worker_encoder(worker, shared)
        for texts in parts:
            rows = pa.RecordBatch.from_arrays([texts.fill_null("")], ["text"])
            for lot in text_lots([rows], _CHARS_AT_ONCE):
                packed = list(bpe.encode_texts(lot["text"].to_pylist()))
                stops = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int32)
                yield pa.ListArray.from_arrays(stops, np.frombuffer(b"".join(packed), "<i4"))

    return docs.withColumn(name, F.when(F.col(text).isNotNull(), ids(F.col(text))))
