"""Find quoted license notices in documents by votes on diagonals.

Every run of ``gram`` words of a text that also stands in a notice is a hit. The place in the
text less the place in the notice is the hit's diagonal: a notice quoted word for word puts all
its hits on one. Words put in or left out move the rest to a neighbouring diagonal, so hits are
gathered in strips of diagonals, and a strip is judged by the words that text and notice share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.llm.license_texts import NOTICES, PHRASES
from tunelens.llm.texts import stored, text_lots

_BYTES_AT_ONCE = 4 << 20
#: Words of a notice for each word that a quote may shift.
_WORDS_A_SHIFT = 16

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_BYTE_VALUES = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class WordPlaces:
    """Where the words of some texts lie, with a hash of each.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z
    lower-cased. A word's hash is the difference of two sums over the whole data.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = b" ".join([b"", *texts, b""]).lower()
        signs = np.frombuffer(self.data, np.uint8)
        edges = np.flatnonzero(np.diff(_LETTERS[signs])) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        sums = np.cumsum(_BYTE_VALUES[signs] * _powers(_BASE, len(signs)), dtype=np.uint64)
        self.hashes = (sums[self.ends - 1] - sums[self.starts - 1]) * _powers(_INVERSE, len(signs))[self.starts]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self.starts, self.text_starts)

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.first)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first words of all runs of ``size`` words inside a text, and the runs' hashes."""
        last = np.repeat(self.first[1:], self.counts())
        at = np.flatnonzero(np.arange(len(last)) + size <= last)
        sums = np.full(len(at), size, np.uint64)
        for place in range(size):
            sums = sums * _STEP + self.hashes[at + place]
        return at, sums

    def words(self, at: int, size: int) -> str:
        """``size`` words from ``at`` on, joined by single spaces."""
        places = zip(self.starts[at : at + size].tolist(), self.ends[at : at + size].tolist(), strict=True)
        return b" ".join([self.data[start:end] for start, end in places]).decode()


def _notice_grams(notices: Sequence[tuple[str, str, bool]], gram: int) -> Iterator[tuple]:
    """One row for each run of words of each notice; a short notice is one run."""
    for notice, (label, text, phrase) in enumerate(notices):
        places = WordPlaces([text.encode()])
        count = int(places.counts()[0])
        size = min(gram, count)
        for at, value in zip(*places.grams(size), strict=True):
            yield int(value.view(np.int64)), places.words(int(at), size), size, int(at), notice, label, phrase, count


def _covered(places: str) -> Column:
    """How many words lie in the hits that begin at ``places``."""
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda at: F.sequence(at, at + F.col("size") - 1)))))


def scan_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    phrases: Iterable[tuple[str, str]] = PHRASES,
    notices: Iterable[tuple[str, str]] = NOTICES,
    gram: int = 3,
    least: float = 0.8,
) -> DataFrame:
    """Each row's key, its ``n_words`` and the ``spans`` that name or quote a license.

    ``phrases`` and ``notices`` are pairs of label and text, a few thousand words in all, as every
    task holds them. A phrase must stand word for word, and each place counts. A notice may be
    changed: ``score`` is the number of its words that the span has in runs of ``gram`` or more, by
    the length of the longer of the two, and must reach ``least``. A span has ``label``, ``phrase``
    (whether it is one), ``start`` (words from 0), ``length`` and ``score``; spans come in order of
    start. Where several long notices fit one place, the best does; equal ones are all given.

    A NULL or empty text has 0 words and no spans. Repeated rows stay and get the same result,
    other columns are not read, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    quoted = [(label, words, True) for label, words in phrases] + [(label, words, False) for label, words in notices]
    grams = list(_notice_grams(quoted, gram))
    known = {size: np.unique(np.array([row[0] for row in grams if row[2] == size], np.int64).view(np.uint64)) for size in {row[2] for row in grams}}
    hit = pa.struct([("hash", pa.int64()), ("gram", pa.string()), ("place", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_lots(batches, _BYTES_AT_ONCE):
            places = WordPlaces([value or b"" for value in batch["text"].cast(pa.binary()).to_pylist()])
            hits: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for size, hashes in known.items():
                at, values = places.grams(size)
                kept = np.flatnonzero(np.isin(values, hashes))
                rows = np.searchsorted(places.first, at[kept], "right") - 1
                for row, word, value in zip(rows.tolist(), at[kept].tolist(), values[kept].view(np.int64).tolist(), strict=True):
                    hits[row].append({"hash": value, "gram": places.words(word, size), "place": word - int(places.first[row])})
            columns = [batch["key"], batch["copy"], pa.array(places.counts(), pa.int64()), pa.array(hits, pa.list_(hit))]
            yield pa.RecordBatch.from_arrays(columns, [key, "copy", "n_words", "hits"])

    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = stored(
        rows.mapInArrow(find, f"`{key}` {kind}, copy bigint, n_words bigint, hits array<struct<hash:bigint,gram:string,place:bigint>>")
    ).withColumnRenamed(key, "key")

    names = "hash long, gram string, size int, notice_place long, notice int, label string, phrase boolean, notice_words long"
    known_places = spark.createDataFrame(grams, names)
    diagonal = F.col("place") - F.col("notice_place")
    shift = F.floor(F.col("notice_words") / _WORDS_A_SHIFT)
    strips = F.when(shift == 0, F.array(diagonal)).otherwise(
        F.array(F.floor(diagonal / (2 * shift)) * 2, F.floor((diagonal + shift) / (2 * shift)) * 2 + 1)
    )
    span = F.struct("start", "length", "label", "phrase", "score")
    length = F.array_max("places") + F.col("size") - F.array_min("places")
    middle = F.col("start") + F.floor(F.col("length") / 2)
    here = Window.partitionBy("key", "copy").orderBy(middle).rangeBetween(-_WORDS_A_SHIFT, _WORDS_A_SHIFT)
    spans = (
        found.where(F.size("hits") > 0)
        .dropDuplicates(["key", "copy"])
        .select("key", "copy", F.inline("hits"))
        .join(F.broadcast(known_places), ["hash", "gram"])
        .withColumn("strip", F.explode(strips))
        .groupBy("key", "copy", "notice", "label", "phrase", "size", "notice_words", "strip")
        .agg(F.collect_set("place").alias("places"), F.collect_set("notice_place").alias("notice_places"))
        .withColumn("start", F.array_min("places"))
        .withColumn("length", length)
        .withColumn("score", F.least(_covered("places"), _covered("notice_places")) / F.greatest("length", "notice_words"))
        .where(F.col("score") >= F.when(F.col("phrase"), 1.0).otherwise(least))
        .withColumn("best", F.max(F.when(shift > 0, F.col("score"))).over(here))
        .where((shift == 0) | (F.col("score") == F.col("best")))
        .groupBy("key", "copy")
        .agg(F.array_sort(F.collect_set(span)).alias("spans"))
    )
    spans = spans.select(F.col("key").alias("of_key"), F.col("copy").alias("of_copy"), "spans")
    same = F.col("key").eqNullSafe(F.col("of_key")) & (F.col("copy") == F.col("of_copy"))
    return found.join(spans, same, "left").select(F.col("key").alias(key), "n_words", F.coalesce("spans", F.array()).alias("spans"))
