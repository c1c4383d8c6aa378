"""A byte-context trie for prediction by partial matching, held in Spark tables.

A node is a byte string: its last byte is the predicted symbol, the bytes before it are its
context. Byte 0xFF never occurs in UTF-8, so it marks both the start and the end of a text. A
string is packed in an integer behind a leading one bit, which keeps lengths apart.

The code length of a byte depends on it and the ``order`` bytes before it alone. So it is worked
out once for each distinct string of ``order + 1`` bytes, from the counts of all of them: nothing
is left out, however rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.llm.texts import text_lots, words

END = 0xFF
_BYTES_AT_ONCE = 500_000
_GRAMS_AT_ONCE = 1_000_000


def coded(texts: pa.Array) -> list[bytes]:
    """The bytes that the model reads: the words of each text with one space between them."""
    return [b" ".join(words(text.as_py())) for text in texts]


def grams_of(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The packed ``order + 1`` bytes up to each byte and each end of the texts, and whose they are."""
    marks = bytes([END]) * order
    stream = np.frombuffer(marks.join([b"", *texts, b""]), np.uint8)
    packed = np.ones(len(stream) - order, np.uint64)
    for offset in range(order + 1):
        packed <<= np.uint64(8)
        packed |= stream[offset : offset + len(packed)]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    of = np.repeat(np.arange(len(texts)), sizes)
    # Each text is followed by ``order`` marks, of which only the first is coded.
    return packed[np.arange(len(of)) + of * (order - 1)], of


def _added_up(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``grams``, each with the sum of its counts."""
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.diff(grams, prepend=0))
    return grams[first], np.add.reduceat(counts[order], first) if len(first) else counts


def count_grams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """The counts of :func:`gram_counts` for a task's rows, added up in a bounded table; strings may come again."""
    grams, counts, more = np.empty(0, np.int64), np.empty(0, np.int64), 0
    for batch in text_lots(batches, _BYTES_AT_ONCE):
        found, of = grams_of(coded(batch["text"]), order)
        trains = batch["trains"].to_numpy(zero_copy_only=False)[of]
        keys = found.view(np.int64)
        known, times = np.unique(keys[trains], return_counts=True)
        others = np.unique(keys[~trains])
        grams, counts = np.concatenate([grams, known, others]), np.concatenate([counts, times, np.zeros_like(others)])
        more += len(known) + len(others)
        if more > _GRAMS_AT_ONCE:
            grams, counts = _added_up(grams, counts)
            more = 0
            if len(grams) > _GRAMS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "n"])
                grams, counts = grams[:0].copy(), counts[:0].copy()
    grams, counts = _added_up(grams, counts)
    yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "n"])


def gram_counts(texts: DataFrame, order: int) -> DataFrame:
    """Each distinct string of ``order + 1`` bytes in ``texts`` (text, trains): ``gram`` and ``n``.

    ``n`` counts the training texts. Strings that only other texts hold count 0.
    """
    counted = texts.select("text", "trains").mapInArrow(lambda batches: count_grams(batches, order), "gram long, n long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


def _suffix(string: str, size: int) -> Column:
    """The last ``size`` bytes of a packed string."""
    mark = 1 << 8 * size
    return F.col(string).bitwiseAND(F.lit(mark - 1)).bitwiseOR(F.lit(mark))


def _nodes(counts: DataFrame, order: int) -> DataFrame:
    """All strings of one to ``order + 1`` bytes that end in a trained byte: node, its context, ``n``.

    ``shorter`` is the node without its first byte (NULL for one byte).
    """
    level = counts.where("n > 0").select(F.col("gram").alias("node"), "n")
    nodes = None
    for size in range(order + 1, 0, -1):
        shorter = _suffix("node", size - 1) if size > 1 else F.lit(None).cast("long")
        rows = level.select("node", F.shiftright("node", 8).alias("context"), shorter.alias("shorter"), "n")
        nodes = rows if nodes is None else nodes.union(rows)
        level = level.groupBy(_suffix("node", size - 1).alias("node")).agg(F.sum("n").alias("n"))
    return nodes


def code_lengths(counts: DataFrame, order: int) -> DataFrame:
    """The log10 probability ``log10`` of the last byte of each ``gram`` after those before it.

    A context gives each symbol it has seen its count, and escape the number of such symbols and
    one more. A symbol it has not seen is looked for in the next shorter context, where the symbols
    seen in the longer one are excluded, as they would not have escaped. Bytes never seen at all
    share the last escape. ``counts`` are those of :func:`gram_counts`, best stored before.
    """
    trained = counts.where("n > 0").withColumn("context", F.shiftright("gram", 8))
    longest = trained.groupBy("context").agg(F.sum("n").alias("known"), F.count("*").alias("symbols"))
    seen = trained.join(longest, "context").select(
        "gram", "n", F.log10(F.col("n") / (F.col("known") + F.col("symbols") + 1)).alias("log10")
    )

    nodes = _nodes(counts, order).checkpoint()
    suffixes = F.array(*(F.struct(F.lit(size).alias("size"), _suffix("gram", size).alias("node")) for size in range(1, order + 2)))
    asked = counts.where("n = 0").select("gram", F.inline(suffixes)).withColumn("context", F.shiftright("node", 8))
    counted = nodes.select(F.col("node").alias("shorter"), F.col("n").alias("excluded"))
    contexts = (
        nodes.join(asked.select("context").distinct(), "context", "left_semi")
        .join(counted, "shorter", "left")
        .groupBy("context")
        .agg(F.sum("n").alias("known"), F.count("*").alias("symbols"), F.coalesce(F.sum("excluded"), F.lit(0)).alias("excluded"))
    )
    found = asked.join(contexts, "context", "left").join(nodes.select("node", "n"), "node", "left")
    facts = F.struct("n", "known", "symbols", "excluded")
    sizes = range(1, order + 2)
    steps = found.groupBy("gram").agg(*(F.max(F.when(F.col("size") == size, facts)).alias(f"of_{size}") for size in sizes))

    total, excluded, escaped = F.lit(0.0), F.lit(0), F.lit(True)
    for size in reversed(sizes):
        at = F.col(f"of_{size}")
        escape = at["symbols"] + 1
        share = F.coalesce(at["n"], escape) / (at["known"] - excluded + escape)
        total += F.when(escaped & at["known"].isNotNull(), F.log10(share)).otherwise(0.0)
        excluded, escaped = F.coalesce(at["excluded"], F.lit(0)), at["n"].isNull()
    others = F.greatest(F.lit(1), 256 - F.coalesce(F.col("of_1.symbols"), F.lit(0)))
    total -= F.when(escaped, F.log10(others)).otherwise(0.0)
    return seen.union(steps.select("gram", F.lit(0).cast("long"), total))
