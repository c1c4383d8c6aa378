"""Score texts with a byte-level language model: prediction by partial matching.

A text is read as its words, A-Z lower-cased, with one space between them and an end mark. The
model codes it byte by byte, each in the longest context of up to ``order`` bytes that the
training texts know. Counts come from the whole training part of the corpus, and the model grows
with it: common strings are broadcast, and the rarer ones that a text needs meet it in a join.

A plain word-count model, whose vocabulary grows with the corpus, gives a score to compare with.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.key_index import KeyIndex
from tunelens.llm.ppm_trie import code_lengths, coded, gram_counts, grams_of
from tunelens.llm.texts import held_out, keyed_texts, text_lots, words

_FLUSH_WORDS = 400_000
_BYTES_AT_ONCE = 500_000


def word_counts(texts: DataFrame) -> DataFrame:
    """Each distinct word of ``texts`` (text, trains) with its count in the training texts.

    The empty word stands for the end of a text. Words that only other texts use count 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, others = Counter(), set()

        def rows() -> pa.RecordBatch:
            only = others - trained.keys()
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([*trained, *only], pa.binary()),
                    pa.array([*trained.values(), *[0] * len(only)], pa.int64()),
                ],
                ["word", "n"],
            )

        for batch in text_lots(batches, _BYTES_AT_ONCE):
            for text, trains in zip(batch["text"], batch["trains"].to_pylist(), strict=True):
                if trains:
                    trained.update(words(text.as_py()))
                    trained[b""] += 1
                else:
                    others.update(words(text.as_py()))
                    others.add(b"")
                if len(trained) + len(others) > _FLUSH_WORDS:
                    yield rows()
                    trained, others = Counter(), set()
        yield rows()

    counted = texts.mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _least_count(rows: DataFrame, most: int) -> int:
    """A count ``n`` that no more than ``most`` rows reach: 0 if there are no more, else a power of two."""
    sizes = rows.groupBy(F.length(F.bin("n")).alias("digits"), (F.col("n") > 0).alias("some")).count().collect()
    left, least = most, 2**63 - 1
    for size in sorted(sizes, reverse=True):
        left -= size["count"]
        if left < 0:
            break
        least = 2 ** (size["digits"] - 1) if size["some"] else 0
    return least


def score_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    folds: int = 10,
    order: int = 5,
    common_bits: int = 20,
    common_gram_bits: int = 22,
) -> DataFrame:
    """Score every text under a model learnt from all texts but one fold of the keys.

    Returns, per row of ``docs``: the key, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (a word-count
    model with 0.1 added to each count) and ``score``, both log10 probabilities.

    Words that make up one in ``2**common_bits`` of all trained tokens are at most that
    many. They are broadcast with the ``2**common_gram_bits`` most frequent byte strings at most,
    and added up where the text is read. The others of each document meet their values in a join,
    so both numbers change the work but not the scores. A NULL text is empty and has only its end. Rows
    that share a key (an integer) add up to one row; an empty table gives no rows.
    """
    rows = keyed_texts(docs, key, text).withColumn("trains", ~F.coalesce(held_out(F.col("key"), folds), F.lit(False)))
    spark = docs.sparkSession
    vocabulary = word_counts(rows).checkpoint()
    total, distinct = vocabulary.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    weighed = vocabulary.withColumn("base", F.log10((F.col("n") + 0.1) / (total + 0.1 * (distinct + 1))))
    least = max(1.0, total / 2**common_bits)
    common = weighed.where(F.col("n") >= least).toArrow()
    shared = spark.sparkContext.broadcast(dict(zip(common["word"].to_pylist(), common["base"].to_pylist(), strict=True)))
    counts = gram_counts(rows, order).checkpoint()
    lengths = code_lengths(counts, order).checkpoint()
    often = _least_count(lengths, 2**common_gram_bits)
    frequent = lengths.where(F.col("n") >= often).select("gram", "log10").toArrow()
    index = KeyIndex(frequent["gram"].to_numpy().view(np.uint64))
    grams = spark.sparkContext.broadcast((index, frequent["log10"].to_numpy()))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each rarer word or byte string of a text, and one with the sums of its common ones.

        The latter stands under a space and the text's key, byte strings under a space and
        their bytes behind the leading one: no word holds a space, so the three never meet in the
        join, and all such rows spread over all partitions.
        """
        known = shared.value
        index, values = grams.value
        for batch in text_lots(batches, _BYTES_AT_ONCE):
            keys, of = grams_of(coded(batch["text"]), order)
            place = index.find(keys)
            there = place >= 0
            scores = np.bincount(of[there], values[place[there]], batch.num_rows).tolist()
            ids = batch["row"].to_pylist()
            out: list[tuple] = []
            for row, value, score in zip(ids, batch["text"], scores, strict=True):
                found = Counter(words(value.as_py()))
                found[b""] = 1
                n, base = 0, 0.0
                for word, times in found.items():
                    if word in known:
                        n, base = n + times, base + times * known[word]
                    else:
                        out.append((row, word, times, None, None))
                out.append((row, b" %d" % (row or 0), n, base, score))
            kinds = [pa.int64(), pa.binary(), pa.int64(), pa.float64(), pa.float64()]
            names = ["row", "word", "times", "sum_base", "score"]
            arrays = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names)
            rare = np.flatnonzero(~there)
            if len(rare):
                named = keys[rare].astype(">u8").view(np.uint8).reshape(-1, 8)
                named[:, 0] = ord(" ")
                terms = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8), len(rare), [None, pa.py_buffer(named)])
                none = pa.nulls(len(rare))
                arrays = [batch["row"].take(pa.array(of[rare])), terms, none, none, none]
                yield pa.RecordBatch.from_arrays([a.cast(k) for a, k in zip(arrays, kinds, strict=True)], names)

    terms = rows.select(F.col("key").cast("long").alias("row"), "text").mapInArrow(
        add_up, "row long, word binary, times long, sum_base double, score double"
    )
    packed = F.unhex(F.concat(F.lit("20"), F.lpad(F.hex("gram"), 14, "0")))
    rare_grams = lengths.where(F.col("n") < often).select(packed.alias("word"), F.lit(None), F.lit(None), "log10")
    rare = weighed.where(F.col("n") < least).select("word", "n", "base", F.lit(None).cast("double").alias("log10")).union(rare_grams)
    seen = F.col("sum_base").isNotNull() | (F.col("n") > 0)
    return (
        terms.join(rare, "word", "left")
        .groupBy("row")
        .agg(
            F.sum("times").alias("n_tokens"),
            F.sum(F.when(seen, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.coalesce("sum_base", F.col("times") * F.col("base"))).alias("base_score"),
            F.sum(F.coalesce("score", "log10")).alias("score"),
        )
        .select(
            F.col("row").alias(key),
            F.coalesce(held_out(F.col("row"), folds), F.lit(False)).alias("held_out"),
            "n_tokens",
            "n_known",
            F.lit(total).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )
    )
