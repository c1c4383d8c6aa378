"""Group spelling variants: each word leads to a much more frequent one that differs by one letter.

Words are matched by asymmetric chunks. A word is cut into two disjoint chunks; one edit damages
one of them and leaves the other whole, where it was or shifted by one. The damaged chunk is cut
in two again in the same way, so three quarters of the word stay. The other word gives the pieces
that stand at those places, and equal pieces bring both together. Then the letters are compared.

One chunk alone would bring together all words of a length with the same first half, which grows
with the square of the vocabulary; three quarters in common leave few words to compare.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.llm.texts import stored, text_lots

#: Letters of western European words.
LETTERS = "[A-Za-zÀ-ÿ]+"
_CHUNKS = 4
_BYTES_AT_ONCE = 8 << 20


def count_words(docs: DataFrame, text: str = "text", letters: str = LETTERS, least_length: int = 1) -> DataFrame:
    """How often each ``word`` occurs in all texts (``n``), A-Z lower-cased; NULL texts have none."""
    find = re.compile(letters).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_lots(batches, _BYTES_AT_ONCE):
            counts: Counter[str] = Counter()
            for value in batch["text"].to_pylist():
                if value:
                    counts.update(find(value.encode("utf-8", "replace").lower().decode()))
            words = [word for word in counts if len(word) >= least_length]
            numbers = pa.array([counts[word] for word in words], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), numbers], ["word", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _pieces(word: str, length: Column, shift: Column) -> Column:
    """What stays of a word of ``length`` when one of its chunks is damaged, one entry a chunk.

    Read from ``word``, which is longer by ``shift``: what follows the damage has moved so far.
    """
    cuts = [F.floor(length * part / _CHUNKS).cast("int") for part in range(_CHUNKS + 1)]
    kept = []
    for chunk in range(_CHUNKS):
        after = F.substring(F.col(word), cuts[chunk + 1] + shift + 1, length)
        kept.append(F.struct(length.alias("length"), F.lit(chunk).alias("chunk"), F.substring(F.col(word), F.lit(1), cuts[chunk]).alias("before"), after.alias("after")))
    return F.array(*kept)


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of words (``word``, ``near``) that differ by one letter, in both directions.

    One letter is inserted, deleted or replaced. ``near_n`` is the count of the near word.

    The pieces are merged in sorted order, as they take many times the space of the stored words
    by whose size Spark would judge whether to send them all through the driver.
    """
    sized = counts.select("word", "n", F.char_length("word").alias("size"))
    one = sized.select("word", "n", F.explode(_pieces("word", F.col("size"), F.lit(0))).alias("piece"))
    same = _pieces("word", F.col("size"), F.lit(0))
    longer = _pieces("word", F.col("size") - 1, F.lit(1))
    other = sized.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("size").alias("near_size"), F.explode(F.concat(same, longer)).alias("piece")
    )
    once = (F.char_length("word") < F.col("near_size")) | (F.col("word") < F.col("near"))
    pairs = (
        one.join(other.hint("merge"), "piece")
        .where(once & (F.levenshtein("word", "near", 1) == 1))
        .select("word", "n", "near", "near_n")
        .dropDuplicates(["word", "near"])
    )
    back = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.union(back).select("word", "near", "near_n")


def group_variants(counts: DataFrame, times: int = 2) -> DataFrame:
    """Each word's ``form`` and the ``root`` that forms lead to.

    ``counts`` holds distinct words (``word``) and how often they occur (``n``). The form is the
    near word that occurs most often (ties: the first in code-point order), if it occurs ``times``
    as often as the word at least, else NULL; ``form_n`` is its count. ``root`` is the last word
    that forms lead to, the word itself if it has none. ``n_near`` counts the near words. A NULL
    word is left out, and an empty table gives no rows.

    Counts rise at least ``times``-fold (2 or more) from form to form, so the way to a root is
    short; each round doubles how far a word has looked along it.
    """
    counts = counts.where("word is not null").select("word", "n")
    best = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rare"), "near")).alias("best")
    )
    much_more = -F.col("best.rare") >= times * F.col("n")
    found = stored(
        counts.join(best.hint("merge"), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(much_more, F.col("best.near")).alias("form"),
            F.when(much_more, -F.col("best.rare")).alias("form_n"),
        )
    )
    leads = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(leads.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        leads = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(leads.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
