"""Token ids in Parquet files that a trainer can read selectively.

Documents lie in key order over numbered shards. Ids are a list column with dictionary
encoding (ids below 2**16 take at most two bytes); the other columns are delta encoded.
Row groups and pages have set sizes, and pages carry an index, so a reader can fetch the
counts without the ids, or the ids of some documents only.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tunelens.llm.texts import keyed_texts, text_lots

_BYTES_AT_ONCE = 4 << 20
_WORDS_AT_ONCE = 10_000
_KEPT_BYTES = 100 << 20
_BYTES_A_WORD = 100
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: A letter and the mark behind it.
_MARKED = r"([A-Za-zß-öø-ÿ])([!-&(-/:-@\[-`{-~])"


class WordIds:
    """The ids of words met so far, for a tokenizer that drops white space and never reaches across it.

    Few words of a text are new, so each is encoded once. Where the tokenizer ignores case, or always
    parts a letter from a mark behind it, words are told apart only beyond that, so that still
    fewer are new: "End." needs no entry beside "end" and ".". The table starts anew when it holds
    ``_KEPT_BYTES``; then only the words of the texts at hand stay.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        plain = all(token.special for token in self.tokenizer.get_added_tokens_decoder().values())
        self.ignores_case = plain and normalizer is not None and normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        self.parts_marks = plain and splitter is not None and all(
            splitter.pre_tokenize_str(f"a{mark}{behind}")[0][1] == (0, 1) for mark in _MARKS for behind in ("", "a", "1")
        )
        self.forget()

    def forget(self) -> None:
        """Empty the table."""
        self.places: dict[str, int] = {}
        self.ids, self.stops, self.held = array("i"), array("q", [0]), 0

    def learn(self, words: list[str]) -> None:
        """Encode the words that the table lacks."""
        new = [word for word in words if word not in self.places]
        if self.held > _KEPT_BYTES:
            self.forget()
            new = words
        for start in range(0, len(new), _WORDS_AT_ONCE):
            lot = new[start : start + _WORDS_AT_ONCE]
            for word, encoded in zip(lot, self.tokenizer.encode_batch_fast(lot, add_special_tokens=False), strict=True):
                self.places[word] = len(self.places)
                self.ids.extend(encoded.ids)
                self.stops.append(len(self.ids))
            self.held += sum(map(len, lot)) + _BYTES_A_WORD * len(lot)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and end."""
        texts = texts.cast(pa.large_string())
        if self.ignores_case:
            texts = pc.ascii_lower(texts)
        if self.parts_marks:
            texts = pc.replace_substring_regex(texts, _MARKED, r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self.learn(distinct)
        place = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))
        stops = np.frombuffer(self.stops, np.int64)
        word = words.indices.to_numpy(zero_copy_only=False)
        firsts, sizes = stops[place][word], (stops[place + 1] - stops[place])[word]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(firsts - ends[:-1], sizes) + np.arange(ends[-1])
        ids = np.frombuffer(self.ids, np.int32)[at] if len(at) else np.empty(0, np.int32)
        return ids, ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


_BUILT: dict[str, WordIds] = {}


def _worker_words(tokenizer_json: str) -> WordIds:
    """The word table of a tokenizer, kept for the life of a Python worker.

    A task has one core, so the tokenizer starts no threads of its own, unless the environment says otherwise.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if tokenizer_json not in _BUILT:
        _BUILT.clear()
        _BUILT[tokenizer_json] = WordIds(tokenizer_json)
    return _BUILT[tokenizer_json]


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, ``n_tokens`` and ``ids``: the text's ids and then ``end_id``.

    ``tokenizer_json`` is the content of a tokenizer file whose rules split at white space
    and drop it. A NULL text is empty and has the end id alone.
    """
    rows = keyed_texts(docs, key, text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _worker_words(tokenizer_json)
        for batch in text_lots(batches, _BYTES_AT_ONCE):
            flat, offsets = words.encode(batch["text"])
            ids = np.insert(flat, offsets[1:], end_id).astype(np.int32)
            offsets = offsets + np.arange(len(offsets))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(np.diff(offsets)), lists], [key, "n_tokens", "ids"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{key}` {kind}, n_tokens long, ids array<int>")


def write_token_files(
    docs: DataFrame,
    tokenizer_json: str,
    path: str,
    shards: int,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 1,
    row_group_bytes: int = 64 << 20,
    page_bytes: int = 1 << 20,
) -> None:
    """Tokenize documents and write them in key order as ``shards`` files of about as many rows.

    Texts are dealt to their shards first: finding the ranges runs all steps before it twice.
    """
    dealt = docs.select(key, text).repartitionByRange(shards, key)
    (
        tokenize(dealt, tokenizer_json, end_id, key, text)
        .sortWithinPartitions(key, "n_tokens")
        .withColumn("shard", F.spark_partition_id())
        .write.option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#ids.list.element", "true")
        .option("parquet.dictionary.page.size", str(1 << 20))
        .option("parquet.block.size", str(row_group_bytes))
        .option("parquet.page.size", str(page_bytes))
        .option("compression", "zstd")
        .parquet(path)
    )


def read_checksums(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Read token files back: for each document its ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. Shards add up on their own; only
    their totals, read without the ids, meet in one place. ``ids_crc32`` is the CRC-32 of the
    ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            data = memoryview(lists.flatten().to_numpy(zero_copy_only=False).astype("<i4")).cast("B")
            stops = np.concatenate([[0], np.cumsum(batch["n_tokens"].to_numpy())]) * 4
            sums = [zlib.crc32(data[a:b]) for a, b in zip(stops[:-1].tolist(), stops[1:].tolist(), strict=True)]
            columns = [batch["shard"], batch["key"], batch["n_tokens"], pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["shard", key, "n_tokens", "ids_crc32"])

    kind = files.schema[key].dataType.simpleString()
    checked = files.select("shard", F.col(key).alias("key"), "n_tokens", "ids").mapInArrow(
        check, f"shard int, `{key}` {kind}, n_tokens long, ids_crc32 long"
    )
    within = Window.partitionBy("shard").orderBy(key, "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return checked.join(F.broadcast(offsets), "shard").select(key, start.alias("start"), "n_tokens", "ids_crc32")
