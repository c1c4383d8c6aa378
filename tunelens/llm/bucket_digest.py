"""Fingerprints of texts from how often hashed byte triplets fall in each of some buckets.

A digest holds, for every bucket, in which quarter of the text's bucket counts its own count
lies, and the text's length on a log scale. Digests of texts with common parts differ in few
buckets, by a score that cannot exceed a bound.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.texts import keyed_texts

BUCKETS = 1024
_LENGTH_STEP = 1.1
#: A triplet's bucket is the exclusive or of one entry for each of its bytes.
_TABLES = np.random.default_rng(20).integers(0, BUCKETS, (3, 256)).astype(np.uint16)
_QUARTERS = [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]
_CODES_PER_BYTE = np.array([64, 16, 4, 1], np.uint8)


def bucket_counts(data: bytes) -> np.ndarray:
    """How many of the three-byte strings in ``data`` fall in each bucket."""
    if len(data) < 3:
        return np.zeros(BUCKETS, np.int64)
    first, second, third = _TABLES[:, np.frombuffer(data, np.uint8)]
    return np.bincount(first[:-2] ^ second[1:-1] ^ third[2:], minlength=BUCKETS)


def digest(text: str) -> str:
    """The fingerprint in hexadecimal: one byte for the length, two bits for each bucket."""
    data = text.encode("utf-8", "replace")
    counts = bucket_counts(data)
    quarter = np.zeros(BUCKETS, np.uint8)
    for cut in np.partition(counts, _QUARTERS)[_QUARTERS]:
        quarter += counts > cut
    length = min(255, round(math.log(len(data) + 1, _LENGTH_STEP)))
    packed = (quarter.reshape(-1, 4) * _CODES_PER_BYTE).sum(1, dtype=np.uint8)
    return f"{length:02x}{packed.tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """From 0 to 1: 1 for equal digests, less for each quarter that buckets lie apart.

    The length counts as much as a hundredth of the buckets.
    """
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (one, other))
    apart = sum(np.abs((a[1:] >> s & 3).astype(np.int8) - (b[1:] >> s & 3).astype(np.int8)).sum() for s in (0, 2, 4, 6))
    length = abs(int(a[0]) - int(b[0])) / 255
    return float(1 - (apart / (3 * BUCKETS) + 0.01 * length) / 1.01)


def _in_key_order(rows: DataFrame, blocks: int) -> DataFrame:
    """``rows`` in key order, each block of neighbours in one partition, with its successor.

    Keys are cut into blocks at their quantiles. The first row of each block is lent to the
    block before it (that of the first block to the last one), where it sorts last.
    """
    keys = rows.select("key")
    shares = [i / blocks for i in range(1, blocks)]
    cuts = sorted(set(keys.approxQuantile("key", shares, 0.2 / blocks))) if shares else []

    @F.pandas_udf("int")
    def block(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(float), "right"))

    firsts = keys.groupBy(block("key").alias("block")).agg(F.min("key").alias("key")).orderBy("block").collect()
    before = {row["key"]: firsts[place - 1]["block"] for place, row in enumerate(firsts)}
    lent = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))[F.col("key")] if before else F.lit(None)
    own = F.struct(F.col("block"), F.lit(False).alias("lent"))
    places = F.when(lent.isNull(), F.array(own)).otherwise(F.array(own, F.struct(lent.alias("block"), F.lit(True).alias("lent"))))
    return (
        rows.withColumn("block", block("key"))
        .select("key", "text", F.explode(places).alias("at"))
        .select("at.block", "at.lent", "key", "text")
        .repartition("block")
        .sortWithinPartitions("block", "lent", "key", F.xxhash64("text"))
    )


def fingerprint_edits(docs: DataFrame, key: str = "doc_id", text: str = "text", blocks: int | None = None) -> DataFrame:
    """Fingerprint every text and an edited copy, whose second half comes from the next text.

    The edited copy replaces the last ``n_chars // 2`` code points by the first as many (or
    all) of the text with the next higher key; after the last comes the first. Returns the key,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``, the likeness to the edited copy and to the next text.

    Keys are integers. A NULL text is empty and a NULL key comes first;
    rows with equal keys follow each other by their texts. ``blocks`` is the number of key
    ranges worked on separately, by default four for each shuffle partition.
    """
    blocks = blocks or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = keyed_texts(docs, key, text).withColumn("key", F.col("key").cast("long"))
    none = -(2**63)
    ordered = _in_key_order(rows.withColumn("key", F.coalesce("key", F.lit(none))), blocks)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for block, lent, own, value in zip(*(batch[c] for c in ("block", "lent", "key", "text")), strict=True):
                here = block.as_py(), own.as_py(), value.as_py(), digest(value.as_py()), lent.as_py()
                if last and last[0] == here[0] and not last[4]:
                    half = len(last[2]) // 2
                    edited = last[2][: len(last[2]) - half] + here[2][:half]
                    print_ = digest(edited)
                    out.append(
                        (
                            None if last[1] == none else last[1],
                            len(last[2]),
                            hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                            last[3],
                            print_,
                            likeness(last[3], print_),
                            likeness(last[3], here[3]),
                        )
                    )
                last = here
            if out:
                names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in out], schema=schema)

    schema = pa.schema(
        [(key, pa.int64()), ("n_chars", pa.int64())]
        + [(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
        + [(c, pa.float64()) for c in ("near_edited", "near_next")]
    )
    return ordered.mapInArrow(
        compare,
        f"`{key}` long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
