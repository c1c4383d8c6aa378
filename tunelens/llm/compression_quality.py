"""Classify text quality by compression.

One zstandard dictionary is trained on good text and one on bad text. A text that the bad
dictionary packs tighter looks bad. The size difference over the size sum, and the share of
the text's bytes that is left (endlessly repeated text packs to almost nothing under either
dictionary), go into a logistic model whose output is the calibrated score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.texts import free_worker, held_out, keyed_texts

#: Texts are packed in blocks of so many bytes, or a long text would outgrow the dictionary.
BLOCK = 1000
_LEVEL = 3
_BLOCKS_PER_LABEL = 8000
_LEAST_BLOCKS = 10


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the weights of (1, size difference, log of the share left)."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def features(self, texts: list[str | None]) -> np.ndarray:
        """A row (1, size difference, log of the share left) for each text."""
        packers = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=_LEVEL)
            plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            packers.append(zstandard.ZstdCompressor(level=_LEVEL, dict_data=dictionary, **plain).compress)
        rows = np.ones((len(texts), 3))
        for row, text in zip(rows, texts, strict=True):
            data = (text or "").encode("utf-8", "replace")
            blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)] or [b""]
            good, bad = (sum(len(pack(block)) for block in blocks) for pack in packers)
            row[1:] = (good - bad) / (good + bad), np.log((good + bad + 40) / (2 * len(data) + 40))
        return rows

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """For each text the probability that it is good."""
        return 1 / (1 + np.exp(-self.features(texts) @ np.array(self.weights)))


def _dictionary(blocks: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the blocks themselves where they are too few to train on."""
    if len(blocks) >= _LEAST_BLOCKS:
        try:
            return zstandard.train_dictionary(size, blocks).as_bytes()
        except zstandard.ZstdError:
            pass
    return b"".join(blocks)[-size:]


def _logistic(features: np.ndarray, good: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method with a light ridge."""
    weights, ridge = np.zeros(3), np.diag([1e-6, 1e-3, 1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (good - p) - ridge @ weights
        weights += np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + ridge, slope)
    return tuple(map(float, weights))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    folds: int = 5,
    rows_per_label: int = 6000,
    dictionary_bytes: int = 112_640,
) -> CompressionClassifier:
    """Train on labelled rows (1 good, 0 bad) outside the held-out fold of the keys.

    At most ``rows_per_label`` rows of each label are used, chosen by a hash of the key;
    half of them train the dictionaries and half the calibration. Without rows of both
    labels every text scores the share of good labels (0.5 without any label).
    """
    usable = labels.select(F.col(key).alias("key"), F.col(label).alias("good")).where(
        F.col("key").isNotNull() & ~held_out(F.col("key"), folds)
    )
    order = F.xxhash64("key")
    chosen = [usable.where(F.col("good") == value).orderBy(order, "key").limit(rows_per_label) for value in (1, 0)]
    sample = (
        keyed_texts(docs, key, text)
        .join(F.broadcast(chosen[0].union(chosen[1])), "key")
        .withColumn("calibrates", F.xxhash64("key", F.lit(1)) % 2 == 0)
        .checkpoint()
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for good, value in zip(batch["good"], batch["text"], strict=True):
                data = value.as_py().encode("utf-8", "replace")
                blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
                if blocks:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([good.as_py()] * len(blocks), pa.int32()), pa.array(blocks)], ["good", "block"]
                    )

    blocks = sample.where("not calibrates").select("good", "text").mapInArrow(cut, "good int, block binary").distinct()
    good, bad = (
        _dictionary(
            [r[0] for r in blocks.where(F.col("good") == value).orderBy(F.xxhash64("block"), "block").select("block").limit(_BLOCKS_PER_LABEL).collect()],
            dictionary_bytes,
        )
        for value in (1, 0)
    )
    model = CompressionClassifier(good, bad)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = model.features(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["good"].cast(pa.int32()), pa.array(features[:, 1]), pa.array(features[:, 2])], ["good", "difference", "left"]
            )

    rows = (
        sample.where("calibrates")
        .select("good", "text")
        .mapInArrow(measure, "good int, difference double, left double")
        .toPandas()
    )
    target = rows["good"].to_numpy(float)
    if not good or not bad or len(np.unique(target)) < 2:
        share = (sample.agg(F.avg("good")).first()[0] + 1e-3) / (1 + 2e-3) if sample.take(1) else 0.5
        return CompressionClassifier(good, bad, (float(np.log(share / (1 - share))), 0.0, 0.0))
    features = np.column_stack([np.ones(len(rows)), rows["difference"], rows["left"]])
    return CompressionClassifier(good, bad, _logistic(features, target))


def score_quality(
    docs: DataFrame, model: CompressionClassifier, key: str = "doc_id", text: str = "text", least: float = 0.3
) -> DataFrame:
    """Score every whole text: the key, ``score`` (0 to 1) and ``predicted`` (1: good).

    A NULL text scores as an empty one; repeated rows stay; no other column is read.
    """
    rows = keyed_texts(docs, key, text)
    kind = rows.schema["key"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch["text"].to_pylist())
            predicted = pa.array((scores >= least).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(scores), predicted], [key, "score", "predicted"])

    return rows.mapInArrow(score, f"`{key}` {kind}, score double, predicted int")


def keep_good(docs: DataFrame, model: CompressionClassifier, text: str = "text", least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        free_worker()
        return pd.Series(model.scores(texts.tolist()))

    return docs.where(score(F.col(text)) >= least)
