"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.session import run_dir


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: runs free of ASCII white space, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, as :func:`words` has them, and how many each text has."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string())))
    flat, sizes = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    filled = pc.not_equal(flat, "")
    if not pc.all(filled, min_count=0).as_py():
        of = np.repeat(np.arange(len(sizes)), sizes)[filled.to_numpy(zero_copy_only=False)]
        flat, sizes = flat.filter(filled), np.bincount(of, minlength=len(sizes))
    return flat, sizes


def held_out(key: Column, folds: int) -> Column:
    """Whether a row is kept from training: one fold of its key's CRC-32."""
    return F.crc32(key.cast("string").cast("binary")) % folds == 0


def text_lots(batches: Iterable[pa.RecordBatch], bytes_at_once: int, column: str = "text") -> Iterable[pa.RecordBatch]:
    """The batches cut so that each holds about ``bytes_at_once`` of text, one row at least.

    Unlike a number of rows, this bounds memory whatever the lengths of the texts. The rows are
    copied: some Arrow text functions misread slices of a larger array. What Arrow has freed goes
    back to the system between them, or each Python worker would keep it.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        stops = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(stops, stops[start] + bytes_at_once, "right")) - 1)
            yield batch.take(pa.array(range(start, stop)))
            pa.default_memory_pool().release_unused()
            start = stop


def keyed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Only the key and the text (NULL: empty), under fixed names."""
    return docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))


_kept: dict[str, Any] = {}


def kept_in_worker(name: str, build: Callable[[], Any]) -> Any:
    """What ``build`` makes, kept under ``name`` for later tasks of the same Python worker; only the latest is kept."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = build()
    return _kept[name]


def free_worker() -> None:
    """Drop what earlier steps keep in this Python worker, as workers outlive the step they were started for."""
    if _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()


_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again.

    Unlike ``checkpoint()`` this also forgets what Spark has derived about the columns, which
    multiplies from round to round in iterative jobs until the driver runs out of memory.
    """
    path = run_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _made[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete what :func:`stored` wrote for ``tables``, once all that reads them is stored itself."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_made.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
