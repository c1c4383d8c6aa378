"""Python workers outlive the steps that use them, so what a step keeps there can be dropped."""

import tracemalloc
import weakref

import pandas as pd
import pyarrow as pa

from tests.llm.rows import prose
from tunelens.llm import benchmark_leaks, byte_bpe
from tunelens.llm.ppm_trie import count_grams
from tunelens.llm.texts import free_worker


def _encoder(spark):
    ranks = {bytes([b]): b for b in range(256)}
    return weakref.ref(byte_bpe.worker_encoder("made up", spark.sparkContext.broadcast(ranks)))


def test_later_steps_can_free_the_encoder_of_a_worker(spark):
    encoder = _encoder(spark)
    assert encoder() is not None
    free_worker()
    assert encoder() is None


def test_the_search_for_benchmark_items_frees_the_encoder(spark):
    encoder = _encoder(spark)
    assert encoder() is not None
    finder = benchmark_leaks.LeakFinder([(1, "one two three")])
    holds = benchmark_leaks._holds_item(spark.sparkContext.broadcast(finder)).func
    assert holds(pd.Series(["zero one two three", None, "one two"])).tolist() == [True, False, False]
    assert encoder() is None


def test_counting_byte_strings_takes_bounded_memory():
    texts = pa.array([prose(seed, 2000) for seed in range(50)] * 10)
    batch = pa.RecordBatch.from_arrays([texts, pa.array([True] * len(texts))], ["text", "trains"])
    tracemalloc.start()
    counted = sum(sum(rows["n"].to_pylist()) for rows in count_grams(iter([batch]), 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == sum(len(text.as_py()) + 1 for text in texts)
    assert peak < 60 << 20
