"""Prepare training documents: filter, deduplicate, decontaminate and tokenize.

Each stage works on what the one before it kept. Stages are written as Parquet under the
session's checkpoint folder, so a lost executor costs only the tasks it ran.

A NULL or empty text is judged as an empty one: it is near to no other document, holds no
benchmark item and gets no token ids (NULL text: NULL). Rows without an id pass the stage on near
duplicates; of rows that share one, that stage keeps the first text. Empty tables give no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tunelens.llm import benchmark_leaks, byte_bpe, compression_quality, shingle_join
from tunelens.session import run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier, trained on the labelled ones, does not reject."""
    model = compression_quality.train_classifier(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return compression_quality.keep_good(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return shingle_join.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_leaks.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def add_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their byte-level BPE ids in ``token_ids``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return byte_bpe.with_token_ids(docs, byte_bpe.parse_ranks(file.read()))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", add_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
