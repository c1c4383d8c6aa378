"""The chained stages: each decision takes effect, and clean documents stay."""

from __future__ import annotations

import os

import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import prose
from tunelens.llm.byte_bpe import SPLIT_PATTERN, parse_ranks


def _copy(spark, source, folder, extra):
    """The tables of ``source`` with more documents; those are made up for the test."""
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    documents = spark.read.parquet(f"{source}/documents.parquet")
    rows = [(key, text, "en", "made", len(text or "")) for key, text in extra]
    documents.union(spark.createDataFrame(rows, documents.schema)).write.parquet(f"{folder}/documents.parquet")


def test_planted_documents(spark, sf001, tmp_path):
    labelled = spark.read.parquet(f"{sf001}/labels.parquet").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    good, other = (r["text"] for r in labelled.where("quality = 1 and n_chars > 1500").orderBy("doc_id").limit(2).collect())
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").orderBy("item_id").first()["text"]
    sentences = good.split(".")
    clean = ".".join(sentences[::-1])
    near = clean.split(" ")
    near[len(near) // 2] = "changed"
    extra = [(10**6, clean), (10**6 + 1, clean), (10**6 + 2, " ".join(near)), (10**6 + 3, f"{'.'.join(other.split('.')[::-1])} {item}")]
    _copy(spark, sf001, str(tmp_path), extra + [(10**6 + 4, None), (10**6 + 5, prose(1, 1))])
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 10**6 in rows and not rows.keys() & {10**6 + 1, 10**6 + 2, 10**6 + 3}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(file.read()), special_tokens={})
    for row in rows.values():
        assert row["token_ids"] == (None if row["text"] is None else library.encode_ordinary(row["text"]))
    texts = [row["text"] for row in rows.values() if row["text"]]
    assert len(texts) == len(set(texts))


def test_odd_and_empty_tables(spark, odd, tmp_path):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    rows = corpus_pipeline.run(spark, odd)
    assert rows.columns == [*documents.columns, "token_ids"]
    assert rows.where("doc_id is not null").groupBy("doc_id").count().where(F.col("count") > 1).isEmpty()
    for name in ("labels", "benchmark", "documents"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
