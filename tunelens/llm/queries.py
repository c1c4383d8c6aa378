"""Corpus jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm import (
    benchmark_leaks,
    bucket_digest,
    byte_bpe,
    chat_perspectives,
    compression_quality,
    license_scan,
    line_blocks,
    periodic_runs,
    ppm_scoring,
    shingle_join,
    spelling_variants,
    token_files,
    url_rules,
)
from tunelens.llm.texts import held_out, stored
from tunelens.session import run_dir

#: Pages under these hosts and paths are taken or left.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str, folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability under a byte-context model of the corpus."""
    return ppm_scoring.score_documents(_table(spark, data_dir, "documents"))


def token_file_checksums(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents into files under the checkpoint folder and check what they hold."""
    tokenizer = _tokenizer_file("word_bpe_49k.json", tokenizer_dir).decode()
    path = run_dir(spark, "tokens")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    token_files.write_token_files(_table(spark, data_dir, "documents"), tokenizer, path, shards)
    return token_files.read_checksums(spark, path)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the host and path rules allow."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def chat_perspectives_per_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers as the assistant."""
    return chat_perspectives.rotate_perspectives(_table(spark, data_dir, "conversations"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, learnt from the labelled documents."""
    documents = _table(spark, data_dir, "documents")
    model = compression_quality.train_classifier(documents, _table(spark, data_dir, "labels"))
    scored = compression_quality.score_quality(documents, model)
    out = F.coalesce(held_out(F.col("doc_id"), 5), F.lit(False))
    return scored.select("doc_id", out.alias("held_out"), "score", "predicted")


def byte_bpe_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's byte-level BPE ids and the text they decode to, as digests."""
    ranks = byte_bpe.parse_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return byte_bpe.encode_texts(_table(spark, data_dir, "documents"), ranks)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return benchmark_leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's article text."""
    return line_blocks.extract_pages(_table(spark, data_dir, "pages"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and how near it is to an edited copy and to the next one."""
    return bucket_digest.fingerprint_edits(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of documents with similar word shingles."""
    return shingle_join.link_documents(_table(spark, data_dir, "documents"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Each document's repeated stretches: the one with most periods, and digests of them all.

    Without a run the columns of the first are NULL. Lengths are words; ``exponent_milli`` is
    a thousand times length by period. Runs tie by start, then period.
    """
    found = periodic_runs.collapse_runs(documents)
    order = "struct(-(r.length / r.period) as exponent, r.start as start, r.period as period, r.length as length)"
    first = F.expr(f"array_min(transform(runs, r -> {order}))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("first", first).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("first.start").alias("start"),
        F.col("first.length").alias("length"),
        F.col("first.period").alias("period"),
        F.expr("1000 * first.length div first.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def frequent_word_variants(documents: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """The spelling groups of all words with enough letters and occurrences."""
    counts = spelling_variants.count_words(documents, least_length=least_length)
    return spelling_variants.group_variants(stored(counts.where(F.col("n") >= least_count)))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses each document names or quotes.

    The base columns tell of licenses named outright; ``labels`` adds those whose notice is quoted.
    """
    found = license_scan.scan_licenses(_table(spark, data_dir, "documents"))
    named = F.filter("spans", lambda span: span["phrase"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(named["start"]).alias("first_word"),
        F.array_max(named["start"]).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )
