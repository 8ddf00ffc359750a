"""Jobs over the corpus tables: each takes the session and the folder of the tables, and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiscope.llm import (benchmarks, credentials, language, likelihood, lines, packing, quality, sharding, similar,
                          tokens, urls)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely secrets in every document: counts, digest and spans."""
    return credentials.scan_secrets(_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages of lines that occurred before in the corpus."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(documents).withColumn("n_chars", F.length("text"))


def shard_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot in a uniform shuffle into 40 shards of equal row counts."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens, with a checksum of their ids."""
    return packing.with_checksums(packing.pack_documents(_table(spark, data_dir, "documents")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: Jaccard similarity of at least 0.85 on four-word shingles."""
    return similar.similarity_classes(_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures, and whether it and its host pass the quality rules."""
    return quality.judge_documents(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds one training sequence."""
    return tokens.count_tokens(_table(spark, data_dir, "documents"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict, from the listed rules or from its path template."""
    return urls.judge_pages(_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return benchmarks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pseudo-log-likelihood under a network trained on all documents."""
    return likelihood.score_documents(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language by its text, from a model fitted on three quarters of the labelled documents."""
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", language.is_held_out(F.col("doc_id")).alias("held_out"), "text", "lang")
    model = language.fit_languages(documents.where(~F.col("held_out")))
    return language.predict_languages(documents.drop("lang"), model)
