"""Corpus jobs over the stored tables; each takes the session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import (
    bpe,
    mixing,
    quality_classifier,
    quality_rules,
    recompression,
    secret_scan,
    simhash,
    suffix_dedup,
    token_counts,
    top_k,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document with a classifier learned from the labels."""
    docs = _table(spark, tables_dir, "documents")
    classifier = quality_classifier.fit_quality_classifier(docs, _table(spark, tables_dir, "labels"))
    return quality_classifier.score_documents(docs, classifier)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by its rule statistics."""
    docs = _table(spark, tables_dir, "documents")
    rules = quality_rules.fit_quality_rules(docs, _table(spark, tables_dir, "labels"))
    return quality_rules.judge_documents(docs, rules)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the bytes and tokens of every document."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file())


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; return digests of the ids and of the decoded text."""
    return bpe.encoding_digests(_table(spark, tables_dir, "documents"), tokenizer_file())


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near copies."""
    return simhash.near_copies(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the secrets in every document."""
    secret_filter = secret_scan.train_secret_filter(secret_scan.starter_findings(spark))
    return secret_scan.scan_secrets(_table(spark, tables_dir, "documents"), secret_filter)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in a mix in which small sources weigh more than by their size."""
    docs = _table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, mixing.damped_weights(docs))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove long byte strings that occur more than once from every document; return digests."""
    return suffix_dedup.repeated_bytes_digest(_table(spark, tables_dir, "documents"))


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages that have occurred before from every document; return digests."""
    return recompression.repeated_passages_digest(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return top_k.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
