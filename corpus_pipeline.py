"""The corpus pipeline: from raw documents to token ids in the order of training.

Each stage takes the documents that the one before it kept, decides on all of
them and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import bpe, mixing, quality_rules, secret_scan, simhash
from shelfscope.llm.jobs import tokenizer_file
from shelfscope.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that the quality rules reject."""
    rules = quality_rules.fit_quality_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.keep_good_documents(docs, rules)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    secret_filter = secret_scan.train_secret_filter(secret_scan.starter_findings(spark))
    masked = secret_scan.mask_secrets(docs, secret_filter)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order of training, their sources mixed by weight."""
    return mixing.in_mixed_order(docs, mixing.damped_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents; ``part`` and ``row`` keep the place that each had in the mixed files."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    placed = docs.select("doc_id", "text", part.alias("part"), F.col("_metadata.row_index").alias("row"))
    block = F.col("part").cast("long") * 2**20 + F.shiftright("row", bpe.BLOCK_BITS)
    return bpe.encode_texts(placed, tokenizer_file(), fields="ids array<int>", keep=("part", "row"), block=block)


STAGES = [
    ("quality_rules", keep_good),
    ("near_copies", keep_one_copy),
    ("secrets", mask_secrets),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
