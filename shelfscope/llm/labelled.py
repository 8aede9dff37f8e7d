"""A bounded sample of labelled documents to train on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, only: Column | None = None
) -> DataFrame:
    """doc_id, text and label (0 or 1) of at most ``max_rows`` labelled documents.

    The documents are picked by a hash of their id, so the sample is spread
    evenly and stays the same from run to run. ``only`` restricts the doc_id of
    the labels used. Null ids and null labels are left out. The picked labels,
    at most ``max_rows`` small rows, are broadcast to the documents.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if only is not None:
        known = known.where(only)
    picked = (
        known.select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
