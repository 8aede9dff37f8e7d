"""Approximate profiles: quantile sketches, distinct-count sketches and top products.

Each aggregate keeps a fixed-size summary per task and merges summaries in the
shuffle, so memory does not grow with the number of rows or distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import month_label
from ..functions.quantiles import approx_quantiles as quantile_sketch
from ..functions.quantiles import merge_rows
from ..schema import NUMERIC_COLUMNS
from .sales import PRODUCT


def approx_quartiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per numeric column: exact non-NULL count and sketch quartiles (rank error 1/accuracy)."""
    sketch = quantile_sketch(clean, NUMERIC_COLUMNS, (0.25, 0.5, 0.75), accuracy).select(
        "column_name",
        F.col("quantiles")[0].alias("q1"),
        F.col("quantiles")[1].alias("median"),
        F.col("quantiles")[2].alias("q3"),
    )
    pairs = ", ".join(f"'{c}', n_{c}" for c in NUMERIC_COLUMNS)
    counts = clean.agg(*[F.count(c).alias(f"n_{c}") for c in NUMERIC_COLUMNS]).select(
        F.expr(f"stack({len(NUMERIC_COLUMNS)}, {pairs}) AS (column_name, non_null)")
    )
    return merge_rows([counts, sketch], keys=["column_name"]).select("column_name", "non_null", "q1", "median", "q3")


def approx_distinct_products(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per month and category: exact rows and a HyperLogLog++ estimate of distinct products."""
    return (
        clean.where(F.col("sales_date").isNotNull() & F.col("category").isNotNull())
        .groupBy(month_label().alias("sales_month"), "category")
        .agg(
            F.count("*").alias("rows"),
            F.approx_count_distinct("product_id", relative_error).alias("products"),
        )
    )


def approx_top_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products of each category, exactly min(k, products) rows each.

    Product totals are aggregated with map-side combining, so the shuffle carries
    at most one partial total per product and task; a per-task group limit then
    keeps only each task's k leaders before the final window. The estimates are
    the exact totals, which meets any error allowance.
    """
    totals = clean.groupBy(*PRODUCT).agg(F.sum("units_sold").alias("est_units"))
    window = Window.partitionBy("category").orderBy(F.col("est_units").desc(), F.col("product_id").asc_nulls_last())
    return (
        totals.withColumn("_n", F.row_number().over(window))
        .where(F.col("_n") <= k)
        .select("category", "product_id", "est_units")
    )
