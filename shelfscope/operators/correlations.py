"""Which numeric columns rise and fall together: Pearson and Spearman coefficients of every pair."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import NUMERIC_COLUMNS
from ..session import new_run_folder

#: Ranges that the distinct values of a column are cut into; each is ranked in its own task.
RANGES = 64


def _shared_ranks(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_id, v, ranks): the mean rank of each distinct value of each column.

    ``ranks`` holds one rank for each column of the table: the rank among the
    rows in which that column is non-NULL too. Values are counted first, so a
    value that fills a third of all rows is one row from there on.
    """
    partners = range(len(columns))
    values = ", ".join(f"{i}, `{name}`" for i, name in enumerate(columns))
    present = [F.col(name).isNotNull().alias(f"has_{i}") for i, name in enumerate(columns)]
    listed = rows.select(*present, F.expr(f"stack({len(columns)}, {values}) AS (column_id, v)")).where("v IS NOT NULL")
    counts = listed.groupBy("column_id", "v").agg(*(F.count_if(f"has_{i}").alias(f"n_{i}") for i in partners))
    root = new_run_folder(rows.sparkSession, "numeric_correlations")
    counts.write.parquet(f"{root}/counts")
    counts = rows.sparkSession.read.parquet(f"{root}/counts")

    splits = [i / RANGES for i in range(1, RANGES)]
    bounds = counts.groupBy("column_id").agg(F.percentile_approx("v", splits).alias("bounds"))
    in_range = F.size(F.filter("bounds", lambda bound: bound < F.col("v"))).alias("range")
    ranged = counts.join(F.broadcast(bounds), "column_id").select(*counts.columns, in_range)
    earlier = Window.partitionBy("column_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("column_id", "range")
        .agg(*(F.sum(f"n_{i}").alias(f"all_{i}") for i in partners))
        .select("column_id", "range", *(F.coalesce(F.sum(f"all_{i}").over(earlier), F.lit(0)).alias(f"start_{i}") for i in partners))
    )
    so_far = Window.partitionBy("column_id", "range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranks = [F.col(f"start_{i}") + F.sum(f"n_{i}").over(so_far) - (F.col(f"n_{i}") - 1) / 2 for i in partners]
    ranked = ranged.join(F.broadcast(starts), ["column_id", "range"]).select("column_id", "v", F.array(*ranks).alias("ranks"))
    ranked.write.partitionBy("column_id").parquet(f"{root}/ranks")
    return rows.sparkSession.read.schema("v double, ranks array<double>, column_id int").parquet(f"{root}/ranks")


def _pearson(x: str, y: str) -> Column:
    """The coefficient of two columns without NULLs; NULL when either has fewer than two values."""
    found = F.try_divide(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x)), F.stddev_pop(y))
    return F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)))


def numeric_correlations(clean: DataFrame, columns: Sequence[str] = tuple(NUMERIC_COLUMNS)) -> DataFrame:
    """One row per pair of columns: rows with both values, correlation and rank_correlation.

    Equal values share the mean of their ranks. The ranks come back to the rows
    by a join on the value, which Spark broadcasts only where a column's
    distinct values are few; all pairs are then worked out in one pass.
    """
    rows = clean.select(*(F.col(name).cast("double").alias(name) for name in columns))
    ranks = _shared_ranks(rows, columns)
    for i, name in enumerate(columns):
        of_column = ranks.where(F.col("column_id") == i).select(F.col("v").alias(name), F.col("ranks").alias(f"ranks_{i}"))
        rows = rows.join(of_column, name, "left")
    pairs = [
        F.struct(
            F.lit(place).alias("pair"),
            F.col(columns[a]).alias("x"),
            F.col(columns[b]).alias("y"),
            F.col(f"ranks_{a}")[b].alias("x_rank"),
            F.col(f"ranks_{b}")[a].alias("y_rank"),
        )
        for place, (a, b) in enumerate(combinations(range(len(columns)), 2))
    ]
    found = (
        rows.select(F.inline(F.array(*pairs)))
        .where("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair")
        .agg(F.count("*").alias("rows"), _pearson("x", "y").alias("correlation"), _pearson("x_rank", "y_rank").alias("rank_correlation"))
    )
    names = [(place, *pair) for place, pair in enumerate(combinations(columns, 2))]
    named = clean.sparkSession.createDataFrame(names, "pair int, column_a string, column_b string")
    return named.join(found, "pair", "left").orderBy("pair").select(
        "column_a", "column_b", F.coalesce("rows", F.lit(0)).alias("rows"), "correlation", "rank_correlation"
    )
