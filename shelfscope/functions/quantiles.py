"""Exact and approximate quantiles of several numeric columns in one distributed job.

Exact quantiles use the rule of continuous percentiles: with the n non-NULL values
sorted, the value at position p * (n - 1) counting from 0, interpolated linearly
between its two neighbours when the position is fractional.

Spark's own ``percentile`` aggregate merges a value-to-count map of every distinct
value into a single task, which does not hold when a column has billions of
distinct values. Here the work is spread out instead:

1. Count each distinct value per column (partial aggregation before the shuffle)
   and write the counts as a table in the shared folder, which every later step reads.
2. Split each column's distinct values into ranges at approximate quantiles; the
   sketches are small and merge cheaply.
3. Total the counts per range; a running sum over those few totals gives each
   range's starting position.
4. Sort only the ranges that hold a wanted position; a running sum gives each of
   their values its span of positions.
5. Keep the values whose span holds a wanted position and interpolate.

Only per-column range totals (columns x ranges rows) and the wanted positions
(columns x fractions rows) are broadcast; both are bounded by the arguments, not
the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_folder
from ..sources.tables import write_table


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_id, v) for every non-NULL value of ``columns``, as doubles.

    column_id is the column's position in ``columns``; a small integer hashes
    faster than the name in the shuffle. A decimal with up to 15 significant
    digits converts to a double exactly enough to keep its order and identity.
    """
    pairs = ", ".join(f"{i}, CAST(`{c}` AS DOUBLE)" for i, c in enumerate(columns))
    return df.select(
        F.expr(f"stack({len(columns)}, {pairs}) AS (column_id, v)")
    ).where(F.col("v").isNotNull())


def column_name_of(columns: Sequence[str]) -> F.Column:
    """The name of the column whose position is column_id."""
    return F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("column_id") + 1)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, v, cnt): how often each distinct non-NULL value occurs, written once.

    The counts are aggregated per task before the shuffle and stored as a table
    in the shared folder, so every later step reads them instead of the rows.
    """
    counts = long_values(df, columns).groupBy("column_id", "v").agg(F.count("*").alias("cnt"))
    named = counts.select(column_name_of(columns).alias("column_name"), "v", "cnt")
    return write_table(named, new_run_folder(df.sparkSession, "value_counts") + "/counts")


def stats_from_counts(freq: DataFrame, scale: int = 2) -> DataFrame:
    """(column_name, non_null, min_v, max_v, total) per column from its value counts.

    ``total`` is the exact sum for values with at most ``scale`` decimal places,
    as a decimal, so a mean taken from it does not depend on partitioning.
    """
    exact = F.col("v").cast(f"decimal({16 + scale},{scale})") * F.col("cnt")
    return freq.groupBy("column_name").agg(
        F.sum("cnt").alias("non_null"),
        F.min("v").alias("min_v"),
        F.max("v").alias("max_v"),
        F.sum(exact).alias("total"),
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float], ranges: int = 64
) -> DataFrame:
    """(column_name, fraction, value) for each column that has values."""
    return quantiles_from_counts(value_counts(df, columns), fractions, ranges)


def quantiles_from_counts(freq: DataFrame, fractions: Sequence[float], ranges: int = 64) -> DataFrame:
    """(column_name, fraction, value) from the value counts of one or more columns.

    ``ranges`` sets how many ranges each column's distinct values are split
    into; it bounds the broadcast tables, not the accuracy, which is exact.
    """
    splits = [i / ranges for i in range(1, ranges)]
    columns = freq.groupBy("column_name").agg(
        F.percentile_approx("v", splits, 10000).alias("bounds"), F.sum("cnt").alias("n")
    )
    range_id = F.size(F.filter("bounds", lambda bound: bound < F.col("v")))
    ranged = freq.join(F.broadcast(columns), "column_name").select("column_name", range_id.alias("range_id"), "v", "cnt")

    range_end = F.sum("range_cnt").over(Window.partitionBy("column_name").orderBy("range_id"))
    spans = (
        ranged.groupBy("column_name", "range_id")
        .agg(F.sum("cnt").alias("range_cnt"))
        .select("column_name", "range_id", (range_end - F.col("range_cnt")).alias("range_start"), range_end.alias("range_end"))
    )
    wanted = _wanted_places(columns, fractions)
    held = wanted.join(spans, "column_name").where("range_start <= place AND place < range_end")
    sorted_ranges = held.select("column_name", "range_id", "range_start").distinct()

    in_range = Window.partitionBy("column_name", "range_id").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    values = ranged.join(F.broadcast(sorted_ranges), ["column_name", "range_id"]).select(
        "column_name", "v", "cnt", (F.col("range_start") + F.sum("cnt").over(in_range)).alias("end")
    )
    hits = values.join(F.broadcast(wanted), "column_name").where("end - cnt <= place AND place < end")
    return hits.groupBy("column_name", "fraction").agg(F.sum(F.col("weight") * F.col("v")).alias("value"))


def _wanted_places(columns: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """The one or two places around each fraction's position, weighted by their nearness to it."""
    listed = F.explode(F.array(*[F.lit(float(p)) for p in fractions]))
    positions = columns.select("column_name", "n", listed.alias("fraction")).select(
        "column_name", "fraction", (F.col("fraction") * (F.col("n") - 1)).alias("position")
    )
    around = F.explode(F.array_distinct(F.array(F.floor("position"), F.ceil("position"))))
    return positions.select("column_name", "fraction", "position", around.alias("place")).select(
        "column_name", "fraction", "place", (1 - F.abs(F.col("position") - F.col("place"))).alias("weight")
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """(column_name, non_null, quantiles) with quantiles an array matching ``fractions``.

    Each task keeps a sketch whose size depends on ``accuracy`` only; the rank
    error is at most 1 / accuracy of the column's count.
    """
    sketches = long_values(df, columns).groupBy("column_id").agg(
        F.count("*").alias("non_null"),
        F.percentile_approx("v", list(fractions), accuracy).alias("quantiles"),
    )
    return sketches.select(column_name_of(columns).alias("column_name"), "non_null", "quantiles")


def merge_rows(frames: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Combine frames that each fill different columns of the same rows.

    Rows are matched on ``keys`` (a single row when there are none). Each column
    must be non-NULL in at most one frame per key; the frames are unioned and
    aggregated, so small results are merged without a join.
    """
    merged = frames[0]
    for other in frames[1:]:
        merged = merged.unionByName(other, allowMissingColumns=True)
    value_columns = [c for c in merged.columns if c not in keys]
    aggregates = [F.max(c).alias(c) for c in value_columns]
    if keys:
        return merged.groupBy(*keys).agg(*aggregates)
    return merged.agg(*aggregates)
