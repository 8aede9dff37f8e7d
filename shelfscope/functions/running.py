"""Running totals over a whole table, without one task that holds all of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, order: str, totals: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Add ``<name>_so_far`` for each column in ``totals``: its sum up to the row, the largest ``order`` first.

    ``order`` must be a number without NULLs or repeats, the totals whole numbers. The rows are cut
    into ranges at approximate quantiles, as many as the session's shuffle
    partitions unless given; each range is summed up in its own task, and only
    one sum for each range reaches the calling process. ``rows`` is read three times, so pass a stored table.
    """
    count = ranges or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits = [i / count for i in range(1, count)] or [0.5]
    bounds = rows.agg(F.percentile_approx(order, splits)).first()[0] or []
    place = F.size(F.filter(F.lit(sorted(set(bounds), reverse=True)), lambda bound: bound > F.col(order))) if bounds else F.lit(0)
    ranged = rows.withColumn("_range", place)
    sums = ranged.groupBy("_range").agg(*(F.sum(name).cast("bigint").alias(name) for name in totals)).orderBy("_range").collect()
    window = Window.partitionBy("_range").orderBy(F.desc(order))
    added = {}
    for name in totals:
        before, start = 0, F.lit(0).cast("bigint")
        for row in sums:
            start = F.when(F.col("_range") == row["_range"], F.lit(before)).otherwise(start)
            before += row[name] or 0
        added[f"{name}_so_far"] = start + F.sum(name).over(window)
    return ranged.withColumns(added).drop("_range")
