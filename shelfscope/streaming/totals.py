"""Running totals over the live feed, kept in Spark's state store.

A streaming aggregation in update mode emits, per micro-batch, the new totals
of the keys that batch touched. ``foreachBatch`` appends them, tagged with the
batch id, to a change log; the current totals are the latest entry per key.
A batch replayed after a failure recomputes the same totals from the same state
version, so its entries repeat identical values and never double count. No
watermark is set, so a late row revises its day or month whenever it arrives;
state holds one entry per key (days x stores, or months x products).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import month_label
from ..operators.cleaning import clean_inventory
from ..operators.sales import top_ties
from ..sources.feed import accepted_rows, feed_outcomes


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        tagged.write.mode("append").partitionBy("batch_id").parquet(path)

    return write


def start_running_totals(
    totals: DataFrame, changes_path: str, checkpoint: str, available_now: bool = False, interval: str = "10 seconds"
) -> StreamingQuery:
    # An empty append creates the change log, so it can be read before the first batch.
    logged = T.StructType(totals.schema.fields + [T.StructField("batch_id", T.LongType())])
    empty = totals.sparkSession.createDataFrame([], logged)
    empty.write.mode("append").partitionBy("batch_id").parquet(changes_path)
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_changes(changes_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _entries(
    spark: SparkSession,
    changes_path: str,
    keys: Sequence[str],
    values: Sequence[str],
    snapshot: tuple[str, int] | None,
    through: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Change-log entries after the snapshot (and up to ``through``), with the snapshot's rows."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    changes = reader.parquet(changes_path).select(*keys, *values, "batch_id")
    if through is not None:
        changes = changes.where(F.col("batch_id") <= through)
    if snapshot is None:
        return changes
    path, last = snapshot
    base = spark.read.parquet(path).select(*keys, *values, F.lit(last).cast("bigint").alias("batch_id"))
    return base.unionByName(changes.where(F.col("batch_id") > last))


def _latest(entries: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    latest = entries.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def latest_totals(
    spark: SparkSession,
    changes_path: str,
    keys: Sequence[str],
    values: Sequence[str],
    snapshot: tuple[str, int] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """The current value of every key: its entry from the latest batch.

    With ``snapshot`` (its path and the last batch it includes), only the change
    log's later batch folders are read on top of it, so reading stays cheap as
    the log grows. ``schema``, the totals' own, lets an empty log be read.
    """
    return _latest(_entries(spark, changes_path, keys, values, snapshot, schema=schema), keys, values)


def snapshot_totals(
    spark: SparkSession,
    changes_path: str,
    snapshot_root: str,
    keys: Sequence[str],
    values: Sequence[str],
    previous: tuple[str, int] | None = None,
) -> tuple[str, int]:
    """Write the current totals as a new snapshot folder; return (its path, last batch included).

    Batches committed while the snapshot is written are left to the next read.
    Only the last batch id reaches the driver, and nothing is removed: older
    log folders stay for as long as the operator keeps them.
    """
    last = spark.read.parquet(changes_path).agg(F.max("batch_id")).first()[0]
    through = -1 if last is None else int(last)
    path = f"{snapshot_root}/through_batch={through}"
    _latest(_entries(spark, changes_path, keys, values, previous, through), keys, values).write.parquet(path)
    return path, through


def daily_store_units(lines: DataFrame) -> DataFrame:
    """Streaming rows and units sold per (sales_date, store_id) over the accepted feed rows."""
    rows = accepted_rows(feed_outcomes(lines))
    return rows.groupBy("sales_date", "store_id").agg(
        F.count("*").alias("rows"), F.sum("units_sold").alias("units_sold")
    )


DAILY_STORE_KEYS = ["sales_date", "store_id"]
DAILY_STORE_VALUES = ["rows", "units_sold"]


def monthly_product_units(lines: DataFrame) -> DataFrame:
    """Streaming units sold per month and product over the cleaned feed rows."""
    rows = clean_inventory(accepted_rows(feed_outcomes(lines)))
    return rows.groupBy(month_label().alias("sales_month"), "product_id", "category").agg(
        F.sum("units_sold").alias("total_monthly_sales")
    )


MONTHLY_PRODUCT_KEYS = ["sales_month", "product_id", "category"]
MONTHLY_PRODUCT_VALUES = ["total_monthly_sales"]


def top_product_per_month_from(totals: DataFrame) -> DataFrame:
    """Best-selling products of each month, ties kept, from current monthly totals."""
    return top_ties(totals, ["sales_month"], "total_monthly_sales").orderBy(F.col("sales_month").asc_nulls_last())


def stock_levels(lines: DataFrame) -> DataFrame:
    """Streaming stock of each store and product, from its latest day; of several rows of a day, the last delivered.

    The state holds one row for each store and product. The order of arrival does not matter.
    """
    rows = feed_outcomes(lines).where(
        "sales_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND inventory IS NOT NULL"
    )
    latest = F.max(F.struct("sales_date", "received_at", "delivery_id", "line_no", "inventory"))
    return rows.groupBy("store_id", "product_id").agg(latest.alias("latest")).select(
        "store_id",
        "product_id",
        F.col("latest.sales_date").alias("stock_date"),
        F.col("latest.inventory").alias("stock"),
        F.col("latest.received_at").alias("received_at"),
    )


STOCK_KEYS = ["store_id", "product_id"]
STOCK_VALUES = ["stock_date", "stock", "received_at"]
