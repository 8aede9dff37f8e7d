"""Runnable feed jobs: batch and streaming loads, running totals and feed reports.

Each loading job keeps its output and its progress in ``job_dir`` and returns the
committed result. Run again with the same folder, it takes up where it stopped
and loads only what is new; without one it starts afresh in a new folder of the
cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feed_reports
from ..operators.cleaning import passes_cleaning
from ..operators.merging import has_key
from ..session import new_run_folder
from ..sources.feed import accepted_rows, feed_outcomes
from ..sources.tables import read_table
from ..streaming import totals as running
from ..streaming.ingest import FeedTables, feed_line_stream, load_feed, quarantine, start_feed_ingest, typed_rows
from .reports import TRAIN_PERIOD


def feed_source(tables_dir: str) -> str:
    """The stored feed as a stream source.

    The table may be one file or a folder of files. Spark streams from folders
    and patterns only, so the path is written as a pattern that fits just itself.
    """
    return f"{tables_dir.rstrip('/')}/feed_lines.parque[t]"


def _loaded(spark: SparkSession, tables_dir: str, job_dir: str | None) -> FeedTables:
    tables = FeedTables(job_dir or new_run_folder(spark, "feed_load"))
    load_feed(spark, feed_source(tables_dir), tables)
    return tables


def load_inventory_feed(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Load all feed files into the typed table (and the quarantine); return the typed rows."""
    return typed_rows(spark, _loaded(spark, tables_dir, job_dir))


def feed_rejects(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Load all feed files; return the quarantined lines."""
    return quarantine(spark, _loaded(spark, tables_dir, job_dir))


# The registered streams run until the stored feed is drained, so they poll often.
DRAIN_INTERVAL = "1 second"


def _drain(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def stream_inventory_feed(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Run the continuous ingest until the feed is drained, then return the typed rows."""
    tables = FeedTables(job_dir or new_run_folder(spark, "feed_stream"))
    _drain(start_feed_ingest(feed_line_stream(spark, feed_source(tables_dir)), tables, interval=DRAIN_INTERVAL))
    return typed_rows(spark, tables)


def _state_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """A session for a stateful stream; without a number its state takes the session's shuffle partitions.

    A stream keeps the number it first starts with, so choose it for the state
    that is to come.
    """
    session = spark.newSession()
    width = state_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    session.conf.set("spark.sql.shuffle.partitions", str(width))
    return session


def stream_daily_store_units(
    spark: SparkSession, tables_dir: str, job_dir: str | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Maintain rows and units per day and store from the feed; return the current totals."""
    root = job_dir or new_run_folder(spark, "daily_store_units")
    totals = running.daily_store_units(feed_line_stream(_state_session(spark, state_partitions), feed_source(tables_dir)))
    _drain(running.start_running_totals(totals, f"{root}/changes", f"{root}/_checkpoint", interval=DRAIN_INTERVAL))
    return running.latest_totals(
        spark, f"{root}/changes", running.DAILY_STORE_KEYS, running.DAILY_STORE_VALUES, schema=totals.schema
    )


def stream_top_product_per_month(
    spark: SparkSession, tables_dir: str, job_dir: str | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Maintain monthly product totals from the cleaned feed rows; return each month's best sellers."""
    root = job_dir or new_run_folder(spark, "monthly_product_units")
    totals = running.monthly_product_units(feed_line_stream(_state_session(spark, state_partitions), feed_source(tables_dir)))
    _drain(running.start_running_totals(totals, f"{root}/changes", f"{root}/_checkpoint", interval=DRAIN_INTERVAL))
    current = running.latest_totals(
        spark, f"{root}/changes", running.MONTHLY_PRODUCT_KEYS, running.MONTHLY_PRODUCT_VALUES, schema=totals.schema
    )
    return running.top_product_per_month_from(current)


def stream_stock_levels(
    spark: SparkSession, tables_dir: str, job_dir: str | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Maintain the latest stock of every store and product from the feed; return the current stock."""
    root = job_dir or new_run_folder(spark, "stock_levels")
    levels = running.stock_levels(feed_line_stream(_state_session(spark, state_partitions), feed_source(tables_dir)))
    _drain(running.start_running_totals(levels, f"{root}/changes", f"{root}/_checkpoint", interval=DRAIN_INTERVAL))
    return running.latest_totals(spark, f"{root}/changes", running.STOCK_KEYS, running.STOCK_VALUES, schema=levels.schema)


def score_delivered_units(spark: SparkSession, tables_dir: str, model_dir: str) -> DataFrame:
    """Expected units of every delivered row after the training period, by the units model stored in ``model_dir``.

    Takes the valid rows with date, store and product; nothing is trained.
    """
    from ..operators import model

    rows = accepted_rows(feed_outcomes(read_table(spark, tables_dir, "feed_lines")))
    valid = rows.where(passes_cleaning() & has_key() & (F.col("sales_date") > F.lit(TRAIN_PERIOD[1]).cast("date")))
    scored = model.score_rows(model.UnitsModel.load(spark, model_dir), valid)
    return scored.select(
        "delivery_id", "line_no", "sales_date", "store_id", "product_id", F.col("units_sold").alias("actual_units"), "predicted_units"
    )


def feed_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.feed_duplicate_lines(read_table(spark, tables_dir, "feed_lines"))


def feed_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.feed_missing_days(
        read_table(spark, tables_dir, "feed_deliveries"), read_table(spark, tables_dir, "feed_lines")
    )


def feed_delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.feed_delivery_reconciliation(
        read_table(spark, tables_dir, "feed_deliveries"), read_table(spark, tables_dir, "feed_lines")
    )


def feed_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.feed_lateness(read_table(spark, tables_dir, "feed_lines"))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.redelivered_files(
        read_table(spark, tables_dir, "feed_deliveries"), read_table(spark, tables_dir, "feed_lines")
    )
