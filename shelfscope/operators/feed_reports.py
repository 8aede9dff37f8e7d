"""Reports on the raw feed: delivery reconciliation, lateness and re-sent files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.feed import ACCEPTED, REJECTED, feed_outcomes, without_trailing_cr


def utc_date(ts: str) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def feed_delivery_reconciliation(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Each delivery's declared row count against its data, loaded and rejected lines."""
    per_delivery = feed_outcomes(lines).groupBy("delivery_id").agg(
        F.count("*").alias("data_lines"),
        F.count_if(F.col("outcome") == ACCEPTED).alias("loaded_rows"),
        F.count_if(F.col("outcome") == REJECTED).alias("rejected_rows"),
    )
    joined = deliveries.join(per_delivery, "delivery_id", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "loaded_rows", "rejected_rows")}
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("missing_count"))
        .when(F.col("declared_rows") == F.coalesce(F.col("data_lines"), F.lit(0)), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "delivery_id",
        "file_name",
        "store_id",
        "business_date",
        "declared_rows",
        counts["data_lines"],
        counts["loaded_rows"],
        counts["rejected_rows"],
        status.alias("status"),
    )


def feed_lateness(lines: DataFrame) -> DataFrame:
    """Accepted rows and deliveries by days between the sales date and the UTC arrival date."""
    outcomes = feed_outcomes(lines).where(F.col("outcome") == ACCEPTED)
    late = outcomes.select(
        "delivery_id", F.datediff(utc_date("received_at"), F.col("sales_date")).alias("days_late")
    )
    return late.groupBy("days_late").agg(
        F.count("*").alias("rows"), F.countDistinct("delivery_id").alias("deliveries")
    )


def redelivered_files(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Files delivered more than once, with first and last arrival and whether the copies agree.

    Copies agree when every distinct (line_no, line) pair of the file occurs in
    all of its deliveries. Pairs are counted by grouping on the text itself, so
    the comparison is exact, and only the lines of re-sent files are shuffled.
    """
    files = deliveries.groupBy("file_name").agg(
        F.count("*").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    ).where(F.col("deliveries") > 1)
    copies = deliveries.select("delivery_id", "file_name").join(files.select("file_name", "deliveries"), "file_name")
    pairs = lines.select("delivery_id", "line_no", "line").join(copies, "delivery_id")
    per_pair = pairs.groupBy("file_name", "line_no", "line").agg(
        F.countDistinct("delivery_id").alias("holders"), F.max("deliveries").alias("deliveries")
    )
    agreement = per_pair.groupBy("file_name").agg(
        F.bool_and(F.col("holders") == F.col("deliveries")).alias("same_content")
    )
    return files.join(agreement, "file_name", "left").select(
        "file_name",
        "deliveries",
        "first_received_at",
        "last_received_at",
        F.coalesce(F.col("same_content"), F.lit(True)).alias("same_content"),
    )


def feed_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Per delivery, the data lines that repeat the line right before them, and how many of those the load accepts.

    Headers and empty lines are no data lines, and a gap in the line numbers ends a run of repeats.
    Only the repeats are parsed.
    """
    text = without_trailing_cr(F.col("line"))
    data = lines.where((F.col("line_no") > 1) & (text != "")).select("*", text.alias("text"))
    file_order = Window.partitionBy("delivery_id").orderBy("line_no")
    before = F.lag(F.struct("line_no", "text")).over(file_order)
    repeats = data.withColumn("before", before).where(
        (F.col("before.line_no") == F.col("line_no") - 1) & (F.col("before.text") == F.col("text"))
    )
    return feed_outcomes(repeats.select(*lines.columns)).groupBy("delivery_id").agg(
        F.count("*").alias("repeated_lines"), F.count_if(F.col("outcome") == ACCEPTED).alias("loaded_lines")
    )


def feed_missing_days(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Runs of days for which a store sent no file, with the rows of those days that came in with other files.

    A store's days run from its first business date to the last one of any
    store, so that a store that stopped sending shows up. Only that last date reaches the calling process.
    """
    last = deliveries.agg(F.max("business_date")).first()[0]
    sent = deliveries.where("store_id IS NOT NULL AND business_date IS NOT NULL").select("store_id", "business_date").distinct()
    following = F.lead("business_date").over(Window.partitionBy("store_id").orderBy("business_date"))
    until = F.coalesce(following, F.date_add(F.lit(last).cast("date"), 1))
    runs = sent.select("store_id", F.date_add("business_date", 1).alias("first_day"), F.date_sub(until, 1).alias("last_day"))
    runs = runs.where("first_day <= last_day")
    accepted = feed_outcomes(lines).where((F.col("outcome") == ACCEPTED) & F.col("sales_date").isNotNull())
    days = accepted.groupBy(F.col("store_id").alias("row_store"), "sales_date").agg(F.count("*").alias("rows"))
    within = (F.col("store_id") == F.col("row_store")) & F.col("sales_date").between(F.col("first_day"), F.col("last_day"))
    return runs.join(days, within, "left").groupBy("store_id", "first_day", "last_day").agg(
        (F.date_diff("last_day", "first_day") + 1).alias("days"), F.coalesce(F.sum("rows"), F.lit(0)).alias("late_rows")
    )
