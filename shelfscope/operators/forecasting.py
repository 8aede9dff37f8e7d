"""Monthly unit forecasts for each product, from its past sales and the season."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import month_label
from ..session import new_run_folder
from ..sources.tables import write_table

#: A month counts half as much for a product's level as the same month a year later.
YEARLY_WEIGHT = 0.5


def _month_number(date: datetime.date) -> int:
    return date.year * 12 + date.month - 1


def _seasons(totals: dict[int, int], months: range) -> dict[int, float]:
    """The mean units of all products in each calendar month (0 to 11) that the history holds."""
    held = {season: [totals.get(month, 0) for month in months if month % 12 == season] for season in range(12)}
    mean = sum(totals.values()) / len(months)
    return {season: sum(units) / len(units) if units else mean for season, units in held.items()}


def forecast_product_units(clean: DataFrame, start: datetime.date, end: datetime.date, months: int = 6) -> DataFrame:
    """Forecast the units of each product in the ``months`` after ``end``, beside what it then sold.

    The history is the rows dated ``start`` to ``end``, which must be the first
    and the last day of a month; nothing later enters a forecast. A forecast is the share that the
    product has had of all sales since its first month, recent months weighing
    more, times the mean sales of all products in that calendar month. So a
    product that is too new to show a season of its own follows the common one.
    Products without a sale in the last 12 months of the history are left out, as are rows without a date or product.

    One total for each month of the history reaches the calling process.
    """
    if start.day != 1 or (end + datetime.timedelta(days=1)).day != 1 or start > end:
        raise ValueError("the history must cover whole months")
    known = range(_month_number(start), _month_number(end) + 1)
    coming = range(known.stop, known.stop + months)
    last_day = datetime.date(coming.stop // 12, coming.stop % 12 + 1, 1) - datetime.timedelta(days=1)
    month = (F.year("sales_date") * 12 + F.month("sales_date") - 1).alias("month")
    sold = clean.where(F.col("product_id").isNotNull() & F.col("sales_date").between(F.lit(start), F.lit(last_day)))
    sold = sold.groupBy("product_id", month).agg(F.sum("units_sold").alias("units"))
    sold = write_table(sold, new_run_folder(clean.sparkSession, "product_months") + "/units")

    history = sold.where(F.col("month") < known.stop)
    totals = {row["month"]: row["units"] for row in history.groupBy("month").agg(F.sum("units").alias("units")).collect()}
    seasons = _seasons(totals, known)
    weights = {m: YEARLY_WEIGHT ** ((known[-1] - m) / 12) for m in known}
    common = [sum(weights[m] * seasons[m % 12] for m in known[first:]) for first in range(len(known))]

    age = F.lit(known[-1]) - F.col("month")
    products = (
        history.groupBy("product_id")
        .agg(
            F.sum(F.col("units") * F.pow(F.lit(YEARLY_WEIGHT), age / 12)).alias("weighted_units"),
            F.min("month").alias("first"),
            F.max("month").alias("last"),
        )
        .where(F.col("last") > known[-1] - 12)
        .select("product_id", (F.col("weighted_units") / F.lit(common)[F.col("first") - known.start]).alias("share"))
    )
    ahead = F.array(*(F.struct(F.lit(m).alias("month"), F.lit(seasons[m % 12]).alias("season")) for m in coming))
    return (
        products.select("product_id", "share", F.inline(ahead))
        .join(sold.where(F.col("month") >= known.stop), ["product_id", "month"], "left")
        .select(
            "product_id",
            month_label(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))).alias("sales_month"),
            (F.col("share") * F.col("season")).alias("forecast_units"),
            F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units"),
        )
    )
