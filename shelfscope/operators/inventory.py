"""Inventory health: overstocked product-months and monthly inventory turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import fraction, month_label
from ..schema import RETAIL_COLUMNS
from .cleaning import WITH_CLEANED
from .sales import PRODUCT


def monthly_flows(clean: DataFrame) -> DataFrame:
    """Units sold, units ordered and forecast summed per month and product."""
    return clean.groupBy(month_label().alias("sales_month"), *PRODUCT).agg(
        F.sum("units_sold").alias("monthly_units_sold"),
        F.sum("units_ordered").alias("monthly_units_ordered"),
        F.sum("demand_forecast").cast("decimal(20,2)").alias("monthly_demand_forecast"),
    )


def _overstocked(flows: DataFrame, ratio, threshold: float) -> DataFrame:
    return (
        flows.withColumn("overstock_ratio", ratio)
        .where(F.col("overstock_ratio") > F.lit(threshold))
        .select(
            "sales_month",
            *PRODUCT,
            "monthly_units_sold",
            "monthly_units_ordered",
            "overstock_ratio",
            "monthly_demand_forecast",
            F.lit("Overstocked").alias("stock_status"),
        )
        .orderBy(F.col("sales_month").asc_nulls_last(), F.col("overstock_ratio").desc())
    )


def overstocked_products(clean: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Product-months whose truncated ratio (ordered - sold) div sold exceeds ``threshold``.

    Integer division truncates, so the default 0.75 keeps months ordered at least
    twice as fast as they sold.
    """
    ratio = F.expr("(monthly_units_ordered - monthly_units_sold) div monthly_units_sold")
    return _overstocked(monthly_flows(clean), ratio, threshold)


def overstocked_products_fractional(clean: DataFrame, threshold: float = 0.75) -> DataFrame:
    """As overstocked_products with the untruncated ratio as a double."""
    ratio = fraction(F.col("monthly_units_ordered") - F.col("monthly_units_sold"), F.col("monthly_units_sold"))
    return _overstocked(monthly_flows(clean), ratio, threshold)


def inventory_turnover(clean: DataFrame) -> DataFrame:
    """Per month and category: stock on the first and last observed day, units sold, turnover.

    Stock is summed per day first; the month then keeps the first and last day's
    sums with min_by/max_by, so the plan has two aggregations and no join.
    average_inventory = (beginning + ending) / 2 and the rate = sold / average,
    both rounded half away from zero to two places from exact integers.
    """
    daily = (
        clean.where(F.col("sales_date").isNotNull() & F.col("category").isNotNull())
        .groupBy("sales_date", "category")
        .agg(F.sum("inventory").alias("day_stock"), F.sum("units_sold").alias("day_sold"))
    )
    monthly = daily.groupBy(month_label().alias("inventory_month"), "category").agg(
        F.min_by("day_stock", "sales_date").alias("beginning_inventory"),
        F.max_by("day_stock", "sales_date").alias("ending_inventory"),
        F.sum("day_sold").alias("total_monthly_units_sold"),
    )
    stock = F.col("beginning_inventory") + F.col("ending_inventory")
    # rate * 100 rounded half up = floor((400 * sold + t) / (2 * t)) with t = beginning + ending > 0.
    rate_hundredths = F.expr(
        "(400 * total_monthly_units_sold + (beginning_inventory + ending_inventory))"
        " div (2 * (beginning_inventory + ending_inventory))"
    )
    return monthly.select(
        "inventory_month",
        "category",
        "beginning_inventory",
        "ending_inventory",
        "total_monthly_units_sold",
        F.round(stock.cast("decimal(37,0)") / F.lit(2), 2).cast("decimal(38,2)").alias("average_inventory"),
        (rate_hundredths.cast("decimal(36,0)") / F.lit(100)).cast("decimal(38,2)").alias("inventory_turnover_rate"),
    ).orderBy(F.col("inventory_month").asc_nulls_last())


def stock_cover(raw: DataFrame, as_of: str = "2024-12-31", days: int = 365) -> DataFrame:
    """Days that the latest stock of each store and product lasts at its mean daily sales.

    Takes the raw rows, as cleaning drops zero stock; copies count once, and rows
    after ``as_of`` or without date, store or product do not count. Sales are
    those of the ``days`` days up to the stock's date. If several rows report that day's stock, the lowest counts.
    Rows are dealt by store and product first, which serves all steps.
    """
    known = (F.col("sales_date") <= F.lit(as_of).cast("date")) & F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    rows = raw.where(known).select(*RETAIL_COLUMNS).repartition("store_id", "product_id").distinct()
    dated = rows.select(
        "store_id",
        "product_id",
        "sales_date",
        "inventory",
        "units_sold",
        F.max(F.when(F.col("inventory") >= 0, F.col("sales_date"))).over(Window.partitionBy("store_id", "product_id")).alias("stock_date"),
    ).where("stock_date IS NOT NULL")
    on_day = (F.col("sales_date") == F.col("stock_date")) & (F.col("inventory") >= 0)
    recent = (F.col("units_sold") >= 0) & F.date_diff("stock_date", "sales_date").between(0, days - 1)
    sold = F.when(recent, F.col("units_sold"))
    cover = dated.groupBy("store_id", "product_id", "stock_date").agg(
        F.min(F.when(on_day, F.col("inventory"))).alias("stock"), fraction(F.sum(sold), F.count(sold)).alias("daily_units")
    )
    return cover.withColumn("days_of_cover", fraction(F.col("stock"), F.col("daily_units")))


_MONTH = "strftime(sales_date, '%Y-%m')"

OVERSTOCKED_PRODUCTS_SQL = WITH_CLEANED + f"""
, flows AS (
  SELECT {_MONTH} AS sales_month, product_id, category,
    CAST(sum(units_sold) AS BIGINT) AS monthly_units_sold,
    CAST(sum(units_ordered) AS BIGINT) AS monthly_units_ordered,
    CAST(sum(demand_forecast) AS DECIMAL(20,2)) AS monthly_demand_forecast
  FROM cleaned GROUP BY ALL
)
SELECT sales_month, product_id, category, monthly_units_sold, monthly_units_ordered,
  CAST(trunc((monthly_units_ordered - monthly_units_sold) / monthly_units_sold) AS BIGINT) AS overstock_ratio,
  monthly_demand_forecast, 'Overstocked' AS stock_status
FROM flows
WHERE trunc((monthly_units_ordered - monthly_units_sold) / monthly_units_sold) > 0.75
ORDER BY sales_month NULLS LAST, overstock_ratio DESC
"""

OVERSTOCKED_PRODUCTS_FRACTIONAL_SQL = WITH_CLEANED + f"""
, flows AS (
  SELECT {_MONTH} AS sales_month, product_id, category,
    CAST(sum(units_sold) AS BIGINT) AS monthly_units_sold,
    CAST(sum(units_ordered) AS BIGINT) AS monthly_units_ordered,
    CAST(sum(demand_forecast) AS DECIMAL(20,2)) AS monthly_demand_forecast
  FROM cleaned GROUP BY ALL
)
SELECT sales_month, product_id, category, monthly_units_sold, monthly_units_ordered,
  CAST(monthly_units_ordered - monthly_units_sold AS DOUBLE) / monthly_units_sold AS overstock_ratio,
  monthly_demand_forecast, 'Overstocked' AS stock_status
FROM flows
WHERE CAST(monthly_units_ordered - monthly_units_sold AS DOUBLE) / monthly_units_sold > 0.75
ORDER BY sales_month NULLS LAST, overstock_ratio DESC
"""

# Joins back to the cleaned rows on the first and last date, as a check of the join-free form.
INVENTORY_TURNOVER_SQL = WITH_CLEANED + f"""
, bounds AS (
  SELECT {_MONTH} AS inventory_month, category, min(sales_date) AS first_day, max(sales_date) AS last_day,
         CAST(sum(units_sold) AS BIGINT) AS total_monthly_units_sold
  FROM cleaned WHERE sales_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
), opening AS (
  SELECT b.inventory_month, b.category, CAST(sum(c.inventory) AS BIGINT) AS beginning_inventory
  FROM bounds b JOIN cleaned c ON c.category = b.category AND c.sales_date = b.first_day GROUP BY 1, 2
), closing AS (
  SELECT b.inventory_month, b.category, CAST(sum(c.inventory) AS BIGINT) AS ending_inventory
  FROM bounds b JOIN cleaned c ON c.category = b.category AND c.sales_date = b.last_day GROUP BY 1, 2
)
SELECT b.inventory_month, b.category, o.beginning_inventory, e.ending_inventory, b.total_monthly_units_sold,
  CAST((o.beginning_inventory + e.ending_inventory) / 2 AS DECIMAL(38,2)) AS average_inventory,
  CAST(((400 * b.total_monthly_units_sold + o.beginning_inventory + e.ending_inventory)
        // (2 * (o.beginning_inventory + e.ending_inventory))) / 100 AS DECIMAL(38,2)) AS inventory_turnover_rate
FROM bounds b
JOIN opening o ON o.inventory_month = b.inventory_month AND o.category = b.category
JOIN closing e ON e.inventory_month = b.inventory_month AND e.category = b.category
ORDER BY b.inventory_month
"""

STOCK_COVER_SQL = """
WITH known AS (
  SELECT DISTINCT * FROM retail_inventory WHERE sales_date <= '2024-12-31' AND store_id IS NOT NULL AND product_id IS NOT NULL
), dates AS (
  SELECT store_id, product_id, max(sales_date) AS stock_date FROM known WHERE inventory >= 0 GROUP BY ALL
), stock AS (
  SELECT d.*, min(k.inventory) AS stock
  FROM dates d JOIN known k USING (store_id, product_id) WHERE k.sales_date = d.stock_date AND k.inventory >= 0 GROUP BY ALL
), sales AS (
  SELECT d.store_id, d.product_id, avg(k.units_sold) AS daily_units
  FROM dates d JOIN known k USING (store_id, product_id)
  WHERE k.units_sold >= 0 AND k.sales_date > d.stock_date - 365 AND k.sales_date <= d.stock_date GROUP BY ALL
)
SELECT store_id, product_id, stock_date, stock, daily_units, stock / nullif(daily_units, 0) AS days_of_cover
FROM stock LEFT JOIN sales USING (store_id, product_id)
"""
