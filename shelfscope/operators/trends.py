"""Month-over-month trends, net revenue, forecast accuracy and combined monthly views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import fraction, month_label, net_revenue
from ..session import new_run_folder
from ..sources.tables import write_table
from .cleaning import WITH_CLEANED
from .inventory import inventory_turnover
from .sales import PRODUCT


def low_net_revenue_products(clean: DataFrame, threshold: int = 150000) -> DataFrame:
    """Product-months whose revenue after the full percentage discount is below ``threshold``."""
    totals = clean.groupBy(month_label().alias("sales_month"), *PRODUCT).agg(
        F.sum(net_revenue()).cast("decimal(38,4)").alias("monthly_net_revenue"),
        F.sum("units_sold").alias("monthly_units_sold"),
    )
    return totals.where(F.col("monthly_net_revenue") < threshold).orderBy(
        F.col("sales_month").asc_nulls_last(), F.col("monthly_net_revenue").asc()
    )


def _month_over_month_decline(clean: DataFrame, measure: Column, current: str, previous: str) -> DataFrame:
    """Product-months whose measure fell from the immediately preceding calendar month.

    A window per product over its months compares each month with the one
    before; a gap of more than one month compares nothing.
    """
    monthly = (
        clean.where(F.col("sales_date").isNotNull())
        .groupBy(F.trunc("sales_date", "month").alias("month_start"), *PRODUCT)
        .agg(measure.alias(current))
    )
    window = Window.partitionBy(*PRODUCT).orderBy("month_start")
    compared = monthly.select(
        "*",
        F.lag("month_start").over(window).alias("_previous_start"),
        F.lag(current).over(window).alias(previous),
    )
    return (
        compared.where(
            (F.add_months("_previous_start", 1) == F.col("month_start")) & (F.col(current) < F.col(previous))
        )
        .select(month_label("month_start").alias("sales_month"), *PRODUCT, previous, current)
        .orderBy("sales_month")
    )


def units_decline_mom(clean: DataFrame) -> DataFrame:
    """Product-months selling fewer units than the same product the month before."""
    return _month_over_month_decline(clean, F.sum("units_sold"), "total_units_sold", "previous_units_sold")


def revenue_decline_mom(clean: DataFrame) -> DataFrame:
    """Product-months with less net revenue than the same product the month before."""
    measure = F.sum(net_revenue()).cast("decimal(38,4)")
    return _month_over_month_decline(clean, measure, "monthly_net_revenue", "previous_net_revenue")


def forecast_bias_by_category_month(clean: DataFrame) -> DataFrame:
    """Forecast against actual units per month and category: bias, absolute error and WAPE."""
    totals = (
        clean.where(F.col("demand_forecast").isNotNull())
        .groupBy(month_label().alias("sales_month"), "category")
        .agg(
            F.count("*").alias("rows"),
            F.sum("demand_forecast").cast("decimal(38,2)").alias("forecast_units"),
            F.sum("units_sold").alias("actual_units"),
            F.sum(F.abs(F.col("demand_forecast") - F.col("units_sold"))).cast("decimal(38,2)").alias("abs_error"),
        )
    )
    return totals.select(
        "sales_month",
        "category",
        "rows",
        "forecast_units",
        "actual_units",
        (F.col("forecast_units") - F.col("actual_units")).cast("decimal(38,2)").alias("bias"),
        "abs_error",
        fraction(F.col("abs_error"), F.col("actual_units")).alias("wape"),
    )


def category_month_dashboard(clean: DataFrame) -> DataFrame:
    """One row per month and category: units, net revenue, products, turnover and best sellers.

    The best sellers are filtered by rank, so each task passes on only its own
    candidates; the sums need no ranking at all. Both start from the monthly
    totals of each product, which are written once.
    """
    month_category = ["sales_month", "category"]
    kept = clean.where(F.col("sales_date").isNotNull() & F.col("category").isNotNull())
    products = kept.groupBy(month_label().alias("sales_month"), "category", "product_id").agg(
        F.sum("units_sold").alias("units_sold"),
        F.sum(net_revenue()).alias("net_revenue"),
    )
    products = write_table(products, new_run_folder(clean.sparkSession, "category_month_dashboard") + "/products")
    rollup = products.groupBy(*month_category).agg(
        F.sum("units_sold").alias("units_sold"),
        F.sum("net_revenue").cast("decimal(38,4)").alias("net_revenue"),
        F.count("product_id").alias("products"),
    )
    place = F.rank().over(Window.partitionBy(*month_category).orderBy(F.desc("units_sold")))
    best = (
        products.where(F.col("product_id").isNotNull())
        .select(*month_category, "product_id", place.alias("place"))
        .where("place = 1")
        .groupBy(*month_category)
        .agg(F.sort_array(F.collect_list("product_id")).alias("best_products"))
    )
    turnover = inventory_turnover(kept).select(
        F.col("inventory_month").alias("sales_month"), "category", "inventory_turnover_rate"
    )
    return rollup.join(best, month_category, "left").join(turnover, month_category, "left").select(
        *month_category,
        "units_sold",
        "net_revenue",
        "products",
        "inventory_turnover_rate",
        F.coalesce("best_products", F.array().cast("array<string>")).alias("top_products"),
    )


def product_month_scorecard(clean: DataFrame) -> DataFrame:
    """One row per product-month: volume, net revenue, forecast, true overstock ratio and rank.

    A product's rank is one more than the number of products that sold more in
    the month. These are counted by running sums over the distinct unit totals,
    so no task has to hold all products of a month.
    """
    totals = clean.groupBy(month_label().alias("sales_month"), *PRODUCT).agg(
        F.sum("units_sold").alias("units_sold"),
        F.sum("units_ordered").alias("units_ordered"),
        F.sum(net_revenue()).cast("decimal(38,4)").alias("net_revenue"),
        F.sum("demand_forecast").cast("decimal(38,2)").alias("forecast"),
    )
    sellers = totals.groupBy(F.col("sales_month").alias("ranked_month"), F.col("units_sold").alias("ranked_units")).agg(
        F.count("*").alias("products")
    )
    up_to_here = F.sum("products").over(Window.partitionBy("ranked_month").orderBy(F.desc("ranked_units")))
    ranks = sellers.withColumn("units_rank", (up_to_here - F.col("products") + 1).cast("int"))
    same = F.col("sales_month").eqNullSafe(F.col("ranked_month")) & F.col("units_sold").eqNullSafe(F.col("ranked_units"))
    return totals.join(ranks, same).select(
        "sales_month",
        *PRODUCT,
        "units_sold",
        "units_ordered",
        "net_revenue",
        "forecast",
        fraction(F.col("units_ordered") - F.col("units_sold"), F.col("units_sold")).alias("overstock_ratio"),
        "units_rank",
    )


def revised_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months and categories whose units or net revenue differ between two states of the cleaned rows.

    Both states are summed in one aggregation; a group that a state lacks counts as zero there.
    """
    states = before.withColumn("state", F.lit("before")).unionByName(after.withColumn("state", F.lit("after")))

    def summed(state: str) -> list[Column]:
        own = F.col("state") == state
        revenue = F.sum(F.when(own, net_revenue()).otherwise(0)).cast("decimal(38,4)")
        return [F.sum(F.when(own, F.col("units_sold")).otherwise(0)).alias(f"units_{state}"), revenue.alias(f"revenue_{state}")]

    sums = states.groupBy(month_label().alias("sales_month"), "category").agg(*summed("before"), *summed("after"))
    return sums.where("units_before != units_after OR revenue_before != revenue_after").select(
        "sales_month",
        "category",
        "units_before",
        "units_after",
        (F.col("units_after") - F.col("units_before")).alias("units_change"),
        "revenue_before",
        "revenue_after",
        (F.col("revenue_after") - F.col("revenue_before")).cast("decimal(38,4)").alias("revenue_change"),
    )


_MONTH = "strftime(sales_date, '%Y-%m')"

LOW_NET_REVENUE_PRODUCTS_SQL = WITH_CLEANED + f"""
SELECT {_MONTH} AS sales_month, product_id, category,
  CAST(sum(CAST(units_sold * price * (100 - discount) AS DECIMAL(38,2))) / 100 AS DECIMAL(38,4)) AS monthly_net_revenue,
  CAST(sum(units_sold) AS BIGINT) AS monthly_units_sold
FROM cleaned GROUP BY ALL
HAVING sum(CAST(units_sold * price * (100 - discount) AS DECIMAL(38,2))) < 15000000
ORDER BY sales_month NULLS LAST, monthly_net_revenue
"""


def _decline_sql(measure: str, current: str, previous: str) -> str:
    return WITH_CLEANED + f"""
, monthly AS (
  SELECT date_trunc('month', sales_date) AS month_start, product_id, category, {measure} AS {current}
  FROM cleaned WHERE sales_date IS NOT NULL GROUP BY ALL
)
SELECT strftime(m.month_start, '%Y-%m') AS sales_month, m.product_id, m.category,
       p.{current} AS {previous}, m.{current}
FROM monthly m JOIN monthly p
  ON p.month_start = m.month_start - INTERVAL 1 MONTH
 AND p.product_id IS NOT DISTINCT FROM m.product_id AND p.category IS NOT DISTINCT FROM m.category
WHERE m.{current} < p.{current}
ORDER BY sales_month
"""


UNITS_DECLINE_MOM_SQL = _decline_sql("CAST(sum(units_sold) AS BIGINT)", "total_units_sold", "previous_units_sold")
REVENUE_DECLINE_MOM_SQL = _decline_sql(
    "CAST(sum(CAST(units_sold * price * (100 - discount) AS DECIMAL(38,2))) / 100 AS DECIMAL(38,4))",
    "monthly_net_revenue",
    "previous_net_revenue",
)

FORECAST_BIAS_BY_CATEGORY_MONTH_SQL = WITH_CLEANED + f"""
SELECT {_MONTH} AS sales_month, category, count(*) AS rows,
  CAST(sum(demand_forecast) AS DECIMAL(38,2)) AS forecast_units,
  CAST(sum(units_sold) AS BIGINT) AS actual_units,
  CAST(sum(demand_forecast) - sum(units_sold) AS DECIMAL(38,2)) AS bias,
  CAST(sum(abs(demand_forecast - units_sold)) AS DECIMAL(38,2)) AS abs_error,
  CAST(sum(abs(demand_forecast - units_sold)) AS DOUBLE) / CAST(sum(units_sold) AS DOUBLE) AS wape
FROM cleaned WHERE demand_forecast IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_MONTH_SCORECARD_SQL = WITH_CLEANED + f"""
, totals AS (
  SELECT {_MONTH} AS sales_month, product_id, category,
    CAST(sum(units_sold) AS BIGINT) AS units_sold, CAST(sum(units_ordered) AS BIGINT) AS units_ordered,
    CAST(sum(CAST(units_sold * price * (100 - discount) AS DECIMAL(38,2))) / 100 AS DECIMAL(38,4)) AS net_revenue,
    CAST(sum(demand_forecast) AS DECIMAL(38,2)) AS forecast
  FROM cleaned GROUP BY ALL
)
SELECT *, CAST(units_ordered - units_sold AS DOUBLE) / units_sold AS overstock_ratio,
  CAST(rank() OVER (PARTITION BY sales_month ORDER BY units_sold DESC) AS INTEGER) AS units_rank
FROM totals
"""

# Joins a rollup, the best sellers and the join-based turnover, as a check of the single-partitioning form.
CATEGORY_MONTH_DASHBOARD_SQL = WITH_CLEANED + f"""
, kept AS (SELECT * FROM cleaned WHERE sales_date IS NOT NULL AND category IS NOT NULL)
, products AS (
  SELECT {_MONTH} AS sales_month, category, product_id, sum(units_sold) AS units,
         sum(CAST(units_sold * price * (100 - discount) AS DECIMAL(38,2))) AS net_hundredths
  FROM kept GROUP BY ALL
), best AS (
  SELECT sales_month, category, max(units) AS best_units FROM products WHERE product_id IS NOT NULL GROUP BY ALL
), rollup AS (
  SELECT p.sales_month, p.category, CAST(sum(p.units) AS BIGINT) AS units_sold,
    CAST(sum(p.net_hundredths) / 100 AS DECIMAL(38,4)) AS net_revenue,
    count(p.product_id) AS products,
    coalesce(list_sort(list(p.product_id) FILTER (WHERE p.product_id IS NOT NULL AND p.units = b.best_units)), []) AS top_products
  FROM products p LEFT JOIN best b ON b.sales_month = p.sales_month AND b.category = p.category
  GROUP BY 1, 2
), bounds AS (
  SELECT {_MONTH} AS sales_month, category, min(sales_date) AS first_day, max(sales_date) AS last_day,
         sum(units_sold) AS sold
  FROM kept GROUP BY 1, 2
), opening AS (
  SELECT b.sales_month, b.category, sum(c.inventory) AS stock
  FROM bounds b JOIN kept c ON c.category = b.category AND c.sales_date = b.first_day GROUP BY 1, 2
), closing AS (
  SELECT b.sales_month, b.category, sum(c.inventory) AS stock
  FROM bounds b JOIN kept c ON c.category = b.category AND c.sales_date = b.last_day GROUP BY 1, 2
), turnover AS (
  SELECT b.sales_month, b.category,
    CAST(((400 * b.sold + o.stock + e.stock) // (2 * (o.stock + e.stock))) / 100 AS DECIMAL(38,2)) AS rate
  FROM bounds b
  JOIN opening o ON o.sales_month = b.sales_month AND o.category = b.category
  JOIN closing e ON e.sales_month = b.sales_month AND e.category = b.category
)
SELECT r.sales_month, r.category, r.units_sold, r.net_revenue, r.products, t.rate AS inventory_turnover_rate,
       r.top_products
FROM rollup r LEFT JOIN turnover t ON t.sales_month = r.sales_month AND t.category = r.category
"""
