"""Sales and product performance: best sellers per period, low performers, top-n per category.

A product is a (product_id, category) pair. Rankings keep ties: a filter on
``rank()`` is planned as a per-task group limit before the shuffle, so only the
candidates of each task travel to the final window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import fraction, month_label, net_revenue, whole_hundred_revenue, year_label
from ..functions.running import running_totals
from ..session import new_run_folder
from ..sources.tables import write_table
from .cleaning import WITH_CLEANED

PRODUCT = ["product_id", "category"]


def top_ties(
    totals: DataFrame, partition: Sequence[str], measure: str, top: int = 1, rank_name: str | None = None
) -> DataFrame:
    """Rows of ``totals`` ranked 1 to ``top`` by ``measure`` (largest first) within ``partition``.

    Ties share a rank and leave gaps, so a partition can give more than ``top`` rows.
    """
    window = Window.partitionBy(*partition).orderBy(F.col(measure).desc())
    ranked = totals.withColumn("_rank", F.rank().over(window)).where(F.col("_rank") <= top)
    if rank_name:
        return ranked.withColumnRenamed("_rank", rank_name)
    return ranked.drop("_rank")


def monthly_totals(clean: DataFrame) -> DataFrame:
    """One row per month, product and season label: the month's first day, and sums under the names of the cleaned columns.

    A report that only adds these columns up, by month or longer, gives the same over the totals as over the rows.
    """
    summed = (F.sum(name).alias(name) for name in ("units_sold", "units_ordered", "demand_forecast"))
    return clean.groupBy(F.trunc("sales_date", "month").alias("sales_date"), *PRODUCT, "seasonality").agg(*summed)


def period_totals(clean: DataFrame, period: Column, period_name: str, keys: Sequence[str], total: str) -> DataFrame:
    return clean.groupBy(period.alias(period_name), *keys).agg(F.sum("units_sold").alias(total))


def top_product_per_day(clean: DataFrame) -> DataFrame:
    """Best-selling products of each day, ties kept, by date."""
    totals = period_totals(clean, F.col("sales_date"), "sales_date", PRODUCT, "total_daily_sales")
    return top_ties(totals, ["sales_date"], "total_daily_sales").orderBy(F.col("sales_date").asc_nulls_last())


def top_product_per_month(clean: DataFrame) -> DataFrame:
    """Best-selling products of each month, ties kept, by month."""
    totals = period_totals(clean, month_label(), "sales_month", PRODUCT, "total_monthly_sales")
    return top_ties(totals, ["sales_month"], "total_monthly_sales").orderBy(F.col("sales_month").asc_nulls_last())


def top_category_per_month(clean: DataFrame) -> DataFrame:
    """Best-selling categories of each month, ties kept, by month."""
    totals = period_totals(clean, month_label(), "sales_month", ["category"], "total_monthly_category_sales")
    return top_ties(totals, ["sales_month"], "total_monthly_category_sales").orderBy(
        F.col("sales_month").asc_nulls_last()
    )


def top_product_per_year(clean: DataFrame) -> DataFrame:
    """Best-selling products of each calendar year, ties kept, by year."""
    totals = period_totals(clean, year_label(), "sales_year", PRODUCT, "total_yearly_sales")
    return top_ties(totals, ["sales_year"], "total_yearly_sales").orderBy(F.col("sales_year").asc_nulls_last())


def low_volume_products(clean: DataFrame, threshold: int = 2500) -> DataFrame:
    """Product-months selling strictly fewer than ``threshold`` units, weakest first."""
    totals = period_totals(clean, month_label(), "sales_month", PRODUCT, "total_units_sold")
    return totals.where(F.col("total_units_sold") < threshold).orderBy(
        F.col("sales_month").asc_nulls_last(), F.col("total_units_sold").asc()
    )


def low_revenue_products(clean: DataFrame, threshold: int = 150000) -> DataFrame:
    """Product-months with revenue strictly below ``threshold``, the discount counted in whole hundreds."""
    totals = clean.groupBy(month_label().alias("sales_month"), *PRODUCT).agg(
        F.sum(whole_hundred_revenue()).cast("decimal(38,2)").alias("monthly_price"),
        F.sum("units_sold").alias("monthly_units_sold"),
    )
    return totals.where(F.col("monthly_price") < threshold).orderBy(
        F.col("sales_month").asc_nulls_last(), F.col("monthly_price").asc()
    )


def top_products_per_category(clean: DataFrame, n: int = 10) -> DataFrame:
    """All-time ranks 1 to ``n`` of products within each category, ties kept."""
    totals = clean.groupBy(*PRODUCT).agg(F.sum("units_sold").alias("total_units_sold"))
    return top_ties(totals, ["category"], "total_units_sold", top=n, rank_name="product_rank").select(
        "product_id", "category", "total_units_sold", F.col("product_rank").cast("int")
    )


def top_product_per_category_month(clean: DataFrame) -> DataFrame:
    """Best-selling products of each category in each month, ties kept."""
    totals = period_totals(clean, month_label(), "sales_month", PRODUCT, "total_units_sold")
    return top_ties(totals, ["sales_month", "category"], "total_units_sold").orderBy(
        F.col("sales_month").asc_nulls_last(), F.col("total_units_sold").desc()
    )


def sales_concentration(clean: DataFrame) -> DataFrame:
    """Every product with its units, rank and share of all units, and the share of all that sell at least as well.

    Products with equal units share a rank and a cumulative share. Ranks and
    running sums are worked out over the distinct unit totals, in ranges, and joined back.
    """
    root = new_run_folder(clean.sparkSession, "sales_concentration")
    products = write_table(clean.groupBy(*PRODUCT).agg(F.sum("units_sold").alias("units_sold")), f"{root}/products")
    levels = products.groupBy(F.col("units_sold").alias("level")).agg(F.count("*").alias("products"), F.sum("units_sold").alias("units"))
    levels = running_totals(write_table(levels, f"{root}/levels"), "level", ["products", "units"])
    total = F.lit(products.agg(F.sum("units_sold")).first()[0]).cast("bigint")
    ranked = products.join(levels, F.col("units_sold") == F.col("level"))
    return ranked.select(
        *PRODUCT,
        "units_sold",
        (F.col("products_so_far") - F.col("products") + 1).cast("int").alias("units_rank"),
        fraction(F.col("units_sold"), total).alias("unit_share"),
        fraction(F.col("units_so_far"), total).alias("cumulative_share"),
    )


CUBE_DIMENSIONS = ["sales_month", "region", "category"]


def sales_cube(clean: DataFrame) -> DataFrame:
    """Units, net revenue and stores for every combination of month, region and category, and all subtotals.

    ``grouped_by`` names the dimensions that a row is grouped by, so a subtotal
    is told from a group of NULL labels. Rows are first summed per store, which
    leaves little to repeat for the eight groupings.
    """
    stores = clean.groupBy(month_label().alias("sales_month"), "region", "category", "store_id").agg(
        F.sum("units_sold").alias("units_sold"), F.sum(net_revenue()).cast("decimal(38,4)").alias("net_revenue")
    )
    named = F.concat_ws(",", *(F.when(F.grouping(name) == 0, F.lit(name)) for name in CUBE_DIMENSIONS))
    cube = stores.cube(*CUBE_DIMENSIONS).agg(
        named.alias("grouped_by"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("net_revenue").cast("decimal(38,4)").alias("net_revenue"),
        F.count_distinct("store_id").alias("stores"),
    )
    return cube.select("grouped_by", *CUBE_DIMENSIONS, "units_sold", "net_revenue", "stores")


_MONTH = "strftime(sales_date, '%Y-%m')"
_YEAR = "strftime(sales_date, '%Y')"


def _top_sql(period: str, period_name: str, keys: str, total: str, partition: str, order: str = "") -> str:
    return WITH_CLEANED + f"""
, totals AS (
  SELECT {period} AS {period_name}, {keys}, CAST(sum(units_sold) AS BIGINT) AS {total}
  FROM cleaned GROUP BY ALL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY {partition} ORDER BY {total} DESC) AS r FROM totals
)
SELECT {period_name}, {keys}, {total} FROM ranked WHERE r = 1 ORDER BY {period_name} NULLS LAST{order}
"""


TOP_PRODUCT_PER_DAY_SQL = _top_sql("sales_date", "sales_date", "product_id, category", "total_daily_sales", "sales_date")
TOP_PRODUCT_PER_MONTH_SQL = _top_sql(_MONTH, "sales_month", "product_id, category", "total_monthly_sales", "sales_month")
TOP_CATEGORY_PER_MONTH_SQL = _top_sql(
    _MONTH, "sales_month", "category", "total_monthly_category_sales", "sales_month"
)
TOP_PRODUCT_PER_YEAR_SQL = _top_sql(_YEAR, "sales_year", "product_id, category", "total_yearly_sales", "sales_year")
TOP_PRODUCT_PER_CATEGORY_MONTH_SQL = _top_sql(
    _MONTH, "sales_month", "product_id, category", "total_units_sold", "sales_month, category", ", total_units_sold DESC"
)

LOW_VOLUME_PRODUCTS_SQL = WITH_CLEANED + f"""
SELECT {_MONTH} AS sales_month, product_id, category, CAST(sum(units_sold) AS BIGINT) AS total_units_sold
FROM cleaned GROUP BY ALL HAVING sum(units_sold) < 2500
ORDER BY sales_month NULLS LAST, total_units_sold
"""

LOW_REVENUE_PRODUCTS_SQL = WITH_CLEANED + f"""
SELECT {_MONTH} AS sales_month, product_id, category,
  CAST(sum(units_sold * price - (discount // 100) * units_sold * price) AS DECIMAL(38,2)) AS monthly_price,
  CAST(sum(units_sold) AS BIGINT) AS monthly_units_sold
FROM cleaned GROUP BY ALL
HAVING sum(units_sold * price - (discount // 100) * units_sold * price) < 150000
ORDER BY sales_month NULLS LAST, monthly_price
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = WITH_CLEANED + """
, totals AS (SELECT product_id, category, CAST(sum(units_sold) AS BIGINT) AS total_units_sold FROM cleaned GROUP BY ALL)
SELECT product_id, category, total_units_sold, product_rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY total_units_sold DESC) AS INTEGER) AS product_rank
  FROM totals
) WHERE product_rank <= 10
"""

SALES_CONCENTRATION_SQL = WITH_CLEANED + """
, products AS (SELECT product_id, category, sum(units_sold) AS units FROM cleaned GROUP BY ALL)
SELECT product_id, category, CAST(units AS BIGINT) AS units_sold, CAST(rank() OVER (ORDER BY units DESC) AS INTEGER) AS units_rank,
  CAST(units AS DOUBLE) / sum(units) OVER () AS unit_share,
  CAST(sum(units) OVER (ORDER BY units DESC) AS DOUBLE) / sum(units) OVER () AS cumulative_share
FROM products
"""

SALES_CUBE_SQL = WITH_CLEANED + """
, months AS (SELECT *, strftime(sales_date, '%Y-%m') AS sales_month FROM cleaned)
SELECT array_to_string(list_filter([
    CASE WHEN grouping(sales_month) = 0 THEN 'sales_month' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
    CASE WHEN grouping(category) = 0 THEN 'category' END], lambda name: name IS NOT NULL), ',') AS grouped_by,
  sales_month, region, category, CAST(sum(units_sold) AS BIGINT) AS units_sold,
  CAST(sum(CAST(units_sold * price * (100 - discount) AS DECIMAL(38,2))) / 100 AS DECIMAL(38,4)) AS net_revenue,
  count(DISTINCT store_id) AS stores
FROM months GROUP BY CUBE (sales_month, region, category)
"""
