"""Pricing and promotion effects: promotion lift and the gap to competitor prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import fraction, month_label
from .cleaning import WITH_CLEANED


def promotion_lift_by_category(clean: DataFrame) -> DataFrame:
    """Mean units per row on promotion days against ordinary days, per month and category.

    holiday_promotion 1 is a promotion day and 0 an ordinary one; other values
    and NULL count for neither side. lift is the ratio of the two means, NULL
    when either side has no rows.
    """
    promo = F.col("holiday_promotion") == 1
    regular = F.col("holiday_promotion") == 0
    totals = clean.groupBy(month_label().alias("sales_month"), "category").agg(
        F.count_if(promo).alias("promo_rows"),
        F.sum(F.when(promo, F.col("units_sold"))).alias("promo_units"),
        F.count_if(regular).alias("regular_rows"),
        F.sum(F.when(regular, F.col("units_sold"))).alias("regular_units"),
    )
    promo_mean = fraction(F.col("promo_units"), F.col("promo_rows"))
    regular_mean = fraction(F.col("regular_units"), F.col("regular_rows"))
    return totals.select(
        "sales_month",
        "category",
        "promo_rows",
        promo_mean.alias("promo_avg_units"),
        "regular_rows",
        regular_mean.alias("regular_avg_units"),
        F.try_divide(promo_mean, regular_mean).alias("lift"),
    )


def competitor_price_gap(clean: DataFrame) -> DataFrame:
    """Per month and category: mean of price minus competitor price and the share priced above it."""
    gap = F.col("price") - F.col("competitor_pricing")
    totals = clean.groupBy(month_label().alias("sales_month"), "category").agg(
        F.count("*").alias("rows"),
        F.sum(gap).alias("_gap_total"),
        F.count(gap).alias("_gap_rows"),
        F.count_if(F.col("price") > F.col("competitor_pricing")).alias("_above"),
    )
    return totals.select(
        "sales_month",
        "category",
        "rows",
        fraction(F.col("_gap_total"), F.col("_gap_rows")).alias("avg_price_gap"),
        fraction(F.col("_above"), F.col("rows")).alias("share_above_competitor"),
    )


PROMOTION_LIFT_BY_CATEGORY_SQL = WITH_CLEANED + """
, totals AS (
  SELECT strftime(sales_date, '%Y-%m') AS sales_month, category,
    count(*) FILTER (WHERE holiday_promotion = 1) AS promo_rows,
    sum(units_sold) FILTER (WHERE holiday_promotion = 1) AS promo_units,
    count(*) FILTER (WHERE holiday_promotion = 0) AS regular_rows,
    sum(units_sold) FILTER (WHERE holiday_promotion = 0) AS regular_units
  FROM cleaned GROUP BY 1, 2
)
SELECT sales_month, category, promo_rows,
  CASE WHEN promo_rows > 0 THEN CAST(promo_units AS DOUBLE) / promo_rows END AS promo_avg_units,
  regular_rows,
  CASE WHEN regular_rows > 0 THEN CAST(regular_units AS DOUBLE) / regular_rows END AS regular_avg_units,
  CASE WHEN promo_rows > 0 AND regular_rows > 0 AND regular_units > 0
    THEN (CAST(promo_units AS DOUBLE) / promo_rows) / (CAST(regular_units AS DOUBLE) / regular_rows) END AS lift
FROM totals
"""

COMPETITOR_PRICE_GAP_SQL = WITH_CLEANED + """
SELECT strftime(sales_date, '%Y-%m') AS sales_month, category, count(*) AS rows,
  CAST(sum(price - competitor_pricing) AS DOUBLE) / count(price - competitor_pricing) AS avg_price_gap,
  CAST(count(*) FILTER (WHERE price > competitor_pricing) AS DOUBLE) / count(*) AS share_above_competitor
FROM cleaned GROUP BY 1, 2
"""
