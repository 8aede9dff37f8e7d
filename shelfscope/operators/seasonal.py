"""Seasonal trends over the stored season label, which is not derived from the date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import month_label, season_sort_keys, year_label
from .cleaning import WITH_CLEANED


def seasonal_sales_by_month(clean: DataFrame) -> DataFrame:
    """Units sold per month and stored season label, in season order."""
    return (
        clean.groupBy(month_label().alias("sales_month"), "seasonality")
        .agg(F.sum("units_sold").alias("total_monthly_sale"))
        .orderBy(F.col("sales_month").asc_nulls_last(), *season_sort_keys())
    )


def seasonal_sales_by_year(clean: DataFrame) -> DataFrame:
    """Units sold per calendar year and stored season label, in season order."""
    return (
        clean.groupBy(year_label().alias("sales_year"), "seasonality")
        .agg(F.sum("units_sold").alias("total_yearly_sale"))
        .orderBy(F.col("sales_year").asc_nulls_last(), *season_sort_keys())
    )


def seasonal_sales(clean: DataFrame) -> DataFrame:
    """All-time units per season label (the column name is kept from the monthly report)."""
    return (
        clean.groupBy("seasonality")
        .agg(F.sum("units_sold").alias("total_monthly_sale"))
        .orderBy(*season_sort_keys())
    )


def summer_vs_winter(clean: DataFrame) -> DataFrame:
    """Summer and Winter units per year and category, for pairs having both seasons.

    One aggregation with conditional sums replaces a join of two filtered
    aggregates; rows with a NULL date or category are left out as the join would.
    """
    season = F.col("seasonality")
    return (
        clean.where(F.col("sales_date").isNotNull() & F.col("category").isNotNull() & season.isin("Summer", "Winter"))
        .groupBy(year_label().alias("sales_year"), "category")
        .agg(
            F.sum(F.when(season == "Summer", F.col("units_sold"))).alias("summer_sale"),
            F.sum(F.when(season == "Winter", F.col("units_sold"))).alias("winter_sale"),
            F.count_if(season == "Summer").alias("_summer_rows"),
            F.count_if(season == "Winter").alias("_winter_rows"),
        )
        .where((F.col("_summer_rows") > 0) & (F.col("_winter_rows") > 0))
        .select("sales_year", "category", "summer_sale", "winter_sale")
        .orderBy(F.col("sales_year").asc_nulls_last())
    )


_SEASON_ORDER_SQL = """CASE seasonality WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Autumn' THEN 3
    WHEN 'winter' THEN 4 ELSE CASE WHEN seasonality IS NULL THEN 6 ELSE 5 END END, seasonality NULLS LAST"""

SEASONAL_SALES_BY_MONTH_SQL = WITH_CLEANED + f"""
SELECT strftime(sales_date, '%Y-%m') AS sales_month, seasonality, CAST(sum(units_sold) AS BIGINT) AS total_monthly_sale
FROM cleaned GROUP BY 1, 2 ORDER BY 1 NULLS LAST, {_SEASON_ORDER_SQL}
"""

SEASONAL_SALES_BY_YEAR_SQL = WITH_CLEANED + f"""
SELECT strftime(sales_date, '%Y') AS sales_year, seasonality, CAST(sum(units_sold) AS BIGINT) AS total_yearly_sale
FROM cleaned GROUP BY 1, 2 ORDER BY 1 NULLS LAST, {_SEASON_ORDER_SQL}
"""

SEASONAL_SALES_SQL = WITH_CLEANED + f"""
SELECT seasonality, CAST(sum(units_sold) AS BIGINT) AS total_monthly_sale
FROM cleaned GROUP BY 1 ORDER BY {_SEASON_ORDER_SQL}
"""
