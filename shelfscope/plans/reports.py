"""Runnable reports: each takes a session and the folder holding the tables.

These bind the operators to the stored tables. Reports over the cleaned rows
read the raw table through the cleaning filter, which Spark pushes into the
Parquet scan, so each report reads only the columns and row groups it needs.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx, cleaning, correlations, forecasting, inventory, pricing, profiling, quality, sales, seasonal, trends
from ..session import new_run_folder
from ..sources.tables import read_table, retail_inventory, write_table

CLEANED_VIEW = "cleaned_retail_inventory"


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_inventory(spark, tables_dir)


def cleaned_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_inventory(retail_inventory(spark, tables_dir))


# Sources and views


def scan_raw_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw rows, unchanged, in declared column order."""
    return quality.scan_raw(raw_rows(spark, tables_dir))


def clean_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned rows as a table for the reports and return it read back."""
    path = new_run_folder(spark, "cleaned_inventory") + "/rows"
    return write_table(cleaned_rows(spark, tables_dir), path)


def publish_cleaned_view(spark: SparkSession, tables_dir: str, name: str = CLEANED_VIEW) -> DataFrame:
    """Register the cleaned rows under ``name``, replacing any earlier definition, and read them back."""
    cleaned_rows(spark, tables_dir).createOrReplaceTempView(name)
    return spark.table(name)


# Data quality


def schema_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.schema_audit(read_table(spark, tables_dir, "column_catalog"), raw_rows(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_counts(raw_rows(spark, tables_dir))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_rows(raw_rows(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_count(raw_rows(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_rows(raw_rows(spark, tables_dir))


def invalid_price_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_price_count(raw_rows(spark, tables_dir))


def negative_inventory_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_inventory_count(raw_rows(spark, tables_dir))


def negative_units_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_units_count(raw_rows(spark, tables_dir))


def invalid_discount_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_discount_count(raw_rows(spark, tables_dir))


def negative_forecast_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_forecast_rows(raw_rows(spark, tables_dir))


def audit_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.audit_by_month(raw_rows(spark, tables_dir))


def cleaning_rule_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cleaning_rule_impact(raw_rows(spark, tables_dir))


def stockout_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.stockout_days(raw_rows(spark, tables_dir))


def store_stockout_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.store_stockout_rate(raw_rows(spark, tables_dir))


# Profiling


def summary_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.summary_units(cleaned_rows(spark, tables_dir))


def summary_price_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.summary_price_discount(cleaned_rows(spark, tables_dir))


def summary_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.summary_inventory(cleaned_rows(spark, tables_dir))


def summary_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.summary_demand_forecast(cleaned_rows(spark, tables_dir))


def summary_competitor_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.summary_competitor_pricing(cleaned_rows(spark, tables_dir))


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.date_range(cleaned_rows(spark, tables_dir))


def quartiles_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.quartiles_units(cleaned_rows(spark, tables_dir))


def quartiles_price_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.quartiles_price_discount(cleaned_rows(spark, tables_dir))


def quartiles_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.quartiles_inventory(cleaned_rows(spark, tables_dir))


def quartiles_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.quartiles_demand_forecast(cleaned_rows(spark, tables_dir))


def quartiles_competitor_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.quartiles_competitor_pricing(cleaned_rows(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.category_counts(cleaned_rows(spark, tables_dir))


def region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.region_counts(cleaned_rows(spark, tables_dir))


def weather_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.weather_counts(cleaned_rows(spark, tables_dir))


def promotion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.promotion_counts(cleaned_rows(spark, tables_dir))


def season_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.season_counts(cleaned_rows(spark, tables_dir))


def numeric_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.numeric_column_profile(cleaned_rows(spark, tables_dir))


def categorical_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.categorical_value_profile(cleaned_rows(spark, tables_dir))


def units_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.units_by_weather(cleaned_rows(spark, tables_dir))


def units_by_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.units_by_promotion(cleaned_rows(spark, tables_dir))


# Sales and product performance


def top_product_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_product_per_day(cleaned_rows(spark, tables_dir))


def top_product_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_product_per_month(cleaned_rows(spark, tables_dir))


def top_category_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_category_per_month(cleaned_rows(spark, tables_dir))


def top_product_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_product_per_year(cleaned_rows(spark, tables_dir))


def low_volume_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.low_volume_products(cleaned_rows(spark, tables_dir))


def low_revenue_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.low_revenue_products(cleaned_rows(spark, tables_dir))


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_products_per_category(cleaned_rows(spark, tables_dir))


def top_product_per_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_product_per_category_month(cleaned_rows(spark, tables_dir))


# Inventory health and seasonal trends


def overstocked_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.overstocked_products(cleaned_rows(spark, tables_dir))


def overstocked_products_fractional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.overstocked_products_fractional(cleaned_rows(spark, tables_dir))


def inventory_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.inventory_turnover(cleaned_rows(spark, tables_dir))


def seasonal_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonal.seasonal_sales_by_month(cleaned_rows(spark, tables_dir))


def seasonal_sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonal.seasonal_sales_by_year(cleaned_rows(spark, tables_dir))


def seasonal_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonal.seasonal_sales(cleaned_rows(spark, tables_dir))


def summer_vs_winter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonal.summer_vs_winter(cleaned_rows(spark, tables_dir))


# Trends and combined views


def low_net_revenue_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.low_net_revenue_products(cleaned_rows(spark, tables_dir))


def units_decline_mom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.units_decline_mom(cleaned_rows(spark, tables_dir))


def revenue_decline_mom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.revenue_decline_mom(cleaned_rows(spark, tables_dir))


def forecast_bias_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.forecast_bias_by_category_month(cleaned_rows(spark, tables_dir))


def category_month_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.category_month_dashboard(cleaned_rows(spark, tables_dir))


def product_month_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.product_month_scorecard(cleaned_rows(spark, tables_dir))


def promotion_lift_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.promotion_lift_by_category(cleaned_rows(spark, tables_dir))


def competitor_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.competitor_price_gap(cleaned_rows(spark, tables_dir))


# Concentration, subtotals, stock cover and conflicts


def sales_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_concentration(cleaned_rows(spark, tables_dir))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_cube(cleaned_rows(spark, tables_dir))


def stock_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.stock_cover(raw_rows(spark, tables_dir))


def conflicting_inventory_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a store reported a product with different values, and the columns that disagree."""
    return quality.conflicting_rows(raw_rows(spark, tables_dir))


def numeric_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson and rank correlation of every pair of numeric columns."""
    return correlations.numeric_correlations(cleaned_rows(spark, tables_dir))


# Approximate profiles


def approx_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_quartiles(cleaned_rows(spark, tables_dir))


def approx_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_products(cleaned_rows(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_products(cleaned_rows(spark, tables_dir))


# Units-sold model

TRAIN_PERIOD = ("2021-01-01", "2024-06-30")
TEST_PERIOD = ("2024-07-01", "2024-12-31")


def units_sold_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on the first 42 months, store the model in ``model_dir``, a new folder, and score the held-out half-year."""
    from ..operators import model

    train, test = model.split_by_date(cleaned_rows(spark, tables_dir), *TRAIN_PERIOD, *TEST_PERIOD)
    path = model_dir or new_run_folder(spark, "units_sold_model") + "/model"
    model.fit_units_model(train).save(path)
    return model.predict_units(model.UnitsModel.load(spark, path), test)


def forecast_product_units(spark: SparkSession, tables_dir: str, history_end: str = TRAIN_PERIOD[1]) -> DataFrame:
    """Forecast each product's units in the six months after ``history_end``, the last day of a month."""
    start, end = datetime.date.fromisoformat(TRAIN_PERIOD[0]), datetime.date.fromisoformat(history_end)
    return forecasting.forecast_product_units(cleaned_rows(spark, tables_dir), start, end)
