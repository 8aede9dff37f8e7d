"""Each report with DuckDB SQL stating its result is compared with DuckDB over the same stored tables."""

from __future__ import annotations

import pytest

from shelfscope.operators import inventory, pricing, profiling, quality, sales, seasonal, trends
from shelfscope.plans import reports

from .helpers import diff, duckdb_over, rows_of, same_rows

# (report, DuckDB SQL) pairs; the SQL constants sit beside each report's code.
PAIRS = {
    "scan_raw_inventory": quality.SCAN_RAW_SQL,
    "schema_audit": quality.SCHEMA_AUDIT_SQL,
    "null_counts": quality.NULL_COUNTS_SQL,
    "distinct_rows": quality.DISTINCT_ROWS_SQL,
    "duplicate_count": quality.DUPLICATE_COUNT_SQL,
    "duplicate_rows": quality.DUPLICATE_ROWS_SQL,
    "invalid_price_count": quality.INVALID_PRICE_COUNT_SQL,
    "negative_inventory_count": quality.NEGATIVE_INVENTORY_COUNT_SQL,
    "negative_units_count": quality.NEGATIVE_UNITS_COUNT_SQL,
    "invalid_discount_count": quality.INVALID_DISCOUNT_COUNT_SQL,
    "negative_forecast_rows": quality.NEGATIVE_FORECAST_ROWS_SQL,
    "audit_by_month": quality.AUDIT_BY_MONTH_SQL,
    "cleaning_rule_impact": quality.CLEANING_RULE_IMPACT_SQL,
    "stockout_days": quality.STOCKOUT_DAYS_SQL,
    "summary_units": profiling.SUMMARY_UNITS_SQL,
    "summary_price_discount": profiling.SUMMARY_PRICE_DISCOUNT_SQL,
    "summary_inventory": profiling.SUMMARY_INVENTORY_SQL,
    "summary_demand_forecast": profiling.SUMMARY_DEMAND_FORECAST_SQL,
    "summary_competitor_pricing": profiling.SUMMARY_COMPETITOR_PRICING_SQL,
    "date_range": profiling.DATE_RANGE_SQL,
    "quartiles_units": profiling.QUARTILES_UNITS_SQL,
    "quartiles_price_discount": profiling.QUARTILES_PRICE_DISCOUNT_SQL,
    "quartiles_inventory": profiling.QUARTILES_INVENTORY_SQL,
    "quartiles_demand_forecast": profiling.QUARTILES_DEMAND_FORECAST_SQL,
    "quartiles_competitor_pricing": profiling.QUARTILES_COMPETITOR_PRICING_SQL,
    "category_counts": profiling.CATEGORY_COUNTS_SQL,
    "region_counts": profiling.REGION_COUNTS_SQL,
    "weather_counts": profiling.WEATHER_COUNTS_SQL,
    "promotion_counts": profiling.PROMOTION_COUNTS_SQL,
    "season_counts": profiling.SEASON_COUNTS_SQL,
    "numeric_column_profile": profiling.NUMERIC_COLUMN_PROFILE_SQL,
    "categorical_value_profile": profiling.CATEGORICAL_VALUE_PROFILE_SQL,
    "units_by_weather": profiling.UNITS_BY_WEATHER_SQL,
    "units_by_promotion": profiling.UNITS_BY_PROMOTION_SQL,
    "top_product_per_day": sales.TOP_PRODUCT_PER_DAY_SQL,
    "top_product_per_month": sales.TOP_PRODUCT_PER_MONTH_SQL,
    "top_category_per_month": sales.TOP_CATEGORY_PER_MONTH_SQL,
    "top_product_per_year": sales.TOP_PRODUCT_PER_YEAR_SQL,
    "low_volume_products": sales.LOW_VOLUME_PRODUCTS_SQL,
    "low_revenue_products": sales.LOW_REVENUE_PRODUCTS_SQL,
    "top_products_per_category": sales.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "top_product_per_category_month": sales.TOP_PRODUCT_PER_CATEGORY_MONTH_SQL,
    "overstocked_products": inventory.OVERSTOCKED_PRODUCTS_SQL,
    "overstocked_products_fractional": inventory.OVERSTOCKED_PRODUCTS_FRACTIONAL_SQL,
    "inventory_turnover": inventory.INVENTORY_TURNOVER_SQL,
    "seasonal_sales_by_month": seasonal.SEASONAL_SALES_BY_MONTH_SQL,
    "seasonal_sales_by_year": seasonal.SEASONAL_SALES_BY_YEAR_SQL,
    "seasonal_sales": seasonal.SEASONAL_SALES_SQL,
    "low_net_revenue_products": trends.LOW_NET_REVENUE_PRODUCTS_SQL,
    "units_decline_mom": trends.UNITS_DECLINE_MOM_SQL,
    "revenue_decline_mom": trends.REVENUE_DECLINE_MOM_SQL,
    "forecast_bias_by_category_month": trends.FORECAST_BIAS_BY_CATEGORY_MONTH_SQL,
    "product_month_scorecard": trends.PRODUCT_MONTH_SCORECARD_SQL,
    "category_month_dashboard": trends.CATEGORY_MONTH_DASHBOARD_SQL,
    "promotion_lift_by_category": pricing.PROMOTION_LIFT_BY_CATEGORY_SQL,
    "competitor_price_gap": pricing.COMPETITOR_PRICE_GAP_SQL,
    "store_stockout_rate": quality.STORE_STOCKOUT_RATE_SQL,
    "sales_concentration": sales.SALES_CONCENTRATION_SQL,
    "sales_cube": sales.SALES_CUBE_SQL,
    "stock_cover": inventory.STOCK_COVER_SQL,
    "conflicting_inventory_rows": quality.CONFLICTING_ROWS_SQL,
}

# Reports whose row order is part of the result: positions of their sort columns.
ORDERED = {
    "top_product_per_day": (0,),
    "top_product_per_month": (0,),
    "top_category_per_month": (0,),
    "top_product_per_year": (0,),
    "low_volume_products": (0, 3),
    "low_revenue_products": (0, 3),
    "top_product_per_category_month": (0, 3),
    "overstocked_products": (0, 5),
    "seasonal_sales_by_month": (0, 1),
    "seasonal_sales_by_year": (0, 1),
    "seasonal_sales": (0,),
    "inventory_turnover": (0,),
    "units_decline_mom": (0,),
    "revenue_decline_mom": (0,),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_sql(spark, tables, name):
    got = getattr(reports, name)(spark, tables).collect()
    expected = duckdb_over(tables).execute(PAIRS[name]).fetchall()
    assert len(got) == len(expected)
    assert same_rows(got, expected), diff(got, expected)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_report_order(spark, tables, name):
    positions = ORDERED[name]
    got = [tuple(r[i] for i in positions) for r in rows_of(getattr(reports, name)(spark, tables).collect())]
    expected = [tuple(r[i] for i in positions) for r in rows_of(duckdb_over(tables).execute(PAIRS[name]).fetchall())]
    assert got == expected


def test_summer_and_winter_are_listed_by_year(spark, tables):
    years = [row[0] for row in reports.summer_vs_winter(spark, tables).collect()]
    assert years == sorted(years) and len(years) > 0
