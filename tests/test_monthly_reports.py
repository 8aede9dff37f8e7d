"""Monthly views and breakdowns against results worked out by hand on the twelve-row extract."""

from __future__ import annotations

import pytest

from shelfscope.operators import cleaning, pricing, profiling, quality, trends
from shelfscope.schema import RETAIL_SCHEMA

from .test_fixture import _rows


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(_rows(), RETAIL_SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_inventory(raw)


def found(df, *columns):
    """The rows as a set of tuples, decimals as floats, rounded to six places."""
    rows = (df.select(*columns) if columns else df).collect()
    return {tuple(v if v is None or isinstance(v, (str, list)) else round(float(v), 6) for v in row) for row in rows}


def test_scorecard_ranks_ties_alike(clean):
    columns = ("sales_month", "product_id", "category", "units_sold", "net_revenue", "overstock_ratio", "units_rank")
    assert found(trends.product_month_scorecard(clean), *columns) == {
        ("2022-01", "P3", "Toys", 181, 144800, -0.447514, 1),
        ("2022-01", "P2", "Toys", 10, 0, 1, 2),
        ("2022-01", "P1", "Toys", 10, 80, 0.8, 2),
        ("2022-02", "P1", "Food", 2500, 150000, -0.2, 1),
        ("2022-02", "P1", "Toys", 8, 80, 0.75, 2),
        ("2023-01", "P2", "Toys", 5, 95, -0.8, 1),
    }


def test_scorecard_and_dashboard_with_ties_and_missing_values(spark):
    base = _rows()[0]
    sold = [("A", 9), ("B", 9), (None, 30), ("C", 2)]
    rows = [base[:2] + (product,) + base[3:6] + (units,) + base[7:] for product, units in sold]
    undated = [(None,) + rows[0][1:]]
    kept = cleaning.clean_inventory(spark.createDataFrame(rows + undated, RETAIL_SCHEMA))
    ranks = {(r.sales_month, r.product_id): r.units_rank for r in trends.product_month_scorecard(kept).collect()}
    month = "2022-01"
    assert ranks == {(month, None): 1, (month, "A"): 2, (month, "B"): 2, (month, "C"): 4, (None, "A"): 1}
    (month_row,) = trends.category_month_dashboard(kept).collect()
    assert (month_row.units_sold, month_row.products, month_row.top_products) == (50, 3, ["A", "B"])


def test_dashboard_without_any_named_product(spark):
    base = _rows()[0]
    kept = cleaning.clean_inventory(spark.createDataFrame([base[:2] + (None,) + base[3:]], RETAIL_SCHEMA))
    (row,) = trends.category_month_dashboard(kept).collect()
    assert (row.products, row.top_products) == (0, [])


def test_forecast_bias(clean):
    columns = ("sales_month", "category", "rows", "forecast_units", "actual_units", "bias", "abs_error")
    assert found(trends.forecast_bias_by_category_month(clean), *columns) == {
        ("2022-01", "Toys", 3, 181.25, 201, -19.75, 24.75),
        ("2022-02", "Toys", 2, 10, 8, 2, 2),
        ("2023-01", "Toys", 1, 6, 5, 1, 1),
    }


def test_promotions_and_competitor_prices(clean):
    assert found(pricing.promotion_lift_by_category(clean)) == {
        ("2022-01", "Toys", 1, 10, 2, 95.5, 0.104712),
        ("2022-02", "Toys", 0, None, 2, 4, None),
        ("2022-02", "Food", 1, 2500, 0, None, None),
        ("2023-01", "Toys", 0, None, 1, 5, None),
    }
    assert found(pricing.competitor_price_gap(clean)) == {
        ("2022-01", "Toys", 3, 3.166667, 0.666667),
        ("2022-02", "Toys", 2, -0.25, 0),
        ("2022-02", "Food", 1, 1, 1),
        ("2023-01", "Toys", 1, 1, 1),
    }


def test_units_by_weather_and_promotion(clean):
    assert found(profiling.units_by_weather(clean)) == {
        ("Sunny", 2, 191, 95.5),
        ("Rainy", 1, 10, 10),
        ("Cloudy", 2, 8, 4),
        (None, 1, 2500, 2500),
        ("Snowy", 1, 5, 5),
    }
    assert found(profiling.units_by_promotion(clean)) == {
        ("Toys", 0, 5, 204, 40.8),
        ("Toys", 1, 1, 10, 10),
        ("Food", 1, 1, 2500, 2500),
    }


def test_label_profile(clean):
    profile = found(profiling.categorical_value_profile(clean))
    assert {row[1:] for row in profile if row[0] == "seasonality"} == {("Winter", 2), ("Summer", 2), ("Spring", 2), ("Autumn", 1)}
    assert {row[1:] for row in profile if row[0] == "holiday_promotion"} == {("0", 5), ("1", 2)}
    assert ("weather_condition", None, 1) in profile


def test_monthly_audit_and_stockouts(raw):
    assert found(quality.audit_by_month(raw)) == {
        ("2022-01", 8, 1, 1, 1, 1, 2, 1, 3),
        ("2022-02", 3, 0, 0, 0, 0, 0, 1, 3),
        ("2023-01", 1, 0, 0, 0, 0, 0, 0, 1),
    }
    assert found(quality.stockout_days(raw)) == {("2022-01", "S1", "P1", 1, 1)}
    assert found(quality.store_stockout_rate(raw)) == {
        ("2022-01", "S1", 7, 1, 0.142857, 2),
        ("2022-01", "S2", 1, 0, 0, 1),
        ("2022-02", "S1", 2, 0, 0, 2),
        ("2022-02", "S2", 1, 0, 0, 1),
        ("2023-01", "S1", 1, 0, 0, 1),
    }
