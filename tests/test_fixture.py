"""Hand-checked results on a twelve-row extract and further small edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfscope.operators import cleaning, inventory, profiling, quality, sales, seasonal, trends
from shelfscope.schema import COLUMN_CATALOG_SCHEMA, RETAIL_COLUMNS, RETAIL_SCHEMA

# A made-up twelve-row extract, built for these tests: rows 1-7 pass cleaning,
# rows 4 and 5 are copies, and rows 8-12 each break one rule.
FIXTURE_CSV = """\
2022-01-01,S1,P1,Toys,North,100,10,18,12.50,10.00,20,Sunny,0,9.50,Winter
2022-01-01,S2,P2,Toys,South,50,10,20,-1.25,20.00,100,Rainy,1,21.00,Winter
2022-01-31,S1,P3,Toys,North,250,181,100,170.00,1000.00,20,Sunny,0,990.00,Summer
2022-02-10,S1,P1,Toys,North,80,4,7,5.00,10.00,0,Cloudy,0,10.25,Spring
2022-02-10,S1,P1,Toys,North,80,4,7,5.00,10.00,0,Cloudy,0,10.25,Spring
2022-02-15,S2,P1,Food,South,3000,2500,2000,,60.00,0,,1,59.00,Summer
2023-01-05,S1,P2,Toys,North,40,5,1,6.00,20.00,5,Snowy,0,19.00,Autumn
2022-01-02,S1,P1,Toys,North,0,3,3,3.00,10.00,0,Sunny,0,10.00,Winter
2022-01-03,S1,P1,Toys,North,9,0,3,3.00,10.00,0,Sunny,0,10.00,Winter
2022-01-04,S1,P1,Toys,North,9,3,3,3.00,0.00,0,Sunny,0,10.00,Winter
2022-01-05,S1,P1,Toys,North,-1,3,-2,-3.00,10.00,101,Sunny,0,10.00,Winter
2022-01-06,S1,P1,Toys,North,9,3,3,3.00,,0,Sunny,0,10.00,Winter
"""


def _parse(value: str, data_type: str):
    if value == "":
        return None
    if data_type == "date":
        return dt.date.fromisoformat(value)
    if data_type == "integer":
        return int(value)
    if data_type.startswith("decimal"):
        return Decimal(value)
    return value


def _rows():
    types = [f.dataType.typeName() for f in RETAIL_SCHEMA.fields]
    return [
        tuple(_parse(v, t) for v, t in zip(line.split(","), types)) for line in FIXTURE_CSV.strip().splitlines()
    ]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(_rows(), RETAIL_SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_inventory(raw)


def values(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_cleaning_keeps_rows_one_to_seven(clean):
    rows = clean.collect()
    assert len(rows) == 7
    assert sorted(r.is_negative_forecast for r in rows) == [0, 0, 0, 0, 0, 0, 1]
    assert [r.product_id for r in rows if r.is_negative_forecast] == ["P2"]


def test_cleaning_is_idempotent(clean):
    again = cleaning.clean_inventory(clean.drop("is_negative_forecast"))
    assert sorted(clean.collect()) == sorted(again.collect())


def test_duplicates(raw):
    assert quality.duplicate_count(raw).first().asDict() == {"total_rows": 12, "distinct_rows": 11, "duplicate_rows": 1}
    dups = quality.duplicate_rows(raw).collect()
    assert len(dups) == 2 and {r.dup_count for r in dups} == {2}
    assert quality.distinct_rows(raw).count() == 11


def test_null_counts(raw):
    row = quality.null_counts(raw).first().asDict()
    assert {k for k, v in row.items() if v} == {"null_demand_forecast", "null_price", "null_weather_condition"}
    assert all(v in (0, 1) for v in row.values())


def test_range_audits(raw):
    for audit in (
        quality.invalid_price_count,
        quality.negative_inventory_count,
        quality.negative_units_count,
        quality.invalid_discount_count,
    ):
        assert audit(raw).first()["count"] == 1
    assert quality.negative_forecast_rows(raw).count() == 2


def test_rule_impact_adds_up(raw, clean):
    impact = {r.rule: (r.failing_rows, r.only_rule_rows) for r in quality.cleaning_rule_impact(raw).collect()}
    assert impact["any"][0] + clean.count() == raw.count()
    assert impact["inventory"] == (2, 1)
    assert impact["any"][1] is None


def test_date_range_and_weather(clean):
    assert profiling.date_range(clean).first() == (dt.date(2022, 1, 1), dt.date(2023, 1, 5))
    counts = {r.weather_condition: r.records for r in profiling.weather_counts(clean).collect()}
    assert counts == {"Sunny": 2, "Cloudy": 2, "Rainy": 1, "Snowy": 1, None: 1}


def test_best_sellers(clean):
    assert sales.top_product_per_day(clean).count() == 6
    assert values(sales.top_product_per_month(clean), "sales_month", "product_id", "category", "total_monthly_sales") == [
        ("2022-01", "P3", "Toys", 181),
        ("2022-02", "P1", "Food", 2500),
        ("2023-01", "P2", "Toys", 5),
    ]
    assert values(sales.top_category_per_month(clean), "sales_month", "category", "total_monthly_category_sales") == [
        ("2022-01", "Toys", 201),
        ("2022-02", "Food", 2500),
        ("2023-01", "Toys", 5),
    ]
    assert values(sales.top_product_per_year(clean), "sales_year", "product_id", "total_yearly_sales") == [
        ("2022", "P1", 2500),
        ("2023", "P2", 5),
    ]
    assert values(sales.top_product_per_category_month(clean), "sales_month", "product_id", "category") == [
        ("2022-01", "P3", "Toys"),
        ("2022-02", "P1", "Food"),
        ("2022-02", "P1", "Toys"),
        ("2023-01", "P2", "Toys"),
    ]
    assert values(sales.top_products_per_category(clean), "category", "product_id", "total_units_sold", "product_rank") == [
        ("Food", "P1", 2500, 1),
        ("Toys", "P1", 18, 2),
        ("Toys", "P2", 15, 3),
        ("Toys", "P3", 181, 1),
    ]


def test_low_performers(clean):
    assert sales.low_volume_products(clean).count() == 5
    assert values(sales.low_revenue_products(clean), "sales_month", "product_id", "category", "monthly_price") == [
        ("2022-01", "P1", "Toys", Decimal("100.00")),
        ("2022-01", "P2", "Toys", Decimal("0.00")),
        ("2022-02", "P1", "Toys", Decimal("80.00")),
        ("2023-01", "P2", "Toys", Decimal("100.00")),
    ]
    assert values(trends.low_net_revenue_products(clean), "sales_month", "product_id", "monthly_net_revenue") == [
        ("2022-01", "P1", Decimal("80.0000")),
        ("2022-01", "P2", Decimal("0.0000")),
        ("2022-01", "P3", Decimal("144800.0000")),
        ("2022-02", "P1", Decimal("80.0000")),
        ("2023-01", "P2", Decimal("95.0000")),
    ]


def test_overstock(clean):
    assert values(inventory.overstocked_products(clean), "sales_month", "product_id", "overstock_ratio") == [
        ("2022-01", "P2", 1)
    ]
    assert values(inventory.overstocked_products_fractional(clean), "sales_month", "product_id", "overstock_ratio") == [
        ("2022-01", "P1", 0.8),
        ("2022-01", "P2", 1.0),
    ]


def test_turnover_rounds_half_up(clean):
    got = values(
        inventory.inventory_turnover(clean),
        "inventory_month",
        "category",
        "beginning_inventory",
        "ending_inventory",
        "total_monthly_units_sold",
        "average_inventory",
        "inventory_turnover_rate",
    )
    assert got == [
        ("2022-01", "Toys", 150, 250, 201, Decimal("200.00"), Decimal("1.01")),
        ("2022-02", "Food", 3000, 3000, 2500, Decimal("3000.00"), Decimal("0.83")),
        ("2022-02", "Toys", 160, 160, 8, Decimal("160.00"), Decimal("0.05")),
        ("2023-01", "Toys", 40, 40, 5, Decimal("40.00"), Decimal("0.13")),
    ]


def test_seasons(clean):
    assert [tuple(r) for r in seasonal.seasonal_sales(clean).collect()] == [
        ("Spring", 8),
        ("Summer", 2681),
        ("Autumn", 5),
        ("Winter", 20),
    ]
    assert [tuple(r) for r in seasonal.summer_vs_winter(clean).collect()] == [("2022", "Toys", 181, 20)]


def test_month_over_month(clean):
    assert [tuple(r) for r in trends.units_decline_mom(clean).collect()] == [("2022-02", "P1", "Toys", 10, 8)]
    assert trends.revenue_decline_mom(clean).count() == 0


QUARTILES = {
    "units_sold": (4, 2500, 387.714286, [4.5, 10, 95.5]),
    "units_ordered": (1, 2000, 307.571429, [7, 18, 60]),
    "price": (10, 1000, 161.428571, [10, 20, 40]),
    "discount": (0, 100, 20.714286, [0, 5, 20]),
    "inventory": (40, 3000, 514.285714, [65, 80, 175]),
    "demand_forecast": (-1.25, 170, 32.875, [5, 5.5, 10.875]),
    "competitor_pricing": (9.5, 990, 159.857143, [10.25, 19, 40]),
}


def test_numeric_profile(clean):
    rows = {r.column_name: r for r in profiling.numeric_column_profile(clean).collect()}
    assert set(rows) == set(QUARTILES)
    for column, (low, high, mean, quartiles) in QUARTILES.items():
        r = rows[column]
        assert (r.min_value, r.max_value) == (low, high)
        assert r.avg_value == pytest.approx(mean, abs=1e-6)
        assert [r.q1, r.median, r.q3] == pytest.approx(quartiles)


def test_quartiles_and_summaries_agree(clean):
    quartiles = profiling.quartiles_units(clean).first()
    summary = profiling.summary_units(clean).first()
    assert quartiles.quartiles_units_sold[1] == summary.median_units_sold
    assert quartiles.quartiles_units_ordered == pytest.approx([7, 18, 60])
    assert (summary.min_units_sold, summary.max_units_sold) == (4, 2500)


def test_empty_table(spark):
    empty = spark.createDataFrame([], RETAIL_SCHEMA)
    clean = cleaning.clean_inventory(empty)
    assert quality.duplicate_count(empty).first().asDict() == {"total_rows": 0, "distinct_rows": 0, "duplicate_rows": 0}
    assert quality.invalid_price_count(empty).first()["count"] == 0
    assert all(v is None for v in profiling.summary_units(clean).first())
    assert all(v is None for v in profiling.quartiles_units(clean).first())
    profile = profiling.numeric_column_profile(clean).collect()
    assert len(profile) == 7 and all(r.non_null == 0 and r.q1 is None for r in profile)
    assert profiling.category_counts(clean).count() == 0


def test_ties_at_the_boundary_are_kept(spark):
    base = _rows()[0]
    # Twelve products in one category; the 10th and 11th tie.
    units = [120, 110, 100, 90, 80, 70, 60, 50, 40, 30, 30, 10]
    rows = [base[:2] + (f"Q{i}",) + base[3:6] + (u,) + base[7:] for i, u in enumerate(units)]
    clean = cleaning.clean_inventory(spark.createDataFrame(rows, RETAIL_SCHEMA))
    assert sales.top_products_per_category(clean).count() == 11


def test_odd_season_labels_sort_after_autumn(spark):
    base = _rows()[0]
    labels = ["winter", "Monsoon", None, "Autumn", "Spring"]
    rows = [base[:14] + (label,) for label in labels]
    clean = cleaning.clean_inventory(spark.createDataFrame(rows, RETAIL_SCHEMA))
    order = [r.seasonality for r in seasonal.seasonal_sales(clean).collect()]
    assert order == ["Spring", "Autumn", "winter", "Monsoon", None]
    assert seasonal.summer_vs_winter(clean).count() == 0


def test_schema_audit_lists_declared_columns_with_their_nulls(spark):
    """A made-up catalog of two tables, and two rows with known gaps."""
    catalog = [("retail_inventory", name, at, "text", "YES", None, None) for at, name in ((3, "region"), (1, "sales_date"), (2, "price"))]
    catalog.append(("feed_lines", "line", 1, "text", "NO", None, None))
    declared = spark.createDataFrame(catalog, COLUMN_CATALOG_SCHEMA)
    empty = dict.fromkeys(RETAIL_COLUMNS)
    rows = spark.createDataFrame([tuple(empty.values()), tuple((empty | {"region": "North", "price": Decimal(1)}).values()), tuple((empty | {"region": ""}).values())], RETAIL_SCHEMA)
    found = sorted(tuple(row) for row in quality.schema_audit(declared, rows).collect())
    assert found == [(1, "sales_date", "text", "YES", 3), (2, "price", "text", "YES", 2), (3, "region", "text", "YES", 1)]
