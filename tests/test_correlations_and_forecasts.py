"""Correlations against pandas, and forecasts by hand and against last year's sales."""

from __future__ import annotations

import datetime
import math
from itertools import combinations

import pandas as pd
import pytest

from shelfscope.operators.correlations import numeric_correlations
from shelfscope.operators.forecasting import forecast_product_units
from shelfscope.plans import reports
from shelfscope.schema import NUMERIC_COLUMNS


def _expected(frame: pd.DataFrame) -> dict:
    found = {}
    for a, b in combinations(frame.columns, 2):
        both = frame[[a, b]].dropna()
        varied = both[a].nunique() > 1 and both[b].nunique() > 1
        ranks = both.rank()
        found[a, b] = (len(both), both[a].corr(both[b]) if varied else None, ranks[a].corr(ranks[b]) if varied else None)
    return found


def _check(result, frame):
    rows = result.collect()
    expected = _expected(frame)
    assert [(r.column_a, r.column_b) for r in rows] == list(expected)
    for row in rows:
        count, *coefficients = expected[row.column_a, row.column_b]
        assert row.rows == count
        for got, wanted in zip((row.correlation, row.rank_correlation), coefficients):
            assert got is None if wanted is None else math.isclose(got, wanted, abs_tol=1e-9), row


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_correlations_of_the_stored_rows_equal_pandas(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = reports.cleaned_rows(spark, tables).select(NUMERIC_COLUMNS).toPandas().astype(float)
    _check(reports.numeric_correlations(spark, tables), rows)


def test_correlations_with_nulls_ties_and_constants(spark):
    rows = [(1.0, 9.0, 5.0, None), (2.0, None, 5.0, None), (2.0, 4.0, 5.0, 1.0), (7.0, 1.0, 5.0, None), (7.0, 1.0, None, 3.0), (None, 2.0, 5.0, 2.0)]
    schema = "a double, b double, constant double, rare double"
    frame = pd.DataFrame(rows, columns=["a", "b", "constant", "rare"])
    _check(numeric_correlations(spark.createDataFrame(rows, schema), frame.columns.tolist()), frame)
    _check(numeric_correlations(spark.createDataFrame([], schema), frame.columns.tolist()), frame.head(0))


def _sales(spark, rows):
    dated = [(datetime.date.fromisoformat(day) if day else None, product, units) for day, product, units in rows]
    return spark.createDataFrame(dated, "sales_date date, product_id string, units_sold int")


def test_forecasts_follow_the_share_and_the_season(spark):
    season = [10, 10, 10, 10, 10, 40, 10, 10, 10, 10, 10, 40]
    rows = [(f"{year}-{m + 1:02}-15", "steady", 3 * season[m]) for year in (2021, 2022) for m in range(12)]
    rows += [(f"{year}-{m + 1:02}-03", "small", season[m]) for year in (2021, 2022) for m in range(12)]
    rows += [("2021-12-31", "ended", 1), (None, "small", 50), ("2023-01-01", None, 50), ("2023-01-09", "small", 7), ("2023-02-01", "later", 5)]
    start, end = datetime.date(2021, 1, 1), datetime.date(2022, 12, 31)
    found = {(r.product_id, r.sales_month): r for r in forecast_product_units(_sales(spark, rows), start, end).collect()}
    assert {product for product, _ in found} == {"steady", "small"} and len(found) == 12
    for (product, month), row in found.items():
        wanted = season[int(month[-2:]) - 1] * (3 if product == "steady" else 1)
        assert row.forecast_units == pytest.approx(wanted, rel=0.02)
        assert row.actual_units == (7 if (product, month) == ("small", "2023-01") else 0)
    without_later = [row for row in rows if not row[0] or row[0] < "2023"]
    again = forecast_product_units(_sales(spark, without_later), start, end).collect()
    assert {(r.product_id, r.sales_month): r.forecast_units for r in again} == {key: r.forecast_units for key, r in found.items()}
    assert forecast_product_units(_sales(spark, []), start, end).count() == 0
    with pytest.raises(ValueError):
        forecast_product_units(_sales(spark, rows), start, datetime.date(2022, 12, 30))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_beat_the_same_month_of_last_year(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    sales = reports.cleaned_rows(spark, tables).select("sales_date", "product_id", "units_sold").dropna().toPandas()
    months = sales.groupby(["product_id", sales.sales_date.astype(str).str[:7]]).units_sold.sum().to_dict()
    rows = reports.forecast_product_units(spark, tables).collect()
    active = {p for p, month in months if "2023-07" <= month <= "2024-06"}
    assert sorted((r.product_id, r.sales_month) for r in rows) == sorted((p, f"2024-{m:02}") for p in active for m in range(7, 13))
    assert all(r.actual_units == months.get((r.product_id, r.sales_month), 0) and r.forecast_units >= 0 for r in rows)
    error = sum(abs(r.forecast_units - r.actual_units) for r in rows)
    last_year = sum(abs(months.get((r.product_id, f"2023{r.sales_month[4:]}"), 0) - r.actual_units) for r in rows)
    assert error <= 0.9 * last_year
