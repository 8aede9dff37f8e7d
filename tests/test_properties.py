"""Properties that hold for any extract, checked on small random tables with odd values."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfscope.operators import cleaning, profiling, quality, sales, seasonal
from shelfscope.schema import RETAIL_SCHEMA

from .helpers import same_rows

# Made-up values for the tests, including NULLs, label variants and out-of-range numbers.
labels = st.sampled_from(["Toys", "toys", " Toys", "Food", "Épicerie fine", None])
seasons = st.sampled_from(["Spring", "Summer", "Autumn", "Winter", "winter", "Monsoon", None])
small_ints = st.one_of(st.none(), st.integers(min_value=-2, max_value=6))
money = st.one_of(st.none(), st.decimals(min_value=-2, max_value=50, places=2, allow_nan=False, allow_infinity=False))
dates = st.one_of(st.none(), st.dates(min_value=dt.date(2021, 11, 1), max_value=dt.date(2022, 3, 31)))

row = st.tuples(
    dates,
    st.sampled_from(["S1", "S2", None]),
    st.sampled_from(["P1", "P2", "P3", None]),
    labels,
    st.sampled_from(["North", "South", None]),
    small_ints,
    small_ints,
    small_ints,
    money,
    money,
    st.one_of(st.none(), st.sampled_from([-1, 0, 5, 20, 100, 101])),
    st.sampled_from(["Sunny", "Rainy", None]),
    st.one_of(st.none(), st.sampled_from([0, 1, 2])),
    money,
    seasons,
)
tables = st.lists(row, min_size=0, max_size=40).map(lambda rows: rows + rows[: len(rows) // 4])

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    return spark.createDataFrame([tuple(Decimal(v) if isinstance(v, Decimal) else v for v in r) for r in rows], RETAIL_SCHEMA)


@SETTINGS
@given(rows=tables)
def test_cleaning_and_counts(spark, rows):
    raw = frame(spark, rows)
    clean = cleaning.clean_inventory(raw)
    n = clean.count()
    again = cleaning.clean_inventory(clean.drop("is_negative_forecast"))
    assert same_rows(clean.collect(), again.collect())
    for report in (profiling.category_counts, profiling.season_counts, profiling.promotion_counts):
        assert sum(r.records for r in report(clean).collect()) == n
    totals = [
        sum(r[-1] or 0 for r in report(clean).collect())
        for report in (seasonal.seasonal_sales_by_month, seasonal.seasonal_sales_by_year, seasonal.seasonal_sales)
    ]
    assert len(set(totals)) == 1


@SETTINGS
@given(rows=tables)
def test_duplicates_match_python(spark, rows):
    raw = frame(spark, rows)
    counts = Counter(tuple(r) for r in raw.collect())
    dup = quality.duplicate_count(raw).first()
    assert (dup.total_rows, dup.distinct_rows) == (len(rows), len(counts))
    assert quality.distinct_rows(raw).count() == len(counts)
    listed = quality.duplicate_rows(raw).collect()
    assert sorted(r.dup_count for r in listed) == sorted(c for c in counts.values() if c > 1 for _ in range(c))


@SETTINGS
@given(rows=tables)
def test_top_products_match_python(spark, rows):
    clean = cleaning.clean_inventory(frame(spark, rows))
    totals = Counter()
    for r in clean.collect():
        totals[(r.product_id, r.category)] += r.units_sold
    expected = set()
    for (product, category), total in totals.items():
        better = sum(1 for (p, c), t in totals.items() if c == category and t > total)
        if better + 1 <= 2:
            expected.add((product, category, total, better + 1))
    got = {tuple(r) for r in sales.top_products_per_category(clean, n=2).collect()}
    assert got == expected


@SETTINGS
@given(rows=tables)
def test_repartitioning_changes_nothing(spark, rows):
    raw = frame(spark, rows)
    for report in (profiling.summary_units, sales.top_product_per_month, seasonal.summer_vs_winter):
        one = report(cleaning.clean_inventory(raw.coalesce(1))).collect()
        many = report(cleaning.clean_inventory(raw.repartition(5))).collect()
        assert same_rows(one, many)


@SETTINGS
@given(rows=tables)
def test_middle_quartile_is_the_median(spark, rows):
    clean = cleaning.clean_inventory(frame(spark, rows))
    quartiles = profiling.quartiles_units(clean).first()
    summary = profiling.summary_units(clean).first()
    if quartiles.quartiles_units_sold is None:
        assert summary.median_units_sold is None
    else:
        assert quartiles.quartiles_units_sold[1] == summary.median_units_sold
