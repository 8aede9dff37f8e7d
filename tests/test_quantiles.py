"""Exact quantiles against a brute-force sort and against Spark's own percentiles."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscope.functions.running import running_totals
from shelfscope.functions.quantiles import exact_quantiles
from shelfscope.plans import reports
from shelfscope.schema import NUMERIC_COLUMNS

FRACTIONS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)


def brute_force(values, p):
    ordered = sorted(values)
    pos = p * (len(ordered) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return ordered[lo] + (pos - lo) * (ordered[hi] - ordered[lo])


columns = st.lists(
    st.one_of(st.none(), st.integers(min_value=-50, max_value=50), st.integers(min_value=-(10**7), max_value=10**7)),
    min_size=0,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=columns, b=columns, ranges=st.sampled_from([2, 4, 64]))
def test_matches_brute_force(spark, a, b, ranges):
    width = max(len(a), len(b))
    rows = [(a[i] if i < len(a) else None, b[i] if i < len(b) else None) for i in range(width)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = {
        (r.column_name, r.fraction): r.value
        for r in exact_quantiles(df, ["a", "b"], FRACTIONS, ranges=ranges).collect()
    }
    for name, column in (("a", a), ("b", b)):
        present = [v for v in column if v is not None]
        for p in FRACTIONS:
            if present:
                assert got[(name, p)] == pytest.approx(brute_force(present, p), rel=1e-12, abs=1e-9)
            else:
                assert (name, p) not in got


def test_one_value_repeated_many_times(spark):
    df = spark.createDataFrame([(7,)] * 500 + [(1,), (100,)], "x int")
    got = {r.fraction: r.value for r in exact_quantiles(df, ["x"], (0.0, 0.5, 1.0)).collect()}
    assert got == {0.0: 1.0, 0.5: 7.0, 1.0: 100.0}


def test_agrees_with_percentiles_of_the_stored_rows(spark, sf001):
    clean = reports.cleaned_rows(spark, sf001)
    fractions = [0.25, 0.5, 0.75]
    expected = clean.agg(*(F.percentile(F.col(c).cast("double"), fractions).alias(c) for c in NUMERIC_COLUMNS)).first()
    got = {(r.column_name, r.fraction): r.value for r in exact_quantiles(clean, NUMERIC_COLUMNS, fractions).collect()}
    assert len(got) == len(NUMERIC_COLUMNS) * len(fractions)
    for (column, fraction), value in got.items():
        assert value == pytest.approx(expected[column][fractions.index(fraction)], rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("ranges", [1, 4, 50])
def test_running_totals_do_not_depend_on_the_ranges(spark, ranges):
    rows = {level * 7 % 101: level for level in range(1, 60)}
    frame = spark.createDataFrame(list(rows.items()), "level long, n long").repartition(3)
    found = {row.level: row.n_so_far for row in running_totals(frame, "level", ["n"], ranges).collect()}
    assert found == {level: sum(n for other, n in rows.items() if other >= level) for level in rows}
    assert running_totals(frame.limit(0), "level", ["n"], ranges).count() == 0
