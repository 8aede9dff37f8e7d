"""Physical-plan checks: pushdown, pruning, no Python in the hot path, top-k limits, single scans."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import cleaning, inventory, labels, quality, seasonal
from shelfscope.plans import pipelines, reports
from shelfscope.sources.tables import write_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, sf001):
    """A copy of the raw table written by Spark, so scans show their pushed filters."""
    path = tempfile.mkdtemp(prefix="stored-retail-") + "/retail_inventory.parquet"
    reports.raw_rows(spark, sf001).write.parquet(path)
    return path.rsplit("/", 1)[0]


REPORTS = [
    "top_product_per_month",
    "summary_units",
    "numeric_column_profile",
    "inventory_turnover",
    "category_month_dashboard",
    "duplicate_rows",
    "feed_rejects",
]


@pytest.mark.parametrize("name", [n for n in REPORTS if n != "feed_rejects"])
def test_no_python_in_plan(spark, stored, name):
    plan = plan_of(getattr(reports, name)(spark, stored))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_cleaning_filters_reach_the_scan(spark, stored):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = plan_of(reports.cleaned_rows(spark, stored).select("units_sold"))
    assert "PushedFilters: [IsNotNull(price), IsNotNull(competitor_pricing)" in plan
    assert "GreaterThan(units_sold,0)" in plan


def test_columns_are_pruned(spark, stored):
    plan = plan_of(reports.category_counts(spark, stored))
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "store_id" not in read_schema and "seasonality" not in read_schema


def test_top_k_is_limited_before_the_shuffle(spark, stored):
    plan = reports.top_product_per_month(spark, stored)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_turnover_and_summer_winter_scan_once(spark, stored):
    clean = cleaning.clean_inventory(reports.raw_rows(spark, stored))
    for df in (inventory.inventory_turnover(clean), seasonal.summer_vs_winter(clean)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("FileScan") == 1
        assert "Join" not in plan


def test_the_dashboard_reads_the_rows_once_besides_its_product_totals(spark, stored):
    plan = reports.category_month_dashboard(spark, stored)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("retail_inventory.parquet") == 1


def test_labels_are_counted_and_normalised_once(spark, stored):
    plan = labels.respellings(reports.raw_rows(spark, stored))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("name", ["distinct_rows", "duplicate_rows", "duplicate_count"])
def test_copies_are_found_in_one_shuffle_without_a_join(spark, stored, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = getattr(reports, name)(spark, stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


@pytest.mark.parametrize("name", ["distinct_rows", "duplicate_rows", "duplicate_count"])
def test_rows_are_dealt_out_before_they_are_compared(spark, stored, name):
    """No task holds all distinct rows of its file."""
    plan = getattr(reports, name)(spark, stored)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("Exchange hashpartitioning", 1)[1].split("FileScan", 1)[0]
    assert "Aggregate" not in before_shuffle


def test_audits_count_copies_without_comparing_the_rows_again(spark, stored):
    raw = reports.raw_rows(spark, stored)
    repeated = write_table(quality.repeated_rows(raw), tempfile.mkdtemp(prefix="repeated-") + "/rows")
    plan = plan_of(pipelines.audit_counts(raw, repeated))
    assert "Exchange hashpartitioning" not in plan


def test_rows_compared_at_once_do_not_grow_with_the_table(spark, stored, monkeypatch):
    raw = reports.raw_rows(spark, stored)
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 200, raising=False)
    distinct = quality.distinct_rows(raw)
    sizes = [row["count"] for row in distinct.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == raw.distinct().count() and max(sizes) < 400


def test_no_window_gathers_the_whole_table(spark, stored):
    for name in ("sales_concentration", "stock_cover"):
        plan = getattr(reports, name)(spark, stored)._jdf.queryExecution().executedPlan().toString()
        assert "Window" in plan and "Exchange SinglePartition" not in plan


def test_one_shuffle_serves_copies_and_stock_cover(spark, stored):
    for name in ("stock_cover", "conflicting_inventory_rows"):
        plan = getattr(reports, name)(spark, stored)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
