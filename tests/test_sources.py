"""Typed ingest of a delimited extract, and the published view of the cleaned rows."""

from __future__ import annotations

import tempfile

import pytest

from shelfscope.plans import reports
from shelfscope.schema import CLEAN_COLUMNS, RETAIL_COLUMNS, RETAIL_SCHEMA
from shelfscope.sources.tables import load_typed_table, write_table

from .helpers import same_rows
from .test_fixture import FIXTURE_CSV, _rows


def _csv_folder(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="typed-csv-")
    with open(f"{folder}/extract.csv", "w", encoding="utf-8") as handle:
        handle.write(",".join(RETAIL_COLUMNS) + "\n" + text)
    return folder


def test_csv_round_trip_is_exact(spark):
    loaded = load_typed_table(spark, _csv_folder(FIXTURE_CSV))
    assert loaded.schema == RETAIL_SCHEMA
    assert same_rows(loaded.collect(), _rows())


def test_a_large_file_is_shared_by_tasks_unless_fields_hold_line_breaks(spark):
    small_reads = spark.newSession()
    small_reads.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    # Made-up rows for the test.
    lines = [f'2024-01-02,S1,P{i},"Toys, ""old""",,5,1,2,-1.50,2.00,0, Sunny,0,2.10,Winter\n' for i in range(2000)]
    for category, shared in (('Toys, "old"', True), ('Toys,\n"old"', False)):
        text = "".join(lines if shared else [*lines[:-1], lines[-1].replace("Toys, ", "Toys,\n")])
        loaded = load_typed_table(small_reads, _csv_folder(text))
        assert (loaded.rdd.getNumPartitions() > 1) == shared
        rows = loaded.select("product_id", "category", "region", "weather_condition").collect()
        assert sorted(row.product_id for row in rows) == sorted(f"P{i}" for i in range(2000))
        assert {tuple(row)[1:] for row in rows if row.product_id == "P1999"} == {(category, None, " Sunny")}


def test_text_in_an_integer_column_fails_the_write(spark):
    bad = FIXTURE_CSV.replace(",100,10,18,", ",lots,10,18,", 1)
    loaded = load_typed_table(spark, _csv_folder(bad))
    with pytest.raises(Exception):
        write_table(loaded, tempfile.mkdtemp(prefix="typed-out-") + "/rows")


def test_published_view_reads_back_the_cleaned_rows(spark, sf001):
    first = reports.publish_cleaned_view(spark, sf001, name="cleaned_check")
    assert first.columns == CLEAN_COLUMNS
    assert first.count() == reports.cleaned_rows(spark, sf001).count()
    again = reports.publish_cleaned_view(spark, f"{sf001.rsplit('/', 1)[0]}/sf0.001", name="cleaned_check")
    assert spark.table("cleaned_check").count() == again.count() != first.count()


def test_written_cleaned_table_equals_the_view(spark, sf001):
    written = reports.clean_inventory(spark, sf001)
    assert same_rows(written.collect(), reports.cleaned_rows(spark, sf001).collect())
