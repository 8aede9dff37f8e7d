"""Tables that outlive a session: the extract, merged deliveries, harmonized labels and the nightly run.

Expected rows are worked out in plain Python from the stored tables.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfscope.operators.feed_reports import feed_duplicate_lines
from shelfscope.operators.labels import LABEL_COLUMNS, harmonize_labels
from shelfscope.plans import feed_jobs, reports
from shelfscope.schema import RETAIL_COLUMNS
from shelfscope.sources.feed import feed_outcomes
from shelfscope.sources.tables import read_table

KEY = ["sales_date", "store_id", "product_id"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _new(name: str) -> str:
    return f"{tempfile.mkdtemp(prefix='stored-')}/{name}"


def _counted(frame) -> Counter:
    return Counter(tuple(row[name] for name in RETAIL_COLUMNS) for row in frame.collect())


def _accepted(spark, tables):
    return [row for row in feed_outcomes(read_table(spark, tables, "feed_lines")).collect() if row.outcome == "accepted"]


def _merged(spark, tables) -> Counter:
    latest = {}
    for row in _accepted(spark, tables):
        key = tuple(row[name] for name in KEY)
        place = (row.received_at, row.delivery_id, row.line_no)
        if None not in key and (key not in latest or latest[key][0] < place):
            latest[key] = (place, tuple(row[name] for name in RETAIL_COLUMNS))
    raw = _counted(reports.raw_rows(spark, tables))
    kept = Counter({row: n for row, n in raw.items() if row[:3] not in latest})
    return kept + Counter(row for _, row in latest.values())


def _in_turns(spark, tables, folder: str, turns: list[str]):
    """The tables with only some of the feed, one more file of it for each turn."""
    os.makedirs(f"{folder}/feed_lines.parquet")
    os.symlink(f"{tables}/retail_inventory.parquet", f"{folder}/retail_inventory.parquet")
    lines = spark.read.parquet(f"{tables}/feed_lines.parquet")
    for turn, rule in enumerate(turns):
        part = _new(f"turn{turn}")
        lines.where(rule).coalesce(1).write.parquet(part)
        name = next(name for name in os.listdir(part) if name.endswith(".parquet"))
        os.symlink(f"{part}/{name}", f"{folder}/feed_lines.parquet/turn-{turn}.parquet")
        yield turn


# Made-up extracts for the tests.
HEADER = ",".join(RETAIL_COLUMNS)
GOOD = '2024-01-02,S1,P1,"Toys, ""old""\r\nand new ",,5,1,2,-1.50,2.00,0, Sunny,0,2.10,Winter'


def _extract(*lines: str) -> str:
    path = _new("extract.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("\n".join([HEADER, *lines]) + "\n")
    return path


def test_every_label_has_one_spelling(spark, tables):
    raw = reports.raw_rows(spark, tables)
    rows = [tuple(row) for row in raw.collect()]
    spelling = {}
    for name in LABEL_COLUMNS:
        at, groups = RETAIL_COLUMNS.index(name), defaultdict(Counter)
        for row in rows:
            if row[at] is not None:
                groups[unicodedata.normalize("NFC", row[at].strip().lower())][row[at]] += 1
        spelling |= {(at, label): min(group, key=lambda one: (-group[one], one)) for group in groups.values() for label in group}
    expected = Counter(tuple(spelling.get((at, value), value) for at, value in enumerate(row)) for row in rows)
    harmonized = harmonize_labels(raw)
    assert harmonized.columns == RETAIL_COLUMNS and _counted(harmonized) == expected != Counter(rows)
    assert _counted(harmonize_labels(harmonized)) == expected


def test_stock_levels_do_not_depend_on_the_order_of_arrival(spark, tables):
    expected = {}
    for row in _accepted(spark, tables):
        if None not in (row.sales_date, row.store_id, row.product_id, row.inventory):
            place = (row.sales_date, row.received_at, row.delivery_id, row.line_no)
            key = (row.store_id, row.product_id)
            expected[key] = max(expected.get(key, (place, row)), (place, row), key=lambda one: one[0])
    levels = {(*key, row.sales_date, row.inventory, row.received_at) for key, (_, row) in expected.items()}
    assert {tuple(row) for row in feed_jobs.stream_stock_levels(spark, tables).collect()} == levels
    folder, job_dir = _new("tables"), _new("levels")
    for _ in _in_turns(spark, tables, folder, ["delivery_id % 2 = 1", "delivery_id % 2 = 0"]):
        found = feed_jobs.stream_stock_levels(spark, folder, job_dir).collect()
    assert {tuple(row) for row in found} == levels and len(found) == len(levels)


def test_repeats_are_lines_equal_to_the_one_before(spark, tables):
    lines = {(row.delivery_id, row.line_no): row.line.removesuffix("\r") for row in read_table(spark, tables, "feed_lines").collect()}
    accepted = {(row.delivery_id, row.line_no) for row in _accepted(spark, tables)}
    repeats = [(d, n) for (d, n), text in lines.items() if n > 2 and text and lines.get((d, n - 1)) == text]
    expected = {d: (sum(x == d for x, _ in repeats), sum(key[0] == d and key in accepted for key in repeats)) for d, _ in repeats}
    found = feed_jobs.feed_duplicate_lines(spark, tables).collect()
    assert {row.delivery_id: (row.repeated_lines, row.loaded_lines) for row in found} == expected


def test_a_gap_and_a_header_are_no_repeat(spark):
    """Made-up lines: a header like the first line, a run of three, a gap, and an empty line between equal ones."""
    lines = [(1, 1, "a"), (1, 2, "a"), (1, 3, "a\r"), (1, 4, "a"), (1, 6, "a"), (1, 7, ""), (1, 8, "a"), (2, 9, "a")]
    frame = spark.createDataFrame(lines, "delivery_id long, line_no int, line string").withColumn("received_at", F.current_timestamp())
    assert [tuple(row) for row in feed_duplicate_lines(frame).collect()] == [(1, 2, 0)]


def test_missing_days_are_found_day_by_day(spark, tables):
    sent = defaultdict(set)
    for row in read_table(spark, tables, "feed_deliveries").collect():
        sent[row.store_id].add(row.business_date)
    rows = Counter((row.store_id, row.sales_date) for row in _accepted(spark, tables))
    last, day, expected = max(map(max, sent.values())), dt.timedelta(1), set()
    for store, days in sent.items():
        today, run = min(days), []
        while today <= last + day:
            if today in days or today > last:
                if run:
                    expected.add((store, run[0], run[-1], len(run), sum(rows[store, one] for one in run)))
                run = []
            else:
                run.append(today)
            today += day
    found = [tuple(row) for row in feed_jobs.feed_missing_days(spark, tables).collect()]
    assert set(found) == expected and len(found) == len(expected) > 0
