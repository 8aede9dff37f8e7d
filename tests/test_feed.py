"""Feed parsing against a plain Python CSV reader, and restartable streaming ingestion."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil
import tempfile
import time
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscope.operators import feed_reports
from shelfscope.plans import feed_jobs
from shelfscope.schema import RETAIL_SCHEMA
from shelfscope.sources.feed import accepted_rows, feed_outcomes, rejected_lines
from shelfscope.sources.tables import read_table

from .helpers import same_rows


def split_csv(text: str):
    """Fields of one CSV line, or None when a quote is unterminated or misplaced."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if text[j] != ",":
                return None
            i = j + 1
        else:
            j = i
            while j < n and text[j] != ",":
                if text[j] == '"':
                    return None
                j += 1
            fields.append(text[i:j])
            if j == n:
                return fields
            i = j + 1


def parses(value, type_name: str) -> bool:
    if value is None:
        return True
    if type_name == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return False
        try:
            dt.date.fromisoformat(value)
            return True
        except ValueError:
            return False
    if type_name == "integer":
        return bool(re.fullmatch(r"-?[0-9]+", value)) and -(2**31) <= int(value) < 2**31
    if type_name == "decimal":
        return bool(re.fullmatch(r"-?[0-9]{1,8}(\.[0-9]{1,2})?", value))
    return True


def expected_outcomes(lines):
    """(delivery_id, line_no) -> (outcome, reason, bad_column), by reading each line in Python."""
    expected = {}
    for r in lines:
        if r.line_no == 1:
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "":
            continue
        fields = split_csv(text)
        key = (r.delivery_id, r.line_no)
        if fields is None or len(fields) != 15:
            expected[key] = ("rejected", "malformed", None)
            continue
        values = [f if f != "" else None for f in fields]
        bad = [fld.name for v, fld in zip(values, RETAIL_SCHEMA.fields) if not parses(v, fld.dataType.typeName())]
        expected[key] = ("rejected", "bad_value", bad[0]) if bad else ("accepted", None, None)
    return expected


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_outcomes_match_python_reader(spark, feed_dir):
    lines = read_table(spark, feed_dir, "feed_lines")
    got = {(r.delivery_id, r.line_no): (r.outcome, r.reason, r.bad_column) for r in feed_outcomes(lines).collect()}
    assert got == expected_outcomes(lines.collect())


def test_accepted_values_are_typed_exactly(spark, feed_dir):
    lines = read_table(spark, feed_dir, "feed_lines")
    rows = {(r.delivery_id, r.line_no): r for r in accepted_rows(feed_outcomes(lines)).collect()}
    for line in lines.collect():
        key = (line.delivery_id, line.line_no)
        if key not in rows:
            continue
        text = line.line[:-1] if line.line.endswith("\r") else line.line
        fields = [f if f != "" else None for f in split_csv(text)]
        row = rows[key]
        for value, field in zip(fields, RETAIL_SCHEMA.fields):
            got = row[field.name]
            if value is None:
                assert got is None
            elif field.dataType.typeName() == "date":
                assert got.isoformat() == value
            elif field.dataType.typeName() == "integer":
                assert got == int(value)
            elif field.dataType.typeName() == "decimal":
                assert got == Decimal(value)
            else:
                assert got == value


def test_unterminated_quote_and_field_count_are_malformed(spark):
    # Made-up lines for the test: a header, a good row, and three broken ones.
    good = "2022-01-01,S1,P1,\"Toys, Games\",North,1,2,3,1.50,2.00,0,Sunny,0,2.10,Winter"
    lines = spark.createDataFrame(
        [
            (1, 1, None, "sales_date,store_id"),
            (1, 2, None, good + "\r"),
            (1, 3, None, good + ',"open'),
            (1, 4, None, "2022-01-01;S1;P1"),
            (1, 5, None, good.replace("1.50", "N/A")),
            (1, 6, None, "\r"),
        ],
        "delivery_id long, line_no int, received_at timestamp, line string",
    )
    outcomes = {r.line_no: (r.outcome, r.reason, r.bad_column) for r in feed_outcomes(lines).collect()}
    assert outcomes == {
        2: ("accepted", None, None),
        3: ("rejected", "malformed", None),
        4: ("rejected", "malformed", None),
        5: ("rejected", "bad_value", "demand_forecast"),
    }
    row = accepted_rows(feed_outcomes(lines)).first()
    assert row.category == "Toys, Games" and row.seasonality == "Winter"


def _landing_files(spark, tables_dir: str, parts: int) -> list[str]:
    """Split the stored lines into ``parts`` files by arrival, as a landing folder would receive them."""
    table = pq.read_table(f"{tables_dir}/feed_lines.parquet").sort_by("received_at")
    folder = tempfile.mkdtemp(prefix="feed-landing-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_reconciliation_adds_up(spark, feed_dir):
    deliveries = read_table(spark, feed_dir, "feed_deliveries")
    lines = read_table(spark, feed_dir, "feed_lines")
    report = feed_reports.feed_delivery_reconciliation(deliveries, lines)
    rows = report.collect()
    assert len(rows) == deliveries.count()
    assert all(r.data_lines == r.loaded_rows + r.rejected_rows for r in rows)
    assert all((r.status == "missing_count") == (r.declared_rows is None) for r in rows)
    assert sum(r.loaded_rows for r in rows) == accepted_rows(feed_outcomes(lines)).count()


def test_redelivered_files_compare_exact_line_sets(spark):
    # Made-up deliveries: file a sent twice with equal lines, b twice with one line changed, c once.
    deliveries = spark.createDataFrame(
        [(1, "a", "2022-01-01 00:00:00"), (2, "a", "2022-01-02 00:00:00"), (3, "b", "2022-01-01 00:00:00"),
         (4, "b", "2022-01-03 00:00:00"), (5, "c", "2022-01-01 00:00:00")],
        "delivery_id long, file_name string, received_at string",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    lines = spark.createDataFrame(
        [(1, 1, "h"), (1, 2, "x"), (2, 1, "h"), (2, 2, "x"), (3, 1, "h"), (3, 2, "y"), (4, 1, "h"), (4, 2, "y ")],
        "delivery_id long, line_no int, line string",
    )
    got = {r.file_name: (r.deliveries, r.same_content) for r in feed_reports.redelivered_files(deliveries, lines).collect()}
    assert got == {"a": (2, True), "b": (2, False)}


def test_lateness_counts_accepted_rows(spark, sf001):
    lines = read_table(spark, sf001, "feed_lines")
    report = feed_reports.feed_lateness(lines).collect()
    assert sum(r.rows for r in report) == accepted_rows(feed_outcomes(lines)).count()


def test_registered_streams_equal_their_batch_forms(spark, sf001):
    from shelfscope.operators import cleaning, sales

    batch_rows = feed_jobs.load_inventory_feed(spark, sf001)
    assert same_rows(feed_jobs.stream_inventory_feed(spark, sf001).collect(), batch_rows.collect())
    assert same_rows(
        feed_jobs.feed_rejects(spark, sf001).collect(),
        rejected_lines(feed_outcomes(read_table(spark, sf001, "feed_lines"))).collect(),
    )
    best = sales.top_product_per_month(cleaning.clean_inventory(batch_rows.drop("delivery_id", "line_no")))
    assert same_rows(feed_jobs.stream_top_product_per_month(spark, sf001).collect(), best.collect())
    daily = batch_rows.groupBy("sales_date", "store_id").agg(
        F.count("*").alias("rows"), F.sum("units_sold").alias("units_sold")
    )
    assert same_rows(feed_jobs.stream_daily_store_units(spark, sf001).collect(), daily.collect())


# Made-up text fields for the test: letters, spaces, commas and quotes.
field_text = st.text(alphabet='ab ,"', max_size=6)


def _encode(fields, quote_all: bool) -> str:
    out = []
    for f in fields:
        if quote_all or any(ch in f for ch in ',"'):
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return ",".join(out)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    texts=st.lists(
        st.tuples(st.lists(field_text, min_size=5, max_size=5), st.sampled_from([-1, 0, 0, 0, 1])),
        min_size=1,
        max_size=20,
    ),
    quote_all=st.booleans(),
    cut=st.sampled_from([0, 0, 1, 2]),
)
def test_splitting_matches_python_reader(spark, texts, quote_all, cut):
    lines = [(1, 1, None, "header")]
    for i, (fields, extra) in enumerate(texts, start=2):
        # Text columns take the generated values; typed columns keep a valid value.
        row = ["2022-01-01", *fields[:3], "North", "1", "2", "3", "1.50", "2.00", "0", fields[3], "0", "2.10", fields[4]]
        row = row[:extra] if extra < 0 else row + ["x"] * extra
        line = _encode(row, quote_all)
        lines.append((1, i, None, line[: len(line) - cut] if cut else line))
    df = spark.createDataFrame(lines, "delivery_id long, line_no int, received_at timestamp, line string")
    got = {(r.delivery_id, r.line_no): (r.outcome, r.reason, r.bad_column) for r in feed_outcomes(df).collect()}
    expected = expected_outcomes(df.collect())
    assert got == expected
    rows = {(r.delivery_id, r.line_no): r for r in accepted_rows(feed_outcomes(df)).collect()}
    for d, n, _, line in lines[1:]:
        if expected[(d, n)][0] == "accepted":
            text = line[:-1] if line.endswith("\r") else line
            fields = split_csv(text)
            assert rows[(d, n)].store_id == (fields[1] or None)
            assert rows[(d, n)].category == (fields[3] or None)
            assert rows[(d, n)].seasonality == (fields[14] or None)


def test_an_empty_feed_gives_empty_tables(spark, sf001):

    folder = tempfile.mkdtemp(prefix="empty-feed-")
    pq.write_table(pq.read_table(f"{sf001}/feed_lines.parquet").slice(0, 0), f"{folder}/feed_lines.parquet")
    assert feed_jobs.load_inventory_feed(spark, folder).count() == 0
    assert feed_jobs.feed_rejects(spark, folder).count() == 0
    assert feed_jobs.stream_daily_store_units(spark, folder).count() == 0
    assert feed_jobs.stream_top_product_per_month(spark, folder).count() == 0


def _feed_folder(spark, sf001, parts: int) -> tuple[str, list[str]]:
    """A tables folder whose feed is a folder of files, and those files in order of arrival."""
    tables_dir = tempfile.mkdtemp(prefix="feed-folder-")
    os.mkdir(f"{tables_dir}/feed_lines.parquet")
    return tables_dir, _landing_files(spark, sf001, parts)


def test_a_feed_folder_gives_the_rows_of_one_file(spark, sf001):
    tables_dir, paths = _feed_folder(spark, sf001, 3)
    for path in paths:
        shutil.copy(path, f"{tables_dir}/feed_lines.parquet")
    # A file that arrived much earlier than the newest one counts too.
    oldest = f"{tables_dir}/feed_lines.parquet/{os.path.basename(paths[0])}"
    os.utime(oldest, (time.time() - 90 * 86400,) * 2)
    for job in (
        feed_jobs.load_inventory_feed,
        feed_jobs.feed_rejects,
        feed_jobs.stream_inventory_feed,
        feed_jobs.stream_daily_store_units,
        feed_jobs.stream_top_product_per_month,
    ):
        got, expected = job(spark, tables_dir).collect(), job(spark, sf001).collect()
        assert expected and same_rows(got, expected), job.__name__


def test_a_feed_job_resumes_in_its_folder(spark, sf001):
    tables_dir, paths = _feed_folder(spark, sf001, 2)
    jobs = {
        job: tempfile.mkdtemp(prefix="feed-job-")
        for job in (feed_jobs.load_inventory_feed, feed_jobs.stream_daily_store_units)
    }
    for path in paths:
        shutil.copy(path, f"{tables_dir}/feed_lines.parquet")
        got = {job: job(spark, tables_dir, job_dir=folder).collect() for job, folder in jobs.items()}
    for job, rows in got.items():
        assert same_rows(rows, job(spark, sf001).collect()), job.__name__


def test_very_long_lines_are_parsed(spark):
    fields = ["2023-01-02", "S1", "P1", "x" * 300_000, "North", "5", "1", "2", "1.00", "2.00", "0", "Sunny", "0", "2.00", "Winter"]
    quoted = ",".join(f'"{field}"' if len(field) > 100 else field for field in fields)
    rows = [(1, 2, None, quoted), (1, 3, None, "," * 100_000)]
    lines = spark.createDataFrame(rows, "delivery_id long, line_no int, received_at timestamp, line string")
    found = {row.line_no: (row.outcome, row.reason) for row in feed_outcomes(lines).collect()}
    assert found == {2: ("accepted", None), 3: ("rejected", "malformed")}


def _recovered(text: str):
    """Values and repairs of a rejected line, or None, by trying each allowance in plain Python."""
    text = text.removesuffix("\r")
    swapped = text.translate(str.maketrans(",;", ";,"))
    for fields, repairs in ((split_csv(text), []), (split_csv(swapped), ["separator"])):
        if fields is None or len(fields) != 15:
            continue
        if repairs:
            fields = [field.translate(str.maketrans(",;", ";,")) for field in fields]
        values, dates, missing = [field or None for field in fields], False, False
        for at, field in enumerate(RETAIL_SCHEMA.fields):
            if field.dataType.typeName() != "string" and values[at] == "N/A":
                values[at], missing = None, True
        found = re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{4})", values[0] or "")
        if found:
            values[0], dates = "-".join(reversed(found.groups())), True
        repairs = [*repairs, *["date"] * dates, *["missing"] * missing]
        if repairs and all(parses(value, field.dataType.typeName()) for value, field in zip(values, RETAIL_SCHEMA.fields)):
            return [None if value is None else Decimal(value) if field.dataType.typeName() in ("integer", "decimal") else value for value, field in zip(values, RETAIL_SCHEMA.fields)], repairs
        return None
    return None
