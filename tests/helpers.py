"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb


def normalise(value):
    """A comparable, hashable form of a result value: floats rounded, decimals as floats."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in records]


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def same_rows(got, expected) -> bool:
    return sorted(rows_of(got), key=sort_key) == sorted(rows_of(expected), key=sort_key)


def diff(got, expected, limit: int = 3) -> str:
    g, e = set(rows_of(got)), set(rows_of(expected))
    return f"only in Spark: {list(g - e)[:limit]}; only in DuckDB: {list(e - g)[:limit]}"


def duckdb_over(tables_dir: str):
    """A DuckDB connection with each stored table as a view under its name."""
    con = duckdb.connect()
    for name in ("retail_inventory", "column_catalog", "feed_lines", "feed_deliveries"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con
