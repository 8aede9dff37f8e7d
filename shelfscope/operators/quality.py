"""Data-quality audits of the raw extract: schema, NULLs, duplicates and value ranges."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import month_label
from ..functions.quantiles import merge_rows
from ..schema import NULL_AUDIT_ORDER, RETAIL_COLUMNS
from .cleaning import cleaning_rules, passes_cleaning
from .merging import KEY, has_key

#: Rows that one task compares with each other, on average at most.
ROWS_PER_TASK = 500_000
#: Copies of a repeated row that are listed from one array.
COPIES_PER_CHUNK = 10_000


def audit_rules() -> dict[str, Column]:
    """Range audits by name. A comparison with NULL is not true, so it never counts."""
    return {
        "invalid_price": (F.col("price") <= 0) | (F.col("competitor_pricing") <= 0),
        "negative_inventory": F.col("inventory") < 0,
        "negative_units": (F.col("units_sold") < 0) | (F.col("units_ordered") < 0),
        "invalid_discount": (F.col("discount") < 0) | (F.col("discount") > 100),
        "negative_forecast": F.col("demand_forecast") < 0,
    }


def any_null() -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in RETAIL_COLUMNS])


def scan_raw(raw: DataFrame) -> DataFrame:
    """All raw rows, unchanged, in declared column order."""
    return raw.select(*RETAIL_COLUMNS)


def null_counts(raw: DataFrame) -> DataFrame:
    """One row: null_<column> for every column, in the audit's column order."""
    return raw.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in NULL_AUDIT_ORDER])


def schema_audit(catalog: DataFrame, raw: DataFrame, table_name: str = "retail_inventory") -> DataFrame:
    """Declared type and nullability of each catalogued column, with its observed NULLs.

    The NULL counts come from one pass over the table. A catalogued column the
    table lacks fails the job instead of giving a row.
    """
    pairs = ", ".join(f"'{c}', null_{c}" for c in RETAIL_COLUMNS)
    observed = null_counts(raw).select(
        F.expr(f"stack({len(RETAIL_COLUMNS)}, {pairs}) AS (observed_column, null_count)")
    )
    declared = catalog.where(F.col("table_name") == table_name)
    joined = declared.join(
        F.broadcast(observed), declared["column_name"] == observed["observed_column"], "left"
    )
    return joined.select(
        "ordinal_position",
        "column_name",
        "data_type",
        "is_nullable",
        F.when(
            F.col("observed_column").isNull(),
            F.raise_error(F.concat(F.lit("catalogued column missing from the table: "), F.col("column_name"))),
        )
        .otherwise(F.col("null_count"))
        .cast("bigint")
        .alias("null_count"),
    )


def _copies_together(raw: DataFrame) -> DataFrame:
    """The rows, with all copies of a row in one task.

    Rows are dealt out before they are compared: stored files pack many rows
    into few bytes, so a task that compared all rows of its file would need memory for millions.
    The number of tasks follows the number of rows, so that one task needs no more memory as the table grows.
    """
    rows = raw.select(*RETAIL_COLUMNS)
    tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    if tasks <= 1:
        return rows.repartition(*RETAIL_COLUMNS)
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *RETAIL_COLUMNS)


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Each row that is stored more than once, one time, with dup_count, the number of its copies."""
    return _copies_together(raw).groupBy(*RETAIL_COLUMNS).agg(F.count("*").alias("dup_count")).where(F.col("dup_count") > 1)


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Each distinct raw row once; NULL equals NULL and text compares exactly."""
    return _copies_together(raw).distinct()


def surplus_copies(repeated: DataFrame) -> DataFrame:
    """One row: surplus, the number of stored rows beyond the first copy of each of the ``repeated_rows``."""
    surplus = F.coalesce(F.sum(F.col("dup_count") - 1), F.lit(0)).cast("bigint")
    return repeated.agg(surplus.alias("surplus"))


def duplicate_count(raw: DataFrame) -> DataFrame:
    """total_rows, distinct_rows and the surplus copies duplicate_rows."""
    total = raw.agg(F.count("*").alias("total_rows"))
    merged = merge_rows([total, surplus_copies(repeated_rows(raw))])
    return merged.select(
        "total_rows",
        (F.col("total_rows") - F.col("surplus")).alias("distinct_rows"),
        F.col("surplus").alias("duplicate_rows"),
    )


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Every copy of each repeated row, with dup_count, its multiplicity."""
    return every_copy(repeated_rows(raw))


def every_copy(repeated: DataFrame) -> DataFrame:
    """The ``repeated_rows``, each ``dup_count`` times, in chunks, so that no array grows with the data."""
    chunks = F.sequence(F.lit(0), F.floor((F.col("dup_count") - 1) / COPIES_PER_CHUNK))
    chunked = repeated.withColumn("_chunk", F.explode(chunks))
    left = F.least(F.col("dup_count") - F.col("_chunk") * COPIES_PER_CHUNK, F.lit(COPIES_PER_CHUNK))
    copies = F.explode(F.array_repeat(F.lit(0), left.cast("int")))
    return chunked.withColumn("_copy", copies).select(*RETAIL_COLUMNS, "dup_count")


def conflicting_rows(raw: DataFrame) -> DataFrame:
    """Days on which a store reported a product with different values, and the columns that disagree.

    NULL is a value of its own; exact copies alone are no conflict. Rows are
    dealt by date, store and product once, for the copies and the comparison.
    """
    others = [name for name in RETAIL_COLUMNS if name not in KEY]
    versions = raw.where(has_key()).repartition(*KEY).groupBy(*RETAIL_COLUMNS).agg(F.count("*").alias("copies"))

    def differs(name: str) -> Column:
        some_null = (F.count(name) > 0) & (F.count(name) < F.count("*"))
        return F.when((F.min(name) != F.max(name)) | some_null, F.lit(name))

    compared = versions.groupBy(*KEY).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("versions"), F.array_compact(F.array(*map(differs, others))).alias("differing_columns")
    )
    return compared.where(F.col("versions") > 1)


def rule_count(raw: DataFrame, rule: Column) -> DataFrame:
    """One row: count, the number of rows for which ``rule`` is true."""
    return raw.agg(F.count_if(F.coalesce(rule, F.lit(False))).alias("count"))


def invalid_price_count(raw: DataFrame) -> DataFrame:
    """One row: rows whose price or competitor price is zero or below."""
    return rule_count(raw, audit_rules()["invalid_price"])


def negative_inventory_count(raw: DataFrame) -> DataFrame:
    """One row: rows with stock on hand below zero."""
    return rule_count(raw, audit_rules()["negative_inventory"])


def negative_units_count(raw: DataFrame) -> DataFrame:
    """One row: rows with units sold or units ordered below zero."""
    return rule_count(raw, audit_rules()["negative_units"])


def invalid_discount_count(raw: DataFrame) -> DataFrame:
    """One row: rows whose discount is below 0 or above 100 percent."""
    return rule_count(raw, audit_rules()["invalid_discount"])


def negative_forecast_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose demand forecast is below zero, every copy."""
    return raw.where(audit_rules()["negative_forecast"]).select(*RETAIL_COLUMNS)


def audit_by_month(raw: DataFrame) -> DataFrame:
    """Per sales month: rows, each range audit, rows with any NULL, and rows kept by cleaning."""
    counts = [F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in audit_rules().items()]
    return raw.groupBy(month_label().alias("sales_month")).agg(
        F.count("*").alias("total_rows"),
        *counts,
        F.count_if(any_null()).alias("null_rows"),
        F.count_if(F.coalesce(passes_cleaning(), F.lit(False))).alias("cleaned_rows"),
    )


def cleaning_rule_impact(raw: DataFrame) -> DataFrame:
    """Rows failing each cleaning rule, alone and together, from one pass.

    A rule fails when it is not true, NULL included. The 'any' row counts rows
    failing at least one rule and has no only_rule_rows.
    """
    rules = cleaning_rules()
    fails = {name: ~F.coalesce(rule, F.lit(False)) for name, rule in rules.items()}
    failed_count = reduce(lambda a, b: a + b, [f.cast("int") for f in fails.values()])
    aggregates = []
    for name, fail in fails.items():
        aggregates.append(F.count_if(fail).alias(f"fail_{name}"))
        aggregates.append(F.count_if(fail & (failed_count == 1)).alias(f"only_{name}"))
    aggregates.append(F.count_if(failed_count > 0).alias("fail_any"))
    counted = raw.agg(*aggregates)
    names = list(rules) + ["any"]
    pairs = ", ".join(
        f"'{n}', fail_{n}, " + (f"only_{n}" if n != "any" else "CAST(NULL AS BIGINT)") for n in names
    )
    return counted.select(F.expr(f"stack({len(names)}, {pairs}) AS (rule, failing_rows, only_rule_rows)"))


def stockout_days(raw: DataFrame) -> DataFrame:
    """Per month, store and product: rows at exactly zero stock and the distinct days they cover."""
    return (
        raw.where(F.col("inventory") == 0)
        .groupBy(month_label().alias("sales_month"), "store_id", "product_id")
        .agg(
            F.count("*").alias("stockout_rows"),
            F.countDistinct("sales_date").alias("stockout_days"),
        )
    )


def store_stockout_rate(raw: DataFrame) -> DataFrame:
    """Per month and store over the raw rows: rows, rows at zero stock, their share, and rows kept by cleaning."""
    counted = raw.groupBy(month_label().alias("sales_month"), "store_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("inventory") == 0).alias("stockout_rows"),
        F.count_if(F.coalesce(passes_cleaning(), F.lit(False))).alias("cleaned_rows"),
    )
    return counted.select(
        "sales_month",
        "store_id",
        "rows",
        "stockout_rows",
        (F.col("stockout_rows") / F.col("rows")).alias("stockout_rate"),
        "cleaned_rows",
    )


_COLUMN_LIST = ", ".join(RETAIL_COLUMNS)

SCAN_RAW_SQL = f"SELECT {_COLUMN_LIST} FROM retail_inventory"

NULL_COUNTS_SQL = "SELECT " + ",\n  ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_{c}" for c in NULL_AUDIT_ORDER
) + "\nFROM retail_inventory"

SCHEMA_AUDIT_SQL = (
    "WITH observed AS (SELECT * FROM (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in RETAIL_COLUMNS)
    + " FROM retail_inventory) UNPIVOT (null_count FOR column_name IN ("
    + _COLUMN_LIST
    + ")))\n"
    "SELECT c.ordinal_position, c.column_name, c.data_type, c.is_nullable, o.null_count\n"
    "FROM column_catalog c JOIN observed o ON c.column_name = o.column_name\n"
    "WHERE c.table_name = 'retail_inventory'"
)

DISTINCT_ROWS_SQL = f"SELECT DISTINCT {_COLUMN_LIST} FROM retail_inventory"

DUPLICATE_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT {_COLUMN_LIST} FROM retail_inventory)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_COLUMN_LIST} FROM retail_inventory)) AS BIGINT)
         AS duplicate_rows
FROM retail_inventory
"""

DUPLICATE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {_COLUMN_LIST}, count(*) OVER (PARTITION BY {_COLUMN_LIST}) AS dup_count
  FROM retail_inventory
) WHERE dup_count > 1
"""

INVALID_PRICE_COUNT_SQL = (
    "SELECT count(*) AS count FROM retail_inventory WHERE price <= 0 OR competitor_pricing <= 0"
)
NEGATIVE_INVENTORY_COUNT_SQL = "SELECT count(*) AS count FROM retail_inventory WHERE inventory < 0"
NEGATIVE_UNITS_COUNT_SQL = (
    "SELECT count(*) AS count FROM retail_inventory WHERE units_sold < 0 OR units_ordered < 0"
)
INVALID_DISCOUNT_COUNT_SQL = (
    "SELECT count(*) AS count FROM retail_inventory WHERE discount < 0 OR discount > 100"
)
NEGATIVE_FORECAST_ROWS_SQL = f"SELECT {_COLUMN_LIST} FROM retail_inventory WHERE demand_forecast < 0"

AUDIT_BY_MONTH_SQL = """
SELECT strftime(sales_date, '%Y-%m') AS sales_month,
  count(*) AS total_rows,
  count(*) FILTER (WHERE price <= 0 OR competitor_pricing <= 0) AS invalid_price,
  count(*) FILTER (WHERE inventory < 0) AS negative_inventory,
  count(*) FILTER (WHERE units_sold < 0 OR units_ordered < 0) AS negative_units,
  count(*) FILTER (WHERE discount < 0 OR discount > 100) AS invalid_discount,
  count(*) FILTER (WHERE demand_forecast < 0) AS negative_forecast,
  count(*) FILTER (WHERE sales_date IS NULL OR store_id IS NULL OR product_id IS NULL
    OR category IS NULL OR region IS NULL OR inventory IS NULL OR units_sold IS NULL
    OR units_ordered IS NULL OR demand_forecast IS NULL OR price IS NULL OR discount IS NULL
    OR weather_condition IS NULL OR holiday_promotion IS NULL OR competitor_pricing IS NULL
    OR seasonality IS NULL) AS null_rows,
  count(*) FILTER (WHERE price > 0 AND competitor_pricing > 0 AND inventory > 0
    AND units_ordered > 0 AND units_sold > 0 AND discount BETWEEN 0 AND 100) AS cleaned_rows
FROM retail_inventory GROUP BY 1
"""

CLEANING_RULE_IMPACT_SQL = """
WITH flags AS (
  SELECT
    CASE WHEN price > 0 THEN 0 ELSE 1 END AS f_price,
    CASE WHEN competitor_pricing > 0 THEN 0 ELSE 1 END AS f_competitor_pricing,
    CASE WHEN inventory > 0 THEN 0 ELSE 1 END AS f_inventory,
    CASE WHEN units_ordered > 0 THEN 0 ELSE 1 END AS f_units_ordered,
    CASE WHEN units_sold > 0 THEN 0 ELSE 1 END AS f_units_sold,
    CASE WHEN discount BETWEEN 0 AND 100 THEN 0 ELSE 1 END AS f_discount
  FROM retail_inventory
), totals AS (
  SELECT *, f_price + f_competitor_pricing + f_inventory + f_units_ordered + f_units_sold + f_discount AS n
  FROM flags
)
SELECT 'price' AS rule, count(*) FILTER (WHERE f_price = 1) AS failing_rows,
       count(*) FILTER (WHERE f_price = 1 AND n = 1) AS only_rule_rows FROM totals
UNION ALL SELECT 'competitor_pricing', count(*) FILTER (WHERE f_competitor_pricing = 1),
       count(*) FILTER (WHERE f_competitor_pricing = 1 AND n = 1) FROM totals
UNION ALL SELECT 'inventory', count(*) FILTER (WHERE f_inventory = 1),
       count(*) FILTER (WHERE f_inventory = 1 AND n = 1) FROM totals
UNION ALL SELECT 'units_ordered', count(*) FILTER (WHERE f_units_ordered = 1),
       count(*) FILTER (WHERE f_units_ordered = 1 AND n = 1) FROM totals
UNION ALL SELECT 'units_sold', count(*) FILTER (WHERE f_units_sold = 1),
       count(*) FILTER (WHERE f_units_sold = 1 AND n = 1) FROM totals
UNION ALL SELECT 'discount', count(*) FILTER (WHERE f_discount = 1),
       count(*) FILTER (WHERE f_discount = 1 AND n = 1) FROM totals
UNION ALL SELECT 'any', count(*) FILTER (WHERE n > 0), CAST(NULL AS BIGINT) FROM totals
"""

STOCKOUT_DAYS_SQL = """
SELECT strftime(sales_date, '%Y-%m') AS sales_month, store_id, product_id,
       count(*) AS stockout_rows, count(DISTINCT sales_date) AS stockout_days
FROM retail_inventory WHERE inventory = 0
GROUP BY 1, 2, 3
"""

STORE_STOCKOUT_RATE_SQL = """
SELECT strftime(sales_date, '%Y-%m') AS sales_month, store_id, count(*) AS rows,
  count(*) FILTER (WHERE inventory = 0) AS stockout_rows,
  CAST(count(*) FILTER (WHERE inventory = 0) AS DOUBLE) / count(*) AS stockout_rate,
  count(*) FILTER (WHERE price > 0 AND competitor_pricing > 0 AND inventory > 0
    AND units_ordered > 0 AND units_sold > 0 AND discount BETWEEN 0 AND 100) AS cleaned_rows
FROM retail_inventory GROUP BY 1, 2
"""


def _conflicting_rows_sql() -> str:
    others = [name for name in RETAIL_COLUMNS if name not in KEY]
    named = ", ".join(f"CASE WHEN count(DISTINCT {name}) + max(CAST({name} IS NULL AS INTEGER)) > 1 THEN '{name}' END" for name in others)
    return f"""
SELECT sales_date, store_id, product_id, count(*) AS rows, count(DISTINCT row({', '.join(others)})) AS versions,
  list_filter([{named}], lambda name: name IS NOT NULL) AS differing_columns
FROM retail_inventory WHERE sales_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL HAVING versions > 1
"""


CONFLICTING_ROWS_SQL = _conflicting_rows_sql()
