"""Parsing of the raw CSV feed into the typed 15-column inventory rows.

Each stored line is one physical line of a delivered file. Line 1 of every
delivery is its header. A data line is accepted when it splits into exactly 15
CSV fields and every non-empty field parses as its declared column type;
otherwise it is set aside with a reason. Everything here is built from Spark
SQL expressions, so parsing runs inside whole-stage code generation on the
executors, one line at a time with no grouping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import RETAIL_COLUMNS, RETAIL_SCHEMA

# One CSV field: either fully double-quoted (inner quotes doubled) or free of quotes and commas.
# The repeats are possessive (*+): they never step back, so a line of any length needs no deep stack.
FIELD_PATTERN = r'"(?:[^"]|"")*+"|[^",]*+'
# A whole line made of such fields separated by commas; an unterminated quote cannot match.
LINE_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"
# With a comma put before the line, every field of a well-formed line is one match of a
# comma and a field, so the fields come out in one left-to-right pass.
COMMA_AND_FIELD_PATTERN = rf",({FIELD_PATTERN})"

# Accepted spellings of the typed fields.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]{1,8}(\.[0-9]{1,2})?\z"

ACCEPTED = "accepted"
REJECTED = "rejected"


def without_trailing_cr(line: Column) -> Column:
    """The line with one trailing carriage return removed."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _field_values(text: Column, separator: str = ",", pattern: str = COMMA_AND_FIELD_PATTERN) -> Column:
    """The field values of a well-formed line, unquoted, with empty fields as NULL."""
    fields = F.regexp_extract_all(F.concat(F.lit(separator), text), F.lit(pattern), 1)
    return F.transform(
        fields,
        lambda f: F.nullif(
            F.when(f.startswith('"'), F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')).otherwise(f),
            F.lit(""),
        ),
    )


def csv_fields(text: Column, separator: str) -> Column:
    """The field values of a line by any one-character separator; NULL if a quote is left open or out of place."""
    if separator == ",":
        return F.when(text.rlike(LINE_PATTERN), _field_values(text))
    field = FIELD_PATTERN.replace(",", separator)
    line = LINE_PATTERN.replace(FIELD_PATTERN, "FIELD").replace(",", separator).replace("FIELD", field)
    return F.when(text.rlike(line), _field_values(text, separator, rf"{separator}({field})"))


def parses(value: Column, data_type: T.DataType) -> Column:
    """True when a non-NULL field value is a valid literal of ``data_type``."""
    if isinstance(data_type, T.DateType):
        return value.rlike(DATE_PATTERN) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
    if isinstance(data_type, T.IntegerType):
        return value.rlike(INTEGER_PATTERN) & value.try_cast("int").isNotNull()
    if isinstance(data_type, T.DecimalType):
        return value.rlike(DECIMAL_PATTERN)
    return F.lit(True)


def typed(value: Column, data_type: T.DataType) -> Column:
    """A field value that parses, as its type."""
    if isinstance(data_type, T.DateType):
        return F.try_to_date(value, "yyyy-MM-dd")
    if isinstance(data_type, T.StringType):
        return value
    return value.try_cast(data_type)


def feed_outcomes(lines: DataFrame, schema: T.StructType = RETAIL_SCHEMA) -> DataFrame:
    """Every data line of the feed with its outcome, typed values and reject reason.

    Columns: delivery_id, line_no, received_at, line, outcome ('accepted' or
    'rejected'), reason ('malformed' or 'bad_value', NULL when accepted),
    bad_column (first column whose field does not parse), then the declared
    columns, typed, NULL on rejected lines. Headers and lines that are empty
    once one trailing carriage return is removed are left out.
    """
    width = len(schema.fields)
    text = without_trailing_cr(F.col("line"))
    data = lines.where((F.col("line_no") > 1) & (text != "")).select(
        "delivery_id", "line_no", "received_at", "line", text.alias("_text")
    )
    split = data.select(
        "*",
        F.col("_text").rlike(LINE_PATTERN).alias("_splits"),
        _field_values(F.col("_text")).alias("_values"),
    )
    well_formed = F.col("_splits") & (F.size("_values") == width)
    values = [F.get("_values", i) for i in range(width)]
    bad = [value.isNotNull() & ~parses(value, field.dataType) for value, field in zip(values, schema.fields)]
    first_bad = F.coalesce(*[F.when(b, F.lit(field.name)) for b, field in zip(bad, schema.fields)])
    any_bad = reduce(lambda a, b: a | b, bad)
    accepted = well_formed & ~any_bad
    parsed = F.struct(
        F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
        F.when(~well_formed, F.lit("malformed")).when(any_bad, F.lit("bad_value")).alias("reason"),
        F.when(well_formed, first_bad).alias("bad_column"),
        *[
            F.when(accepted, typed(value, field.dataType)).alias(field.name)
            for value, field in zip(values, schema.fields)
        ],
    )
    # Generating the parsed columns from a one-element array evaluates the checks
    # once per line: a later filter on the outcome stays above the generator
    # instead of being pushed down with a second copy of every check.
    with_parsed = split.select("delivery_id", "line_no", "received_at", "line", parsed.alias("_parsed"))
    return with_parsed.select("delivery_id", "line_no", "received_at", "line", F.inline(F.array("_parsed")))


def accepted_rows(outcomes: DataFrame) -> DataFrame:
    """delivery_id, line_no and the 15 typed columns of the accepted lines."""
    return outcomes.where(F.col("outcome") == ACCEPTED).select("delivery_id", "line_no", *RETAIL_COLUMNS)


def rejected_lines(outcomes: DataFrame) -> DataFrame:
    """delivery_id, line_no, reason, bad_column and the stored text of each rejected line."""
    return outcomes.where(F.col("outcome") == REJECTED).select(
        "delivery_id", "line_no", "reason", "bad_column", "line"
    )

