"""Typed reads of the stored tables and the sinks the jobs write to."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import RETAIL_COLUMNS, RETAIL_SCHEMA, TABLE_SCHEMAS
from .feed import parses, typed


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    Giving the schema up front skips footer inference across many files; Parquet
    still prunes columns and takes pushed filters.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def retail_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw daily extract, all 15 columns in declared order."""
    return read_table(spark, tables_dir, "retail_inventory").select(*RETAIL_COLUMNS)


def load_typed_table(
    spark: SparkSession, path: str, fmt: str = "csv", schema: T.StructType = RETAIL_SCHEMA, null_text: str = ""
) -> DataFrame:
    """Read a delimited or columnar extract with the declared 15-column schema.

    CSV files start with a header line naming the columns in order; quoted
    fields may hold line breaks. Without any, several tasks share a large file;
    otherwise each file is read by one task. A field that is just ``null_text`` is NULL. Text is kept exactly. A
    field that does not fit its column's type, and a line with another number of fields, fail the job that reads it.
    """
    if fmt != "csv":
        return spark.read.schema(schema).format(fmt).load(path)
    texts = T.StructType([T.StructField(field.name, T.StringType()) for field in schema.fields])
    options = {"header": True, "enforceSchema": False, "mode": "FAILFAST", "multiLine": not _one_row_per_line(spark, path), "escape": '"', "nullValue": null_text}
    fields = spark.read.schema(texts).options(**options, emptyValue="").csv(path)
    return fields.select(*(_checked(field) for field in schema.fields))


def _one_row_per_line(spark: SparkSession, path: str) -> bool:
    """True when every line of the text files is surely a row of its own, so that a file can be read in pieces.

    The line on which a field with a line break begins has an odd number of quotes. Carriage returns and
    blank lines mean different things to a reader of lines, so files that have them are not read in pieces.
    """
    line = F.col("value")
    unsure = (F.regexp_count(line, F.lit('"')) % 2 == 1) | line.contains("\r") | line.rlike(r"\A[\x00-\x20]*\z")
    return not spark.read.option("lineSep", "\n").text(path).agg(F.bool_or(unsure)).first()[0]


def _checked(field: T.StructField) -> Column:
    """A text field as its declared type, or an error that names the column and the value."""
    value = F.col(field.name)
    wrong = F.concat(F.lit(f"{field.name} does not hold a {field.dataType.simpleString()}: "), value)
    checked = F.when(value.isNull() | parses(value, field.dataType), typed(value, field.dataType))
    return checked.otherwise(F.raise_error(wrong).cast(field.dataType)).alias(field.name)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back from it."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    outputs: dict[str, DataFrame | Callable[[], DataFrame]], parallel_jobs: int = 4
) -> dict[str, DataFrame]:
    """Write independent tables as concurrent Spark jobs; return each read back, by path.

    A value may be a function building the DataFrame, for reports that run jobs
    of their own while being built; it is called on the worker thread too. The
    jobs share the cluster's executors, so a job whose stages leave cores idle
    (a small scan, a final aggregation) does not hold the others up. Rows never
    pass through the driver.
    """

    def run(path: str, output) -> DataFrame:
        return write_table(output() if callable(output) else output, path)

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        futures = {path: pool.submit(run, path, output) for path, output in outputs.items()}
        return {path: future.result() for path, future in futures.items()}
