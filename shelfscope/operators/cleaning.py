"""The cleaning rules and the cleaned rows every analysis report reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import RETAIL_COLUMNS

#: Columns that must be above zero in a valid row.
POSITIVE_COLUMNS = ["price", "competitor_pricing", "inventory", "units_ordered", "units_sold"]


def cleaning_rules() -> dict[str, Column]:
    """The six validity rules a row must pass to be kept, by name.

    A NULL in a tested column makes the rule NULL, which drops the row.
    """
    return {name: F.col(name) > 0 for name in POSITIVE_COLUMNS} | {"discount": F.col("discount").between(0, 100)}


def passes_cleaning() -> Column:
    """True when every cleaning rule holds; NULL or false otherwise."""
    return reduce(lambda a, b: a & b, cleaning_rules().values())


def negative_forecast_flag() -> Column:
    """1 when the forecast is below zero, else 0 (a NULL forecast included)."""
    return F.when(F.col("demand_forecast") < 0, F.lit(1)).otherwise(F.lit(0))


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Rows passing all six rules, the 15 columns unchanged plus is_negative_forecast.

    Duplicates and negative forecasts stay; the filter reaches the Parquet scan
    as pushed predicates.
    """
    return raw.where(passes_cleaning()).select(
        *RETAIL_COLUMNS, negative_forecast_flag().alias("is_negative_forecast")
    )


# Prefix for the SQL of reports computed over the cleaned rows, from the same list of columns.
WITH_CLEANED = (
    "WITH cleaned AS (FROM retail_inventory WHERE discount BETWEEN 0 AND 100"
    + "".join(f" AND {name} > 0" for name in POSITIVE_COLUMNS)
    + ")\n"
)
