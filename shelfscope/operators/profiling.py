"""Profiles of the cleaned rows: ranges, means, exact medians and quartiles, frequencies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import fraction
from ..functions.quantiles import merge_rows, quantiles_from_counts, stats_from_counts, value_counts
from ..schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from ..session import new_run_folder
from ..sources.tables import write_table
from .cleaning import WITH_CLEANED

QUARTILES = (0.25, 0.5, 0.75)

# The profiled columns hold at most two decimal places, so an interpolated
# quantile has at most four; rounding to six places only removes float noise.
QUANTILE_DIGITS = 6


def _pivot_quantiles(q: DataFrame, columns: Sequence[str], fractions: Sequence[float]) -> DataFrame:
    """One row with a column q_<column>_<i> per column and fraction index."""
    return q.agg(
        *[
            F.max(
                F.when(
                    (F.col("column_name") == c) & (F.col("fraction") == float(p)),
                    F.round("value", QUANTILE_DIGITS),
                )
            ).alias(f"q_{c}_{i}")
            for c in columns
            for i, p in enumerate(fractions)
        ]
    )


def _pick(column: str, field: str) -> Column:
    return F.max(F.when(F.col("column_name") == column, F.col(field)))


@dataclass(frozen=True)
class NumericProfile:
    """What summaries and quartiles are made from, a few rows for each numeric column."""

    stats: DataFrame
    quantiles: DataFrame


def _profile_of(clean: DataFrame, columns: Sequence[str], fractions: Sequence[float]) -> NumericProfile:
    counts = value_counts(clean, columns)
    return NumericProfile(stats_from_counts(counts), quantiles_from_counts(counts, fractions))


def written_profile(clean: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> NumericProfile:
    """The profile of all ``columns``, written once for several reports over the same rows."""
    profile, root = _profile_of(clean, columns, QUARTILES), new_run_folder(clean.sparkSession, "numeric_profile")
    return NumericProfile(write_table(profile.stats, f"{root}/stats"), write_table(profile.quantiles, f"{root}/quantiles"))


def summary_stats(clean: DataFrame, columns: Sequence[str], profile: NumericProfile | None = None) -> DataFrame:
    """One row: min_X, max_X (in X's type), avg_X and exact median_X (doubles) per column.

    Everything comes from one table of value counts, so the rows are read once.
    Several reports over the same rows can share one ``written_profile``.
    """
    profile = profile or _profile_of(clean, columns, [0.5])
    types = {f.name: f.dataType for f in clean.schema.fields}
    stats_row = profile.stats.agg(
        *[
            agg
            for c in columns
            for agg in (
                _pick(c, "min_v").cast(types[c]).alias(f"min_{c}"),
                _pick(c, "max_v").cast(types[c]).alias(f"max_{c}"),
                fraction(_pick(c, "total"), _pick(c, "non_null")).alias(f"avg_{c}"),
            )
        ]
    )
    medians = _pivot_quantiles(profile.quantiles, columns, [0.5])
    merged = merge_rows([stats_row, medians])
    return merged.select(
        *[
            col
            for c in columns
            for col in (
                F.col(f"min_{c}"),
                F.col(f"max_{c}"),
                F.col(f"avg_{c}"),
                F.col(f"q_{c}_0").alias(f"median_{c}"),
            )
        ]
    )


def summary_units(clean: DataFrame, profile: NumericProfile | None = None) -> DataFrame:
    """Range, mean and exact median of units sold and units ordered."""
    return summary_stats(clean, ["units_sold", "units_ordered"], profile)


def summary_price_discount(clean: DataFrame, profile: NumericProfile | None = None) -> DataFrame:
    """Range, mean and exact median of price and discount."""
    return summary_stats(clean, ["price", "discount"], profile)


def summary_inventory(clean: DataFrame, profile: NumericProfile | None = None) -> DataFrame:
    """Range, mean and exact median of stock on hand."""
    return summary_stats(clean, ["inventory"], profile)


def summary_demand_forecast(clean: DataFrame, profile: NumericProfile | None = None) -> DataFrame:
    """Range, mean and exact median of the demand forecast, negatives included."""
    return summary_stats(clean, ["demand_forecast"], profile)


def summary_competitor_pricing(clean: DataFrame, profile: NumericProfile | None = None) -> DataFrame:
    """Range, mean and exact median of competitor prices."""
    return summary_stats(clean, ["competitor_pricing"], profile)


def date_range(clean: DataFrame) -> DataFrame:
    """First and last non-NULL sales date."""
    return clean.agg(F.min("sales_date").alias("start_date"), F.max("sales_date").alias("end_date"))


def quartile_arrays(clean: DataFrame, columns: Sequence[str], profile: NumericProfile | None = None) -> DataFrame:
    """One row: quartiles_X, the exact [q1, median, q3] of each column, NULL without values."""
    profile = profile or _profile_of(clean, columns, QUARTILES)
    row = _pivot_quantiles(profile.quantiles, columns, QUARTILES)
    return row.select(
        *[
            F.when(
                F.col(f"q_{c}_1").isNotNull(),
                F.array(*[F.col(f"q_{c}_{i}") for i in range(len(QUARTILES))]),
            ).alias(f"quartiles_{c}")
            for c in columns
        ]
    )


def quartiles_units(clean: DataFrame, profile: NumericProfile | None = None) -> DataFrame:
    """Exact quartiles of units sold and units ordered."""
    return quartile_arrays(clean, ["units_sold", "units_ordered"], profile)


def quartiles_price_discount(clean: DataFrame, profile: NumericProfile | None = None) -> DataFrame:
    """Exact quartiles of price and discount."""
    return quartile_arrays(clean, ["price", "discount"], profile)


def quartiles_inventory(clean: DataFrame, profile: NumericProfile | None = None) -> DataFrame:
    """Exact quartiles of stock on hand."""
    return quartile_arrays(clean, ["inventory"], profile)


def quartiles_demand_forecast(clean: DataFrame, profile: NumericProfile | None = None) -> DataFrame:
    """Exact quartiles of the demand forecast."""
    return quartile_arrays(clean, ["demand_forecast"], profile)


def quartiles_competitor_pricing(clean: DataFrame, profile: NumericProfile | None = None) -> DataFrame:
    """Exact quartiles of competitor prices."""
    return quartile_arrays(clean, ["competitor_pricing"], profile)


def numeric_column_profile(clean: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """One row per numeric column: non_null, min, max, mean and exact quartiles, all doubles.

    All seven columns share one table of value counts, so the rows are read once.
    """
    freq = value_counts(clean, columns)
    stats = stats_from_counts(freq).select(
        "column_name",
        "non_null",
        F.col("min_v").alias("min_value"),
        F.col("max_v").alias("max_value"),
        fraction(F.col("total"), F.col("non_null")).alias("avg_value"),
    )
    names = dict(zip(QUARTILES, ("q1", "median", "q3")))
    q = quantiles_from_counts(freq, QUARTILES).groupBy("column_name").agg(
        *[
            F.max(F.when(F.col("fraction") == p, F.round("value", QUANTILE_DIGITS))).alias(name)
            for p, name in names.items()
        ]
    )
    listed = clean.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    merged = merge_rows([listed, stats, q], keys=["column_name"])
    return merged.select(
        "column_name",
        F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint").alias("non_null"),
        "min_value",
        "max_value",
        "avg_value",
        "q1",
        "median",
        "q3",
    )


def label_counts(clean: DataFrame) -> DataFrame:
    """Rows per combination of the categorical columns, from which several frequency reports can be made."""
    return clean.groupBy(*CATEGORICAL_COLUMNS).agg(F.count("*").alias("records"))


def frequencies(clean: DataFrame, column: str, counts: DataFrame | None = None) -> DataFrame:
    """Rows per distinct value of ``column`` (NULL its own group), most frequent first.

    Several reports over the same rows can share their ``label_counts`` as ``counts``.
    """
    totals = clean.groupBy(column).agg(F.count("*").alias("records")) if counts is None else counts.groupBy(column).agg(F.sum("records").alias("records"))
    return totals.orderBy(F.desc("records"))


def category_counts(clean: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Rows per product category, most frequent first."""
    return frequencies(clean, "category", counts)


def region_counts(clean: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Rows per region, most frequent first."""
    return frequencies(clean, "region", counts)


def weather_counts(clean: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Rows per weather condition, most frequent first."""
    return frequencies(clean, "weather_condition", counts)


def promotion_counts(clean: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Rows per promotion flag value, most frequent first."""
    return frequencies(clean, "holiday_promotion", counts)


def season_counts(clean: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Rows per stored season label, most frequent first."""
    return frequencies(clean, "seasonality", counts)


def categorical_value_profile(clean: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Rows per (column, value) for several categorical columns in one shuffle."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = clean.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, value)"))
    return long.groupBy("column_name", "value").agg(F.count("*").alias("records"))


def units_by(clean: DataFrame, *keys: str) -> DataFrame:
    """Rows, total units sold and mean units per row for each key combination."""
    return clean.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.sum("units_sold").alias("total_units"),
    ).withColumn("avg_units", fraction(F.col("total_units"), F.col("rows")))


def units_by_weather(clean: DataFrame) -> DataFrame:
    """Rows, total and mean units sold per weather condition."""
    return units_by(clean, "weather_condition")


def units_by_promotion(clean: DataFrame) -> DataFrame:
    """Rows, total and mean units sold per category and promotion flag."""
    return units_by(clean, "category", "holiday_promotion")


def _summary_sql(columns: Sequence[str]) -> str:
    parts = []
    for c in columns:
        parts += [
            f"min({c}) AS min_{c}",
            f"max({c}) AS max_{c}",
            f"CAST(sum({c}) AS DOUBLE) / count({c}) AS avg_{c}",
            f"round(quantile_cont(CAST({c} AS DOUBLE), 0.5), {QUANTILE_DIGITS}) AS median_{c}",
        ]
    return WITH_CLEANED + "SELECT " + ",\n  ".join(parts) + "\nFROM cleaned"


def _quartiles_sql(columns: Sequence[str]) -> str:
    parts = [
        f"list_transform(quantile_cont(CAST({c} AS DOUBLE), [0.25, 0.5, 0.75]), lambda x: round(x, {QUANTILE_DIGITS}))"
        f" AS quartiles_{c}"
        for c in columns
    ]
    return WITH_CLEANED + "SELECT " + ",\n  ".join(parts) + "\nFROM cleaned"


def _counts_sql(column: str) -> str:
    return WITH_CLEANED + f"SELECT {column}, count(*) AS records FROM cleaned GROUP BY {column} ORDER BY records DESC"


SUMMARY_UNITS_SQL = _summary_sql(["units_sold", "units_ordered"])
SUMMARY_PRICE_DISCOUNT_SQL = _summary_sql(["price", "discount"])
SUMMARY_INVENTORY_SQL = _summary_sql(["inventory"])
SUMMARY_DEMAND_FORECAST_SQL = _summary_sql(["demand_forecast"])
SUMMARY_COMPETITOR_PRICING_SQL = _summary_sql(["competitor_pricing"])
DATE_RANGE_SQL = WITH_CLEANED + "SELECT min(sales_date) AS start_date, max(sales_date) AS end_date FROM cleaned"
QUARTILES_UNITS_SQL = _quartiles_sql(["units_sold", "units_ordered"])
QUARTILES_PRICE_DISCOUNT_SQL = _quartiles_sql(["price", "discount"])
QUARTILES_INVENTORY_SQL = _quartiles_sql(["inventory"])
QUARTILES_DEMAND_FORECAST_SQL = _quartiles_sql(["demand_forecast"])
QUARTILES_COMPETITOR_PRICING_SQL = _quartiles_sql(["competitor_pricing"])
CATEGORY_COUNTS_SQL = _counts_sql("category")
REGION_COUNTS_SQL = _counts_sql("region")
WEATHER_COUNTS_SQL = _counts_sql("weather_condition")
PROMOTION_COUNTS_SQL = _counts_sql("holiday_promotion")
SEASON_COUNTS_SQL = _counts_sql("seasonality")

NUMERIC_COLUMN_PROFILE_SQL = WITH_CLEANED + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value, CAST(sum({c}) AS DOUBLE) / count({c}) AS avg_value, "
    f"round(quantile_cont(CAST({c} AS DOUBLE), 0.25), {QUANTILE_DIGITS}) AS q1, "
    f"round(quantile_cont(CAST({c} AS DOUBLE), 0.5), {QUANTILE_DIGITS}) AS median, "
    f"round(quantile_cont(CAST({c} AS DOUBLE), 0.75), {QUANTILE_DIGITS}) AS q3 FROM cleaned"
    for c in NUMERIC_COLUMNS
)

CATEGORICAL_VALUE_PROFILE_SQL = WITH_CLEANED + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS records FROM cleaned GROUP BY {c}"
    for c in CATEGORICAL_COLUMNS
)

UNITS_BY_WEATHER_SQL = WITH_CLEANED + """
SELECT weather_condition, count(*) AS rows, CAST(sum(units_sold) AS BIGINT) AS total_units,
       CAST(sum(units_sold) AS DOUBLE) / count(*) AS avg_units
FROM cleaned GROUP BY weather_condition
"""

UNITS_BY_PROMOTION_SQL = WITH_CLEANED + """
SELECT category, holiday_promotion, count(*) AS rows, CAST(sum(units_sold) AS BIGINT) AS total_units,
       CAST(sum(units_sold) AS DOUBLE) / count(*) AS avg_units
FROM cleaned GROUP BY category, holiday_promotion
"""
