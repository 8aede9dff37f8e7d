"""Multi-step jobs: audit-and-clean, and the full analysis run over the published table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, inventory, profiling, quality, sales, seasonal
from ..functions.quantiles import merge_rows
from ..schema import RETAIL_COLUMNS
from ..session import new_run_folder
from ..sources.tables import read_table, retail_inventory, write_table, write_tables
from .reports import CLEANED_VIEW

AUDIT_CHECKS = (
    ["total_rows"]
    + [f"null_{c}" for c in RETAIL_COLUMNS]
    + [
        "duplicate_rows",
        "invalid_price",
        "negative_inventory",
        "negative_units",
        "invalid_discount",
        "negative_forecast",
        "cleaned_rows",
    ]
)


def audit_counts(raw: DataFrame, repeated: DataFrame) -> DataFrame:
    """All raw-table audits as (check_name, failing_rows), 23 rows.

    Every check but the duplicate count is a conditional count in one pass; the
    surplus copies are counted from the ``repeated`` rows of the table.
    """

    def counted(rule) -> F.Column:
        return F.count_if(F.coalesce(rule, F.lit(False)))

    checks = {
        "total_rows": F.count("*"),
        **{f"null_{c}": counted(F.col(c).isNull()) for c in RETAIL_COLUMNS},
        **{name: counted(rule) for name, rule in quality.audit_rules().items()},
        "cleaned_rows": counted(cleaning.passes_cleaning()),
    }
    single_pass = raw.agg(*[expr.alias(name) for name, expr in checks.items()])
    surplus = quality.surplus_copies(repeated).select(F.col("surplus").alias("duplicate_rows"))
    merged = merge_rows([single_pass, surplus])
    pairs = ", ".join(f"'{name}', CAST(`{name}` AS BIGINT)" for name in AUDIT_CHECKS)
    return merged.select(F.expr(f"stack({len(AUDIT_CHECKS)}, {pairs}) AS (check_name, failing_rows)"))


def audit_and_clean_inventory(spark: SparkSession, tables_dir: str, view_name: str = CLEANED_VIEW) -> DataFrame:
    """Write and publish the cleaned table, then audit the raw table and return the counts.

    Writes, under a fresh run folder: the cleaned rows, the repeated rows (found
    once, for their count and their listing), the audit counts, the repeated-row listing, the negative-forecast listing and the schema profile.
    The cleaned table is registered as ``view_name`` first, so neither a finding
    nor a failing audit holds it back.
    """
    root = new_run_folder(spark, "audit_and_clean")
    raw = retail_inventory(spark, tables_dir)
    write_table(cleaning.clean_inventory(raw), f"{root}/cleaned_inventory").createOrReplaceTempView(view_name)
    repeated = write_table(quality.repeated_rows(raw), f"{root}/repeated_rows")
    written = write_tables(
        {
            f"{root}/audit_counts": audit_counts(raw, repeated),
            f"{root}/duplicate_rows": quality.every_copy(repeated),
            f"{root}/negative_forecast_rows": quality.negative_forecast_rows(raw),
        }
    )
    counts = written[f"{root}/audit_counts"]
    observed_nulls = counts.where(F.col("check_name").startswith("null_")).select(
        F.expr("substring(check_name, 6)").alias("observed_column"), F.col("failing_rows").alias("null_count")
    )
    catalog = read_table(spark, tables_dir, "column_catalog").where(F.col("table_name") == "retail_inventory")
    profile = catalog.join(
        F.broadcast(observed_nulls), catalog["column_name"] == observed_nulls["observed_column"], "left"
    ).select(
        "ordinal_position",
        "column_name",
        "data_type",
        "is_nullable",
        F.when(F.col("observed_column").isNull(), F.raise_error(F.lit("catalogued column missing from the table")))
        .otherwise(F.col("null_count"))
        .alias("null_count"),
    )
    write_table(profile, f"{root}/schema_audit")
    return counts


# The reports of the full analysis run, by name: those made from the profile of the numeric columns.
VALUE_REPORTS: dict[str, Callable[[DataFrame, profiling.NumericProfile], DataFrame]] = {
    "summary_units": profiling.summary_units,
    "summary_price_discount": profiling.summary_price_discount,
    "summary_inventory": profiling.summary_inventory,
    "summary_demand_forecast": profiling.summary_demand_forecast,
    "summary_competitor_pricing": profiling.summary_competitor_pricing,
    "quartiles_units": profiling.quartiles_units,
    "quartiles_price_discount": profiling.quartiles_price_discount,
    "quartiles_inventory": profiling.quartiles_inventory,
    "quartiles_demand_forecast": profiling.quartiles_demand_forecast,
    "quartiles_competitor_pricing": profiling.quartiles_competitor_pricing,
}

# Those made from the counts of the labels.
LABEL_REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "category_counts": profiling.category_counts,
    "region_counts": profiling.region_counts,
    "weather_counts": profiling.weather_counts,
    "promotion_counts": profiling.promotion_counts,
    "season_counts": profiling.season_counts,
}

# Those that only add up units and forecasts, by month or longer.
MONTH_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "top_product_per_month": sales.top_product_per_month,
    "top_category_per_month": sales.top_category_per_month,
    "top_product_per_year": sales.top_product_per_year,
    "low_volume_products": sales.low_volume_products,
    "top_products_per_category": sales.top_products_per_category,
    "top_product_per_category_month": sales.top_product_per_category_month,
    "overstocked_products": inventory.overstocked_products,
    "seasonal_sales_by_month": seasonal.seasonal_sales_by_month,
    "seasonal_sales_by_year": seasonal.seasonal_sales_by_year,
    "seasonal_sales": seasonal.seasonal_sales,
    "summer_vs_winter": seasonal.summer_vs_winter,
}

# Those made from the cleaned rows.
ROW_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "date_range": profiling.date_range,
    "top_product_per_day": sales.top_product_per_day,
    "low_revenue_products": sales.low_revenue_products,
    "inventory_turnover": inventory.inventory_turnover,
}

ANALYSIS_REPORTS = [*VALUE_REPORTS, *LABEL_REPORTS, *MONTH_REPORTS, *ROW_REPORTS]


def run_analysis(spark: SparkSession, cleaned: DataFrame, root: str, parallel_jobs: int = 4) -> DataFrame:
    """Write every analysis report under ``root`` and return (report, rows) per report.

    What several reports need is worked out once and written first: the profile
    of the numeric columns, the counts of the labels and the monthly totals. The
    reports are then independent jobs and run a few at a time. The row counts are
    read back from the written tables.
    """
    shared = new_run_folder(spark, "analysis_totals")
    profile = profiling.written_profile(cleaned)
    labels = write_table(profiling.label_counts(cleaned), f"{shared}/labels")
    months = write_table(sales.monthly_totals(cleaned), f"{shared}/months")
    reports = {name: partial(report, cleaned, profile) for name, report in VALUE_REPORTS.items()}
    reports |= {name: partial(report, cleaned, labels) for name, report in LABEL_REPORTS.items()}
    reports |= {name: partial(report, months) for name, report in MONTH_REPORTS.items()}
    reports |= {name: partial(report, cleaned) for name, report in ROW_REPORTS.items()}
    written = write_tables({f"{root}/{name}": report for name, report in reports.items()}, parallel_jobs)
    sizes = [
        written[f"{root}/{name}"].agg(F.count("*").alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name in reports
    ]
    return reduce(DataFrame.unionByName, sizes)


def run_inventory_analytics(spark: SparkSession, tables_dir: str, view_name: str = CLEANED_VIEW) -> DataFrame:
    """Publish the cleaned table, then run and write every analysis report over it."""
    root = new_run_folder(spark, "inventory_analytics")
    cleaned = write_table(cleaning.clean_inventory(retail_inventory(spark, tables_dir)), f"{root}/cleaned_inventory")
    cleaned.createOrReplaceTempView(view_name)
    return run_analysis(spark, spark.table(view_name), f"{root}/reports")
