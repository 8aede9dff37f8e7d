"""Declared schemas of the retail tables and the column groups the reports use."""

from __future__ import annotations

from pyspark.sql import types as T

# The daily inventory extract, in its declared column order.
RETAIL_SCHEMA = T.StructType(
    [
        T.StructField("sales_date", T.DateType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("inventory", T.IntegerType()),
        T.StructField("units_sold", T.IntegerType()),
        T.StructField("units_ordered", T.IntegerType()),
        T.StructField("demand_forecast", T.DecimalType(10, 2)),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("discount", T.IntegerType()),
        T.StructField("weather_condition", T.StringType()),
        T.StructField("holiday_promotion", T.IntegerType()),
        T.StructField("competitor_pricing", T.DecimalType(10, 2)),
        T.StructField("seasonality", T.StringType()),
    ]
)
RETAIL_COLUMNS = [f.name for f in RETAIL_SCHEMA.fields]

# The cleaned rows carry one extra flag column.
CLEAN_SCHEMA = T.StructType(
    RETAIL_SCHEMA.fields + [T.StructField("is_negative_forecast", T.IntegerType())]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Numeric columns profiled by the summary and quartile reports, in report order.
NUMERIC_COLUMNS = [
    "units_sold",
    "units_ordered",
    "price",
    "discount",
    "inventory",
    "demand_forecast",
    "competitor_pricing",
]

# Categorical columns profiled by the frequency reports, in report order.
CATEGORICAL_COLUMNS = [
    "category",
    "region",
    "weather_condition",
    "holiday_promotion",
    "seasonality",
]

# Order of the NULL-count audit columns (the audit's own order, not the declared one).
NULL_AUDIT_ORDER = [
    "sales_date",
    "units_ordered",
    "demand_forecast",
    "price",
    "discount",
    "holiday_promotion",
    "competitor_pricing",
    "inventory",
    "units_sold",
    "store_id",
    "product_id",
    "region",
    "category",
    "weather_condition",
    "seasonality",
]

# One file delivered by a store: the manifest of the raw feed.
FEED_DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_rows", T.IntegerType()),
    ]
)

# One physical line of a delivered CSV file.
FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

COLUMN_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("is_nullable", T.StringType()),
        T.StructField("numeric_precision", T.IntegerType()),
        T.StructField("numeric_scale", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "retail_inventory": RETAIL_SCHEMA,
    "feed_deliveries": FEED_DELIVERIES_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "column_catalog": COLUMN_CATALOG_SCHEMA,
}
