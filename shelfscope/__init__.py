"""Retail sales and inventory analytics on Apache Spark.

The package audits and cleans a daily store/product inventory extract, ingests
the raw CSV feed it is built from (in batch and as a stream), and runs the
profiling, ranking, inventory-health and seasonal reports over the cleaned rows.
Every report is a DataFrame function built from Spark SQL expressions; no data
rows are collected to the driver.
"""

__all__ = ["schema", "session"]
