"""Column expressions shared by the reports: periods, money, ratios, season order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(date_col: str | Column = "sales_date") -> Column:
    """Calendar month as text ``yyyy-MM``; NULL for a NULL date."""
    return F.date_format(F.col(date_col) if isinstance(date_col, str) else date_col, "yyyy-MM")


def year_label(date_col: str | Column = "sales_date") -> Column:
    """Calendar year as four-digit text; NULL for a NULL date."""
    return F.date_format(F.col(date_col) if isinstance(date_col, str) else date_col, "yyyy")


def net_revenue() -> Column:
    """units_sold * price * (100 - discount) / 100, exact with four decimal places."""
    gross = F.col("units_sold") * F.col("price") * (F.lit(100) - F.col("discount"))
    return gross * F.lit(Decimal("0.01"))


def whole_hundred_revenue() -> Column:
    """units_sold * price less (discount div 100) times that, exact with two places.

    The discount only counts in whole hundreds: 0 to 99 change nothing and 100
    makes the row's revenue zero.
    """
    gross = F.col("units_sold") * F.col("price")
    return gross - F.expr("discount div 100") * gross


def fraction(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(column: str) -> Column:
    """Mean of the non-NULL values as a double, from the exact sum."""
    return fraction(F.sum(column), F.count(column))


# Sort rank of the stored season labels: these four first, in this order,
# then every other label by its text, then NULL.
SEASON_ORDER = ["Spring", "Summer", "Autumn", "winter"]


def season_sort_keys(column: str = "seasonality") -> list[Column]:
    """Sort keys placing seasons in SEASON_ORDER, other labels after, NULL last."""
    rank = F.lit(len(SEASON_ORDER) + 1)
    for i, label in reversed(list(enumerate(SEASON_ORDER, start=1))):
        rank = F.when(F.col(column) == label, F.lit(i)).otherwise(rank)
    return [
        F.when(F.col(column).isNull(), F.lit(len(SEASON_ORDER) + 2)).otherwise(rank).asc(),
        F.col(column).asc_nulls_last(),
    ]
