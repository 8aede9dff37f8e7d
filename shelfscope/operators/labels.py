"""One spelling for every label: case, outer white space and Unicode form no longer split a group."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import new_run_folder
from ..sources.tables import write_table

LABEL_COLUMNS = ["category", "region", "weather_condition", "seasonality"]


def common_form(label: str) -> str:
    """What all spellings of a label share."""
    return unicodedata.normalize("NFC", label.strip().lower())


@F.pandas_udf(StringType())
def _common_forms(labels: pd.Series) -> pd.Series:
    return labels.map(common_form)


def respellings(rows: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """(column_name, label, spelling) for every label that is not spelled as most rows of its group.

    Of equally frequent spellings, the first in code-point order is taken. Only
    the distinct labels are normalised.
    """
    pairs = F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(name).alias("label")) for name in columns))
    counts = rows.select(F.inline(pairs)).where("label IS NOT NULL").groupBy("column_name", "label").agg(F.count("*").alias("rows"))
    forms = counts.withColumn("form", _common_forms("label"))
    usual_first = Window.partitionBy("column_name", "form").orderBy(F.desc("rows"), "label")
    spelled = forms.select("column_name", "label", F.first("label").over(usual_first).alias("spelling"))
    return spelled.where("label != spelling")


def harmonize_labels(rows: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """The rows with each label in its group's most frequent spelling; NULL stays NULL.

    The labels to change are few and written first, so that Spark knows their
    size and joins them without a shuffle of the rows.
    """
    changes = write_table(respellings(rows, columns), new_run_folder(rows.sparkSession, "respellings") + "/rows")
    result = rows
    for name in columns:
        own = changes.where(F.col("column_name") == name).select(F.col("label").alias("_label"), F.col("spelling").alias("_spelling"))
        result = result.join(own, F.col(name) == F.col("_label"), "left")
        result = result.withColumn(name, F.coalesce("_spelling", name)).drop("_label", "_spelling")
    return result.select(*rows.columns)
