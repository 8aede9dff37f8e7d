"""Tables written between steps, so that no step is computed twice and lost executors cost little."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfscope.session import new_run_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder under the cluster's shared folder and read it back."""
    path = f"{new_run_folder(frame.sparkSession, name)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
