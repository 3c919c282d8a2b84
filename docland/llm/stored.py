"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docland.runtime import new_run_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Every executor reaches that folder, so later reads survive the loss of the
    executor that computed a part.  The files stay for as long as results that
    read them may be used; the folder's owner clears old runs.
    """
    path = new_run_dir(table.sparkSession, name)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
