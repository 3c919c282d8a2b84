"""Tables that belong together and change together.

Every write goes to a new version's folder, and one row in the ``published`` table makes
the version visible once all its tables are complete.  Readers see the tables of the last
published version, never a mixture and never the half-written set of a failed run.  A run that
failed is simply repeated; the folder that it left is not read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.runtime import existing_table


class TableSet:
    """The set of Parquet tables kept under ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _newest(self):
        published = existing_table(self.spark, f"{self.path}/published")
        return published.orderBy(F.desc("number")).first() if published is not None else None

    def exists(self, name: str | None = None) -> bool:
        """Whether anything has been published, or the last published version has the table ``name``."""
        newest = self._newest()
        return newest is not None and (name is None or existing_table(self.spark, f"{self.path}/{newest['version']}/{name}") is not None)

    def write(self, tables: dict[str, DataFrame]) -> None:
        """Replace the whole set by ``tables``; they may be made from the set's own tables."""
        newest = self._newest()
        version = f"version-{uuid.uuid4().hex[:12]}"
        for name, table in tables.items():
            table.write.parquet(f"{self.path}/{version}/{name}")
        number = newest["number"] + 1 if newest else 1
        (self.spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(version).alias("version"))
         .coalesce(1).write.mode("append").parquet(f"{self.path}/published"))

    def read(self, name: str) -> DataFrame:
        """A table of the last published version."""
        newest = self._newest()
        if newest is None:
            raise FileNotFoundError(f"no tables have been published at {self.path}")
        return self.spark.read.parquet(f"{self.path}/{newest['version']}/{name}")
