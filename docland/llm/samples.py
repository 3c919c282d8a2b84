"""Bounded samples of rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_of(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most ``most`` of the rows, chosen by a hash of their id, small enough to broadcast."""
    return F.broadcast(rows.orderBy(F.xxhash64(id_col), id_col).limit(most))
