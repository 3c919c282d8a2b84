"""Dimension tables with number keys of their own, which later loads keep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docland.runtime import stored

UNKNOWN = 0
"""Key of the row that stands for a missing or unknown member."""

NUMBERED_TOGETHER = 1_000_000
"""About how many new members one task numbers."""


def _numbered(new: DataFrame, id_col: str, key_col: str, last: int) -> DataFrame:
    """``new`` members numbered from ``last + 1`` without gaps, in parts that need no common sort."""
    parts = new.count() // NUMBERED_TOGETHER + 1
    rows = new.withColumn("_part", F.pmod(F.xxhash64(id_col), F.lit(parts)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    starts = rows.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(id_col))
    return (rows.withColumn("_place", place).join(starts, "_part")
            .select((F.lit(last) + F.col("_start") + F.col("_place")).cast("long").alias(key_col), *new.columns))


def dimension(members: DataFrame, id_col: str, key_col: str, known: DataFrame | None = None) -> DataFrame:
    """``members``, one row for each id, with a ``key_col`` above 0, and a row of NULLs with key 0.

    ``known`` is the dimension as an earlier load left it, with the same columns.  Its members keep
    their keys and take their new values; those that ``members`` lacks stay as they were.
    Members with a NULL id are left to the unknown row.
    """
    members = stored(members.where(F.col(id_col).isNotNull()), "members")
    unknown = members.sparkSession.range(1).select(
        F.lit(UNKNOWN).cast("long").alias(key_col), *(F.lit(None).cast(f.dataType).alias(f.name) for f in members.schema.fields))
    if known is None:
        return _numbered(members, id_col, key_col, UNKNOWN).unionByName(unknown)
    known = known.where(F.col(key_col) != UNKNOWN)
    keys = known.select(id_col, key_col)
    new = members.join(keys, id_col, "left_anti").select(*members.columns)
    last = known.agg(F.max(key_col)).first()[0] or UNKNOWN
    return (members.join(keys, id_col).select(key_col, *members.columns)
            .unionByName(known.join(members.select(id_col), id_col, "left_anti").select(key_col, *members.columns))
            .unionByName(_numbered(new, id_col, key_col, last)).unionByName(unknown))


def key_of(found: str) -> Column:
    """The key that a left join found in a dimension, or the unknown row's."""
    return F.coalesce(F.col(found), F.lit(UNKNOWN).cast("long"))
