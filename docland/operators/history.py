"""Histories: periods of equal values, and what was known at a moment.

Both need the row before another one in time.  A plain window over a key would put all
its rows into one task, so a key's time is cut into days: windows stay within a day, and
each day hands the last value that it knows on to the next ones as a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docland.functions.timestamps import utc_date


def _day(at: str) -> Column:
    return F.unix_date(utc_date(F.col(at)))


def carry_last(rows: DataFrame, key: str, order: Column, stretch: Column, value: Column, name: str,
               inclusive: bool = False) -> DataFrame:
    """``rows`` with ``name``: the key's last non-NULL ``value`` in ``order`` before each row, or at it if ``inclusive``.

    ``stretch`` cuts a key's rows into parts that follow each other in ``order``.
    """
    cut = rows.select("*", order.alias("_order"), stretch.alias("_stretch"), value.alias("_value"))
    within = Window.partitionBy(key, "_stretch").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    earlier = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("_value").isNotNull(), F.col("_order"))
    handed_on = (cut.groupBy(key, "_stretch").agg(F.max_by("_value", known).alias("_last"))
                 .select(key, "_stretch", F.last("_last", ignorenulls=True).over(earlier).alias("_earlier")))
    found = F.coalesce(F.last("_value", ignorenulls=True).over(within), F.col("_earlier"))
    return cut.join(handed_on, [key, "_stretch"]).select(*rows.columns, found.alias(name))


def periods(versions: DataFrame, key: str, at: str, columns: list[str]) -> DataFrame:
    """One row for each run of neighbouring versions that agree in ``columns``.

    ``versions`` has at most one row for each key and instant ``at``, neither NULL.  Returns the
    key, ``valid_from`` (the first version's instant), ``valid_to`` (the start of the key's
    next period, NULL for the last) and the columns.  NULL equals NULL, and a value that
    returns later starts a new period.
    """
    state = F.struct(*columns)
    known = carry_last(versions.select(key, at, *columns), key, F.col(at), _day(at), state, "_before")
    starts = known.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state)).drop("_before")
    backwards = -F.unix_micros(F.col(at))
    return (carry_last(starts, key, backwards, -_day(at), F.col(at), "valid_to")
            .select(key, F.col(at).alias("valid_from"), "valid_to", *columns))


def as_of(rows: DataFrame, history: DataFrame, key: str, at: str, since: str, columns: list[str]) -> DataFrame:
    """``rows`` with the ``columns`` of the key's last ``history`` row whose ``since`` isn't after ``at``.

    Every row is returned once.  The columns are NULL where the key or ``at`` is NULL, unknown to
    the history, or before its beginning.  The history has at most one row for each
    key and instant.
    """
    row_type, found_type = rows.schema, history.select(*columns).schema
    datable = F.col(key).isNotNull() & F.col(at).isNotNull()
    asked = rows.where(datable).select(key, F.col(at).alias("_at"), F.lit(1).alias("_side"), F.struct(*rows.columns).alias("_row"),
                                       F.lit(None).cast(found_type).alias("_known"))
    known = history.select(key, F.col(since).alias("_at"), F.lit(0).alias("_side"), F.lit(None).cast(row_type).alias("_row"),
                           F.struct(*columns).alias("_known"))
    # At the same instant the history comes first.
    found = carry_last(asked.unionByName(known), key, F.struct("_at", "_side"), _day("_at"), F.col("_known"), "_found", inclusive=True)
    undated = rows.where(~datable).select(*rows.columns, *(F.lit(None).cast(f.dataType).alias(f.name) for f in found_type))
    return (found.where("_side = 1").select(*(F.col("_row")[c].alias(c) for c in rows.columns), *(F.col("_found")[c].alias(c) for c in columns))
            .unionByName(undated))
