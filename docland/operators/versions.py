"""Latest version per document id, current-state tables and merges.

A document id can appear with several versions (later cursor) and as exact
repeats. The latest version is picked with one aggregation per id: the
ordering key and the payload travel together in a struct, so the plan is a
single shuffle on the id with a partial aggregation before it, and a hot id
costs one struct per task rather than all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LONG_MAX = 9223372036854775807


def _newest_first(ts: Column) -> Column:
    """Sort key for 'greatest instant first, NULL oldest' under ascending order."""
    return F.coalesce(-F.unix_micros(ts), F.lit(_LONG_MAX))


def recency_key(cursor: str = "updatedAt", exported: str | None = "_exported_at",
                tie: str | None = None) -> list[Column]:
    """Ascending sort key that puts the newest version first.

    Newest means: greatest cursor (NULL older than any value), then greatest
    export time, then the smallest ``tie`` text by code point. Rows still
    tied are ordered by their payload columns, smallest first (NULL
    smallest), so the pick never depends on row order.
    """
    key = [_newest_first(F.col(cursor))]
    if exported:
        key.append(_newest_first(F.col(exported)))
    if tie:
        key.append(F.col(tie))
    return key


def latest_per_key(df: DataFrame, key: str, order: list[Column], columns: list[str] | None = None) -> DataFrame:
    """The newest row of each ``key`` under ``order`` (ascending, first wins).

    ``columns`` lists the payload to keep (default: all columns).
    """
    columns = columns or df.columns
    ordered = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)],
                       *[F.col(c).alias(f"_v_{c}") for c in columns if c != key])
    # Few keys have several versions, so combining them before the shuffle would only add a sort.
    best = df.repartition(key).groupBy(key).agg(F.min(ordered).alias("_best"))
    return best.select(F.col(key), *[F.col(f"_best._v_{c}").alias(c) for c in columns if c != key]).select(*columns)


def version_counts(df: DataFrame, key: str, cursor: str) -> DataFrame:
    """Distinct cursor values per key, NULL counting as one value."""
    return df.groupBy(key).agg(
        (F.count_distinct(F.col(cursor)) + F.max(F.col(cursor).isNull().cast("int"))).alias("n_versions"))


def campaign_current_rows(campaigns: DataFrame) -> DataFrame:
    """Latest version of each campaign (cursor, then export time, then name)."""
    shaped = campaigns.select("_id", "updatedAt", "_exported_at", "name",
                              F.col("owner.id").alias("owner_id"), "archived")
    return latest_per_key(shaped, "_id", recency_key(tie="name"))


def campaign_current_state(campaigns: DataFrame) -> DataFrame:
    """Current-state table: one row per campaign id with its version count.

    Both figures come out of one aggregation, so the table is read and
    shuffled once.
    """
    ordered = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(recency_key(tie="name"))],
                       F.col("updatedAt").alias("updatedAt"), F.col("_exported_at").alias("_exported_at"),
                       F.col("name").alias("name"), F.col("owner.id").alias("owner_id"),
                       F.col("archived").alias("archived"))
    best = campaigns.groupBy("_id").agg(
        F.min(ordered).alias("_best"),
        (F.count_distinct("updatedAt") + F.max(F.col("updatedAt").isNull().cast("int"))).alias("n_versions"))
    return best.select("_id", "_best.updatedAt", "_best._exported_at", "_best.name", "_best.owner_id",
                       "_best.archived", F.col("n_versions").cast("bigint"))


def merge_current(target: DataFrame, incoming: DataFrame, key: str = "_id",
                  order: list[Column] | None = None) -> DataFrame:
    """Upsert ``incoming`` rows into a current-state ``target`` (same columns).

    The newest incoming version of each key is compared with the target row:
    a key absent from the target is inserted, a newer version replaces the
    row, an older or equal one changes nothing, and no target row is deleted.

    Only target rows whose key arrives in the increment take part in the
    comparison; the others pass through an anti join on the incoming keys,
    which AQE turns into a broadcast when the key list is measured small, so
    the bulk of the target is not shuffled.
    """
    order = order or recency_key(tie="name")
    columns = target.columns
    newest_in = latest_per_key(incoming.select(*columns), key, order)
    keys = newest_in.select(key)
    untouched = target.join(keys, key, "left_anti").select(*columns)
    touched = target.join(keys, key, "left_semi").select(*columns, F.lit(1).alias("_side"))
    # Rows tied on the order are settled by their payload, as in the
    # current-state table, so merging equals rebuilding from all versions.
    compared = latest_per_key(touched.unionByName(newest_in.select(*columns, F.lit(0).alias("_side"))), key, order,
                              columns + ["_side"]).drop("_side")
    return untouched.unionByName(compared)


def mailing_latest(mailings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of each mailing: greatest cursor, then greatest export time."""
    return latest_per_key(mailings, "_id", recency_key(), columns)


def one_per_instant(df: DataFrame, order: list[Column], key: str = "_id", cursor: str = "updatedAt") -> DataFrame:
    """Versions with a cursor, one for each key and instant: the first under ``order`` (ascending).

    Rows that ``order`` leaves tied are settled by their JSON text, so the pick never depends on row order.
    """
    ranked = F.struct(*(o.alias(f"_k{i}") for i, o in enumerate(order)), F.to_json(F.struct("*")).alias("_text"))
    rest = [c for c in df.columns if c not in (key, cursor)]
    return (df.where(F.col(cursor).isNotNull()).select(key, cursor, ranked.alias("_order"), F.struct(*rest).alias("_row"))
            .groupBy(key, cursor).agg(F.min_by("_row", "_order").alias("_row")).select(key, cursor, "_row.*"))
