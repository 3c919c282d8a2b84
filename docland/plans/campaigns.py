"""Reports and flat views over the campaign document table.

Each function takes the Spark session and the folder holding the tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.functions.text import clean_lower, clean_lower_nfc
from docland.functions.timestamps import seconds_between
from docland.operators.changes import version_changes
from docland.operators.flatten import explode_rows, flatten, flatten_struct
from docland.operators.joins import skew_safe_join
from docland.operators.versions import (
    campaign_current_rows,
    latest_per_key,
    merge_current,
    one_per_instant,
    recency_key,
)
from docland.operators.versions import campaign_current_state as current_state
from docland.runtime import new_run_dir, read_table
from docland.sources.control import latest_mark_micros, mark_literal

MERGE_CUTOFF = "2025-06-15 00:00:00"
"""Export instant (UTC) separating the built current-state table from late arrivals."""


def _campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "campaign_docs")


def _utc(text: str):
    return F.to_timestamp(F.lit(text + "Z"), "yyyy-MM-dd HH:mm:ssX")


def campaign_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each campaign id with its number of distinct versions."""
    return current_state(_campaigns(spark, tables_dir))


def campaign_current_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert versions exported after the cutoff into the current-state table built before it.

    The target is written to the run folder first, then the merged table is
    written as its next version and read back.
    """
    campaigns = _campaigns(spark, tables_dir)
    cutoff = _utc(MERGE_CUTOFF)
    run = new_run_dir(spark, "campaign_current_merge")
    campaign_current_rows(campaigns.where(F.col("_exported_at") < cutoff)).write.parquet(f"{run}/current/v1")
    target = spark.read.parquet(f"{run}/current/v1")
    incoming = campaigns.where(F.col("_exported_at") >= cutoff).select(
        "_id", "updatedAt", "_exported_at", "name", F.col("owner.id").alias("owner_id"), "archived")
    merge_current(target, incoming).write.parquet(f"{run}/current/v2")
    return spark.read.parquet(f"{run}/current/v2")


def campaign_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit log: each column that a campaign version changed, from what and to what.

    A version exported late takes its place by its cursor.  Of versions with one cursor, the one
    that the current state would choose counts.
    """
    order = [*recency_key(tie="name"), F.col("owner.id"), F.col("archived")]
    versions = one_per_instant(_campaigns(spark, tables_dir), order).drop("_exported_at")
    return version_changes(versions, "_id", "updatedAt").select(
        "_id", "updatedAt", "field", "previous_updatedAt", "old_value", "new_value")


def campaign_step_channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps and campaigns per normalised channel over current campaign versions.

    Versions carry only their steps' channels (NULL elements removed) into
    the latest-version pick, not the steps with their bodies.
    """
    channels = F.transform(F.filter("steps", lambda s: s.isNotNull()), lambda s: s.getField("channel"))
    current = _current_with(spark, tables_dir, [channels.alias("channels")])
    steps = current.select("_id", F.explode("channels").alias("channel"))
    return (steps.select("_id", clean_lower(F.col("channel")).alias("channel"))
            .groupBy("channel")
            .agg(F.count(F.lit(1)).alias("n_steps"), F.count_distinct("_id").alias("n_campaigns")))


def _current_with(spark: SparkSession, tables_dir: str, extra: list) -> DataFrame:
    """Current campaign versions (as in the current-state table) with extra payload columns."""
    campaigns = _campaigns(spark, tables_dir)
    shaped = campaigns.select("_id", "updatedAt", "_exported_at", "name",
                              F.col("owner.id").alias("owner_id"), "archived", *extra)
    return latest_per_key(shaped, "_id", recency_key(tie="name"))


def late_campaign_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions exported after the stored mark but carrying an older cursor."""
    marks = read_table(spark, tables_dir, "last_processed_date")
    mark = latest_mark_micros(marks, "campaign")
    campaigns = _campaigns(spark, tables_dir)
    if mark is None:
        return campaigns.select("_id", "updatedAt", "_exported_at").limit(0).withColumn(
            "lateness_seconds", F.lit(None).cast("bigint")).withColumn("copies", F.lit(None).cast("bigint"))
    m = mark_literal(mark)
    late = campaigns.where((F.col("updatedAt") < m) & (F.col("_exported_at") >= m))
    return (late.groupBy("_id", "updatedAt", "_exported_at")
            .agg(F.count(F.lit(1)).alias("copies"))
            .select("_id", "updatedAt", "_exported_at",
                    seconds_between(F.col("_exported_at"), F.col("updatedAt")).alias("lateness_seconds"), "copies"))


def sibling_array_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows each campaign row will produce: product of its sibling array lengths."""
    campaigns = _campaigns(spark, tables_dir)
    days = F.get_json_object(F.col("settings"), "$.window.days")
    n_days = F.coalesce(F.json_array_length(days), F.lit(0))
    n_tags = F.coalesce(F.size("tags"), F.lit(0))
    n_steps = F.coalesce(F.size("steps"), F.lit(0))
    return campaigns.select(
        "_id", "updatedAt",
        n_tags.cast("int").alias("n_tags"), n_steps.cast("int").alias("n_steps"), n_days.cast("int").alias("n_days"),
        (F.greatest(n_tags, F.lit(1)).cast("bigint") * F.greatest(n_steps, F.lit(1))
         * F.greatest(n_days, F.lit(1))).alias("fanout"))


def campaign_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current campaigns per tag, tags normalised (NFC, trimmed, lower-cased).

    Unicode composition has no Spark built-in, so it runs in Python, but only
    over the distinct raw tag texts (the tag vocabulary), never per tag row;
    the normalised vocabulary is joined back (broadcast by AQE when small; a
    popular tag is a hot join key, handled by the skew-safe join).
    """
    current = _current_with(spark, tables_dir, ["tags"])
    tags = current.select("_id", F.explode("tags").alias("raw")).where(F.col("raw").isNotNull())
    vocabulary = tags.select("raw").distinct().select("raw", clean_lower_nfc(F.col("raw")).alias("tag"))
    normal = skew_safe_join(tags, vocabulary, "raw", "inner", spread_by="_id").where(F.col("tag") != "")
    return normal.groupBy("tag").agg(F.count_distinct("_id").alias("n_campaigns"))


def campaign_owner_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner struct replaced by one column per leaf field."""
    df = _campaigns(spark, tables_dir).select("_id", "updatedAt", "owner")
    df = flatten_struct(df, "owner")
    return flatten_struct(df, "owner_geo")


def campaign_tags_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag element; no tags gives one NULL row."""
    return explode_rows(_campaigns(spark, tables_dir).select("_id", "updatedAt", "tags"), "tags")


def campaign_steps_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per sequence step, step fields as columns."""
    df = explode_rows(_campaigns(spark, tables_dir).select("_id", "updatedAt", "steps"), "steps")
    return flatten_struct(df, "steps")


def campaign_tags_to_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags spread over four fixed columns instead of rows."""
    df = _campaigns(spark, tables_dir).select("_id", "updatedAt", "tags")
    return flatten(df, spread=["tags"], json_schemas={}, infer_missing=False)


def campaign_flatten_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every campaign version flattened until no struct, array or JSON text is left."""
    return flatten(_campaigns(spark, tables_dir))


def deleted_at_source(exports: DataFrame, listings: DataFrame) -> DataFrame:
    """Exported documents that the newest full id listing lacks, though it was taken after their last export.

    Incremental loads never see deletes, so this check runs beside them.
    ``exports`` has ``_id`` and ``_exported_at``, ``listings`` has ``_id`` and
    ``listed_at``. ``missing_since`` is the first listing without the document.
    """
    taken = [r[0] for r in listings.select(F.unix_micros("listed_at")).distinct().collect()]  # one per listing
    moments = F.array(*[F.timestamp_micros(F.lit(t)) for t in sorted(taken)]).cast("array<timestamp>")
    exported = exports.groupBy("_id").agg(F.max("_exported_at").alias("last_exported_at"))
    listed = listings.groupBy("_id").agg(F.max("listed_at").alias("last_listed_at"))
    last_seen = F.greatest("last_exported_at", "last_listed_at")
    missing = exported.join(listed, "_id", "left").select(
        "_id", "last_exported_at", "last_listed_at",
        F.array_min(F.filter(moments, lambda t: t > last_seen)).alias("missing_since"))
    return missing.where(F.col("missing_since").isNotNull())


def source_delete_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported campaigns that were deleted at the source, so that their landed rows can be retired."""
    return deleted_at_source(_campaigns(spark, tables_dir), read_table(spark, tables_dir, "campaign_id_listings"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests to check the queries above on real tables.
# ---------------------------------------------------------------------------

_CURRENT_RANKED = """
SELECT *, owner.id AS owner_id,
       row_number() OVER (PARTITION BY _id
                          ORDER BY updatedAt DESC NULLS LAST, _exported_at DESC NULLS LAST, name ASC NULLS FIRST,
                                                 owner.id ASC NULLS FIRST, archived ASC NULLS FIRST) AS rn
FROM campaign_docs
"""

CAMPAIGN_CURRENT_STATE_SQL = f"""
WITH ranked AS ({_CURRENT_RANKED}),
     counts AS (SELECT _id, count(DISTINCT updatedAt) + max(CASE WHEN updatedAt IS NULL THEN 1 ELSE 0 END) AS n
                FROM campaign_docs GROUP BY _id)
SELECT r._id, r.updatedAt, r._exported_at, r.name, r.owner_id, r.archived, c.n AS n_versions
FROM ranked r JOIN counts c ON c._id = r._id
WHERE r.rn = 1
"""

CAMPAIGN_CURRENT_ROWS_SQL = f"""
SELECT _id, updatedAt, _exported_at, name, owner_id, archived FROM ({_CURRENT_RANKED}) WHERE rn = 1
"""

CAMPAIGN_STEP_CHANNEL_MIX_SQL = f"""
WITH cur AS (SELECT * FROM ({_CURRENT_RANKED}) WHERE rn = 1),
     s AS (SELECT _id, unnest(steps) AS st FROM cur)
SELECT lower(trim(st.channel)) AS channel, count(*) AS n_steps, count(DISTINCT _id) AS n_campaigns
FROM s WHERE st IS NOT NULL GROUP BY 1
"""

LATE_CAMPAIGN_VERSIONS_SQL = """
WITH m AS (SELECT date_trunc('second', max(last_processed_datetime)) AS m
           FROM last_processed_date WHERE table_name = 'campaign')
SELECT _id, updatedAt, _exported_at,
       CAST(floor((epoch_us(_exported_at) - epoch_us(updatedAt)) / 1000000.0) AS BIGINT) AS lateness_seconds,
       count(*) AS copies
FROM campaign_docs, m
WHERE updatedAt < m.m AND _exported_at >= m.m
GROUP BY _id, updatedAt, _exported_at
"""

SIBLING_ARRAY_FANOUT_SQL = """
SELECT _id, updatedAt, n_tags, n_steps, n_days,
       CAST(greatest(n_tags, 1) AS BIGINT) * greatest(n_steps, 1) * greatest(n_days, 1) AS fanout
FROM (SELECT _id, updatedAt,
             CAST(coalesce(len(tags), 0) AS INTEGER) AS n_tags, CAST(coalesce(len(steps), 0) AS INTEGER) AS n_steps,
             CAST(coalesce(json_array_length(settings, '$.window.days'), 0) AS INTEGER) AS n_days
      FROM campaign_docs)
"""

CAMPAIGN_TAG_COUNTS_SQL = f"""
WITH cur AS (SELECT * FROM ({_CURRENT_RANKED}) WHERE rn = 1),
     t AS (SELECT _id, lower(trim(nfc_normalize(unnest(tags)))) AS tag FROM cur)
SELECT tag, count(DISTINCT _id) AS n_campaigns FROM t WHERE tag IS NOT NULL AND tag <> '' GROUP BY tag
"""

CAMPAIGN_OWNER_FLATTEN_SQL = """
SELECT _id, updatedAt, owner.id AS owner_id, owner.email AS owner_email, owner.name AS owner_name,
       owner.geo.city AS owner_geo_city, owner.geo.country AS owner_geo_country
FROM campaign_docs
"""

CAMPAIGN_TAGS_EXPLODE_SQL = """
SELECT _id, updatedAt, unnest(CASE WHEN coalesce(len(tags), 0) = 0 THEN [NULL]::VARCHAR[] ELSE tags END) AS tags
FROM campaign_docs
"""

CAMPAIGN_STEPS_EXPLODE_SQL = """
WITH s AS (SELECT _id, updatedAt, unnest(CASE WHEN coalesce(len(steps), 0) = 0 THEN [NULL] ELSE steps END) AS st
           FROM campaign_docs)
SELECT _id, updatedAt, st.n AS steps_n, st.channel AS steps_channel, st.delay_days AS steps_delay_days,
       st.template_id AS steps_template_id, st.body AS steps_body
FROM s
"""

CAMPAIGN_TAGS_TO_SLOTS_SQL = """
SELECT _id, updatedAt, tags[1] AS tags_other_1, tags[2] AS tags_other_2, tags[3] AS tags_other_3,
       tags[4] AS tags_other_4
FROM campaign_docs
"""

SOURCE_DELETE_DETECTION_SQL = """
WITH exported AS (SELECT _id, max(_exported_at) AS last_exported_at FROM campaign_docs GROUP BY _id),
     listed AS (SELECT _id, max(listed_at) AS last_listed_at FROM campaign_id_listings GROUP BY _id),
     newest AS (SELECT max(listed_at) AS taken FROM campaign_id_listings),
     gone AS (SELECT * FROM exported LEFT JOIN listed USING (_id), newest
              WHERE last_exported_at < taken AND (last_listed_at IS NULL OR last_listed_at < taken))
SELECT gone._id, last_exported_at, last_listed_at, min(l.listed_at) AS missing_since
FROM gone JOIN campaign_id_listings l
  ON l.listed_at > last_exported_at AND (last_listed_at IS NULL OR l.listed_at > last_listed_at)
GROUP BY ALL
"""
