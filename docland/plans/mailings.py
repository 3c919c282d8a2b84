"""Reports and flat views over the mailing document table.

Mailings are the largest table and one campaign holds about a tenth of them.
Every report first reduces mailings to their latest version with a partial
aggregation on the mailing id (never hot), and only then groups by
campaign; those campaign aggregates are partial too, so the hot campaign
contributes one small row per task to the shuffle instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docland.functions.text import clean_lower
from docland.functions.timestamps import object_id_instant, seconds_between, utc_date
from docland.operators.flatten import flatten
from docland.operators.joins import skew_safe_join
from docland.operators.versions import campaign_current_rows, mailing_latest
from docland.runtime import read_table

EVENT_TYPES = {"delivered": "delivered", "open": "opens", "click": "clicks", "reply": "replies", "bounce": "bounces"}
"""Event types counted by the reports, with the column each count goes to."""


def _mailings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mailing_docs")


def _event_types(events: Column) -> Column:
    """Normalised types of the non-NULL events of a mailing (NULL types dropped)."""
    return F.filter(F.transform(events, lambda e: clean_lower(e.getField("type"))), lambda t: t.isNotNull())


def _count_type(types: Column, wanted: str) -> Column:
    return F.coalesce(F.size(F.filter(types, lambda t: t == F.lit(wanted))), F.lit(0))


def mailing_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every mailing with normalised state text."""
    latest = mailing_latest(_mailings(spark, tables_dir),
                            ["_id", "campaign_id", "contact_id", "state", "sentAt", "updatedAt", "_exported_at"])
    return latest.select("_id", "campaign_id", "contact_id", clean_lower(F.col("state")).alias("state"),
                         "sentAt", "updatedAt")


def mailing_event_counts_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: mailings and delivery/open/click/reply/bounce events of latest versions.

    Each version's event counts are computed before the latest version is
    picked, so the pick shuffles five integers per version, not its events.
    """
    types = _event_types(F.col("events"))
    counted = _mailings(spark, tables_dir).select(
        "_id", "campaign_id", "updatedAt", "_exported_at",
        *[_count_type(types, t).alias(name) for t, name in EVENT_TYPES.items()])
    latest = mailing_latest(counted)
    sums = [F.sum(name).cast("bigint").alias(name) for name in EVENT_TYPES.values()]
    return latest.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n_mailings"), *sums)


FUNNEL_STEPS = {"delivered": "n_delivered", "open": "n_opened", "click": "n_clicked", "reply": "n_replied",
                "bounce": "n_bounced"}
"""Funnel steps: the event type that marks each step and its count column."""


def mailing_daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of sending: sent mailings and how many reached each funnel step.

    Each version is reduced to its send day and five step flags before the
    latest version is picked.
    """
    types = _event_types(F.col("events"))
    flagged = _mailings(spark, tables_dir).select(
        "_id", "updatedAt", "_exported_at", utc_date(F.col("sentAt")).alias("day"),
        *[F.array_contains(types, t).alias(name) for t, name in FUNNEL_STEPS.items()])
    latest = mailing_latest(flagged).where(F.col("day").isNotNull())
    counts = [F.count_if(F.col(name)).alias(name) for name in FUNNEL_STEPS.values()]
    return latest.groupBy("day").agg(F.count(F.lit(1)).alias("n_sent"), *counts)


def mailing_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised failure and bounce reasons with mailings per campaign."""
    latest = mailing_latest(_mailings(spark, tables_dir), ["_id", "campaign_id", "error", "updatedAt", "_exported_at"])
    reasons = latest.select("_id", "campaign_id", clean_lower(F.col("error")).alias("reason")) \
        .where(F.col("reason").isNotNull())
    return reasons.groupBy("campaign_id", "reason").agg(F.count(F.lit(1)).alias("n_mailings"))


def orphan_mailings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign ids of mailings that match no exported campaign document.

    Mailings are aggregated per campaign id first (partial aggregation tames
    the hot campaign), then anti-joined with the distinct campaign ids, so
    the join sees one row per campaign on both sides.
    """
    per_campaign = _mailings(spark, tables_dir).groupBy("campaign_id").agg(
        F.count_distinct("_id").alias("n_mailings"), F.min("sentAt").alias("first_sent"),
        F.max("sentAt").alias("last_sent"))
    campaign_ids = read_table(spark, tables_dir, "campaign_docs").select(F.col("_id").alias("campaign_id")).distinct()
    return per_campaign.join(campaign_ids, "campaign_id", "left_anti")


def mailing_campaign_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest mailing versions joined to the current version of their campaign.

    The join is on the campaign id, whose hot value holds a tenth of the
    mailings. The campaign side has one row per campaign (current versions
    only); AQE broadcasts it when its measured size allows and otherwise
    splits the hot partition (skew join); with adaptive skew handling off the
    join is salted by mailing id instead, so no task receives the whole hot
    campaign.
    """
    latest = mailing_latest(_mailings(spark, tables_dir),
                            ["_id", "campaign_id", "state", "sentAt", "updatedAt", "_exported_at"])
    current = campaign_current_rows(read_table(spark, tables_dir, "campaign_docs")).select(
        F.col("_id").alias("campaign_id"), F.col("name").alias("campaign_name"), "owner_id")
    return skew_safe_join(latest, current, "campaign_id", "left", spread_by="_id").select(
        "_id", "campaign_id", clean_lower(F.col("state")).alias("state"), "sentAt", "campaign_name", "owner_id")


def object_id_creation_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation instant encoded in each mailing id, next to its send time."""
    per_id = _mailings(spark, tables_dir).groupBy("_id").agg(F.max("sentAt").alias("sent_at"))
    created = object_id_instant(F.col("_id"))
    return per_id.select("_id", created.alias("created"), "sent_at",
                         seconds_between(F.col("sent_at"), created).alias("lag_seconds"))


def mailing_state_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How mailings move between states from one version to the next.

    Versions of each mailing are ordered by cursor in one window partitioned
    by mailing id (a single shuffle; ids are never hot). Each version after
    the first gives one transition from the previous version's state to its
    own, states trimmed and lower-cased; exact repeats of a version share its
    cursor and are not transitions. One row per (from_state, to_state) with
    the number of transitions and of distinct mailings making them.
    """
    versions = _mailings(spark, tables_dir).select("_id", "updatedAt", clean_lower(F.col("state")).alias("state"))
    order = Window.partitionBy("_id").orderBy("updatedAt")
    paired = versions.select("_id", "updatedAt", F.col("state").alias("to_state"),
                             F.lag("state").over(order).alias("from_state"),
                             F.lag("updatedAt").over(order).alias("previous_cursor"))
    steps = paired.where(F.col("previous_cursor").isNotNull() & (F.col("previous_cursor") != F.col("updatedAt")))
    return steps.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("n_transitions"),
                                                       F.count_distinct("_id").alias("n_mailings"))


LATE_AFTER_SECONDS = 86_400
"""A version exported more than this long after its cursor counts as late."""


def mailing_export_lateness_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC export day: versions exported, how many arrived late, and how late.

    Lateness is the export time minus the version's cursor, in seconds. The
    median and 99th percentile come from a quantile sketch (rank error about
    1/10,000 of the day's rows); the count of late versions and the maximum
    are exact. This sizes the event-time watermark of the mailing streams.
    """
    lateness = (F.unix_micros("_exported_at") - F.unix_micros("updatedAt")) / F.lit(1e6)
    versions = _mailings(spark, tables_dir).select(utc_date(F.col("_exported_at")).alias("export_day"),
                                                   lateness.alias("lateness"))
    quantiles = F.percentile_approx("lateness", F.array(F.lit(0.5), F.lit(0.99)), 10_000)
    return (versions.groupBy("export_day")
            .agg(F.count(F.lit(1)).alias("n_versions"),
                 F.count_if(F.col("lateness") > LATE_AFTER_SECONDS).alias("n_late"),
                 quantiles.alias("q"), F.max("lateness").alias("max_lateness_seconds"))
            .select("export_day", "n_versions", "n_late", F.col("q")[0].alias("p50_lateness_seconds"),
                    F.col("q")[1].alias("p99_lateness_seconds"), "max_lateness_seconds"))


def headers_json_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mailing headers JSON flattened into columns for every mailing row."""
    return flatten(_mailings(spark, tables_dir).select("_id", "updatedAt", "headers"))


def mailing_flatten_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mailing document flattened (events exploded, headers parsed)."""
    return flatten(_mailings(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

_LATEST_MAILINGS = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC, _exported_at DESC) AS rn
               FROM mailing_docs) WHERE rn = 1
"""

MAILING_LATEST_STATE_SQL = f"""
SELECT _id, campaign_id, contact_id, lower(trim(state)) AS state, sentAt, updatedAt FROM ({_LATEST_MAILINGS})
"""


def _typed_count(name: str, wanted: str) -> str:
    return (f"CAST(sum(coalesce(len(list_filter(events, lambda x: lower(trim(x.type)) = '{wanted}')), 0)) "
            f"AS BIGINT) AS {name}")


MAILING_EVENT_COUNTS_BY_CAMPAIGN_SQL = f"""
SELECT campaign_id, count(*) AS n_mailings,
       {", ".join(_typed_count(name, t) for t, name in EVENT_TYPES.items())}
FROM ({_LATEST_MAILINGS}) GROUP BY campaign_id
"""

MAILING_DAILY_FUNNEL_SQL = f"""
WITH s AS (SELECT CAST(sentAt AT TIME ZONE 'UTC' AS DATE) AS day,
                  list_transform(events, lambda x: lower(trim(x.type))) AS types
           FROM ({_LATEST_MAILINGS}) WHERE sentAt IS NOT NULL)
SELECT day, count(*) AS n_sent,
       count(*) FILTER (WHERE list_contains(types, 'delivered')) AS n_delivered,
       count(*) FILTER (WHERE list_contains(types, 'open')) AS n_opened,
       count(*) FILTER (WHERE list_contains(types, 'click')) AS n_clicked,
       count(*) FILTER (WHERE list_contains(types, 'reply')) AS n_replied,
       count(*) FILTER (WHERE list_contains(types, 'bounce')) AS n_bounced
FROM s GROUP BY day
"""

MAILING_ERROR_SUMMARY_SQL = f"""
SELECT campaign_id, lower(trim(error)) AS reason, count(*) AS n_mailings
FROM ({_LATEST_MAILINGS}) WHERE error IS NOT NULL GROUP BY 1, 2
"""

ORPHAN_MAILINGS_SQL = """
SELECT campaign_id, count(DISTINCT _id) AS n_mailings, min(sentAt) AS first_sent, max(sentAt) AS last_sent
FROM mailing_docs
WHERE campaign_id NOT IN (SELECT _id FROM campaign_docs WHERE _id IS NOT NULL)
GROUP BY campaign_id
"""

MAILING_CAMPAIGN_ENRICH_SQL = f"""
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST,
                                                         _exported_at DESC NULLS LAST, name ASC NULLS FIRST,
                                                 owner.id ASC NULLS FIRST, archived ASC NULLS FIRST) AS rn
                            FROM campaign_docs) WHERE rn = 1)
SELECT m._id, m.campaign_id, lower(trim(m.state)) AS state, m.sentAt, c.name AS campaign_name, c.owner.id AS owner_id
FROM ({_LATEST_MAILINGS}) m LEFT JOIN cur c ON c._id = m.campaign_id
"""

OBJECT_ID_CREATION_TIME_SQL = """
WITH m AS (SELECT _id, max(sentAt) AS sent_at FROM mailing_docs GROUP BY _id),
     c AS (SELECT _id, sent_at,
                  CASE WHEN regexp_full_match(_id, '[0-9a-fA-F]{24}')
                       THEN to_timestamp(CAST(('0x' || substr(_id, 1, 8)) AS BIGINT)) END AS created
           FROM m)
SELECT _id, created, sent_at,
       CAST(floor((epoch_us(sent_at) - epoch_us(created)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM c
"""

HEADERS_JSON_PARSE_SQL = """
SELECT _id, updatedAt, json_extract_string(headers, '$.list') AS headers_list,
       json_extract_string(headers, '$.msgId') AS headers_msgId,
       CAST(json_extract(headers, '$.thread.depth') AS BIGINT) AS headers_thread_depth,
       json_extract_string(headers, '$.thread.root') AS headers_thread_root,
       CAST(json_extract(headers, '$."x-prio"') AS BIGINT) AS headers_x_prio
FROM mailing_docs
"""

MAILING_EVENTS_HOURLY_SQL = """
WITH e AS (SELECT DISTINCT _id, lower(trim(ev.type)) AS event_type, ev.at AS event_at
           FROM (SELECT _id, unnest(events) AS ev FROM mailing_docs))
SELECT to_timestamp(floor(epoch(event_at) / 3600) * 3600) AS window_start, event_type, count(*) AS n_events
FROM e WHERE event_type IS NOT NULL AND event_at IS NOT NULL GROUP BY 1, 2
"""
