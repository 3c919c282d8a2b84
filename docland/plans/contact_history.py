"""What contacts were, and when: current state, history, and mailings by the state at sending.

Contacts are exported as one document each and as further versions, older or newer.  A
version's cursor is text in several forms; it is read as an instant once, here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.functions.text import clean_lower
from docland.operators.history import as_of, periods
from docland.operators.joins import skew_safe_join
from docland.operators.versions import latest_per_key, mailing_latest, recency_key
from docland.plans.contacts import CONTACT_CURSOR_SQL, exported_cursor
from docland.runtime import read_table

ATTRIBUTES = ["owner_id", "company", "title", "stage", "optedOut"]


def contact_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported version of every contact: ``id, cursor, _from_documents, _exported_at`` and the attributes."""
    def shaped(table: str, exported: Column, from_documents: bool) -> DataFrame:
        return read_table(spark, tables_dir, table).select(
            "id", exported_cursor(F.col("updatedAt")).alias("cursor"), F.lit(from_documents).alias("_from_documents"),
            exported.alias("_exported_at"), *ATTRIBUTES)

    return (shaped("contact_docs", F.lit(None).cast("timestamp"), True)
            .unionByName(shaped("contact_changes", F.col("_exported_at"), False)))


def _newest_first() -> list[Column]:
    cursor, exported = recency_key("cursor")
    return [cursor, F.col("_from_documents"), exported]


def contact_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each contact: its version with the greatest cursor.

    Versions tied on the cursor are settled by change over document, export time and
    attributes, so the result doesn't depend on the order of rows.
    """
    return latest_per_key(contact_versions(spark, tables_dir), "id", _newest_first(), ["id", "cursor", *ATTRIBUTES])


def contact_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period in which each combination of owner, stage and opt-out of a contact was in force."""
    dated = contact_versions(spark, tables_dir).where("cursor IS NOT NULL")
    # Of versions with one cursor, the one that the current state would choose.
    ordered = F.struct(*(c.alias(f"_k{i}") for i, c in enumerate(_newest_first())), *ATTRIBUTES)
    versions = dated.groupBy("id", "cursor").agg(F.min(ordered).alias("_best")).select(
        "id", "cursor", "_best.owner_id", clean_lower(F.col("_best.stage")).alias("stage"), "_best.optedOut")
    return periods(versions, "id", "cursor", ["owner_id", "stage", "optedOut"])


def mailing_contact_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sent mailing with the owner and stage that its contact had when it was sent."""
    sent = (mailing_latest(read_table(spark, tables_dir, "mailing_docs"), ["_id", "contact_id", "sentAt"])
            .where("sentAt IS NOT NULL"))
    history = contact_attribute_history(spark, tables_dir).withColumnRenamed("id", "contact_id")
    return as_of(sent, history, "contact_id", "sentAt", "valid_from", ["owner_id", "stage", "valid_from"])


def mailings_after_unsubscribe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mailings sent to contacts after their first unsubscribe event, in whatever campaign that was."""
    latest = mailing_latest(read_table(spark, tables_dir, "mailing_docs"), ["_id", "contact_id", "campaign_id", "sentAt", "events"]) \
        .where("contact_id IS NOT NULL")
    left = F.array_min(F.transform(F.filter("events", lambda e: clean_lower(e["type"]) == "unsubscribe"), lambda e: e["at"]))
    first = latest.select("contact_id", left.alias("at")).groupBy("contact_id").agg(F.min("at").alias("unsubscribed_at")) \
        .where("unsubscribed_at IS NOT NULL")
    return (skew_safe_join(latest.drop("events"), first, "contact_id", "inner", "_id").where("sentAt > unsubscribed_at")
            .select("_id", "contact_id", "campaign_id", "sentAt", "unsubscribed_at"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

_ATTRIBUTES_SQL = ", ".join(ATTRIBUTES)

_VERSIONS_SQL = f"""
v AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY cursor DESC NULLS LAST, from_documents, exported DESC NULLS LAST,
                                   {", ".join(f"{a} NULLS FIRST" for a in ATTRIBUTES)}) AS newest
      FROM (SELECT id, {CONTACT_CURSOR_SQL} AS cursor, true AS from_documents, NULL::TIMESTAMPTZ AS exported, {_ATTRIBUTES_SQL}
            FROM contact_docs
            UNION ALL SELECT id, {CONTACT_CURSOR_SQL}, false, _exported_at, {_ATTRIBUTES_SQL} FROM contact_changes))
"""

CONTACT_CURRENT_STATE_SQL = f"WITH {_VERSIONS_SQL} SELECT id, cursor, {_ATTRIBUTES_SQL} FROM v WHERE newest = 1"

_HISTORY_SQL = rf"""
{_VERSIONS_SQL},
one AS (SELECT id, cursor, owner_id, lower(regexp_replace(stage, '^[\s\x{{A0}}]+|[\s\x{{A0}}]+$', '', 'g')) AS stage, optedOut
        FROM v WHERE cursor IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id, cursor ORDER BY newest) = 1),
begun AS (SELECT * FROM one
          WINDOW w AS (PARTITION BY id ORDER BY cursor)
          QUALIFY row_number() OVER w = 1 OR owner_id IS DISTINCT FROM lag(owner_id) OVER w
                  OR stage IS DISTINCT FROM lag(stage) OVER w OR optedOut IS DISTINCT FROM lag(optedOut) OVER w),
history AS (SELECT id, cursor AS valid_from, lead(cursor) OVER (PARTITION BY id ORDER BY cursor) AS valid_to, owner_id, stage, optedOut
            FROM begun)
"""

CONTACT_ATTRIBUTE_HISTORY_SQL = f"WITH {_HISTORY_SQL} SELECT * FROM history"

_LATEST_MAILINGS_SQL = """
latest AS (SELECT * FROM mailing_docs
           QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, _exported_at DESC NULLS LAST) = 1)
"""

MAILING_CONTACT_AS_OF_SQL = f"""
WITH {_HISTORY_SQL}, {_LATEST_MAILINGS_SQL}
SELECT m._id, m.contact_id, m.sentAt, h.owner_id, h.stage, h.valid_from
FROM latest m LEFT JOIN history h
     ON h.id = m.contact_id AND h.valid_from <= m.sentAt AND (h.valid_to IS NULL OR m.sentAt < h.valid_to)
WHERE m.sentAt IS NOT NULL
"""

MAILINGS_AFTER_UNSUBSCRIBE_SQL = f"""
WITH {_LATEST_MAILINGS_SQL},
e AS (SELECT contact_id, unnest(events) AS event FROM latest),
f AS (SELECT contact_id, min(event.at) AS unsubscribed_at FROM e WHERE lower(trim(event.type)) = 'unsubscribe' GROUP BY contact_id)
SELECT m._id, m.contact_id, m.campaign_id, m.sentAt, f.unsubscribed_at
FROM latest m JOIN f ON f.contact_id = m.contact_id WHERE m.sentAt > f.unsubscribed_at
"""
