"""The warehouse's reporting tables: mailings as facts, with campaigns and contacts as dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.functions.text import clean_lower
from docland.operators.dimensions import dimension, key_of
from docland.operators.joins import skew_safe_join
from docland.operators.versions import campaign_current_state, mailing_latest
from docland.plans.contact_history import contact_current_state
from docland.runtime import new_run_dir, read_table, stored
from docland.sinks.table_set import TableSet

MILESTONES = {"delivered": "delivered_at", "open": "opened_at", "click": "clicked_at", "reply": "replied_at", "bounce": "bounced_at"}
"""Event types that mark a milestone, and the column with the first time of each."""


def mailing_facts(mailings: DataFrame, campaigns: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row for each mailing, from its latest version, with its milestones and the keys of its dimensions.

    Milestones are taken before the latest version is picked, so events aren't shuffled.
    """
    def first(kind: str):
        return F.array_min(F.transform(F.filter("events", lambda e: clean_lower(e["type"]) == kind), lambda e: e["at"]))

    latest = mailing_latest(mailings.select(
        "_id", "campaign_id", "contact_id", clean_lower(F.col("state")).alias("state"), "sentAt", "updatedAt", "_exported_at",
        *(first(kind).alias(name) for kind, name in MILESTONES.items())))
    campaign_keys = campaigns.select(F.col("_id").alias("campaign_id"), F.col("campaign_key").alias("_campaign"))
    contact_keys = contacts.select(F.col("id").alias("contact_id"), F.col("contact_key").alias("_contact"))
    keyed = skew_safe_join(latest, campaign_keys.dropna(), "campaign_id", "left", "_id")
    keyed = skew_safe_join(keyed, contact_keys.dropna(), "contact_id", "left", "_id")
    return keyed.select("_id", key_of("_campaign").alias("campaign_key"), key_of("_contact").alias("contact_key"),
                        "campaign_id", "contact_id", "state", "sentAt", *MILESTONES.values())


def load_star(tables: TableSet, campaigns: DataFrame, contacts: DataFrame, mailings: DataFrame) -> None:
    """Replace the set's ``campaigns``, ``contacts`` and ``mailings`` together; keys given before stay.

    ``campaigns`` and ``contacts`` are current states, ``mailings`` holds all versions.
    """
    loaded = tables.exists()
    campaign_dim = stored(dimension(campaigns, "_id", "campaign_key", tables.read("campaigns") if loaded else None), "campaigns")
    contact_dim = stored(dimension(contacts, "id", "contact_key", tables.read("contacts") if loaded else None), "contacts")
    tables.write({"campaigns": campaign_dim, "contacts": contact_dim, "mailings": mailing_facts(mailings, campaign_dim, contact_dim)})


def warehouse_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting tables loaded from all documents; returns the mailing facts, read back."""
    tables = TableSet(spark, new_run_dir(spark, "warehouse_star_load"))
    load_star(tables, campaign_current_state(read_table(spark, tables_dir, "campaign_docs")),
              contact_current_state(spark, tables_dir), read_table(spark, tables_dir, "mailing_docs"))
    return tables.read("mailings")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

_FIRST_SQL = ", ".join(
    f"list_min([e.at for e in events if lower(regexp_replace(e.type, '^[\\s\\x{{A0}}]+|[\\s\\x{{A0}}]+$', '', 'g')) = '{kind}']) AS {name}"
    for kind, name in MILESTONES.items())

MAILING_FACTS_SQL = rf"""
SELECT _id, campaign_id IN (SELECT _id FROM campaign_docs) AS campaign_known,
       coalesce(contact_id IN (SELECT id FROM contact_docs UNION SELECT id FROM contact_changes), false) AS contact_known,
       campaign_id, contact_id, lower(regexp_replace(state, '^[\s\x{{A0}}]+|[\s\x{{A0}}]+$', '', 'g')) AS state, sentAt, {_FIRST_SQL}
FROM mailing_docs
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, _exported_at DESC NULLS LAST) = 1
"""
"""The facts, with whether each dimension has a row for the mailing in place of the row's key."""
