"""Alerts on mailings that nothing was heard of, raised by the clock of the exports.

Each batch of exports adds what it says of its mailings to a table of facts.  A mailing is looked
at again when a batch names it, and when the exports reach the end of its waiting time, with or
without a further row of that mailing.  An event that arrives later withdraws the alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docland.functions.text import clean_lower
from docland.runtime import existing_table
from docland.streaming.state import batch_stream, read_keyed, upsert_log

QUIET_DAYS = 7
"""Days after sending without any event that raise an alert."""

FACTS = "_facts"
"""Sub-folder of the table of alerts with the facts of each batch (hidden from the table's listing)."""

_NEVER = 1 << 60
_DETAILS = "campaign_id string, contact_id long, sent long, state string"


def mailing_facts(mailings: DataFrame) -> DataFrame:
    """``_id, latest, heard, exported``: what exported versions say of each mailing.

    The version with the greatest cursor describes the mailing; a NULL cursor is older than any.
    An event in any version counts.  Facts of several batches combine by the greatest of each column.
    """
    def number(at: str):
        return F.coalesce(F.unix_micros(at), F.lit(-_NEVER))

    details = F.to_json(F.struct("campaign_id", "contact_id", F.unix_micros("sentAt").alias("sent"), clean_lower(F.col("state")).alias("state")))
    due = F.coalesce(F.unix_micros("sentAt") + QUIET_DAYS * 86_400_000_000, F.lit(_NEVER))
    version = F.struct(number("updatedAt").alias("cursor"), number("_exported_at").alias("exported"), due.alias("due"), details.alias("details"))
    heard = F.coalesce(F.exists("events", lambda e: e.isNotNull()), F.lit(False))
    return mailings.groupBy("_id").agg(F.max(version).alias("latest"), F.max(heard).alias("heard"),
                                       F.max(F.unix_micros("_exported_at")).alias("exported"))


def silence_changes(facts: DataFrame, batch_id: int) -> DataFrame:
    """``_id, details, raised``: a row for each alert that a batch raises, withdraws or describes anew.

    ``facts`` holds those of this batch and of all before it, by ``batch_id``.
    """
    earlier = F.col("batch_id") < batch_id
    before, clock = (-_NEVER if at is None else at for at in facts.agg(F.max(F.when(earlier, F.col("exported"))), F.max("exported")).first())
    # Only these mailings can have changed: the batch's own, and those whose waiting time ends with it.
    ends = ~F.col("heard") & (F.col("latest.due") > before) & (F.col("latest.due") <= clock)
    touched = facts.where(~earlier | ends).select(F.col("_id").alias("touched"))

    def silent(latest: str, heard: str, at: int):
        return F.coalesce(~F.col(heard) & (F.col(f"{latest}.due") <= at), F.lit(False))

    return (facts.join(touched, F.col("_id").eqNullSafe(F.col("touched")), "left_semi").groupBy("_id")
            .agg(F.max("latest").alias("latest"), F.max("heard").alias("heard"),
                 F.max(F.when(earlier, F.col("latest"))).alias("old_latest"), F.max(F.when(earlier, F.col("heard"))).alias("old_heard"))
            .select("_id", F.col("latest.details").alias("details"), silent("latest", "heard", clock).alias("raised"),
                    F.col("old_latest.details").alias("old_details"), silent("old_latest", "old_heard", before).alias("was_raised"))
            .where("raised AND NOT was_raised OR was_raised AND (NOT raised OR details != old_details)")
            .select("_id", "details", "raised"))


def silence_stream(mailings: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table of alerts at ``path`` up to date.

    A batch that is repeated after a stop replaces its own facts and alerts.
    """
    write_facts, write_alerts = upsert_log(f"{path}/{FACTS}"), upsert_log(path)

    def follow(batch: DataFrame, batch_id: int) -> None:
        new = mailing_facts(batch)
        write_facts(new, batch_id)
        columns = new.withColumn("batch_id", F.lit(batch_id).cast("long")).schema
        facts = batch.sparkSession.read.schema(columns).parquet(f"{path}/{FACTS}").where(F.col("batch_id") <= batch_id)
        write_alerts(silence_changes(facts, batch_id), batch_id)

    return batch_stream(mailings, follow, checkpoint, available_now)


def read_silence_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Alerts in force: ``_id, campaign_id, contact_id, sentAt, state``."""
    if existing_table(spark, path) is None:  # no alert so far
        return spark.createDataFrame([], "_id string, campaign_id string, contact_id long, sentAt timestamp, state string")
    alerts = read_keyed(spark, path, ["_id"]).where("raised").select("_id", F.from_json("details", _DETAILS).alias("d"))
    return alerts.select("_id", "d.campaign_id", "d.contact_id", F.timestamp_micros("d.sent").alias("sentAt"), "d.state")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

MAILING_SILENCE_SQL = r"""
WITH m AS (SELECT *, len(list_filter(events, lambda e: e IS NOT NULL)) > 0 AS heard FROM mailing_docs),
h AS (SELECT _id FROM m GROUP BY _id HAVING NOT bool_or(coalesce(heard, false))),
latest AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, _exported_at DESC NULLS LAST) = 1)
SELECT _id, campaign_id, contact_id, sentAt, lower(regexp_replace(state, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS state
FROM latest JOIN h USING (_id)
WHERE sentAt + INTERVAL 168 HOURS <= (SELECT max(_exported_at) FROM mailing_docs)
"""
