"""Contact changes that follow a mailing, matched while both exports arrive.

Either side may arrive first, so both are kept until nothing can match them any more.
How long that is follows from the exports' own clock, ``_exported_at``, which no mistyped
date in a document can push ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docland.plans.contacts import CONTACT_CURSOR_SQL, exported_cursor
from docland.streaming.landing import append_stream

WITHIN_DAYS = 30
"""A change counts for a mailing up to this many days after it was sent."""

LATE_DAYS = 35
"""A mailing or change that is exported up to this many days after it happened finds all its matches."""

DISORDER = "1 day"
"""How far export files may arrive out of order."""

SPREAD = 8
"""Tasks that share the mailings of one contact; changes, which are far fewer, go to each of them."""


def match_changes(mailings: DataFrame, changes: DataFrame) -> DataFrame:
    """Pairs of a mailing and a later change of its contact; streams or tables.

    ``mailings`` needs ``_id, contact_id, sentAt, _exported_at`` and ``changes`` has ``id,
    updatedAt`` (text), ``owner_id, stage, optedOut, _exported_at``.  NULL ids, rows without a
    time and unreadable times match nothing.  Repeated rows give repeated pairs.
    """
    sent = (mailings.where("contact_id IS NOT NULL AND sentAt IS NOT NULL")
            .select("_id", "contact_id", "sentAt", F.col("_exported_at").alias("mailing_exported"),
                    F.pmod(F.xxhash64("_id"), F.lit(SPREAD)).cast("int").alias("part"))
            .withWatermark("mailing_exported", DISORDER))
    changed = (changes.withColumn("changed_at", exported_cursor(F.col("updatedAt")))
               .where("id IS NOT NULL AND changed_at IS NOT NULL")
               .select("id", "changed_at", "owner_id", "stage", "optedOut", F.col("_exported_at").alias("change_exported"),
                       F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("change_part"))
               .withWatermark("change_exported", DISORDER))
    # Intervals of days follow the session zone's clock changes, so the time between is counted in microseconds.
    between = F.unix_micros("changed_at") - F.unix_micros("sentAt")
    follows = F.expr("contact_id = id AND part = change_part") & between.between(0, WITHIN_DAYS * 86_400_000_000)
    # True of every pair that isn't later than allowed, with a day to spare; it tells Spark which rows it may forget.
    together = F.expr(f"change_exported >= mailing_exported - INTERVAL {LATE_DAYS + 1} DAYS "
                      f"AND change_exported <= mailing_exported + INTERVAL {WITHIN_DAYS + LATE_DAYS + 1} DAYS")
    return sent.join(changed, follows & together).select("_id", "contact_id", "sentAt", "changed_at", "owner_id", "stage", "optedOut")


def contact_change_stream(mailings: DataFrame, changes: DataFrame, path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append matches to the table at ``path`` as either export brings them."""
    return append_stream(match_changes(mailings, changes), path, checkpoint, available_now, state_on_disk=True)


def read_contact_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every match once, however many versions of the mailing or repeats of the change were exported."""
    return spark.read.parquet(path).distinct()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

MAILING_CONTACT_CHANGES_SQL = f"""
WITH c AS (SELECT *, {CONTACT_CURSOR_SQL} AS changed_at FROM contact_changes)
SELECT DISTINCT m._id, m.contact_id, m.sentAt, c.changed_at, c.owner_id, c.stage, c.optedOut
FROM mailing_docs m JOIN c ON c.id = m.contact_id AND c.changed_at BETWEEN m.sentAt AND m.sentAt + INTERVAL 720 HOURS
"""
