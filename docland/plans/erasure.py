"""Erase people from the landed tables when they ask for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.functions.timestamps import text_is_readable
from docland.plans.loads import LoadRun
from docland.runtime import read_table, stored
from docland.sinks.table_set import TableSet


def erase_people(tables: TableSet, requests: DataFrame) -> DataFrame:
    """Delete every row of the requested people from the set's ``contacts``, ``mailings`` and ``quarantine``.

    ``requests`` has the column ``id``.  Contacts and the quarantine are searched by ``id``, mailings
    by ``contact_id``; rows without one stay.  Returns the ``receipts``, one for each id ever requested:
    ``id, contact_rows, quarantine_rows, n_mailings``.  All four tables are published at
    once, so a failed run has erased nothing and given no receipt, and a repeated run
    deletes nothing more and leaves the receipts as they were.

    Earlier versions of the set are no longer read but still on storage.  Erasure is complete
    once the folder's owner has removed them.
    """
    asked = stored(requests.select("id").dropna().distinct(), "erasure-requests")
    keys = {"contacts": "id", "quarantine": "id", "mailings": "contact_id"}
    held = {name: tables.read(name) for name in keys}

    def found(name: str, **counts):
        rows = held[name].withColumnRenamed(keys[name], "id").join(asked, "id", "left_semi")
        return rows.groupBy("id").agg(*(c.cast("long").alias(n) for n, c in counts.items()))

    new = (asked.join(found("contacts", contact_rows=F.count("*")), "id", "left")
           .join(found("quarantine", quarantine_rows=F.count("*")), "id", "left")
           .join(found("mailings", n_mailings=F.count_distinct("_id")), "id", "left").na.fill(0))
    counts = ["contact_rows", "quarantine_rows", "n_mailings"]
    receipts = (tables.read("receipts").unionByName(new) if tables.exists("receipts") else new) \
        .groupBy("id").agg(*(F.sum(c).alias(c) for c in counts))

    def kept(name: str) -> DataFrame:
        gone = asked.withColumnRenamed("id", keys[name])
        return held[name].join(gone, keys[name], "left_anti").select(*held[name].columns)

    tables.write({**{name: kept(name) for name in keys}, "receipts": receipts})
    return tables.read("receipts")


def landed_people(spark: SparkSession, tables_dir: str, name: str) -> TableSet:
    """Contacts and mailings landed by a first load of everything, as one set with the quarantine.

    Contacts with an unreadable cursor are in the quarantine only, with their ``id``, so that
    they can be found there.
    """
    run = LoadRun(spark, tables_dir, name, with_marks=False)
    contacts = read_table(spark, tables_dir, "contact_docs")
    readable = text_is_readable(F.col("updatedAt"))
    run.load("contact", source=contacts.where(readable))
    run.load("mailing")
    tables = TableSet(spark, f"{run.root}/people")
    tables.write({"contacts": run.read_landing("contact"), "mailings": run.read_landing("mailing"),
                  "quarantine": contacts.where(~readable).select("_id", "id", "updatedAt").distinct()})
    return tables


def contact_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone who opted out erased from the landed tables; returns a receipt for each."""
    requests = read_table(spark, tables_dir, "contact_docs").where("optedOut").select("id")
    return erase_people(landed_people(spark, tables_dir, "contact_erasure"), requests)
