"""Account export lines: scan, date normalisation and the full load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docland.operators.flatten import flatten, infer_json_schemas
from docland.runtime import existing_table, new_run_dir, read_table
from docland.sinks.writer import check_write_mode
from docland.sources.account_lines import date_forms, scan_documents, split_lines
from docland.sources.control import MarkStore

DOCUMENT_ORDER = ("_id", "updatedAt", "name", "employees", "domain", "address", "tags", "custom", "legacyId")
"""Preferred column order of account documents; other keys follow in sorted order."""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_export_lines")


def account_scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account lines read as nested documents with the schema inferred from all lines."""
    docs, _ = scan_documents(_lines(spark, tables_dir))
    keys = [c for c in docs.columns if c not in ("line_id", "file_name", "line_no")]
    ordered = [c for c in DOCUMENT_ORDER if c in keys] + [c for c in keys if c not in DOCUMENT_ORDER]
    return docs.select(*ordered, "file_name", "line_no")


def account_date_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account updatedAt value in whatever extended-JSON form, as one UTC instant."""
    docs, _ = split_lines(_lines(spark, tables_dir))
    return date_forms(docs).select("line_id", "form", "updated")


def load_account_lines(spark: SparkSession, lines: DataFrame, landing_path: str, quarantine_path: str,
                       marks: MarkStore | None = None, mode: str = "append") -> int | None:
    """Parse, quarantine, flatten and land account export lines; returns the new mark.

    The account table has no usable mark, so every document loads (NULL
    cursors included). Bad lines land in the quarantine table with their
    file name and line number; the mark advances after the data is written.
    """
    checked = check_write_mode(mode)
    docs, quarantine = scan_documents(lines)
    bad, known = quarantine.select("file_name", "line_no", "line").distinct(), existing_table(spark, quarantine_path)
    if known is not None:  # each line is set aside once, however often it is loaded
        bad = bad.join(known, bad.columns, "left_anti")
    bad.write.mode("append").parquet(quarantine_path)
    documents = docs.drop("line_id", "file_name", "line_no")
    schemas = infer_json_schemas(documents)
    stats = Observation(f"account_documents_{uuid.uuid4().hex[:8]}")
    has_cursor = "updatedAt" in documents.columns
    if has_cursor:
        documents = documents.observe(stats, F.unix_micros(F.max("updatedAt")).alias("new_mark"))
    flatten(documents, json_schemas=schemas, infer_missing=False).write.mode(checked).parquet(landing_path)
    new_mark = stats.get.get("new_mark") if has_cursor else None
    if marks is not None:
        marks.advance("account", new_mark)
    return new_mark


def account_lines_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of the account lines into a fresh landing table, read back."""
    run = new_run_dir(spark, "account_lines_load")
    marks = MarkStore(spark, f"{run}/marks").initialise(read_table(spark, tables_dir, "last_processed_date"))
    load_account_lines(spark, _lines(spark, tables_dir), f"{run}/landing/account", f"{run}/quarantine/account", marks)
    return spark.read.parquet(f"{run}/landing/account")
