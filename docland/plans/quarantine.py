"""Rows that loads set aside instead of landing, in one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.operators.incremental import CONTACT, unreadable_cursors
from docland.runtime import read_table
from docland.sources.account_lines import split_lines


def load_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row a load would quarantine, with where it came from and why.

    Contacts whose cursor text cannot be read as an instant are located by
    their id; account export lines that are not exactly one JSON object
    (empty lines aside) are located by file name and line number. The raw
    text is kept so the exporting system can be corrected.
    """
    contacts = unreadable_cursors(read_table(spark, tables_dir, "contact_docs"), CONTACT).select(
        F.lit("contact_docs").alias("table_name"), F.col(CONTACT.key).alias("locator"),
        F.col(CONTACT.cursor).alias("raw_text"), F.lit("unreadable_cursor").alias("reason"))
    _, bad_lines = split_lines(read_table(spark, tables_dir, "account_export_lines"))
    lines = bad_lines.select(
        F.lit("account_export_lines").alias("table_name"),
        F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string")).alias("locator"),
        F.col("line").alias("raw_text"), F.lit("not_one_json_object").alias("reason"))
    return contacts.unionByName(lines)
