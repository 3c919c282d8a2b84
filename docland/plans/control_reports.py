"""Reports over the control tables: column lists and load marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.functions.timestamps import epoch_millis, epoch_millis_floored
from docland.runtime import read_table
from docland.sources.control import column_positions, global_mark, latest_mark_micros, mark_literal, marks_per_table


def column_list_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured columns per target table, repeats removed, with their position."""
    return column_positions(read_table(spark, tables_dir, "table_column_list"))


def high_water_mark_per_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current load mark of each table, as an instant and in floored epoch ms."""
    return marks_per_table(read_table(spark, tables_dir, "last_processed_date"))


def high_water_mark_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mark over all tables, in floored epoch ms (the single shared mark)."""
    return global_mark(read_table(spark, tables_dir, "last_processed_date"))


def mark_epoch_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored mark in floored and exact epoch milliseconds."""
    marks = read_table(spark, tables_dir, "last_processed_date")
    ts = F.col("last_processed_datetime")
    return marks.select("table_name", "last_processed_datetime", epoch_millis_floored(ts).alias("mark_ms"),
                        epoch_millis(ts).alias("exact_ms"))


def campaign_incremental_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of campaign versions selected by the floored mark, in its second, below it, without cursor."""
    mark = latest_mark_micros(read_table(spark, tables_dir, "last_processed_date"), "campaign")
    campaigns = read_table(spark, tables_dir, "campaign_docs")
    cursor = F.col("updatedAt")
    if mark is None:
        selected = F.lit(True)
        in_second = F.lit(False)
        below = F.lit(False)
    else:
        m = mark_literal(mark)
        selected = cursor >= m
        in_second = selected & (cursor < mark_literal(mark + 1_000_000))
        below = cursor < m
    return campaigns.agg(
        F.count_if(selected).alias("selected"), F.count_if(in_second).alias("in_mark_second"),
        F.count_if(below).alias("below_mark"), F.count_if(cursor.isNull()).alias("null_cursor"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

HIGH_WATER_MARK_PER_TABLE_SQL = """
SELECT table_name, max(last_processed_datetime) AS mark,
       CAST(floor(epoch_us(max(last_processed_datetime)) / 1000000.0) AS BIGINT) * 1000 AS mark_ms
FROM last_processed_date GROUP BY table_name
"""

HIGH_WATER_MARK_GLOBAL_SQL = """
SELECT max(last_processed_datetime) AS mark,
       CAST(floor(epoch_us(max(last_processed_datetime)) / 1000000.0) AS BIGINT) * 1000 AS mark_ms
FROM last_processed_date
"""

MARK_EPOCH_MILLIS_SQL = """
SELECT table_name, last_processed_datetime,
       CAST(floor(epoch_us(last_processed_datetime) / 1000000.0) AS BIGINT) * 1000 AS mark_ms,
       CAST(floor(epoch_us(last_processed_datetime) / 1000.0) AS BIGINT) AS exact_ms
FROM last_processed_date
"""

CAMPAIGN_INCREMENTAL_FILTER_SQL = """
WITH m AS (SELECT date_trunc('second', max(last_processed_datetime)) AS m
           FROM last_processed_date WHERE table_name = 'campaign')
SELECT count(*) FILTER (WHERE updatedAt >= m.m) AS selected,
       count(*) FILTER (WHERE updatedAt >= m.m AND updatedAt < m.m + INTERVAL 1 SECOND) AS in_mark_second,
       count(*) FILTER (WHERE updatedAt < m.m) AS below_mark,
       count(*) FILTER (WHERE updatedAt IS NULL) AS null_cursor
FROM campaign_docs, m
"""

COLUMN_LIST_LOOKUP_SQL = """
WITH numbered AS (SELECT table_name, column_name, file_row_number AS r
                  FROM read_parquet(getvariable('table_column_list_path'), file_row_number = true))
SELECT table_name, column_name, CAST(row_number() OVER (PARTITION BY table_name ORDER BY min(r)) AS INTEGER) AS position
FROM numbered GROUP BY table_name, column_name
"""
