"""Sinks: file tables and relational (JDBC) tables.

Only two write modes exist, ``append`` and ``overwrite``, accepted in any
case; anything else is refused before a single row is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from docland.operators.flatten import col_ref

WRITE_MODES = ("append", "overwrite")


class WriteModeError(ValueError):
    """The requested write mode is neither append nor overwrite."""


class SchemaMismatchError(ValueError):
    """An increment carries columns the target table does not have."""

    def __init__(self, columns: list[str]):
        super().__init__(f"columns not in the target table: {', '.join(columns)}")
        self.columns = columns


def check_write_mode(mode: str | None) -> str:
    """Return the normalised mode, or raise before anything is written.

    The comparison ignores case but not blanks: ``' append'`` is refused.
    """
    if not isinstance(mode, str) or mode.lower() not in WRITE_MODES:
        raise WriteModeError(f"unknown write mode {mode!r}; use append or overwrite")
    return mode.lower()


def write_table(df: DataFrame, path: str, mode: str, fmt: str = "parquet", **options) -> None:
    """Write ``df`` to a file table at ``path`` in append or overwrite mode."""
    checked = check_write_mode(mode)
    df.write.format(fmt).options(**options).mode(checked).save(path)


def align_to_target(df: DataFrame, target: StructType, drop_new: bool = False) -> DataFrame:
    """Shape an increment like an existing target table.

    Target columns missing from the increment are filled with typed NULLs;
    increment columns missing from the target are refused by name, or dropped
    when ``drop_new`` is set. Columns come out in target order, cast to the
    target types. Names match ignoring case, as Spark resolves them.
    """
    have = {c.lower(): c for c in df.columns}
    wanted = {f.name.lower() for f in target.fields}
    extra = [c for c in df.columns if c.lower() not in wanted]
    if extra and not drop_new:
        raise SchemaMismatchError(extra)
    cols = []
    for f in target.fields:
        if f.name.lower() in have:
            cols.append(col_ref(have[f.name.lower()]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def append_aligned(spark: SparkSession, df: DataFrame, path: str, drop_new: bool = False, mode: str = "append") -> None:
    """Append ``df`` to the file table at ``path`` after aligning it to the table's schema."""
    checked = check_write_mode(mode)
    target = spark.read.parquet(path).schema
    align_to_target(df, target, drop_new).write.mode(checked).parquet(path)


# ---------------------------------------------------------------------------
# Relational tables
# ---------------------------------------------------------------------------


def prepare_for_warehouse(df: DataFrame) -> DataFrame:
    """Make a flat frame writable to a relational table.

    Relational tables have no map type, so maps become JSON object text with
    the same key/value pairs (NULL stays NULL). Every column is made nullable
    so the created table accepts later NULLs.
    """
    cols = []
    for f in df.schema.fields:
        c = col_ref(f.name)
        if isinstance(f.dataType, MapType):
            c = F.to_json(c)
        # A CASE without ELSE is nullable, so the created column is too.
        cols.append(F.when(F.lit(True), c).alias(f.name))
    return df.select(*cols)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str, **options) -> None:
    """Write a flat frame to a relational table through JDBC."""
    checked = check_write_mode(mode)
    (prepare_for_warehouse(df).write.format("jdbc")
     .option("url", url).option("dbtable", table).options(**options)
     .mode(checked).save())


def read_jdbc_query(spark: SparkSession, url: str, query: str, **options) -> DataFrame:
    """Rows of a SQL query evaluated by the database that holds the data."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**options).load()


LATEST_MARK_PER_TABLE_SQL = (
    'SELECT "table_name", MAX("last_processed_datetime") AS "last_processed_datetime" '
    'FROM {table} WHERE "last_processed_datetime" IS NOT NULL GROUP BY "table_name"'
)
"""Query run by the control database: the latest non-NULL mark per table."""


def quoted_name(table: str) -> str:
    """A table name, with its schema if it has one, quoted for SQL."""
    return ".".join('"' + part.replace('"', '""') + '"' for part in table.split("."))


def read_latest_marks_jdbc(spark: SparkSession, url: str, table: str, **options) -> DataFrame:
    """Latest mark per table, computed by the database that stores the marks."""
    return read_jdbc_query(spark, url, LATEST_MARK_PER_TABLE_SQL.format(table=quoted_name(table)), **options)
