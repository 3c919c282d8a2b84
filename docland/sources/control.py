"""Control tables: configured column lists and load marks.

``table_column_list(table_name, column_name)`` names the columns to keep per
target table; ``last_processed_date(table_name, last_processed_datetime)``
holds the history of load marks. Both are small configuration tables, so
their values may travel to the Spark driver as plain Python values.
"""

from __future__ import annotations

import threading

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from docland.functions.timestamps import epoch_millis_floored, floor_to_second

MARK_SCHEMA = StructType([
    StructField("table_name", StringType(), True),
    StructField("last_processed_datetime", TimestampType(), True),
])


def _stored_order(df: DataFrame) -> Column:
    """Sort key of each row's position in storage.

    File tables expose their file path and row index; other sources (a JDBC
    query, rows built in memory) fall back to the order in which Spark reads
    their rows.
    """
    try:
        df.select("_metadata.file_path", "_metadata.row_index")
        return F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    except AnalysisException:
        return F.struct(F.lit(""), F.monotonically_increasing_id())


def column_positions(column_list: DataFrame) -> DataFrame:
    """Distinct (table_name, column_name) pairs with the 1-based rank of their
    first occurrence among the table's rows, in stored order.

    Stored order is the file path and row index of each row, read from the
    file scan's metadata, so it does not depend on how tasks are split.
    """
    ordered = column_list.select("table_name", "column_name", _stored_order(column_list).alias("_order"))
    first = ordered.groupBy("table_name", "column_name").agg(F.min("_order").alias("_first"))
    rank = Window.partitionBy("table_name").orderBy("_first")
    return first.select("table_name", "column_name", F.row_number().over(rank).cast("int").alias("position"))


def configured_columns(column_list: DataFrame, table_name: str) -> list[str]:
    """Columns listed for ``table_name`` (exact match), each once, in first-listed order.

    An empty list means every column.
    """
    rows = (column_positions(column_list.where(F.col("table_name") == F.lit(table_name)))
            .orderBy("position").select("column_name").collect())
    return [r.column_name for r in rows]


def project_configured(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep only the listed columns, unchanged and still nested; an empty list keeps all.

    A listed name missing from the data raises Spark's analysis error.
    """
    if not columns:
        return df
    return df.select(*[F.col("`" + c.replace("`", "``") + "`") for c in columns])


def marks_per_table(marks: DataFrame) -> DataFrame:
    """Current mark of each table: greatest non-NULL datetime, NULL when none."""
    return (marks.groupBy("table_name")
            .agg(F.max("last_processed_datetime").alias("mark"))
            .select("table_name", "mark", epoch_millis_floored(F.col("mark")).alias("mark_ms")))


def global_mark(marks: DataFrame) -> DataFrame:
    """One row: the greatest non-NULL mark over every table, as an instant and in ms."""
    return (marks.agg(F.max("last_processed_datetime").alias("mark"))
            .select("mark", epoch_millis_floored(F.col("mark")).alias("mark_ms")))


def latest_mark_micros(marks: DataFrame, table_name: str | None, floor: bool = True) -> int | None:
    """Greatest non-NULL mark of ``table_name`` (exact match), or of all tables
    when no name is given, as epoch microseconds; floored to the whole second
    by default. None means the table was never loaded (a full load follows).

    Marks stay integers on the Spark driver so no time zone is applied on the way.
    """
    scoped = marks if table_name is None else marks.where(F.col("table_name") == F.lit(table_name))
    mark = F.max("last_processed_datetime")
    if floor:
        mark = floor_to_second(mark)
    return scoped.agg(F.unix_micros(mark)).first()[0]


def mark_literal(micros: int) -> Column:
    """Timestamp literal for a mark; constant-folded, so scans can push it down."""
    return F.timestamp_micros(F.lit(micros))


class MarkStore:
    """Load marks kept as an append-only Parquet table at ``path``.

    Loads of different tables may run concurrently in one application; their
    reads and appends of the marks are serialised by a lock, so two appends
    never commit into the same folder at once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._lock = threading.Lock()

    def initialise(self, marks: DataFrame | None = None) -> "MarkStore":
        """Start the store, empty or from existing marks (a control table export)."""
        if marks is None:
            marks = self.spark.createDataFrame([], MARK_SCHEMA)
        marks.select(*[F.col(f.name).cast(f.dataType) for f in MARK_SCHEMA.fields]).write.mode("overwrite").parquet(
            self.path)
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(MARK_SCHEMA).parquet(self.path)

    def latest_floored(self, table_name: str) -> int | None:
        with self._lock:
            return latest_mark_micros(self.read(), table_name)

    def advance(self, table_name: str, mark_micros: int | None) -> None:
        """Append a new mark; nothing happens for None (an empty increment)."""
        if mark_micros is not None:
            row = self.spark.range(1).select(F.lit(table_name).alias("table_name"),
                                             mark_literal(mark_micros).alias("last_processed_datetime"))
            with self._lock:
                row.write.mode("append").parquet(self.path)
