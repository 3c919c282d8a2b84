"""Document sources: a Spark format plus options.

Exports arrive as JSON lines or Parquet files; a document store with a Spark
connector is read through the connector's format name the same way. The
schema is inferred by the reader unless given (give it for recurring loads
and streams, so every run sees the same columns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType, TimestampNTZType, TimestampType

from docland.functions.timestamps import millis_to_instant, text_to_instant
from docland.sources.control import mark_literal

FILE_FORMATS = ("parquet", "json", "orc", "avro")

PIPELINE_OPTION = "aggregation.pipeline"
"""Reader option through which a document-store connector receives a stage list."""


def scan_documents(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                   schema: StructType | str | None = None, **options) -> DataFrame:
    """Read a collection of documents as a nested table."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def cursor_instant(column: Column, dtype: DataType) -> Column:
    """A cursor column as an instant, whatever type it is stored in.

    Timestamps are used as they are (so comparisons stay on the stored
    column and can be pushed into the scan), numbers are epoch milliseconds
    and text is read with :func:`text_to_instant`.
    """
    if isinstance(dtype, TimestampType):
        return column
    if isinstance(dtype, TimestampNTZType):
        return column.cast("timestamp")
    if isinstance(dtype, NumericType):
        return millis_to_instant(column.cast("bigint"))
    if isinstance(dtype, StringType):
        return text_to_instant(column)
    raise TypeError(f"a cursor cannot be of type {dtype.simpleString()}")


def scan_since(spark: SparkSession, cursor: str, mark_micros: int | None, path: str | None = None,
               fmt: str = "parquet", schema: StructType | str | None = None, pipeline: str | None = None,
               **options) -> DataFrame:
    """Documents whose cursor is at or after the mark (all documents without a mark).

    For a timestamp cursor the mark is compared in the cursor's own type, so
    file sources skip row groups and files that cannot match. A connector
    format may also receive ``pipeline``, a stage list it evaluates inside the
    store before rows reach Spark; file formats cannot evaluate one and
    refuse it.
    """
    if pipeline is not None:
        if fmt in FILE_FORMATS:
            raise ValueError(f"the {fmt} reader cannot evaluate an aggregation pipeline")
        options = {**options, PIPELINE_OPTION: pipeline}
    df = scan_documents(spark, path, fmt, schema, **options)
    if mark_micros is None:
        return df
    return df.where(cursor_instant(F.col(cursor), df.schema[cursor].dataType) >= mark_literal(mark_micros))
