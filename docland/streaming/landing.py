"""Continuous landing of exported documents with Structured Streaming.

The export folder is read as a file stream; each micro-batch is filtered at
the mark, projected, flattened with pinned JSON schemas (no inference
inside a stream) and appended to a Parquet landing folder. The file sink
and the checkpoint together make each batch land exactly once, across
stops, restarts and lost executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from docland.operators.flatten import JsonSchemas
from docland.operators.incremental import TableSpec, flatten_increment, select_since, unreadable_cursors

MAX_FILES_PER_TRIGGER = 1000
"""Upper bound on export files per micro-batch, so a backlog is taken in steps."""

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_exports(spark: SparkSession, export_dir: str, schema: StructType,
                 max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, fmt: str = "parquet") -> DataFrame:
    """File stream over an export folder; new files are picked up as they arrive."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(export_dir)


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk rather than in memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _DISK_STATE_STORE)  # read when a query starts
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def append_stream(df: DataFrame, path: str, checkpoint: str, available_now: bool,
                  state_on_disk: bool = False) -> StreamingQuery:
    """Append the rows of a stream to the Parquet table at ``path``, each batch exactly once."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with disk_state(df.sparkSession) if state_on_disk else nullcontext():
        return writer.start(path)


def land_stream(stream: DataFrame, spec: TableSpec, columns: list[str], json_schemas: JsonSchemas,
                mark_micros: int | None, landing_path: str, checkpoint_dir: str,
                quarantine_path: str | None = None, drop_repeated_versions: bool = False,
                available_now: bool = True) -> list[StreamingQuery]:
    """Start the landing stream (and its quarantine stream for text cursors).

    With ``drop_repeated_versions`` a version (key, cursor) lands once, however
    late or often it is exported: every landed version is remembered, across
    restarts, in a state store on disk rather than in memory.
    """
    selected = select_since(stream, spec, mark_micros)
    if drop_repeated_versions:
        selected = selected.dropDuplicates([spec.key, spec.cursor])
    flat = flatten_increment(selected, spec, columns, json_schemas, infer_missing=False)
    queries = [append_stream(flat, landing_path, f"{checkpoint_dir}/landing", available_now, state_on_disk=True)]
    if quarantine_path is not None and spec.cursor_is_text:
        queries.append(append_stream(unreadable_cursors(stream, spec), quarantine_path, f"{checkpoint_dir}/quarantine",
                                     available_now))
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """Rows committed by the landing stream (the sink's log lists committed files only)."""
    return spark.read.parquet(landing_path)
