"""Stateful streams: a streamed current-state table and hourly event counts.

Both keep their running results in Spark's state store (restored from the
checkpoint after a restart) and emit changed rows in update mode. Changed
rows are upserted into a keyed table through ``foreachBatch``: each
micro-batch writes its rows under its batch id with dynamic partition
overwrite, so a replayed batch replaces its own output instead of adding
to it, and readers take the row of the highest batch per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docland.functions.text import clean_lower
from docland.operators.versions import recency_key

EVENT_LATENESS = "35 days"
"""How late, in event time, an event may arrive and still be counted."""

WINDOW = "1 hour"


def upsert_log(path: str) -> Callable[[DataFrame, int], None]:
    """Writes the rows of a batch under its id, in place of those that an earlier try of the batch left."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    return write


SNAPSHOTS = "_snapshots"
"""Sub-folder of a keyed table holding compacted snapshots (hidden from the log's listing)."""


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[DataFrame | None, int | None]:
    try:
        snapshots = spark.read.parquet(f"{path}/{SNAPSHOTS}")
    except Exception:
        return None, None
    upto = snapshots.agg(F.max("upto")).first()[0]
    return snapshots.where(F.col("upto") == F.lit(upto)).drop("upto"), upto


def read_keyed(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current rows of a keyed table written by :func:`upsert_log`: newest batch per key.

    Reading starts from the latest compacted snapshot, if any, and only the
    log batches after it (partition pruning on ``batch_id``).
    """
    log = spark.read.parquet(path)
    base, upto = _latest_snapshot(spark, path)
    if base is not None:
        log = log.where(F.col("batch_id") > F.lit(upto)).unionByName(base.withColumn("batch_id", F.lit(upto)))
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank", "batch_id")


def compact_keyed(spark: SparkSession, path: str, keys: list[str]) -> int | None:
    """Fold the update log into a new snapshot, so later reads skip the older batches.

    The snapshot holds the current row of every key as of the newest batch;
    nothing is deleted, older batches are simply no longer read. Run it
    while the stream is stopped or between micro-batches of its own.
    """
    upto = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    _, previous = _latest_snapshot(spark, path)
    if previous is not None and previous >= upto:
        return previous
    current = read_keyed(spark, path, keys)
    (current.withColumn("upto", F.lit(upto)).write.mode("append").partitionBy("upto")
     .parquet(f"{path}/{SNAPSHOTS}"))
    return upto


def batch_stream(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Hand each batch of a stream, with its id, to ``write``."""
    writer = df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def upsert_stream(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write the changed rows of a stream to the keyed table at ``path``, to be read by :func:`read_keyed`."""
    return batch_stream(df, upsert_log(path), checkpoint, available_now)


def current_state_stream(stream: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the newest version of every campaign id from the export stream.

    A version replaces the stored row only when it is newer (cursor, then
    export time, then smallest name), so late older versions change
    nothing, whatever the arrival order.
    """
    order = recency_key(tie="name")
    payload = [F.col("_id"), F.col("updatedAt"), F.col("_exported_at"), F.col("name"),
               F.col("owner.id").alias("owner_id"), F.col("archived")]
    best = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], *payload)
    newest = stream.groupBy("_id").agg(F.min(best).alias("_best"))
    rows = newest.select("_best._id", "_best.updatedAt", "_best._exported_at", "_best.name", "_best.owner_id",
                         "_best.archived")
    return upsert_stream(rows, table_path, checkpoint, available_now)


def read_current_state(spark: SparkSession, table_path: str) -> DataFrame:
    return read_keyed(spark, table_path, ["_id"])


def hourly_event_stream(stream: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Distinct mailing events per UTC hour and normalised type.

    An event is (mailing id, type, at); versions and repeats of a mailing
    carry the same events and count once. Deduplication state and window
    counts are kept for the lateness bound in event time, then dropped.
    """
    events = (stream.select("_id", F.explode("events").alias("e"))
              .select("_id", clean_lower(F.col("e.type")).alias("event_type"), F.col("e.at").alias("at"))
              .where(F.col("event_type").isNotNull() & F.col("at").isNotNull()))
    unique = events.withWatermark("at", EVENT_LATENESS).dropDuplicates(["_id", "event_type", "at"])
    counts = (unique.groupBy(F.window("at", WINDOW).alias("w"), "event_type")
              .agg(F.count(F.lit(1)).alias("n_events"))
              .select(F.col("w.start").alias("window_start"), "event_type", "n_events"))
    return upsert_stream(counts, table_path, checkpoint, available_now)


def read_hourly_events(spark: SparkSession, table_path: str) -> DataFrame:
    return read_keyed(spark, table_path, ["window_start", "event_type"])
