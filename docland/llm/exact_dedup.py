"""Exact duplicates: documents whose texts are the same bytes.

Rows are grouped by a 128-bit hash of the text.  Only where a hash occurs more
than once are the texts themselves grouped, which compares their bytes, so two
texts that share a hash never count as copies.  All grouping is pre-aggregated
before it is shuffled: a text that a third of all rows repeat reaches the last
step as one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.runtime import read_table


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """For every row, the id of the copy that stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per row
    of ``docs``.  Of equal texts the smallest (or ``keep="largest"``) id stays.
    A null text counts as empty.  Rows repeated with their id are copies too and
    are all marked kept with it; a null id is only kept if no copy has an id.
    Other columns are not read.  An empty table gives an empty result.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("content_hash", content_hash(F.col("text")))
    repeated = rows.groupBy("content_hash").count().where("count > 1").select("content_hash")
    texts = (rows.join(repeated, "content_hash", "left_semi")
             .groupBy("content_hash", "text").agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
             .select("content_hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    found = (rows.select("doc_id", "content_hash", F.sha2("text", 256).alias("text_sha256"))
             .join(texts, ["content_hash", "text_sha256"], "left"))
    return found.select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256")


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns; a row repeated with its id and text stays once."""
    kept = (exact_duplicates(docs, id_col, text_col, keep).where("kept")
            .select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_sha256")))
    # The columns travel as one, so that none of them can clash with those needed here.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("sha256"))
    same = rows["id"].eqNullSafe(kept["_kept_id"]) & (rows["sha256"] == kept["_kept_sha256"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "sha256"]).select("row.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents; the copy with the largest id stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")
