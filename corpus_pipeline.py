"""From raw documents to token ids: the stages of a corpus pipeline.

Each stage takes the session, the documents that the stage before it kept, and the
folder of tables, and returns a DataFrame.  It is written as Parquet and read again
for the next stage.  All stages but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docland.llm import bpe, exact_dedup, importance, jaccard_join, mixing
from docland.llm.stored import stored
from docland.runtime import read_table


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that are unlike those labelled good."""
    return importance.good_documents(docs, tables_dir)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return jaccard_join.without_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their weights."""
    return mixing.mixed_documents(docs)


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The ids of every document, as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs)


STAGES = [
    ("quality", good_quality),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
