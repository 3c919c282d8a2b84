"""Quality by importance resampling towards a target set.

Two generative models over hashed words and word pairs are fitted, one to the
texts of a target set and one to all texts.  The logarithm of their ratio says
how much more likely a document is under the target; adding Gumbel noise and
taking the highest values draws documents in proportion to that ratio, without
replacement.

Both models are arrays of a fixed number of buckets, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.llm.samples import sample_of
from docland.llm.stored import stored
from docland.llm.words import WORDS_AND_MARKS, TextWords, runs, sliced_words
from docland.runtime import read_table

#: Target documents that the target model is fitted on, at most; the model of raw text covers all documents.
TARGET_DOCUMENTS = 50_000

#: Part of the unseen target documents that may fall below the sample's edge before noise.
LOST_PART = 0.001

#: How far below that the sample reaches, so that noise hardly ever removes a target document.
MARGIN = 7.0

_BINS = 1000


def _ngrams(words: TextWords, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word and word pair; all repetitions of a word share a bucket."""
    own = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    pairs = runs(words.hashes, 2)
    pairs[words.hashes[1:] == words.hashes[:-1]] = 0
    inside = own[1:] == own[:-1]
    return (np.concatenate([own, own[1:][inside]]),
            (np.concatenate([words.hashes, pairs[inside]]) % np.uint64(buckets)).astype(np.int64))


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for words in sliced_words(batch.column(0), WORDS_AND_MARKS):
                total += np.bincount(_ngrams(words, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(buckets)
    total[[row["bucket"] for row in rows]] = [row["n"] for row in rows]
    return total


def log_ratios(target: DataFrame, raw: DataFrame, buckets: int) -> np.ndarray:
    """For each bucket, how much likelier it is in the target texts; each bucket counts once more than seen."""
    models = [np.log((n + 1) / (n.sum() + buckets)) for n in (_bucket_counts(t, buckets) for t in (target, raw))]
    return models[0] - models[1]


def kth_highest(table: DataFrame, value: str, k: int) -> float:
    """The k-th highest value of a column without nulls, by counting in ever narrower ranges."""
    low, high = table.agg(F.min(value), F.max(value)).first()
    while True:
        inside = table.where(F.col(value).between(low, high))
        width = (high - low) / _BINS
        if width == 0 or low + width == low:
            return low
        bins = F.least(F.floor((F.col(value) - low) / width), F.lit(_BINS - 1)).alias("bin")
        counts = inside.groupBy(bins).agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for row in sorted(counts.collect(), key=lambda row: -row["bin"]):
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high = row["low"], row["high"]


def _gumbel(id_col: Column, seed: int) -> Column:
    """Noise that depends on the id alone, so that reruns draw the same sample."""
    uniform = (F.xxhash64(id_col, F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / float(1 << 52)
    return -F.log(-F.log(uniform))


def importance_sample(docs: DataFrame, target_ids: DataFrame, size: int | None = None, id_col: str = "doc_id",
                      text_col: str = "text", buckets: int = 10_000, seed: int = 11) -> DataFrame:
    """Draw the documents most like the target set.

    ``target_ids`` has the ids of target documents in its first column.  Returns
    ``doc_id, log_weight, score, kept``, one row per row of ``docs``: the log
    ratio, the ratio with noise, and whether the document is in the sample.
    Without ``size``, the sample is as large as the number of documents whose
    ratio comes within ``MARGIN`` of what all but ``LOST_PART`` of the target
    documents reach that the model has not seen.  Null and empty texts have a log ratio of 0.  Without target
    documents every document is kept.  Rows that tie at the edge are all kept.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    wanted = target_ids.select(F.col(target_ids.columns[0]).alias("doc_id")).distinct()
    # A fifth of the target documents stays unseen, to show how those without a label will score.
    unseen = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(5)) == 0
    target = rows.join(sample_of(wanted.where(~unseen), "doc_id", TARGET_DOCUMENTS), "doc_id", "left_semi")
    ratio = log_ratios(target.select("text"), rows.select("text"), buckets)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = []
            for words in sliced_words(batch.column(1), WORDS_AND_MARKS):
                own, bucket = _ngrams(words, buckets)
                weights.append(np.bincount(own, ratio[bucket], len(words.bounds) - 1).astype(float))
            found = pa.array(np.concatenate(weights) if weights else np.empty(0), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "log_weight"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    weights = stored(rows.mapInArrow(weighed, f"doc_id {kind}, log_weight double")
                     .withColumn("score", F.col("log_weight") + _gumbel(F.col("doc_id"), seed)), "importance")
    if size is None:
        least = (weights.join(wanted.where(unseen), "doc_id", "left_semi")
                 .agg(F.percentile_approx("log_weight", F.lit(LOST_PART), F.lit(100_000))).first()[0])
        size = weights.count() if least is None else weights.where(F.col("log_weight") >= least - MARGIN).count()
    edge = kth_highest(weights, "score", size) if size and not weights.isEmpty() else float("inf")
    return weights.withColumn("kept", F.col("score") >= edge)


def _labelled_good(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def good_documents(docs: DataFrame, tables_dir: str) -> DataFrame:
    """The rows of ``docs`` drawn towards the documents labelled good, with their columns."""
    sample = importance_sample(docs, _labelled_good(docs.sparkSession, tables_dir)).where("kept")
    sample = sample.select(F.col("doc_id").alias("_sampled_id"))
    return docs.join(sample, docs["doc_id"].eqNullSafe(sample["_sampled_id"]), "left_semi")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document for a corpus like the documents labelled good, and which are drawn."""
    return importance_sample(read_table(spark, tables_dir, "documents"), _labelled_good(spark, tables_dir))
