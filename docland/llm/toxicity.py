"""Predict categories one after the other with a chain of linear classifiers.

Every category has a logistic model over the words that a document contains.
From the second category on, the model also sees the probabilities of the
earlier ones.  For the training documents those come from models that were fitted
without them, so that later models learn how far earlier predictions can be trusted.

The chain is fitted on a bounded sample of labelled documents; all documents are
then scored where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.llm.samples import sample_of
from docland.llm.stored import stored
from docland.llm.words import PLAIN_WORDS, sliced_words
from docland.runtime import read_table

#: Labelled documents that the models are fitted on, at most.
TRAINING_DOCUMENTS = 20_000

#: Words that each category contributes to the features, at most.
WORDS_OF_CATEGORY = 1500

#: Chi-squared statistic that a word needs; chance alone takes one word in ten thousand this far.
SIGNIFICANT = 15.0

#: Parts of the sample, each predicted by models fitted on the others.
FOLDS = 4

#: No document is flagged below this probability, however few labels there were to set the cut.
LEAST_CUT = 0.25

_STEPS, _RIDGE, _RARE = 150, 1.0, 3


def _distinct_words(texts: pa.Array) -> Iterator[np.ndarray]:
    for words in sliced_words(texts, PLAIN_WORDS):
        for first, end in zip(words.bounds[:-1], words.bounds[1:]):
            yield np.unique(words.hashes[first:end])


def _word_lists(texts: DataFrame) -> DataFrame:
    """The columns of ``texts`` but the first, and ``words``, hashes of the words in the first."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array((w.view(np.int64) for w in _distinct_words(batch.column(0))), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], words], [*batch.schema.names[1:], "words"])

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in texts.schema.fields[1:]]
    return texts.mapInArrow(listed, ", ".join([*kinds, "words array<long>"]))


def _telling_words(sample: DataFrame, categories: list[str]) -> np.ndarray:
    """The words whose presence depends most on each category, by the chi-squared statistic."""
    totals = sample.agg(F.count("*"), *(F.sum(c) for c in categories)).first()
    counts = (sample.select(F.explode("words").alias("word"), *categories).groupBy("word")
              .agg(F.count("*").alias("n"), *(F.sum(c).alias(f"with_{k}") for k, c in enumerate(categories)))
              .where(F.col("n") >= _RARE))
    chosen = set()
    for k in range(len(categories)):
        part = (totals[k + 1] or 0) / max(totals[0], 1)
        gap = F.col(f"with_{k}") - F.col("n") * F.lit(part)
        squared = gap * gap / (F.col("n") * F.lit(max(part * (1 - part), 1e-9)))
        top = counts.where(squared >= SIGNIFICANT).orderBy(F.desc(squared), "word").limit(WORDS_OF_CATEGORY)
        chosen |= {row["word"] for row in top.select("word").collect()}
    return np.sort(np.array(sorted(chosen), np.int64).view(np.uint64))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Features:
    """Which words each document has, as row and column numbers, and further numeric columns."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, size: int, width: int, more: np.ndarray):
        self.rows, self.columns, self.size, self.width, self.more = rows, columns, size, width, more

    def times(self, weights: np.ndarray) -> np.ndarray:
        words = np.bincount(self.rows, weights[self.columns], self.size)
        return words + self.more @ weights[self.width:-1] + weights[-1]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The gradient's part of each weight: words, further columns, constant."""
        return np.concatenate([np.bincount(self.columns, values[self.rows], self.width), self.more.T @ values, [values.sum()]])

    def fit(self, labels: np.ndarray, use: np.ndarray) -> np.ndarray:
        """Weights of a logistic model with a ridge penalty, by accelerated gradient steps."""
        squares = np.concatenate([np.bincount(self.columns, use[self.rows], self.width), (self.more ** 2).T @ use, [use.sum()]])
        in_row = np.bincount(self.rows, minlength=self.size).max(initial=0) + self.more.shape[1] + 1
        # Each weight's step is bounded by how many rows it touches, and how many weights share a row.
        step = 1 / (_RIDGE + squares * min(in_row, 30) / 4)
        weights = ahead = np.zeros(self.width + self.more.shape[1] + 1)
        for k in range(_STEPS):
            slope = self.sums(use * (_sigmoid(self.times(ahead)) - labels)) + _RIDGE * np.append(ahead[:-1], 0)
            new = ahead - step * slope
            ahead = new + k / (k + 3) * (new - weights)
            weights = new
        return weights


def _best_cut(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """The probability above which flags agree best with the labels (F1)."""
    order = np.argsort(-probabilities, kind="stable")
    hits = np.cumsum(labels[order])
    score = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    best = int(np.argmax(score)) if len(order) and labels.any() else -1
    if best < 0:
        return 1.0
    after = probabilities[order[best + 1]] if best + 1 < len(order) else 0.0
    return max(float((probabilities[order[best]] + after) / 2), LEAST_CUT)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id",
              text_col: str = "text", training_documents: int = TRAINING_DOCUMENTS) -> dict:
    """Fit the chain on documents that have a label of 0 or 1 in every category.

    The result has the hashes of the telling ``words``, and the ``weights`` and the
    ``cuts`` of the categories.  Without labelled documents no category is ever
    predicted.  The folds are fitted in tasks of their own.
    """
    labelled = labels.select(F.col(id_col).alias("doc_id"), *(F.col(c).cast("int").alias(f"is_{k}") for k, c in enumerate(categories)))
    labelled = labelled.dropna().dropDuplicates(["doc_id"])
    names = [f"is_{k}" for k in range(len(categories))]
    rows = docs.select(F.col(text_col).cast("binary").alias("text"), F.col(id_col).alias("doc_id"))
    chosen = rows.join(sample_of(labelled, "doc_id", training_documents), "doc_id").select("text", "doc_id", *names)
    sample = stored(_word_lists(chosen), "labelled")
    words = _telling_words(sample, names)
    telling = F.array(*map(F.lit, [])) if not len(words) else F.col("words")

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(np.isin(words, np.asarray(w.values).astype(np.int64).view(np.uint64))) for w in batch.column("words")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(pa.int32()))],
                                             [*batch.schema.names[:-1], "columns"])

    # The sample is bounded, and so are the numbers of the telling words in it.
    table = (sample.select("doc_id", *names, telling.cast("array<long>").alias("words"))
             .mapInArrow(matched, ", ".join([f"doc_id {rows.schema['doc_id'].dataType.simpleString()}",
                                             *(f"{n} int" for n in names), "columns array<int>"]))
             .orderBy("doc_id").toArrow())
    lists = table["columns"].combine_chunks()
    lengths = np.diff(np.asarray(lists.offsets)) if len(lists) else np.zeros(0, np.int64)
    row, column = np.repeat(np.arange(len(lists)), lengths), np.asarray(lists.values).astype(np.int64)
    truth = [np.asarray(table[name]).astype(float) for name in names]
    fold = np.arange(len(lists)) % FOLDS
    more, weights, cuts = np.zeros((len(lists), 0)), [], []
    spark = docs.sparkSession
    for labels_of in truth:
        features = Features(row, column, len(lists), len(words), more)

        def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for out in batch.column(0).to_pylist():
                    found = features.fit(labels_of, (fold != out).astype(float))
                    yield pa.RecordBatch.from_arrays([pa.array([out], pa.int64()), pa.array([found.tolist()])], ["fold", "weights"])

        # The last one, whose fold is empty, learns from all.
        models = {r["fold"]: np.array(r["weights"]) for r in spark.range(0, FOLDS + 1, 1, FOLDS + 1)
                  .mapInArrow(fitted, "fold long, weights array<double>").collect()}
        unseen = np.zeros(len(lists))
        for k in range(FOLDS):
            unseen[fold == k] = _sigmoid(features.times(models[k]))[fold == k]
        weights.append(models[FOLDS])
        cuts.append(_best_cut(unseen, labels_of))
        more = np.column_stack([more, unseen])
    return {"words": words, "weights": weights, "cuts": cuts}


def predict(docs: DataFrame, chain: dict, categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and each category's probability ``p_<category>``, one row per row of ``docs``.

    Null and empty texts are scored as texts without telling words.
    """
    words, weights = chain["words"], chain["weights"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, len(categories)))]
            for text_words in sliced_words(batch.column(1), PLAIN_WORDS):
                size = len(text_words.bounds) - 1
                own = np.repeat(np.arange(size), np.diff(text_words.bounds))
                place = np.minimum(np.searchsorted(words, text_words.hashes), max(len(words) - 1, 0))
                known = words[place] == text_words.hashes if len(words) else np.zeros(len(own), bool)
                pairs = np.unique(own[known] * len(words) + place[known])
                more = np.zeros((size, 0))
                for model in weights:
                    features = Features(pairs // max(len(words), 1), pairs % max(len(words), 1), size, len(words), more)
                    more = np.column_stack([more, _sigmoid(features.times(model))])
                found.append(more)
            columns = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             ["doc_id", *(f"p_{c}" for c in categories)])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    kinds = [f"doc_id {rows.schema['doc_id'].dataType.simpleString()}", *(f"p_{c} double" for c in categories)]
    return rows.mapInArrow(scored, ", ".join(kinds))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is prose of quality and that it is toxic, and which ones count as toxic."""
    docs, categories = read_table(spark, tables_dir, "documents"), ["quality", "toxic"]
    chain = fit_chain(docs, read_table(spark, tables_dir, "labels"), categories)
    return predict(docs, chain, categories).withColumn("toxic", F.col("p_toxic") >= chain["cuts"][1])
