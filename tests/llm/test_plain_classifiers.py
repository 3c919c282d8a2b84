"""Importance weights and chained probabilities against plain versions over made-up words."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
from pyspark.sql import functions as F

from docland.llm.importance import importance_sample
from docland.llm.toxicity import FOLDS, fit_chain, predict

WORDS = [a + b for a in ("ba", "do", "fi", "ku", "me") for b in ("lo", "ra", "nu", "ti", "sa", "pe")]


def _texts(count, size, favourite):
    chosen = random.Random(count)
    return [" ".join(chosen.choice(WORDS[:8] if favourite(k) and chosen.random() < 0.5 else WORDS) for _ in range(size)) for k in range(count)]


def test_weights_match_counted_words_and_pairs(spark):
    texts = _texts(200, 30, lambda k: k < 80)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    target, buckets, seed = spark.createDataFrame([(k,) for k in range(80)], "id long"), 1 << 21, 11
    learned = {r.id for r in target.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(5)) != 0).collect()}

    def ngrams(text):
        words = text.split()
        return words + [(a, b) if a != b else "a repeated word" for a, b in zip(words, words[1:])]

    raw = collections.Counter(n for text in texts for n in ngrams(text))
    good = collections.Counter(n for k in learned for n in ngrams(texts[k]))

    def weight(n):
        return math.log((good[n] + 1) / (good.total() + buckets)) - math.log((raw[n] + 1) / (raw.total() + buckets))

    rows = importance_sample(docs, target, buckets=buckets, seed=seed).collect()
    # With so many buckets hardly any two share one.
    off = [abs(r.log_weight - sum(map(weight, ngrams(texts[r.doc_id])))) for r in rows]
    assert len(rows) == 200 and np.median(off) < 1e-6 and max(off) < 5


def _plain_model(features, labels):
    """A logistic model with a ridge penalty on all weights but the constant, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge, weights = np.diag([1.0] * features.shape[1] + [0.0]), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - labels) + ridge @ weights)
    return lambda rows: 1 / (1 + np.exp(-np.column_stack([rows, np.ones(len(rows))]) @ weights))


def test_chain_matches_models_fitted_one_by_one(spark):
    texts = _texts(400, 12, lambda k: k % 2)
    chance = random.Random(5)
    labels = np.array([[k % 2, int((k % 2) ^ (chance.random() < 0.1))] for k in range(400)], float)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame([(k, int(a), int(b)) for k, (a, b) in enumerate(labels)], "doc_id long, first int, second int")
    chain = fit_chain(docs, table, ["first", "second"])

    present = np.array([[word in text.split() for word in WORDS] for text in texts], float)
    share, n = labels.mean(0), present.sum(0)
    squared = (present.T @ labels - n[:, None] * share) ** 2 / (n[:, None] * share * (1 - share))
    features = present[:, (squared >= 15).any(1)]
    assert features.shape[1] == len(chain["words"]) > 3
    fold, more, expected = np.arange(400) % FOLDS, np.zeros((400, 0)), np.zeros((400, 0))
    for truth in labels.T:
        own = np.column_stack([features, more])
        unseen = np.zeros(400)
        for k in range(FOLDS):
            unseen[fold == k] = _plain_model(own[fold != k], truth[fold != k])(own[fold == k])
        # New texts are given the earlier predictions of the models that learned from all.
        expected = np.column_stack([expected, _plain_model(own, truth)(np.column_stack([features, expected]))])
        more = np.column_stack([more, unseen])
    found = np.array([[r.p_first, r.p_second] for r in predict(docs, chain, ["first", "second"]).orderBy("doc_id").collect()])
    assert np.abs(found - expected).max() < 0.01
