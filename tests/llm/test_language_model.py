import collections
import math

import pytest
from pyspark.sql import functions as F

from docland.llm import language_model
from docland.llm.language_model import END, ORDER, model_scores
from tests.llm.rows import documents, odd_texts, prose


def _spelled(text, order):
    return bytes([END]) * order + b" ".join((text or "").encode().lower().split()) + bytes([END])


def _matched(training, order):
    """Scores by walking from the longest context to the shortest, byte by byte."""
    counts = collections.defaultdict(collections.Counter)
    for text in training:
        data = _spelled(text, order)
        for at in range(order, len(data)):
            for k in range(order + 1):
                counts[data[at - k:at]][data[at]] += 1

    def score(text):
        data, total = _spelled(text, order), 0.0
        for at in range(order, len(data)):
            offered = set()
            for k in range(order, -1, -1):
                here = {s: n for s, n in counts[data[at - k:at]].items() if s not in offered}
                if not here:
                    continue
                if data[at] in here:
                    total += math.log10((2 * here[data[at]] - 1) / (2 * sum(here.values())))
                    break
                total += math.log10(len(here) / (2 * sum(here.values())))
                offered |= set(here)
            else:
                total -= math.log10(256 - len(offered))
        return total

    return score


@pytest.mark.parametrize("order, block_bytes", [(ORDER, 8 << 20), (2, 5000)])
def test_scores_match_a_plain_model(spark, monkeypatch, order, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    texts = [t for t in odd_texts() if len(t or "") < 9000] + [prose(k, 40) for k in range(60)]
    held = {k for k in range(len(texts)) if k % 4 == 1}
    rows = model_scores(documents(spark, texts), F.col("doc_id") % 4 == 1, order=order).collect()
    training = [t for k, t in enumerate(texts) if k not in held]
    words = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = collections.Counter(w for k, own in enumerate(words) if k not in held for w in own)
    learned, score = sum(counts.values()), _matched(training, order)
    assert len(rows) == len(texts)
    for row in rows:
        own = words[row.doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            row.doc_id in held, len(own), sum(counts[w] > 0 for w in own), learned)
        base = sum(math.log10((counts[w] + 0.5) / (learned + 0.5 * (len(counts) + 1))) for w in own)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(score(texts[row.doc_id]), rel=1e-6)


def test_without_training_texts_every_byte_is_as_likely(spark):
    rows = model_scores(documents(spark, ["ab", None]), F.lit(True)).collect()
    assert {r.doc_id: r.score for r in rows} == pytest.approx({0: -3 * math.log10(256), 1: -math.log10(256)})
    assert model_scores(documents(spark, ["ab"]).limit(0), F.lit(False)).collect() == []
