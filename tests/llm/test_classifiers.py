"""Both trained operators on documents that they did not learn from."""

import random

from docland.llm.importance import importance_sample, kth_highest
from docland.llm.toxicity import fit_chain, predict
from tests.llm.rows import documents, odd_texts, prose


def _junk(seed):
    return " | ".join(prose(seed, 60).upper().split())


def _insulting(seed):
    # Made-up insults, so that the words alone tell the category.
    words = prose(seed, 60).split()
    words[random.Random(seed).randrange(60)] = random.Random(seed + 1).choice(["grumblehead", "Snotface!", "(dunderhead)"])
    return " ".join(words)


def test_sample_keeps_unseen_good_documents_and_drops_junk(spark):
    texts = [prose(k, 60) if k % 5 else _junk(k) for k in range(1500)]
    target = spark.createDataFrame([(k,) for k in range(750) if k % 5], "id long")
    docs = documents(spark, texts)
    rows = importance_sample(docs, target).collect()
    unseen = [r for r in rows if r.doc_id >= 750]
    assert not any(r.kept for r in unseen if r.doc_id % 5 == 0)
    assert sum(r.kept for r in unseen if r.doc_id % 5) >= 0.98 * 600
    assert {r.doc_id for r in importance_sample(docs, target).where("kept").collect()} == {r.doc_id for r in rows if r.kept}
    assert importance_sample(docs, target, size=100).where("kept").count() == 100


def test_sampling_without_target_or_rows(spark):
    docs, none = documents(spark, odd_texts()), spark.createDataFrame([], "id long")
    assert importance_sample(docs, none).where("kept").count() == docs.count()
    assert importance_sample(docs.limit(0), none).collect() == []


def test_kth_highest_with_ties(spark):
    values = [float(k % 50) for k in range(500)] + [1e9, -1e9, 0.1 + 0.2]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 11, 12, 250, len(values)):
        assert kth_highest(table, "v", k) == sorted(values, reverse=True)[k - 1]


def test_chain_finds_unseen_toxic_documents(spark):
    kinds = [k % 4 for k in range(1600)]
    texts = [_junk(k) if kind == 0 else _insulting(k) if kind == 1 else prose(k, 60) for k, kind in enumerate(kinds)]
    labels = spark.createDataFrame([(k, int(kind != 0), int(kind == 1)) for k, kind in enumerate(kinds[:800])] +
                                   [(900, None, 1)], "doc_id long, good int, toxic int")
    docs = documents(spark, texts)
    chain = fit_chain(docs, labels, ["good", "toxic"])
    rows = [r for r in predict(docs, chain, ["good", "toxic"]).collect() if r.doc_id >= 800]
    right = sum((r.p_toxic >= chain["cuts"][1]) == (kinds[r.doc_id] == 1) for r in rows)
    assert len(rows) == 800 and right >= 0.98 * 800
    assert sum((r.p_good >= 0.5) == (kinds[r.doc_id] != 0) for r in rows) >= 0.98 * 800


def test_chain_without_labels_flags_nothing(spark):
    docs = documents(spark, odd_texts())
    chain = fit_chain(docs, spark.createDataFrame([], "doc_id long, toxic int"), ["toxic"])
    rows = predict(docs, chain, ["toxic"]).collect()
    assert len(rows) == docs.count() and not any(r.p_toxic >= chain["cuts"][0] for r in rows)
    assert predict(docs.limit(0), chain, ["toxic"]).collect() == []
