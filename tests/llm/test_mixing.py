import collections

import pytest

from docland.llm.mixing import mix_to_targets, mixed_documents
from tests.llm.rows import documents, odd_texts, prose


def _targets(sizes, weights=(5, 2, 1), limit=3):
    """Share by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        room = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in room) for s in room}
        over = [s for s in room if share[s] > limit * sizes[s]]
        if not over:
            return full | share
        full |= {s: limit * sizes[s] for s in over}
        left = sum(sizes.values()) - sum(full.values())


@pytest.mark.parametrize("texts", [odd_texts(), [prose(k, 5 + k * 7 % 300) for k in range(400)]])
def test_sources_reach_their_targets(spark, texts):
    docs = documents(spark, texts)
    rows = mix_to_targets(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, taken, largest = collections.Counter(), collections.Counter(), collections.Counter()
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode().split())
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    targets = _targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(0.02 * target, largest[source] / 2 + 1)
    assert sorted(map(tuple, mix_to_targets(docs).collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_mixed_documents_repeat_whole_rows(spark):
    docs = documents(spark, [prose(k) for k in range(60)])
    copies = {r.doc_id: r.copies for r in mix_to_targets(docs).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert collections.Counter(r.doc_id for r in mixed.collect()) == {k: n for k, n in copies.items() if n}


def test_tables_without_words(spark):
    assert mix_to_targets(documents(spark, ["a"]).limit(0)).collect() == []
    assert [r.taken for r in mix_to_targets(documents(spark, [None, " "])).collect()] == [0, 0]
