import collections
import itertools
import random

import pytest

from docland.llm import jaccard_join
from docland.llm.components import components
from docland.llm.jaccard_join import near_duplicates, without_near_duplicates
from docland.llm.stored import stored
from tests.llm.rows import documents, odd_texts, prose


def _near_copies(base, count, seed):
    """The base text with a few words changed in each copy, some close to the limit of similarity."""
    chosen, words = random.Random(seed), base.split()
    for _ in range(count):
        copy = list(words)
        for place in chosen.sample(range(len(words)), chosen.randrange(5)):
            copy[place] = f"new{chosen.randrange(9999)}"
        yield " ".join(copy)


def _root(parent, k):
    while parent[k] != k:
        k = parent[k]
    return k


def _expected(texts, n=5, percent=80):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    parent = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((_root(parent, a), _root(parent, b)))
            parent[high] = low
    return {k: (len(s), _root(parent, k)) for k, s in enumerate(sets)}


@pytest.mark.parametrize("frequent, block_bytes", [(64, 8 << 20), (2, 4000)])
def test_components_match_all_pairs(spark, monkeypatch, frequent, block_bytes):
    """With few documents counting as frequent, pairs of shingles are indexed too."""
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", block_bytes)
    passage = prose(99, 60)
    texts = odd_texts() + list(_near_copies(prose(7, 90), 60, 1)) + list(_near_copies(prose(8, 30), 30, 2))
    texts += [f"{prose(k, 25)} {passage}" for k in range(200, 230)] + [prose(7, 90)] * 20
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == _expected(texts)


def test_link_at_the_limit_by_a_frequent_and_a_rare_shingle(spark, monkeypatch):
    """Two sets of 45 share 40: first one that many sets are indexed under, then others that only these two are."""
    monkeypatch.setattr(jaccard_join, "FREQUENT", 2)
    shared = [f"shared{k}" for k in range(39)]
    others = [[f"other{k}-{i}" for i in range(9)] for k in range(3)]
    texts = [["first", *shared, *(f"own{k}-{i}" for i in range(5))] for k in range(2)]
    texts += [["first", *words] for words in others]
    # These link with nothing, but make all words except "first" common.
    common = shared + sum(others, [])
    texts += [common + [f"filler{k}-{i}" for i in range(len(common))] for k in range(6)]
    texts = [" ".join(words) for words in texts]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts), n=1).collect()}
    assert found == _expected(texts, n=1) and found[1] == (45, 0)


def test_one_document_of_each_component_stays(spark):
    docs = documents(spark, [None, "", prose(1), prose(1).encode().upper().decode(), prose(1) + " end", prose(2)])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 5]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(20, 60)] + [(3, 3), (1, 2), (2, 1)]
    expected = collections.defaultdict(set)
    for row in components(spark.createDataFrame(links, "a long, b long")).collect():
        expected[row.component].add(row.node)
    assert expected == {100: set(range(100, 161)), 7: {7, *range(20, 60)}, 1: {1, 2}}


def test_large_groups_that_share_a_passage_form_no_pairs_of_documents(spark, monkeypatch):
    counts = {}

    def recorded(table, name):
        found = stored(table, name)
        counts[name] = found.count()
        return found

    monkeypatch.setattr(jaccard_join, "stored", recorded)
    passage = prose(99, 60)
    texts = [f"{prose(seed, 90)} {passage} last{k}" for seed in (11, 12) for k in range(50)]
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == {k: k // 50 * 50 for k in range(100)}
    assert counts["meeting-parts"] <= 1 and counts["near-parts"] == 0
