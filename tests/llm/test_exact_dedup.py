import collections
import hashlib

from pyspark.sql import functions as F

from docland.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from docland.llm.jaccard_join import without_near_duplicates
from tests.llm.rows import documents, odd_texts


def _expected(texts, keep):
    groups = collections.defaultdict(list)
    for k, text in enumerate(texts):
        groups[text or ""].append(k)
    return {k: (keep(ids), len(ids), keep(ids) == k, hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for k in ids}


def test_copies_match_a_grouping_by_text(spark):
    texts = odd_texts() + ["same"] * 300
    for name, keep in (("smallest", min), ("largest", max)):
        found = {r[0]: tuple(r[1:]) for r in exact_duplicates(documents(spark, texts), keep=name).collect()}
        assert found == _expected(texts, keep)


def test_texts_that_share_a_hash_are_no_copies(spark):
    texts = [f"text {k % 7}" for k in range(40)]
    weak = exact_duplicates(documents(spark, texts), content_hash=lambda text: F.length(text))
    assert {r[0]: tuple(r[1:]) for r in weak.collect()} == _expected(texts, min)


def test_documents_that_stay_keep_their_columns(spark):
    docs = documents(spark, ["a", "a", None, "", "b"])
    kept = without_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]


def test_different_texts_with_one_id_or_none_stay(spark):
    rows = [(0, "a"), (1, "a"), (1, "b"), (1, "b"), (None, "c"), (None, "d"), (None, "d"), (None, "a")]
    kept = without_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(0, "a"), (1, "b"), (None, "c"), (None, "d")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)
    without_id = kept.where("doc_id is null")
    assert sorted(r.text for r in without_near_duplicates(without_id).collect()) == ["c", "d"]


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, ["a"]).limit(0)).collect() == []
