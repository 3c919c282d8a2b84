"""Stages that return documents keep all their columns, whatever these are called."""

from collections import Counter

from docland.llm.exact_dedup import without_exact_duplicates
from docland.llm.jaccard_join import without_near_duplicates
from docland.llm.mixing import mixed_documents
from tests.llm.rows import prose

NAMES = ["doc_id", "text", "source", "_sha256", "_mix_copies", "_mix_copy", "_kept_id", "_first_id", "row", "id", "a.b"]


def test_columns_and_the_documents_that_stay(spark):
    texts = [prose(1), prose(1), prose(1) + " end", prose(2), None, ""]
    docs = spark.createDataFrame([(k, text, "s", *(f"{name}{k}" for name in NAMES[3:])) for k, text in enumerate(texts)],
                                 "doc_id long, text string, source string, " + ", ".join(f"`{name}` string" for name in NAMES[3:]))
    rows = {row.doc_id: row for row in docs.collect()}
    for stage, kept in ((without_exact_duplicates, [0, 2, 3, 4]), (without_near_duplicates, [0, 3, 4, 5])):
        found = stage(docs)
        assert found.columns == NAMES and sorted(found.collect()) == [rows[k] for k in kept]
    mixed = mixed_documents(docs)
    counts = Counter(row.doc_id for row in mixed.collect())
    assert mixed.columns == NAMES and set(mixed.collect()) <= set(rows.values()) and all(n <= 3 for n in counts.values())
