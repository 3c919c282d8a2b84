import hashlib

import pytest
from pyspark.sql import functions as F

from docland.llm.merkle_manifest import build_manifest, verify


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][k:k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def _partners(levels, place):
    found = []
    for level in levels[:-1]:
        found.append(level[place ^ 1] if place ^ 1 < len(level) else "")
        place //= 2
    return found


def _expected(rows):
    """Leaf, root of its part, root and proof of each row by id, from sorted lists."""
    parts = {}
    for row in sorted(rows):
        parts.setdefault(row[2], []).append((row[0], _leaf((row[0], row[3], row[2], row[1]))))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: _tree([leaf for _, leaf in parts[p]]) for p in order}
    top = _tree([trees[p][-1][0] for p in order])
    return {doc_id: (leaf, trees[p][-1][0], top[-1][0], _digest(*_partners(trees[p], k), *_partners(top, order.index(p))))
            for p in order for k, (doc_id, leaf) in enumerate(parts[p])}


COLUMNS = ("doc_id", "source", "lang", "text")


def _table(spark, rows):
    return spark.createDataFrame([(*row, 1, "x") for row in rows],
                                 "doc_id long, text string, lang string, source string, rank int, part string")


def _rows():
    ids = [*range(0, 900), *range(5000, 5040), -7, -(1 << 62), 1 << 40, (1 << 40) + 3, (1 << 62) + 1]
    langs = ["en", "en", "en", None, "é", "", "z"]
    rows = [(doc_id, None if k % 11 == 0 else f"text é {k % 50}", langs[k % 5], None if k % 4 else "s") for k, doc_id in enumerate(ids)]
    return rows + [(9_000, "", "", "s"), (9_001, "alone", "z", "s")]


@pytest.mark.parametrize("levels", [2, 3, 12])
def test_manifest_equals_one_built_from_sorted_lists(spark, levels):
    rows = _rows()
    docs = _table(spark, rows)
    changed = docs.withColumn("text", F.when(F.pmod("doc_id", F.lit(10)) == 3, "changed").otherwise(F.col("text")))
    found = {r.doc_id: r for r in verify(build_manifest(docs, columns=COLUMNS, levels=levels), changed, columns=COLUMNS).collect()}
    assert {k: tuple(r)[1:5] for k, r in found.items()} == _expected(rows)
    for doc_id, row in found.items():
        assert row.verified == (doc_id % 10 != 3) == (row.folded_root == row.root)
        assert row.folded_root is not None


def test_repeated_missing_new_and_unnamed_rows(spark):
    rows = [(1, "a", "en", "s"), (2, "b", "en", "s"), (3, "c", "de", "s")]
    manifest = build_manifest(_table(spark, rows * 3 + [(None, "n", "en", "s")]), columns=COLUMNS)
    given = [(1, "a", "en", "s"), (1, "a", "en", "s"), (1, "other", "en", "s"), (3, "c", "de", "s"), (4, "new", "en", "s"), (None, "n", "en", "s")]
    found = verify(manifest, _table(spark, given), columns=COLUMNS).collect()
    expected = _expected(rows)
    got = sorted(((r.doc_id, r.leaf == expected.get(r.doc_id, [None])[0], r.folded_root is None, r.verified) for r in found), key=str)
    assert got == sorted([(1, True, False, True), (1, True, False, True), (1, True, False, False), (2, True, True, False),
                          (3, True, False, True), (4, True, True, False), (None, True, True, False)], key=str)


def test_of_rows_with_one_id_one_is_listed(spark):
    rows = [(1, "a", "en", "s"), (1, "b", "en", "s")]
    found = verify(build_manifest(_table(spark, rows), columns=COLUMNS), _table(spark, rows), columns=COLUMNS).collect()
    assert sorted(r.verified for r in found) == [False, True]


def test_empty_table(spark):
    docs = _table(spark, _rows()[:1]).limit(0)
    assert verify(build_manifest(docs, columns=COLUMNS), docs, columns=COLUMNS).collect() == []
