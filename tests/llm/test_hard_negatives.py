import numpy as np
import pytest
from pyspark.sql import functions as F

from docland.llm import hard_negatives as module
from docland.llm.hard_negatives import exact_products, hard_negatives


def test_products_are_exact():
    random = np.random.default_rng(1)
    for longest, width in ((3, 1), (256, 64), (40_000, 2500), (2**22, 8)):
        left, right = (random.integers(-longest, longest + 1, (rows, width)) for rows in (5, 9))
        right[0] = left[0] = longest
        assert (exact_products(left, right) == left @ right.T).all()


def _expected(rows, every):
    ids = [k for k, _, _ in rows]
    vectors = np.floor(256 * np.array([v for _, v, _ in rows])).astype(np.int64)
    found = set()
    for a, (anchor, _, label) in enumerate(rows):
        if anchor % every:
            continue
        scores = vectors @ vectors[a]
        order = [k for k in np.lexsort((ids, -scores)) if k != a]
        for p in [k for k in order if rows[k][2] == label][:5]:
            near = [k for k in order if rows[k][2] != label and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]][:10]
            found |= {(anchor, ids[p], rank + 1, ids[k], int(scores[p]), int(scores[k])) for rank, k in enumerate(near)}
    return found


def _found(spark, rows, every):
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, embedding array<double>, label int, length int, block string")
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % every == 0).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("block_bytes", [1 << 22, 1 << 13])
def test_matches_a_comparison_with_all_rows(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(module, "BLOCK_BYTES", block_bytes)
    random = np.random.default_rng(2)
    centres = random.normal(size=(4, 6))
    rows = [(k, (centres[k % 4] + random.normal(size=6)).tolist(), int(random.integers(3))) for k in range(400)]
    rows += [(k, [0.5] * 6, k % 2) for k in range(400, 440)]  # equal vectors tie
    assert _found(spark, rows, 20) == _expected(rows, 20)


def test_rows_that_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.5, 0.5], 2), (3, [0.6, 0.1], 2)]
    odd = [(4, None, 2), (5, [0.5, None], 2), (6, [0.5, float("nan")], 2), (7, [float("inf"), 0.5], 2), (8, [0.5, 0.5], None),
           (None, [0.5, 0.5], 2), (9, [0.5], 2), (10, [1e300, 0.0], 2), (11, [], 2), (3, [0.6, 0.1], 2)]
    assert _found(spark, rows + odd, 100) == _expected(rows, 100) != set()


def test_no_rows_and_no_anchors(spark):
    assert _found(spark, [(1, [1.0], 1)], 2) == set()
    table = spark.createDataFrame([(0, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(table.limit(0), F.col("vec_id") == 0).collect() == []
    assert hard_negatives(table, F.col("vec_id") == 0).collect() == []
