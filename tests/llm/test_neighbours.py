import numpy as np
from pyspark.sql import functions as F

from docland.llm import neighbours
from docland.llm.neighbours import nearest_neighbours


def _nearest(ids, vectors, query, count=5):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.round(unit @ unit[ids.index(query)], 12)
    return [(ids[k], near[k]) for k in np.lexsort((ids, -near)) if ids[k] != query][:count]


def test_recall_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 100)
    monkeypatch.setattr(neighbours, "KEPT", 60)
    random = np.random.default_rng(3)
    vectors = random.normal(size=(3000, 16)) + 2 * random.normal(size=(6, 16))[random.integers(0, 6, 3000)]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for row in nearest_neighbours(table, F.col("vec_id") % 50 == 0, kept=60).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    hits = 0
    for query in range(0, 3000, 50):
        expected = dict(_nearest(list(range(3000)), vectors, query))
        assert len(found[query]) == 5 and [s for _, s in found[query]] == sorted((s for _, s in found[query]), reverse=True)
        hits += len(expected.keys() & {k for k, _ in found[query]})
    assert hits >= 0.9 * 300


def test_large_cells_are_split_by_nearness(spark, monkeypatch):
    """Lists of near vectors stay good where the first cells are far too large to compare."""
    monkeypatch.setattr(neighbours, "MOST_PIVOTS", 4)
    monkeypatch.setattr(neighbours, "CELL_SIZE", 20)
    monkeypatch.setattr(neighbours, "MOST_COMPARED", 60)
    random = np.random.default_rng(5)
    vectors = random.normal(size=(4000, 12))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for row in neighbours.neighbour_graph(neighbours._nodes(table.withColumnRenamed("embedding", "vector")), 10).collect():
        found.setdefault(row.node, set()).add(row.other)
    hits = sum(len(found[k] & {i for i, _ in _nearest(range(4000), vectors, k, 10)}) for k in range(0, 4000, 40))
    assert hits >= 0.9 * 1000


def test_descent_improves_the_first_lists(spark, monkeypatch):
    """With few small cells for each vector, most near vectors are only found as neighbours of neighbours."""
    for name, value in {"CELLS": 2, "CELL_SIZE": 40, "GROUP_BYTES": 50_000}.items():
        monkeypatch.setattr(neighbours, name, value)
    vectors = np.random.default_rng(9).normal(size=(3000, 8))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, vector array<double>")
    nodes = neighbours.stored(neighbours._nodes(table), "nodes")

    def recall(graph):
        found = {}
        for row in graph.collect():
            found.setdefault(row.node, set()).add(row.other)
        return sum(len(found.get(k, set()) & {i for i, _ in _nearest(range(3000), vectors, k, 10)}) for k in range(0, 3000, 30)) / 1000

    first = recall(neighbours._nearest(neighbours._in_cells(nodes, 10).withColumn("since", F.lit(0)), 10))
    last = recall(neighbours.neighbour_graph(nodes, 10))
    print(f"recall {first} before the descent, {last} after")
    assert last >= max(0.9, first + 0.1)


def test_nearest_of_many_nearly_equal_vectors(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=16) + 0.001 * random.normal(size=(120, 16))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for row in nearest_neighbours(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert found == {k: [i for i, _ in _nearest(range(120), vectors, k)] for k in range(0, 120, 10)}


def test_copies_and_unusable_vectors(spark):
    rows = [(k, [1.0, 2.0, 0.0]) for k in range(40)] + [(50, [0.0, 1.0, 1.0]), (51, [1.0, 0.0, 0.0]), (51, [1.0, 0.0, 0.0])]
    rows += [(60, None), (61, [0.0, 0.0, 0.0]), (62, [1.0, None, 1.0]), (63, [1.0, float("nan"), 1.0]),
             (64, [float("inf"), 1.0, 1.0]), (65, [1.0]), (None, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, embedding array<float>, node int, code string")
    found = nearest_neighbours(table, F.col("vec_id").isin(0, 3, 30, 50, 61, 65)).orderBy("query_id", "rank").collect()
    got = {}
    for row in found:
        got.setdefault(row.query_id, []).append(row.vec_id)
    assert got == {0: [1, 2, 3, 4, 5], 3: [0, 1, 2, 4, 5], 30: [0, 1, 2, 3, 4], 50: [0, 1, 2, 3, 4]}


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in rows] == [(1, 1), (2, 2)]
    assert nearest_neighbours(table.limit(0), F.col("vec_id") == 0).collect() == []
