"""Approximate nearest neighbours by NN-descent and greedy graph search.

Every vector gets a list of near vectors.  The lists start from small cells around
a sample of pivots, within which all vectors are compared.  They improve by the
rule that a neighbour of a neighbour is likely a neighbour: each vector's
neighbours are joined and compared with one another, and whoever finds a nearer
one than its farthest takes it over.

A query starts at its own place in the graph and keeps a list of the nearest
vectors met so far.  All unexplored ones on the list are explored in one join, until
there is nothing left to explore.  All queries advance together.

Equal vectors are one node of the graph, so that many copies of one vector don't
fill each other's lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docland.llm.samples import sample_of
from docland.llm.stored import stored
from docland.runtime import read_table

#: Neighbours of each vector in the graph.
DEGREE = 20

#: Neighbours of neighbours are compared until no more than this part of all links is new.
SETTLED = 0.01

#: Nearest vectors that a query keeps while it searches; more find more.
KEPT = 250

#: Vectors for each pivot; pivots that a cell is split by at once, at most; and cells that each vector is put into.
CELL_SIZE, MOST_PIVOTS, CELLS = 500, 1024, 5

#: Vectors that are compared with one another in one task; larger cells are split around pivots of their own.
MOST_COMPARED = 4000

#: Bytes of vectors that one task compares as neighbours of neighbours, about.
GROUP_BYTES = 64 << 20

#: A cell that keeps more than this part of the one it was split from holds vectors too alike for pivots to part.
ALIKE = 0.9


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors stored as single-precision numbers in a binary column, one for each row."""
    data = b"".join(value.as_py() for value in column)
    return np.frombuffer(data, np.float32).reshape(len(column), -1 if data else 0)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` as doubles, of rows that can have a direction."""
    rows = (vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .dropna().groupBy("vec_id").agg(F.min("vector").alias("vector"))
            .where(F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                   & F.exists("vector", lambda x: x != 0)))
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (common["length"] if common else 0))


def _nodes(rows: DataFrame) -> DataFrame:
    """Distinct vectors: ``node``, its smallest id, the vector, and ``code``, its direction in single precision."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array(batch.column("vector").to_pylist(), np.float64).reshape(batch.num_rows, -1)
            found /= np.abs(found).max(1, keepdims=True)
            codes = (found / np.linalg.norm(found, axis=1, keepdims=True)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary())],
                                             ["node", "vector", "code"])

    return (rows.groupBy("vector").agg(F.min("vec_id").alias("node")).select("node", "vector")
            .mapInArrow(coded, "node long, vector array<double>, code binary"))


def _nearest(links: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest distinct neighbours of each node."""
    rank = Window.partitionBy("node").orderBy(F.desc("near"), "other")
    best = links.groupBy("node", "other").agg(F.max("near").alias("near"), F.min("since").alias("since"))
    return best.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= count).drop("rank")


def _split(cells: DataFrame) -> DataFrame:
    """Cells of which none is too large to compare, unless pivots can't part its vectors.

    ``was`` is the size of the cell that a vector's cell was split from.  Each vector of
    a large cell goes to the nearest of some pivots from that cell, again and again.
    """
    def put(key: tuple, table: pa.Table, pivots: pa.Table) -> pa.Table:
        if not len(table) or not len(pivots):
            return table.select(["cell", "node", "code", "was"])
        nearest = np.argmax(_matrix(table["code"]) @ _matrix(pivots["code"]).T, axis=1)
        inner = pa.array([hash((key[0].as_py(), pivot)) for pivot in pivots["node"].to_pylist()], pa.int64())
        return pa.table({"cell": inner.take(pa.array(nearest)), "node": table["node"], "code": table["code"], "was": table["was"]})

    while True:
        sizes = cells.groupBy("cell").agg(F.count("*").alias("size"), F.max("was").alias("before"))
        large = stored(sizes.where((F.col("size") > MOST_COMPARED) & (F.col("size") <= ALIKE * F.col("before"))), "large-cells")
        if large.isEmpty():
            return cells
        rows = (cells.join(large, "cell").withColumn("was", F.col("size"))
                .withColumn("chunks", F.ceil(F.col("size") / MOST_COMPARED)))
        one_of = F.ceil(F.col("size") / F.least(F.lit(MOST_PIVOTS), F.col("size") / CELL_SIZE))
        pivots = stored(rows.where(F.pmod(F.xxhash64("node", "cell"), one_of) == 0).select("cell", "node", "code", "chunks"), "pivots")
        pivots = pivots.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        rows = rows.select("cell", "node", "code", "was", F.pmod(F.xxhash64("cell", "node", "size"), "chunks").alias("chunk"))
        inner = (rows.groupBy("cell", "chunk").cogroup(pivots.groupBy("cell", "chunk"))
                 .applyInArrow(put, "cell long, node long, code binary, was long"))
        cells = stored(cells.join(large, "cell", "left_anti").unionByName(inner), "cells")


def _in_cells(nodes: DataFrame, degree: int) -> DataFrame:
    """First links, from comparing all vectors that share a cell."""
    count = nodes.count()
    most = max(1, min(MOST_PIVOTS, count // CELL_SIZE))
    pivots = _matrix(sample_of(nodes.select("node", "code"), "node", most).toArrow()["code"])

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _matrix(batch.column("code")) @ pivots.T
            cells = np.argsort(-near, axis=1, kind="stable")[:, :CELLS]
            rows = pa.array(np.repeat(np.arange(batch.num_rows), cells.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(cells.ravel().astype(np.int64)), *(c.take(rows) for c in batch.columns)],
                                             ["cell", "node", "code"])

    def compared(table: pa.Table) -> pa.Table:
        node, codes = np.asarray(table["node"]), _matrix(table["code"])
        size = min(degree, len(node) - 1)
        found = []
        for start in range(0, len(node) if size else 0, 1000):
            near = codes[start:start + 1000] @ codes.T
            near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
            other = np.argpartition(-near, size - 1, axis=1)[:, :size]
            found.append((np.repeat(node[start:start + 1000], size), node[other].ravel(),
                          np.take_along_axis(near, other, 1).ravel()))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0, np.float32)]
        return pa.table(dict(zip(("node", "other", "near"), columns)))

    cells = nodes.select("node", "code").mapInArrow(put, "cell long, node long, code binary")
    cells = _split(stored(cells.withColumn("was", F.lit(CELLS * count).cast("long")), "cells"))
    parts = cells.groupBy("cell").agg(F.ceil(F.count("*") / MOST_COMPARED).alias("parts"))
    return (cells.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("node", "cell"), F.col("parts")))
            .groupBy("cell", "part").applyInArrow(lambda key, table: compared(table), "node long, other long, near float"))


def _neighbours_of_neighbours(graph: DataFrame, nodes: DataFrame, degree: int, last: int) -> DataFrame:
    """Links found by comparing the neighbours of each node, where they improve a list.

    Nodes without a link since the ``last`` round have had theirs compared before.
    """
    worst = graph.groupBy("node").agg(F.min("near").alias("worst"), F.count("*").alias("links"))
    members = nodes.select("node", "code").join(worst, "node").select(
        F.col("node").alias("member"), "code", F.when(F.col("links") >= degree, F.col("worst")).otherwise(-2.0).cast("float").alias("worst"))
    # A node also meets those that list it, as many as it lists itself.
    back = graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "since").withColumn(
        "rank", F.row_number().over(Window.partitionBy("node").orderBy(F.xxhash64("node", "other"))))
    pairs = graph.select("node", "other", "since").union(back.where(F.col("rank") <= degree).select("node", "other", "since"))
    changed = pairs.where(F.col("since") == last).select("node").distinct()
    pairs = pairs.select("node", "other").distinct().join(changed, "node", "left_semi")
    # Each of the pairs brings a vector; the number of groups follows from their bytes, whatever the session's settings.
    pairs = stored(pairs, "pairs")
    size = nodes.select(F.octet_length("code")).first()
    tasks = int(graph.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    count = max(tasks, pairs.count() * (size[0] if size else 0) // GROUP_BYTES + 1)

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by("center")
        center, member, worst = (np.asarray(table[c]) for c in ("center", "member", "worst"))
        codes, found = _matrix(table["code"]), [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))]
        cuts = [0, *(np.flatnonzero(center[1:] != center[:-1]) + 1).tolist(), len(center)]
        for first, end in zip(cuts, cuts[1:]):
            near = codes[first:end] @ codes[first:end].T
            np.fill_diagonal(near, -np.inf)
            one, two = np.nonzero(near > worst[first:end, None])
            found.append((member[first + one], member[first + two], near[one, two]))
        node, other, near = (np.concatenate(c) for c in zip(*found))
        _, once = np.unique(np.stack([node, other]), axis=1, return_index=True) if len(node) else (None, np.empty(0, np.int64))
        return pa.table({"node": node[once], "other": other[once], "near": near[once]})

    return (pairs.select(F.col("node").alias("center"), F.col("other").alias("member")).join(members, "member")
            .withColumn("group", F.pmod(F.xxhash64("center"), F.lit(count)))
            .groupBy("group").applyInArrow(compared, "node long, other long, near float"))


def neighbour_graph(nodes: DataFrame, degree: int = DEGREE) -> DataFrame:
    """``node, other, near, since``: up to ``degree`` near nodes of every node, their cosine, and the round that found them."""
    graph = stored(_nearest(_in_cells(nodes, degree).withColumn("since", F.lit(0)), degree), "neighbours")
    last, links = 0, graph.count()
    new = links
    while new > SETTLED * links:
        found = _neighbours_of_neighbours(graph, nodes, degree, last).withColumn("since", F.lit(last + 1))
        graph = stored(_nearest(graph.select(found.columns).union(found), degree), "neighbours")
        last += 1
        new = graph.where(F.col("since") == last).count()
    return graph


def _searched(starts: DataFrame, graph: DataFrame, nodes: DataFrame, kept: int) -> DataFrame:
    """``query, node, near``: the nearest nodes that each query meets on its way through the graph."""
    others = nodes.select(F.col("node").alias("other"), "code")
    lists = stored(graph.join(others, "other").groupBy("node")
                   .agg(F.collect_list(F.struct("other", "code")).alias("links")), "neighbour-lists")
    codes = stored(starts.join(nodes.select("node", "code"), "node").select("query", "code"), "queries")
    state = stored(starts.select("query", "node", F.lit(1.0).cast("float").alias("near"), F.lit(False).alias("explored")), "search")

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            sizes = np.diff(np.asarray(links.offsets))
            links = links.flatten()
            codes, own = _matrix(links.field("code")), np.repeat(np.arange(batch.num_rows), sizes)
            near = np.einsum("ij,ij->i", codes, _matrix(batch.column("code"))[own])
            better = near > np.asarray(batch.column("least"))[own]
            yield pa.RecordBatch.from_arrays(
                [batch.column("query").take(pa.array(own[better])), links.field("other").filter(pa.array(better)),
                 pa.array(near[better])], ["query", "node", "near"])

    rank = Window.partitionBy("query").orderBy(F.desc("near"), "node")
    while not state.where(~F.col("explored")).isEmpty():
        least = state.groupBy("query").agg(F.when(F.count("*") >= kept, F.min("near")).otherwise(-2.0).cast("float").alias("least"))
        new = (state.where(~F.col("explored")).select("query", "node").join(lists, "node").join(codes, "query")
               .join(least, "query").select("query", "code", "least", "links").mapInArrow(met, "query long, node long, near float"))
        both = state.withColumn("explored", F.lit(True)).unionByName(new.withColumn("explored", F.lit(False)))
        state = stored(both.groupBy("query", "node").agg(F.max("near").alias("near"), F.max("explored").alias("explored"))
                       .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= kept).drop("rank"), "search")
    return state.select("query", "node", "near")


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two arrays of doubles."""
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", kept: int = KEPT) -> DataFrame:
    """The ``count`` nearest other vectors of each query, by cosine.

    ``is_query`` is a condition on the column ``vec_id``.  Returns ``query_id, rank,
    vec_id, score``; equal scores rank by id.  Vectors that are null, all zeros, or
    hold a null or non-finite number take no part, nor do those of another length
    than most have.  Of rows with the same id one counts.  Copies of a vector are
    found exactly, others with a recall that grows with ``kept``.
    """
    rows = stored(_usable(vectors, id_col, vector_col), "vectors")
    nodes = stored(_nodes(rows), "nodes")
    # Only the smallest ids of equal vectors can be among the nearest, and one may be the query's own.
    of_equals = Window.partitionBy("vector").orderBy("vec_id")
    members = (rows.withColumn("place", F.row_number().over(of_equals)).where(F.col("place") <= count + 1)
               .join(nodes.select("node", "vector"), "vector").select("node", "vec_id"))
    queries = stored(rows.where(is_query).join(nodes.select("node", "vector"), "vector")
                     .select(F.col("vec_id").alias("query"), "node", "vector"), "query-vectors")
    near = _searched(queries.select("query", "node"), neighbour_graph(nodes), nodes, kept)
    # Single precision may swap close ones, so all that were kept are compared exactly.
    scored = (near.select("query", "node").join(nodes.select("node", F.col("vector").alias("other")), "node")
              .join(queries.select("query", "vector"), "query")
              .select("query", "node", cosine(F.col("vector"), F.col("other")).alias("score")))
    place = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (scored.join(members, "node").where("vec_id != query").withColumn("rank", F.row_number().over(place))
            .where(F.col("rank") <= count)
            .select(F.col("query").alias("query_id"), "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
