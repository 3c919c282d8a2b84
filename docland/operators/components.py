"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docland.runtime import stored


def links_by_shared(holders: DataFrame, node: str, shared: str) -> DataFrame:
    """Links ``a, b`` that join all nodes with the same ``shared`` value.

    Each holder is linked to the value's smallest holder only, so a value with many
    holders gives as many links and not one for each pair.
    """
    first = holders.groupBy(shared).agg(F.min(node).alias("b"))
    return holders.join(first, shared).select(F.col(node).alias("a"), "b").where("a <> b").distinct()


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Every round has two steps: a node's larger neighbours are linked to the smallest node
    that it knows, then its smaller neighbours are.  Links move but never multiply, and chains
    shrink by a factor each round.  The rounds end when links no longer change, that is,
    when every node is linked to its component's smallest alone.
    """
    down = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_least_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = larger.join(_least_neighbour(larger), "a")
        moved = (smaller.select("a", F.col("least").alias("b"))
                 .unionByName(smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))).where("a > b").distinct())
        moved = stored(moved, "links")
        if moved.exceptAll(down).isEmpty() and down.exceptAll(moved).isEmpty():
            break
        down = moved
    return (down.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
