"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docland.llm.stored import stored


def _smallest(links: DataFrame) -> DataFrame:
    """For each node the smallest node that it links to, or itself."""
    return links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))


def _is_settled(links: DataFrame) -> bool:
    """Whether every node but the smallest of its component links to that one alone."""
    ends = links.select(F.col("b").alias("a")).distinct()
    return (links.join(ends, "a", "left_semi").isEmpty()
            and links.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").isEmpty())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is its smallest node.

    In turn, every node's larger neighbours and then its smaller ones are linked to
    the smallest node that it knows.  Links only change ends, so their number
    doesn't grow, and a long chain halves in each step.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a > b").distinct(), "links")
    while not _is_settled(now):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(_smallest(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        now = stored(larger.join(_smallest(larger), "a")
                     .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
                     .select("link.*").where("a > b").distinct(), "links")
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
