"""Joins whose left side may hold a hot key.

With adaptive execution and its skew handling on (Spark's defaults), a plain
equi-join is best: AQE broadcasts the right side when its measured size
allows, and otherwise splits skewed partitions at run time. When a session
turns either off, the hot key would land in one task, so the left side is
salted by a high-cardinality column and the right side replicated across the
salt buckets; every left row still meets each of its matches exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 32
"""Number of buckets a hot key is spread over when the join is salted."""


def _adaptive_skew_handling(df: DataFrame) -> bool:
    conf = df.sparkSession.conf
    return (conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
            and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true")


def skew_safe_join(left: DataFrame, right: DataFrame, key: str, how: str, spread_by: str,
                   buckets: int = SALT_BUCKETS) -> DataFrame:
    """Equi-join on ``key`` (inner or left) that stays balanced when a key is hot on the left.

    ``spread_by`` is a high-cardinality left column (a document id) whose hash
    chooses each left row's bucket, so the salt is the same on every retry.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports inner and left joins")
    if _adaptive_skew_handling(left):
        return left.join(right, key, how)
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets)))
    replicated = right.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                               F.lit(buckets - 1).cast("bigint"))))
    return salted_left.join(replicated, [key, "_salt"], how).drop("_salt")
