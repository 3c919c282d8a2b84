"""Hard negatives: rows of another label that an anchor finds nearly as close as its positives.

Closeness is the inner product of vectors scaled to integers, computed exactly.
Matrix products run in single precision, which is fast but holds only 24 bits.  So the
matrices are multiplied modulo several small primes, where no sum can outgrow those bits,
and the remainders together give the exact signed score (Chinese remaindering).

Anchors meet all rows in blocks of bounded size, spread over tasks by Spark.  Each block
reports only the best rows of every anchor, which windows then rank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docland.llm.stored import stored

#: Bytes of vectors on each side of a block, and about 16,000 rows at most.
BLOCK_BYTES = 1 << 22

#: Anchors whose scores are in memory at once.
ROWS_AT_ONCE = 128

#: Longest scaled vector: products of two then stay below 2**48.
LONGEST = float(1 << 24)

#: Primes below 2**8; the product of all is over twice the largest score.
PRIMES = (251, 241, 239, 233, 229, 227, 223)

_NONE = np.iinfo(np.int64).min


def _product(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    """``left @ right.T`` modulo a prime, in single precision."""
    half = prime // 2
    a, b = (((m + half) % prime - half).astype(np.float32) for m in (left, right))
    total = np.zeros((len(a), len(b)), np.float32)
    width = (1 << 24) // (half + 1) ** 2 - 1
    for start in range(0, a.shape[1], width):
        total = np.mod(total + a[:, start:start + width] @ b[:, start:start + width].T, np.float32(prime))
    return total.astype(np.int64)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of integer matrices, exactly, for scores below 2**48."""
    longest = [np.sqrt((m.astype(np.float64) ** 2).sum(1).max(initial=0)) for m in (left, right)]
    bound = 2 * longest[0] * longest[1] + 2
    scores, modulus = _product(left, right, PRIMES[0]), PRIMES[0]
    for prime in PRIMES[1:]:
        if modulus > bound:
            break
        # The multiple of the modulus so far that gives the right remainder for the next prime too.
        more = (_product(left, right, prime) - scores) % prime * pow(modulus, -1, prime) % prime
        scores, modulus = scores + more * modulus, modulus * prime
    return np.where(scores > modulus // 2, scores - modulus, scores)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten()
    return np.asarray(values, np.int64).reshape(len(column), -1)


def _largest(keys: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest keys of each row, largest first."""
    count = min(count, keys.shape[1])
    return -np.sort(-np.partition(keys, keys.shape[1] - count, axis=1)[:, keys.shape[1] - count:], axis=1)


def _keyed(anchors: pa.Table, rows: pa.Table):
    """Slices of anchors with a key for every row: the score, then the smaller id first."""
    vectors, others, size = _matrix(anchors["vector"]), _matrix(rows["vector"]), len(rows)
    for start in range(0, len(vectors), ROWS_AT_ONCE):
        scores = exact_products(vectors[start:start + ROWS_AT_ONCE], others)
        yield slice(start, start + len(scores)), scores * size + np.arange(size - 1, -1, -1)


def _usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with integers in the vector, one row for each id."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform("vector", lambda x: F.floor(x * scale))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x * float(scale) ** 2))
    return (vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).cast("string").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
            .dropna().where(finite & (length < LONGEST - 2 * F.sqrt(F.size("vector"))))
            .groupBy("vec_id").agg(F.min(F.struct("label", scaled.cast("array<int>").alias("vector"))).alias("one"))
            .select("vec_id", "one.label", "one.vector", F.size("one.vector").alias("length")))


def _blocks(anchors: DataFrame, rows: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both tables with the columns ``block`` and ``anchor_block``, so that each anchor meets each row with equal ``by``."""
    def in_blocks(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy(by).agg(F.greatest(F.lit(1), F.ceil(F.count("*") * F.greatest(F.max("length"), F.lit(64)) * 4 / BLOCK_BYTES)).alias(name))

    counts = in_blocks(anchors, "anchor_blocks").join(in_blocks(rows, "blocks"), by)

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        found = (table.join(counts, by).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")))
                 .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
                 .drop("blocks", "anchor_blocks"))
        return found.toDF(*found.columns)  # columns of its own, since both sides come from one table

    return dealt(anchors, "anchor_block", "block"), dealt(rows, "block", "anchor_block")


def _positives(anchors: DataFrame, rows: DataFrame, count: int) -> DataFrame:
    """``anchor_id, positive_id, positive_score``: the best other rows of each anchor's label."""
    def best(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        own, ids, found = np.asarray(anchors["vec_id"]), np.asarray(rows["vec_id"]), []
        for part, keys in _keyed(anchors, rows) if len(anchors) and len(rows) else ():
            keys[own[part, None] == ids] = _NONE
            top = _largest(keys, count)
            at, place = np.nonzero(top != _NONE)
            found.append((own[part][at], ids[len(ids) - 1 - top[at, place] % len(ids)], top[at, place] // len(ids)))
        return _table(("anchor_id", "positive_id", "positive_score"), found)

    by = ["length", "label"]
    keys = [*by, "anchor_block", "block"]
    left, right = _blocks(anchors, rows, by)
    place = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return (left.groupBy(keys).cogroup(right.groupBy(keys))
            .applyInArrow(best, "anchor_id long, positive_id long, positive_score long")
            .withColumn("place", F.row_number().over(place)).where(F.col("place") <= count).drop("place"))


def _table(names: tuple[str, ...], found: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window of scores.

    ``is_anchor`` is a condition on the column ``vec_id``.  Vectors count with every
    number times ``scale``, rounded down.  An anchor's positives are the
    ``positives`` other rows of its label with the highest scores; negatives score between
    ``window`` percent of the positive's score.  Ties go to the smaller id.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null id, label or vector take no part, nor do vectors that hold a null or
    non-finite number or are longer than ``LONGEST`` when scaled.  Only vectors of the same
    length are compared.  Of rows with the same id one counts.  An empty table, or one
    without anchors, gives an empty result.
    """
    rows = stored(_usable(vectors, id_col, vector_col, label_col, scale), "scaled-vectors")
    anchors = rows.where(is_anchor)
    pairs = stored(_positives(anchors, rows, positives), "positives")
    wanted = (pairs.groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("pairs"))
              .select("vec_id", F.col("pairs.positive_id").alias("positive_id"), F.col("pairs.positive_score").alias("positive_score")))

    def best(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        own, ids, found = np.asarray(anchors["vec_id"]), np.asarray(rows["vec_id"]), []
        _, labels = np.unique(np.array(anchors["label"].to_pylist() + rows["label"].to_pylist()), return_inverse=True)
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in anchors["positive_id"].to_pylist()])]).astype(np.int64)
        partner, score = (np.asarray(anchors[c].combine_chunks().flatten(), np.int64) for c in ("positive_id", "positive_score"))
        least, most = -(-score * window[0] // 100), score * window[1] // 100
        for part, keys in _keyed(anchors, rows) if len(anchors) and len(rows) else ():
            keys[labels[:len(own)][part, None] == labels[len(own):]] = _NONE
            for k in range(positives):
                at = np.flatnonzero(offsets[part] + k < offsets[1:][part])
                pair, near = offsets[part][at] + k, keys[at]
                low, high = least[pair, None] * len(ids), most[pair, None] * len(ids) + len(ids) - 1
                top = _largest(np.where((near >= low) & (near <= high), near, _NONE), negatives)
                of, place = np.nonzero(top != _NONE)
                found.append((own[part][at][of], partner[pair][of], ids[len(ids) - 1 - top[of, place] % len(ids)],
                              score[pair][of], top[of, place] // len(ids)))
        return _table(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), found)

    keys = ["length", "anchor_block", "block"]
    left, right = _blocks(anchors.join(wanted, "vec_id"), rows, ["length"])
    place = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (left.groupBy(keys).cogroup(right.groupBy(keys))
            .applyInArrow(best, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
            .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
