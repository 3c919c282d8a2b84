"""Corpus-wide statistics for blocks of documents, without shipping the statistics whole.

Documents are dealt to blocks of a bounded number of bytes.  Every block asks for
the 64-bit keys that occur in it, each once.  The keys are dealt to buckets by
their upper bits; a bucket sees the requests of all blocks, works out an answer to
every key, and sends the answers back in the order of the questions.  A block then
reads its documents a second time, next to the answers.

So a task holds one block and its own keys, or one bucket of keys, never a
table that grows with the corpus; a key that every document has is asked for once
by each block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def in_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int, *more: Column) -> tuple[DataFrame, int]:
    """``block, doc_id, text`` (as bytes; null as empty) and ``more``, and the number of blocks.

    Blocks have ``block_bytes`` of text on average.  Larger ones repeat fewer
    questions, but take more memory.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                       *more)
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-total // block_bytes))
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(count)).cast("int")
    return rows.select(block.alias("block"), *rows.columns), count


def even_firsts(buckets: int) -> np.ndarray:
    """The lowest key of each bucket, if keys are spread evenly over 64 bits."""
    return np.array([min(-(-(k << 64) // buckets), 2**64 - 1) for k in range(buckets)], np.uint64)


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, upper bytes apart from lower ones, which shuffles compress well."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The keys that ``packed`` took."""
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def answers_to(blocks: DataFrame, ask: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
               answer: Callable[[np.ndarray, np.ndarray], np.ndarray], firsts: np.ndarray) -> DataFrame:
    """Answers to the keys of all blocks.

    ``ask`` gives the sorted distinct keys of a block, as unsigned 64-bit integers,
    and a count for each.  ``answer`` takes the sorted distinct keys of a bucket and
    the sums of their counts, and gives a value for each key.  ``firsts`` has the
    lowest key of each bucket.
    """
    def asked(table: pa.Table) -> pa.Table:
        keys, counts = ask(table)
        bounds = np.append(np.searchsorted(keys, firsts), len(keys))
        used = np.flatnonzero(bounds[1:] > bounds[:-1])
        cuts = [slice(bounds[k], bounds[k + 1]) for k in used]
        return pa.table({"block": pa.repeat(table["block"][0], len(used)), "bucket": pa.array(used, pa.int32()),
                         "asked_keys": pa.array([packed(keys[c]) for c in cuts], pa.binary()),
                         "asked_counts": pa.array([counts[c].astype(np.int64).tobytes() for c in cuts], pa.binary())})

    def answered(table: pa.Table) -> pa.Table:
        asked_keys = [unpacked(x.as_py()) for x in table["asked_keys"]]
        counts = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["asked_counts"]])
        keys, at = np.unique(np.concatenate(asked_keys), return_inverse=True)
        total = np.bincount(at, counts, len(keys)).astype(np.int64)
        values = answer(keys, total)[at]
        ends = np.cumsum([len(k) for k in asked_keys])
        distinct = int((total[np.searchsorted(keys, np.uint64(1 << 63)):] > 0).sum())
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "answers": pa.array([v.tobytes() for v in np.split(values, ends[:-1])], pa.binary()),
                         "kind": pa.repeat(values.dtype.str, len(asked_keys)),
                         "distinct": pa.array([distinct] + [0] * (len(asked_keys) - 1), pa.int64())})

    return (blocks.groupBy("block").applyInArrow(asked, "block int, bucket int, asked_keys binary, asked_counts binary")
            .groupBy("bucket").applyInArrow(
                answered, "block int, bucket int, answers binary, kind string, distinct long"))


def with_answers(blocks: DataFrame, answers: DataFrame, finish: Callable[[pa.Table, np.ndarray, int], pa.Table],
                 schema: str) -> DataFrame:
    """Run ``finish`` on every block and the answers to its keys, in the order of the keys.

    ``finish`` also gets a number that adds up, over all blocks, to the distinct keys
    with the highest bit set that have a count.
    """
    def finished(docs: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        found = [np.frombuffer(x.as_py(), kind.as_py()) for x, kind in zip(answers["answers"], answers["kind"])]
        return finish(docs, np.concatenate(found) if found else np.empty(0), sum(answers["distinct"].to_pylist()))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finished, schema)
