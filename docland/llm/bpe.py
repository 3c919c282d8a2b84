"""Byte-level BPE encoding and decoding by replaying the merges over a corpus.

The distinct pieces of a batch of texts are laid out as one sequence of
symbols.  An inverted index holds, for every rank, the positions where a pair of
neighbours merges into the token of that rank.  The merges are applied in rank
order, each at all its positions at once, and only the pairs that touch a merged
place are looked up anew.  Encoding a text is then a matter of looking up its
pieces.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.llm.text_chunks import ChunkEncoder, in_slices
from docland.runtime import read_table

#: The published split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NO_PAIR = np.iinfo(np.int64).max


class MergeReplay:
    """Encoder for one table of ranks: token bytes by rank, and the pairs that merge into each."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern)
        self.width = max(ranks.values()) + 1
        self.token = [b""] * self.width
        pairs = {}
        for token, rank in ranks.items():
            self.token[rank] = token
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.byte_rank = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into."""
        if not len(self.pairs):
            return np.full(len(left), _NO_PAIR)
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], _NO_PAIR)

    def one(self, piece: bytes) -> list[int]:
        """Ids of one piece, merging its lowest and leftmost pair again and again."""
        parts = [piece[k:k + 1] for k in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[k] + parts[k + 1], _NO_PAIR), k) for k in range(len(parts) - 1))
            if rank == _NO_PAIR:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of distinct, non-empty pieces, as little-endian unsigned 32-bit integers."""
        if not pieces:
            return []
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths)
        symbol = self.byte_rank[np.frombuffer(b"".join(pieces), np.uint8)]
        size = len(symbol)
        # Neighbours by position; a piece's first and last symbol have none beyond it.
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        after[ends - 1], before[ends - lengths] = -1, -1
        alive = np.ones(size, bool)
        rank = np.full(size, _NO_PAIR)
        inner = np.flatnonzero(after >= 0)
        rank[inner] = self._pair_ranks(symbol[inner], symbol[inner + 1])
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []
        unsure = []

        def enter(places: np.ndarray) -> None:
            places = places[rank[places] != _NO_PAIR]
            if not len(places):
                return
            places = places[np.argsort(rank[places], kind="stable")]
            of = rank[places]
            cuts = np.flatnonzero(of[1:] != of[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(of)]
            for r, a, b in zip(of[bounds[:-1]].tolist(), bounds, bounds[1:]):
                if r in index:
                    index[r].append(places[a:b])
                else:
                    index[r] = [places[a:b]]
                    heapq.heappush(waiting, r)

        enter(inner)
        while waiting:
            now = heapq.heappop(waiting)
            found = index.pop(now)
            left = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            left = left[rank[left] == now]  # a merged or changed place has another rank by now
            if not len(left):
                continue
            if len(left) > 1:
                # In a chain of overlapping pairs every second one merges, from the left.
                linked = np.r_[False, after[left[:-1]] == left[1:]]
                if linked.any():
                    place = np.arange(len(left))
                    start = np.maximum.accumulate(np.where(linked, 0, place))
                    left = left[(place - start) % 2 == 0]
            right = after[left]
            beyond = after[right]
            symbol[left], alive[right], rank[right] = now, False, _NO_PAIR
            after[left] = beyond
            has = beyond >= 0
            before[beyond[has]] = left[has]
            rank[left] = _NO_PAIR
            previous = before[left]
            touched = np.concatenate([left[has], previous[previous >= 0]])
            if len(touched):
                touched = np.unique(touched) if len(left) > 1 else touched
                rank[touched] = self._pair_ranks(symbol[touched], symbol[after[touched]])
                if len(left) > 1 and (early := touched[rank[touched] < now]).size:
                    # Such a pair comes before other merges of this rank in the same piece.
                    unsure.append(np.searchsorted(ends, early, "right"))
                enter(touched)
        ids = symbol[alive].astype("<u4").tobytes()
        stops = (np.cumsum(alive)[ends - 1] * 4).tolist()
        out = [ids[a:b] for a, b in zip([0, *stops], stops)]
        for k in np.unique(np.concatenate(unsure)).tolist() if unsure else []:
            out[k] = np.array(self.one(pieces[k]), "<u4").tobytes()
        return out

    def chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks of text in a row, and how many each has."""
        split = [[p.encode("utf-8", "replace") for p in self.split.findall(c)] for c in chunks]
        distinct = list({p for pieces in split for p in pieces})
        known = dict(zip(distinct, self.pieces(distinct)))
        found = [b"".join(map(known.__getitem__, pieces)) for pieces in split]
        return np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4

    def text(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.lru_cache(maxsize=2)
def _encoder(path: str, pattern: str) -> tuple[MergeReplay, ChunkEncoder]:
    replay = MergeReplay(read_ranks(path), pattern)
    return replay, ChunkEncoder(replay.chunks)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids``, the text's ids as little-endian unsigned 32-bit integers.

    One row per row of ``docs``; null and empty texts have no ids.  The strings of
    special tokens are ordinary text.  The rank file must lie at ``ranks_path`` on
    every executor (by default in the folder TOKENIZER_DIR).
    """
    path = ranks_path or default_ranks()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = _encoder(path, pattern)
        for batch in in_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), encoder.ids(batch.column(1))], ["doc_id", "ids"])

    return rows.mapInArrow(encoded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The rows of ``encode`` with ``decoded``, the bytes that the ids stand for."""
    path = ranks_path or default_ranks()
    rows = encoded.select("doc_id", "ids")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay, _ = _encoder(path, pattern)
        for batch in in_slices(batches):
            found = pa.array((replay.text(ids.as_py()) for ids in batch.column(1)), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], ["doc_id", "ids", "decoded"])

    return rows.mapInArrow(texts, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def token_digests(docs: DataFrame, **options) -> DataFrame:
    """Number and digest of each document's ids, and the digest of what they decode to."""
    return decode(encode(docs, **options)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token digests of all documents."""
    return token_digests(read_table(spark, tables_dir, "documents"))
