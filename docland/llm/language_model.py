"""Score documents by prediction by partial matching (PPM), learned from a corpus.

The model predicts each byte of a text from the bytes before it, by counts of what
followed the same context in the training texts.  The counts form a trie: a context
is a path from its latest byte back.  A byte that never followed the longest
context is looked for in the next shorter one, after paying for the escape, and
bytes that the longer context would have offered no longer count there.

Training counts the distinct contexts of every block of documents and adds them up
in buckets that hold whole branches of the trie; each block gets back the code
lengths of its own contexts.  So the model grows with the corpus, and no task or
driver holds all of it.  Only the counts of single bytes and byte pairs, at most
65,536 numbers, go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.llm.block_lookup import answers_to, even_firsts, in_blocks, with_answers
from docland.llm.stored import stored
from docland.llm.words import mixed, sliced_words
from docland.runtime import read_table

#: Length of the longest context in bytes; 2 to 6 fit into a key.
ORDER = 5

#: Bytes of text whose contexts one task holds.  Blocks share many contexts, so larger ones ask for less in all.
BLOCK_BYTES = 12 << 20

#: Ends a text, and stands before its first byte; it never occurs in UTF-8.
END = 0xFF

_SLICE_BYTES = 1 << 20
_WORD = np.uint64(1 << 63)  # upper bit of the keys of words; those of contexts lack it
_END_WORD = mixed(np.array([END], np.uint64)) | _WORD
_SYMBOL = np.uint64(0xFF)
# The two latest bytes come first in a key, as a number that spreads frequent pairs over the buckets.
_PAIR = (np.arange(1 << 16, dtype=np.uint64) * np.uint64(40503)) & np.uint64(0xFFFF)
_PAIR_OF = np.argsort(_PAIR)


def _kept_bits(order: int) -> np.uint64:
    """The bits of a key that hold the symbol and the latest ``order`` bytes of the context."""
    return np.uint64(((1 << 16) - 1 << 47) | sum(0xFF << 47 - 8 * k for k in range(1, order - 1)) | 0xFF)


def _spelled(texts: pa.ChunkedArray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of all contexts and the symbols after them, and the text number of each.

    A text is read as its lower-cased words with one space between, and the end.
    """
    def keys(parts: list[bytes], first: int) -> tuple[np.ndarray, np.ndarray]:
        pad = bytes([END]) * order
        data = np.frombuffer(pad + b"".join(part + pad for part in parts), np.uint8)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
        own = np.repeat(np.arange(len(parts)), lengths)
        at = np.arange(len(own)) + order + own * (order - 1)
        data = data.astype(np.uint64)
        key = _PAIR[(data[at - 1] << np.uint64(8) | data[at - 2]).astype(np.int64)] << np.uint64(47) | data[at]
        for k in range(3, order + 1):
            key |= data[at - k] << np.uint64(47 - 8 * (k - 2))
        return key, own + first

    parts, size, first = [], 0, 0
    for text in texts:
        parts.append(b" ".join(text.as_py().lower().split()))
        size += len(parts[-1])
        if size >= _SLICE_BYTES:
            yield keys(parts, first)
            parts, size, first = [], 0, first + len(parts)
    if parts:
        yield keys(parts, first)


def _word_keys(texts: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of all words and of every text's end, and the text number of each."""
    first = 0
    for words in sliced_words(texts):
        count = len(words.bounds) - 1
        own = np.repeat(np.arange(count), np.diff(words.bounds))
        yield (np.concatenate([words.hashes | _WORD, np.repeat(_END_WORD, count)]),
               np.concatenate([own, np.arange(count)]) + first)
        first += count


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key its place among the distinct ones, and those."""
    places, found = pd.factorize(keys.view(np.int64))
    return places, found.view(np.uint64)


def _sorted_keys(source: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, list]:
    """All distinct keys in order, and each slice as places in its distinct keys, those, and text numbers."""
    slices = []
    for keys, own in source:
        places, distinct = _distinct(keys)
        slices.append((places.astype(np.int32), distinct, own.astype(np.int32)))
    return np.unique(np.concatenate([distinct for _, distinct, _ in slices])), slices


class Trie:
    """A branch of the trie: what followed the contexts that end in certain pairs of bytes."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray, order: int):
        self.keys, self.counts, self.pairs, self.order = keys, counts, pairs, order

    def log_probabilities(self) -> np.ndarray:
        """Log of the probability of each key's symbol after its context, by method D."""
        keys, order = self.keys, self.order
        symbol = (keys & _SYMBOL).astype(np.int64)
        latest = _PAIR_OF[(keys >> np.uint64(47)).astype(np.int64)] >> 8
        result, waiting = np.zeros(len(keys)), np.ones(len(keys), bool)

        def step(n: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> None:
            """``n`` of ``total`` occurrences, of ``kinds`` symbols, that longer contexts don't offer."""
            some = waiting & (total > 0)
            hit, miss = some & (n > 0), some & (n == 0)
            result[hit] += np.log((2 * n[hit] - 1) / (2 * total[hit]))
            result[miss] += np.log(kinds[miss] / (2 * total[miss]))
            waiting[hit] = False

        seen, counts = keys[self.counts > 0], self.counts[self.counts > 0]
        offered_n, offered_kinds = np.zeros(len(keys)), np.zeros(len(keys))
        for k in range(order, 1, -1):
            bits = _kept_bits(k)
            entries, at = np.unique(seen & bits, return_inverse=True)
            n = np.bincount(at, counts, len(entries))
            contexts, of = np.unique(entries & ~_SYMBOL, return_inverse=True)
            total, kinds = np.bincount(of, n, len(contexts)), np.bincount(of, minlength=len(contexts))
            place, known = _found(contexts, keys & bits & ~_SYMBOL)
            entry, here = _found(entries, keys & bits)
            step(np.where(here, n[entry], 0) if len(n) else np.zeros(len(keys)),
                 np.where(known, total[place], 0) - offered_n if len(total) else np.zeros(len(keys)),
                 np.where(known, kinds[place], 0) - offered_kinds if len(total) else np.zeros(len(keys)))
            # What this context offers, counted in the next shorter one.
            if k > 2:
                shorter, back = np.unique(entries & _kept_bits(k - 1), return_inverse=True)
                below = np.bincount(back, n, len(shorter))[back]
            else:
                below = self.pairs[_PAIR_OF[(entries >> np.uint64(47)).astype(np.int64)] >> 8,
                                   (entries & _SYMBOL).astype(np.int64)]
            offered = np.bincount(of, below, len(contexts))
            offered_n = np.where(known, offered[place], 0) if len(total) else offered_n
            offered_kinds = np.where(known, kinds[place], 0) if len(total) else offered_kinds
        pairs, single = self.pairs, self.pairs.sum(0)
        step(pairs[latest, symbol], pairs.sum(1)[latest] - offered_n, (pairs > 0).sum(1)[latest] - offered_kinds)
        follows = pairs > 0
        step(single[symbol], single.sum() - (follows @ single)[latest], (single > 0).sum() - follows.sum(1)[latest])
        result[waiting] -= np.log(256 - (single > 0).sum())
        return result


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def _pair_counts(texts: DataFrame) -> np.ndarray:
    """How often each byte follows each other byte in the texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for keys, _ in _spelled(batch.column(0), 2):
                latest = _PAIR_OF[(keys >> np.uint64(47)).astype(np.int64)] >> 8
                total += np.bincount(latest << 8 | (keys & _SYMBOL).astype(np.int64), minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["pair", "n"])

    rows = texts.mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(1 << 16)
    total[[row["pair"] for row in rows]] = [row["n"] for row in rows]
    return total.reshape(256, 256)


def model_scores(docs: DataFrame, held_out: Column, order: int = ORDER, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Score every document by a model of those that ``held_out``, a condition on ``docs``, leaves.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``,
    one row per row of ``docs``.  Tokens are the lower-cased words and the end of the
    text.  ``base_score`` is the log10 probability of the tokens by their smoothed
    frequencies in the training texts, and ``score`` the log10 probability that the
    byte model gives to the words, with one space between, and the end.  A null text
    is only its end, and a null condition is taken as false.  Words are told apart by
    63-bit hashes.
    """
    held = F.coalesce(held_out, F.lit(False)).alias("held_out")
    blocks, count = in_blocks(docs, id_col, text_col, BLOCK_BYTES, held)
    pairs = _pair_counts(blocks.where(~F.col("held_out")).select("text"))
    tries = np.array([k * (1 << 16) // -(-count // 2) << 47 for k in range(-(-count // 2))], np.uint64)
    firsts = np.concatenate([tries, even_firsts(count // 2) // np.uint64(2) + _WORD]) if count > 1 else tries

    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        learn = ~np.asarray(table["held_out"].combine_chunks().to_numpy(zero_copy_only=False), bool)
        found, counts = [], []
        for source in (_spelled(table["text"], order), _word_keys(table["text"])):
            for keys, own in source:
                places, distinct = _distinct(keys)
                found.append(distinct)
                counts.append(np.bincount(places, learn[own], len(distinct)))
        keys, at = np.unique(np.concatenate(found), return_inverse=True)
        return keys, np.bincount(at, np.concatenate(counts), len(keys))

    def answer(keys: np.ndarray, total: np.ndarray) -> np.ndarray:
        cut = int(np.searchsorted(keys, _WORD))
        known = Trie(keys[:cut], total[:cut], pairs, order).log_probabilities()
        return np.concatenate([known / np.log(10), total[cut:]]).astype(np.float32)

    def finish(table: pa.Table, values: np.ndarray, distinct_words: int) -> pa.Table:
        size = table.num_rows
        score, base, known, tokens = (np.zeros(size) for _ in range(4))
        contexts, slices = _sorted_keys(_spelled(table["text"], order))
        for places, distinct, own in slices:
            score += np.bincount(own, values[np.searchsorted(contexts, distinct)][places], size)
        words, slices = _sorted_keys(_word_keys(table["text"]))
        counts = values[len(contexts):].astype(np.float64)
        for places, distinct, own in slices:
            n = counts[np.searchsorted(words, distinct)]
            base += np.bincount(own, np.log10(n + 0.5)[places], size)
            known += np.bincount(own, (n > 0)[places], size)
            tokens += np.bincount(own, minlength=size)
        return pa.table({"doc_id": table["doc_id"], "held_out": table["held_out"],
                         "n_tokens": pa.array(tokens.astype(np.int64)), "n_known": pa.array(known.astype(np.int64)),
                         "base": pa.array(base), "score": pa.array(score),
                         "distinct_words": pa.array([distinct_words] + [0] * (size - 1), pa.int64())})

    kind = blocks.schema["doc_id"].dataType.simpleString()
    scored = stored(with_answers(blocks, answers_to(blocks, ask, answer, firsts), finish,
                                 f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, "
                                 "score double, distinct_words long"), "model-scores")
    learned, vocabulary = scored.agg(F.coalesce(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.lit(0)),
                                     F.coalesce(F.sum("distinct_words"), F.lit(0))).first()
    each = float(np.log10(learned + 0.5 * (vocabulary + 1)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(learned).cast("long").alias("train_tokens"),
                         (F.col("base") - F.col("n_tokens") * F.lit(each)).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them, chosen by the id's checksum."""
    fifth = F.crc32(F.col("doc_id").cast("string")) % 5
    return model_scores(read_table(spark, tables_dir, "documents"), fifth == 1)
