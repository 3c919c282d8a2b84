"""Encode texts chunk by chunk, encoding each distinct chunk once.

Tokenizers that follow the common split pattern of byte-level BPE start a new
piece at every space that is followed by a character other than white space.
A text cut at those places therefore gets the same ids as the whole text.
Chunks are cut, told apart and put together again in Arrow and numpy arrays; only
chunks that a worker hasn't seen lately reach the tokenizer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct chunks that a worker remembers; beyond that it forgets those that it met only once.
REMEMBERED_CHUNKS = 1_000_000

#: Bytes of text that are cut up together.
BYTES_AT_ONCE = 8 << 20

_CUT = re.compile(r" (?=\S)")
#: A space before white space or the end, where a text must not be cut.
_OTHER_SPACE = r" (?:[\s\v\x1c-\x1f\x{85}\p{Z}]|\z)"

#: Rows that pass between Spark and a worker's result at a time.
ROWS_AT_ONCE = 2000

#: Gives the ids of all strings in a row, and how many each has.
Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which keeps the results small that are sent back at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)
        pa.default_memory_pool().release_unused()


class _Known:
    """Ids of the strings seen, which all follow ``before``."""

    def __init__(self, encode: Encode, before: str = ""):
        self.encode, self.before = encode, before
        self.strings = pa.array([], pa.large_string())
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int32)

    def forget(self) -> None:
        """Drop the strings met only once, and the counts of the others."""
        keep = self.uses > 1
        lengths = np.diff(self.ends)
        self.strings = self.strings.filter(pa.array(keep))
        self.ids = self.ids[np.repeat(keep, lengths)]
        self.ends = np.concatenate([[0], np.cumsum(lengths[keep])])
        self.uses = np.zeros(len(self.strings), np.int32)

    def places(self, strings: pa.Array) -> np.ndarray:
        """Place of each distinct string; unknown ones are encoded first."""
        place = pc.index_in(strings, value_set=self.strings)
        new = strings.filter(place.is_null())
        place = place.fill_null(-1).to_numpy().astype(np.int64)
        if len(new):
            ids, lengths = self.encode([self.before + x for x in new.to_numpy(zero_copy_only=False)])
            place[place < 0] = np.arange(len(self.strings), len(self.strings) + len(new))
            self.strings = pa.concat_arrays([self.strings, new])
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int32)])
        self.uses[place] += 1
        return place


class ChunkEncoder:
    """Ids of whole texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, encode: Encode):
        self.first, self.later = _Known(encode), _Known(encode, " ")

    def ids(self, texts: pa.Array, end: int | None = None) -> pa.Array:
        """Ids of each text, followed by the id ``end`` if there is one; a null text is empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        sizes = np.cumsum(pc.binary_length(texts).to_numpy())
        found, start = [pa.array([], pa.binary())], 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + BYTES_AT_ONCE, "right")))
            found.append(self._slice(texts.slice(start, stop - start), end))
            start = stop
        return pa.concat_arrays(found)

    def _slice(self, texts: pa.Array, end: int | None) -> pa.Array:
        special = pc.match_substring_regex(texts, _OTHER_SPACE)
        plain = self._encoded(pc.split_pattern(texts.filter(pc.invert(special)), " "), end)
        if not pc.any(special).as_py():
            return plain
        cut = [_CUT.split(text) for text in texts.filter(special).to_pylist()]
        other = self._encoded(pa.array(cut, pa.large_list(pa.large_string())), end)
        special = special.to_numpy(zero_copy_only=False)
        order = np.argsort(np.concatenate([np.flatnonzero(~special), np.flatnonzero(special)]))
        return pa.concat_arrays([plain, other]).take(pa.array(order))

    def _encoded(self, chunks: pa.Array, end: int | None) -> pa.Array:
        """Ids of texts, given as the lists of their chunks."""
        count = len(chunks)
        if not count:
            return pa.array([], pa.binary())
        if len(self.first.strings) + len(self.later.strings) > REMEMBERED_CHUNKS:
            self.first.forget()
            self.later.forget()
        lengths = pc.list_value_length(chunks).to_numpy().astype(np.int64)
        begins = np.cumsum(lengths) - lengths
        flat = chunks.flatten()
        distinct = flat.dictionary_encode()
        later = self.later.places(distinct.dictionary)[distinct.indices.to_numpy()]
        firsts = flat.take(pa.array(begins)).dictionary_encode()
        first = self.first.places(firsts.dictionary)[firsts.indices.to_numpy()]
        # One table of ids: those after a space, those at the start of a text, and the end.
        table = np.concatenate([self.later.ids, self.first.ids, np.array([end or 0], np.uint32)])
        start = np.concatenate([self.later.ends[:-1], self.first.ends[:-1] + len(self.later.ids), [len(table) - 1]])
        size = np.concatenate([np.diff(self.later.ends), np.diff(self.first.ends), [1]])
        later[begins] = first + len(self.later.strings)
        if end is not None:
            later = np.insert(later, begins + lengths, len(start) - 1)
            lengths = lengths + 1
        sizes = size[later]
        stops = np.cumsum(sizes)
        ids = table[np.arange(stops[-1]) + np.repeat(start[later] - stops + sizes, sizes)]
        offsets = np.concatenate([[0], stops[np.cumsum(lengths) - 1]]) * 4
        return pa.Array.from_buffers(pa.binary(), count, [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
