"""Hashes of the words of many texts at once.

Texts are handled as UTF-8 bytes in Arrow's layout: one long byte string and the
offsets of the texts in it.  A word's hash is a polynomial over its bytes, taken
from a running sum over the whole string, so the work is a few numpy steps for
each slice of text, however many words it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed together; a longer text is one slice.
SLICE_BYTES = 1 << 20

_FINAL = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, np.uint64, endpoint=False)


class Kinds(NamedTuple):
    """How bytes make up words: 0 separates, 1 is part of a word, 2 is a word of its own."""

    kind: np.ndarray
    lower: bool


def _kinds(separators: bytes, alone: bytes = b"", lower: bool = True) -> Kinds:
    kind = np.ones(256, np.uint8)
    kind[list(separators)] = 0
    kind[list(alone)] = 2
    return Kinds(kind, lower)


_WHITE_SPACE = b" \t\n\v\f\r"
_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())

#: Runs of anything but ASCII white space, with A-Z in lower case.
SPACED_WORDS = _kinds(_WHITE_SPACE)
#: Runs of letters and digits in lower case; punctuation only separates.
PLAIN_WORDS = _kinds(_WHITE_SPACE + _PUNCTUATION)
#: Runs of letters and digits as written, and every punctuation mark.
WORDS_AND_MARKS = _kinds(_WHITE_SPACE, _PUNCTUATION, lower=False)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    values = values ^ (values >> np.uint64(32))
    values = values * _FINAL
    return values ^ (values >> np.uint64(29))


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        size = max(size, SLICE_BYTES)
        inverse = np.uint64(pow(int(_STEP), -1, 2**64))
        for k, base in enumerate((_STEP, inverse)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0], _powers[1]


class TextWords(NamedTuple):
    """Words of consecutive texts: text ``k`` has ``hashes[bounds[k]:bounds[k + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def word_hashes(data: np.ndarray, offsets: np.ndarray, kinds: Kinds = SPACED_WORDS) -> TextWords:
    """Words of the texts that ``offsets`` cut from ``data``."""
    if not len(data):
        return TextWords(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    kind = kinds.kind[data]
    edge = np.zeros(len(data) + 1, bool)  # where a text begins or ends
    edge[offsets] = True
    joined = (kind[1:] == 1) & (kind[:-1] == 1) & ~edge[1:-1]  # two bytes of one word
    begins, ends = kind > 0, kind > 0
    begins[1:] &= ~joined
    ends[:-1] &= ~joined
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    powers, inverse = _power_tables(len(data))
    values = _BYTE_VALUES[_LOWER[data] if kinds.lower else data] * powers[:len(data)]
    total = np.cumsum(values, dtype=np.uint64)
    hashes = (total[last] - total[first] + values[first]) * inverse[first]
    return TextWords(mixed(hashes), np.searchsorted(first, offsets))


def sliced_words(texts: pa.Array | pa.ChunkedArray, kinds: Kinds = SPACED_WORDS) -> Iterator[TextWords]:
    """Words of all texts of a binary column, slice by slice; null texts have none."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        if not len(chunk):
            continue
        if chunk.null_count:
            chunk = chunk.fill_null(b"")
        chunk = chunk.cast(pa.large_binary())
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        start = 0
        while start < len(chunk):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
            cut = offsets[start:stop + 1]
            yield word_hashes(data[cut[0]:cut[-1]], cut - cut[0], kinds)
            start = stop


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` neighbouring words."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * _STEP + hashes[k:k + count]
    return mixed(total)
