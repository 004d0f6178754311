"""Hashes of the words and word n-grams of many texts at once, in numpy.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``.  An Arrow batch
is hashed as one byte buffer, so the cost per word is a few array operations
and no Python object is made for it.  Hashes are 64 bits wide and the same in
every process, so they can be compared across tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts hashed together hold about this many bytes; a longer text is hashed alone.
SLICE_BYTES = 1 << 20
_MASK = (1 << 64) - 1
_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    """A random 64-bit code for each byte value, zero for white space."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_STEP))
    if lower:
        codes[65:91] = codes[97:123]
    codes[[9, 10, 11, 12, 13, 32]] = 0
    return codes


_CODES = {lower: _byte_codes(lower) for lower in (False, True)}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1, modulo 2^64."""
    out = np.full(n, base & _MASK, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """The words of a run of texts: ``hashes[ends[i-1]:ends[i]]`` are those of text ``i``."""

    first: int  # index of the first text in its batch
    hashes: np.ndarray
    bounds: np.ndarray  # word offsets of the texts, one more than there are texts
    starts: np.ndarray  # where each word begins in the bytes of the batch
    stops: np.ndarray  # and the byte after its last

    def grams(self, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words from each word on, and whether they lie in one text."""
        count = len(self.hashes)
        inside = np.zeros(count, dtype=bool)
        if count < n:
            return np.zeros(count, dtype=np.uint64), inside
        base = (_WORD_STEP + 2 * seed * 0x5851F42D4C957F2D) & _MASK | 1
        up, down = powers(base, count), powers(pow(base, -1, 1 << 64), count)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * up, dtype=np.uint64)])
        out = np.zeros(count, dtype=np.uint64)
        out[: count - n + 1] = mix((total[n:] - total[:-n]) * down[: count - n + 1])
        left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(count)
        return out, left >= n


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data, offsets


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split texts into runs of about ``SLICE_BYTES``."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def words(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Hash every word of every text; ``lower`` folds A-Z to a-z."""
    data, offsets = utf8(column)
    codes = _CODES[lower]
    for first, last in slices(offsets):
        text = codes[data[offsets[first] : offsets[last]]]
        begins = offsets[first : last + 1] - offsets[first]
        solid = text != 0
        opens = solid.copy()
        opens[1:] &= ~solid[:-1]
        inner = begins[:-1][begins[:-1] < len(text)]
        opens[inner] = solid[inner]
        closes = solid.copy()
        closes[:-1] &= ~solid[1:] | opens[1:]
        at, after = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        if len(at):
            spans = np.diff(at, append=len(text))
            place = np.arange(at[0], len(text)) - np.repeat(at, spans)
            text = text[at[0] :] * powers(_BYTE_STEP, int(spans.max()))[place]
            hashes = mix(np.add.reduceat(text, at - at[0]))
        else:
            hashes = np.zeros(0, np.uint64)
        yield Words(first, hashes, np.searchsorted(at, begins), at + offsets[first], after + offsets[first])
