"""Words and word shingles of Arrow text columns, hashed with numpy.

A word is a run of bytes other than the six ASCII white-space characters;
A-Z hash like a-z.  Texts are handled in slices of a megabyte, so the
memory used follows the slice (or one document, if that is longer).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
#: Letters, digits and all bytes of other alphabets.
LETTERS = np.array([chr(i).isalnum() or i >= 0x80 for i in range(256)])
EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
#: The same, but with A-Z like a-z.
BYTE_CODES = EXACT_CODES.copy()
BYTE_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        for i, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of first text, bytes, offsets) for runs of texts; null is empty."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, at + 1), len(column))
        yield at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, within: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes in ``within``, and each text's first (with a last end)."""
    inside = within[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[first] = inside[first]
    ends[last] = inside[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of every word, by default equal for words equal up to the case of A-Z."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * power[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def distinct_shingles(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For every text, the sorted hashes of its distinct runs of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words (or null) has none.
    """
    for _, data, offsets in text_slices(column):
        starts, ends, first = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for i in range(width):
            runs = runs * np.uint64(BASE) + words[i:i + len(runs)]
        runs = mix(runs)
        for lo, hi in zip(first[:-1], first[1:]):
            if hi - lo >= width:
                yield np.unique(runs[lo:hi - width + 1])
            elif hi > lo:
                short = np.uint64(hi - lo)
                for w in words[lo:hi]:
                    short = mix(np.array([short]) * np.uint64(BASE) + w)[0]
                yield np.array([short])
            else:
                yield np.zeros(0, np.uint64)
