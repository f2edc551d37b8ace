"""Vectorised words, hashes and windows over Arrow string columns.

Texts are handled as UTF-8 bytes. A word is a maximal run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return; A-Z count as
a-z. Everything here works on slices of bounded size, so that memory follows the
slice (or the longest single text), never the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Every ASCII character but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def _symbols() -> np.ndarray:
    """One 64-bit value per byte."""
    return np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)


_SYMBOLS = _symbols()
_FOLDED = _SYMBOLS.copy()
_FOLDED[65:91] = _FOLDED[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


_POWER_CACHE: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** (0 .. n-1) modulo 2 ** 64."""
    have = _POWER_CACHE.get(base)
    if have is None or len(have) < n:
        have = _POWER_CACHE[base] = _powers(base, max(n, SLICE_BYTES + 2))
    return have[:n]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, end row, bytes, offsets); a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1 + column.offset)[column.offset:]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        hi = min(hi, n)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def prefix_hashes(data: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Sums from which the hash of any stretch of the bytes follows by one subtraction."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _SYMBOLS)[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def sequence_sums(values: np.ndarray) -> np.ndarray:
    """The same sums for a sequence of 64-bit values, such as the hashes of words."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches [start, end)."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def words(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of the first word of each text (one more entry than texts).

    ``apart`` tells of each byte whether it separates words.
    """
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = ~apart[data]
    edge = np.diff(solid)
    if len(offsets) > 2:  # a text's end ends a word
        inner = offsets[1:-1]
        inner = np.unique(inner[(inner > 0) & (inner < len(data))])
        joined = inner[(solid[inner] == 1) & (solid[inner + 1] == 1)]
        starts = np.sort(np.concatenate([np.flatnonzero(edge == 1), joined]))
        ends = np.sort(np.concatenate([np.flatnonzero(edge == -1), joined]))
    else:
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of the first word of each text."""
    starts, ends, first = words(data, offsets, apart)
    return stretch_hashes(prefix_hashes(data), starts, ends), first


def chain(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n consecutive values; shorter by n - 1."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = hashes[: len(hashes) - n + 1].copy()
    for i in range(1, n):
        out = out * np.uint64(_BASE) + hashes[i: len(hashes) - n + 1 + i]
    return mix(out)
