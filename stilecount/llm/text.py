"""Array routines over the UTF-8 bytes of many texts at once.

Words are maximal runs of bytes other than the ASCII white space 0x20 and
0x09-0x0D, so every routine works on bytes and never decodes a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Byte values with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def slices(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row bounds) for runs of rows of about ``budget`` bytes; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + budget, "right")) - 1)
        end = min(end, n)
        yield row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that near inputs give unrelated outputs (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = _powers[name] = np.cumprod(table, dtype=np.uint64)
    return table


class ByteHashes:
    """64-bit hashes of any substring of ``data`` in constant time each, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _power("up", _BASE, len(data) + 1)[: len(data)], out=self.sums[1:])
        self.down = _power("down", _BASE_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of every substring of ``width`` bytes, by start position."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width : width + n] - self.sums[:n]) * self.down[:n] + np.uint64(width))


def words(data: np.ndarray, bounds: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the index of each text's first word (with the total as last entry)."""
    solid = ~space[data]
    filled = bounds[1:] > bounds[:-1]
    start, end = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    at = bounds[:-1][filled]
    start[at] = solid[at]
    at = bounds[1:][filled] - 1
    end[at] = solid[at]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    return start, end, np.searchsorted(start, bounds)


def shingles(data: np.ndarray, bounds: np.ndarray, width: int = 5) -> tuple[np.ndarray, list[slice]]:
    """Hashes of runs of ``width`` lower-cased words, and where each text's own lie.

    A text of fewer words gives its whole sequence as one run; a text without words gives none.
    """
    start, end, first = words(data, bounds)
    if not len(start):
        return np.zeros(0, np.uint64), [slice(0, 0)] * (len(bounds) - 1)
    codes = ByteHashes(LOWER[data]).of(start, end)
    last = np.repeat(first[1:], np.diff(first))
    total = np.zeros(len(codes), np.uint64)
    for k in range(width):
        there = np.arange(k, len(codes) + k) < last
        word = mix(np.append(codes[k:], np.zeros(k, np.uint64)) + np.uint64(k + 1))
        total += np.where(there, word, np.uint64(0)) * np.uint64(2 * k + 3)
    return mix(total), [slice(a, max(a + 1, b - width + 1) if b > a else a) for a, b in zip(first[:-1], first[1:], strict=True)]


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of ``shingles``."""
    codes, own = shingles(data, bounds, width)
    return [np.unique(codes[part]) for part in own]
