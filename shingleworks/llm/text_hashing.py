"""Hash every word and word n-gram of an Arrow text column with NumPy.

Words are runs of bytes other than ASCII white space.  A polynomial prefix sum
over a block of texts gives each word's 64-bit hash without a Python loop over
words.  Blocks are cut at text borders, so the working arrays stay small
however many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, text borders, bytes)`` of blocks of whole texts; null texts are empty."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        column = pc.fill_null(chunk.cast(pa.large_string()), "")
        if not len(column):
            continue
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(column):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
            row = end


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2 ** 64 for i below ``n``."""
    return _powers(base, max(1 << 21, 1 << n.bit_length()))[:n]


class ByteHasher:
    """Hashes of any ranges of ``data`` from one prefix sum."""

    def __init__(self, data: np.ndarray, letters: np.ndarray = _SAME):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((letters.astype(np.uint64) + np.uint64(1))[data] * powers(_BASE, len(data)), out=self.sums[1:])
        self.down = powers(_BASE_INVERSE, len(data) + 1)

    def ranges(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.down[begin])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes at each position that has so many."""
        return mix((self.sums[width:] - self.sums[:-width]) * self.down[: len(self.sums) - width])


def word_hashes(borders: np.ndarray, data: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(hash of each word, first word of each text, with the total at the end)``; ``lower`` ignores the case of A-Z."""
    solid = ~_IS_SPACE[data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    inner = borders[(borders > 0) & (borders < len(data))]
    begins[inner] = solid[inner]
    stops[inner - 1] = solid[inner - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops)
    return ByteHasher(data, _LOWER if lower else _SAME).ranges(first, last + 1), np.searchsorted(first, borders)


def shingles(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word n-grams, and the first one of each text, with the total at the end.

    A text with fewer words, but at least one, has its whole word sequence as
    its only n-gram.
    """
    counts = np.diff(starts)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    borders = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(borders[-1]) + np.repeat(starts[:-1] - borders[:-1], made)
    ends = np.repeat(starts[1:], made)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for step in range(size):
        total = total * _NEXT_WORD + np.where(at + step < ends, padded[at + step], np.uint64(0))
    return mix(total), borders
