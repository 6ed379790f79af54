"""Hashes of words and shingles for whole Arrow batches of texts.

Texts are read as bytes where they lie, so a batch costs a few passes of
numpy and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Text hashed at once; a longer single text makes a slice of its own."""

BASE = 0x9E3779B97F4A7C15 & ~7 | 5
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, b, np.uint64))]) for b in (BASE, inverse))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of runs of texts; missing texts count as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words begin.

    Words are runs without ASCII white space; A-Z hash like a-z.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside & (first[:-1] | np.concatenate([[True], ~inside[:-1]])))
    ends = np.flatnonzero(inside & (first[1:] | np.concatenate([~inside[1:], [True]]))) + 1
    up, down = _powers(1 << max(20, (n - 1).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LOWER_VALUES[data] * up[:n])])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of ``width`` words in a row.

    A shorter text has its whole sequence as the only one; a text without
    words has none.
    """
    factors = [np.uint64(pow(BASE, k + 1, 1 << 64)) for k in range(width)]
    for _, data, offsets in text_slices(texts):
        hashes, bounds = hash_words(data, offsets)
        joined = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for k, factor in enumerate(factors):
            joined += hashes[k : k + len(joined)] * factor
        joined = mix(joined).view(np.int64)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start >= width:
                yield np.unique(joined[start : end - width + 1])
            elif end > start:
                whole = np.array([end - start], np.uint64)
                for h in hashes[start:end]:
                    whole = mix(whole * MIX_1 + h)
                yield whole.view(np.int64)
            else:
                yield np.zeros(0, np.int64)
