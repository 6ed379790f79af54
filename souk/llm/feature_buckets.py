"""Hashed n-gram features of texts, bucketed by the CRC-32 of their bytes.

The checksum of two strings in a row follows from those of the parts, as a
CRC is linear. So each word is read once, and longer features come from table
lookups over whole arrays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from souk.llm.word_hashes import text_slices

LONGEST = 3
"""Most words in a feature."""

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
"""Digits, letters and all bytes of characters beyond ASCII."""
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True

LONG_WORD = 64
"""Most bytes that the tables skip at once."""


def _byte_table() -> np.ndarray:
    """What a zero byte makes of each possible last byte of a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


@lru_cache(maxsize=1)
def _shift_tables() -> np.ndarray:
    """``[n, k, b]``: what ``n`` more bytes make of byte ``k`` of a checksum when it is ``b``."""
    step = _byte_table()
    tables = np.empty((LONG_WORD + 1, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(LONG_WORD):
        tables[n + 1] = (tables[n] >> 8) ^ step[tables[n] & 255]
    return tables


def shifted(crc: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The part that checksums ``crc`` have in those of strings with ``n`` more bytes."""
    tables, crc, left = _shift_tables(), crc.copy(), n.copy()
    while True:
        now = np.minimum(left, LONG_WORD)
        crc = tables[now, 0, crc & 255] ^ tables[now, 1, crc >> 8 & 255] ^ tables[now, 2, crc >> 16 & 255] ^ tables[now, 3, crc >> 24]
        left = left - now
        if not left.any():
            return crc


def _word_checksums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of every word: one byte of all words at a time, long words each by itself."""
    step, crcs = _byte_table(), np.full(len(starts), 0xFFFFFFFF, np.uint32)
    order = np.argsort(-sizes, kind="stable")
    long = int(np.count_nonzero(sizes > LONG_WORD))
    at, now = starts[order[long:]], crcs[long:]
    for k, n in enumerate(np.searchsorted(-sizes[order[long:]], -np.arange(1, LONG_WORD + 1), "right").tolist()):
        if not n:
            break
        now[:n] = step[(now[:n] ^ data[at[:n] + k]) & 255] ^ now[:n] >> 8
    found = np.empty(len(starts), np.uint32)
    found[order] = ~crcs
    for i in order[:long].tolist():
        found[i] = zlib.crc32(data[starts[i] : starts[i] + sizes[i]])
    return found


def text_features(texts: pa.Array, n_buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, words per text, features per text, buckets of all features)`` of runs of texts.

    Features are all runs of one to three words, joined by a space and with A-Z
    in lower case. The buckets of a text's features stand together, texts in
    order. Missing texts have none.
    """
    for row, data, offsets in text_slices(texts):
        data = LOWER[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = IN_WORD[data]
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
        bounds = np.searchsorted(starts, offsets)
        n_words = np.diff(bounds)
        alone = _word_checksums(data, starts, ends - starts)
        spaced = shifted(np.full(len(alone), zlib.crc32(b" "), np.uint32), ends - starts) ^ alone
        text = np.repeat(np.arange(len(n_words)), n_words)
        crcs, owners = [alone], [text]
        for more in range(1, LONGEST):
            crc = shifted(crcs[-1][: max(0, len(starts) - more)], (ends - starts)[more:] + 1) ^ spaced[more:]
            crcs.append(crc)
            owners.append(np.where(text[: len(crc)] == text[more:], text[: len(crc)], -1))
        owner, bucket = np.concatenate(owners), np.concatenate(crcs) % np.uint32(n_buckets)
        order = np.argsort(owner, kind="stable")[np.count_nonzero(owner < 0) :]
        yield row, n_words, np.bincount(owner[order], minlength=len(n_words)), bucket[order].astype(np.int64)
