"""Elias-Fano coding of ascending numbers.

``n`` numbers below ``u`` take about ``n * (2 + log2(u / n))`` bits: their low
bits side by side, and their high parts as the gaps between set bits.
"""

from __future__ import annotations

import struct

import numpy as np

HEAD = struct.Struct("<QQB")
BLOCK = 512
"""Bytes of the high parts between two counts of set bits, which are made on loading."""


class EliasFano:
    """An ascending sequence of numbers from 0; equal neighbours are allowed."""

    def __init__(self, data: bytes | memoryview):
        self.n, self.high_bytes, self.low_bits = HEAD.unpack_from(data)
        rest = np.frombuffer(data, np.uint8, offset=HEAD.size)
        self.high, self.low = rest[: self.high_bytes], rest[self.high_bytes :]
        counts = np.bitwise_count(self.high).astype(np.int64)
        starts = np.arange(0, max(1, self.high_bytes), BLOCK)
        self.before = np.concatenate([[0], np.cumsum(np.add.reduceat(counts, starts))]) if self.high_bytes else np.zeros(1, np.int64)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        n = len(values)
        if not n:
            return HEAD.pack(0, 0, 0)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = ((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
        high = np.packbits(high, bitorder="little").tobytes()
        return HEAD.pack(n, len(high), low_bits) + high + np.packbits(low, bitorder="little").tobytes()

    def _low(self, first: int, last: int) -> np.ndarray:
        begin, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[begin // 8 : -(-end // 8)], bitorder="little")[begin % 8 :][: end - begin]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return bits.reshape(last - first, self.low_bits).astype(np.uint64) @ weights

    def __getitem__(self, i: int) -> int:
        """The ``i``-th number, from one block of the high parts."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.flatnonzero(np.unpackbits(self.high[block * BLOCK : (block + 1) * BLOCK], bitorder="little"))
        place = block * BLOCK * 8 + int(bits[i - int(self.before[block])])
        return (place - i) << self.low_bits | int(self._low(i, i + 1)[0])

    def all(self) -> np.ndarray:
        """All numbers in order."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little")).astype(np.uint64)
        return (places - np.arange(self.n, dtype=np.uint64)) << np.uint64(self.low_bits) | self._low(0, self.n)
