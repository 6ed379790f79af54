"""A wavelet tree over an array of numbers, asked many questions at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Finds the next larger value within a range of an array, in as many steps as its numbers have bits."""

    def __init__(self, values: np.ndarray):
        """``values`` are at least 0; the highest bit comes first, zeros before ones on every level."""
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.zeros = []
        for level in reversed(range(self.bits)):
            one = values >> level & 1 == 1
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            values = np.concatenate([values[~one], values[one]])

    def count_below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many of the values at ``low`` to ``high`` (exclusive) are below ``value``."""
        total = np.where(value >> self.bits > 0, high - low, 0)
        for level, zeros in zip(reversed(range(self.bits)), self.zeros, strict=True):
            a, b, one = zeros[low], zeros[high], value >> level & 1 == 1
            total = total + np.where(one & (value >> self.bits == 0), b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return total

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value with ``k`` smaller ones before it in sorted order; ``k`` is below ``high - low``."""
        found = np.zeros(len(low), np.int64)
        for level, zeros in zip(reversed(range(self.bits)), self.zeros, strict=True):
            a, b = zeros[low], zeros[high]
            one = k >= b - a
            found += one.astype(np.int64) << level
            k = np.where(one, k - (b - a), k)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest of the values at ``low`` to ``high`` that is at least ``value``; -1 if none is."""
        below = self.count_below(low, high, value)
        found = np.full(len(low), -1, np.int64)
        some = np.flatnonzero(below < high - low)
        found[some] = self.smallest(low[some], high[some], below[some])
        return found
