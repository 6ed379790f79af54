"""Finds stretches of text that repeat the same words over and over.

Blocks of 8, 16, 32, ... words lie side by side over a text. A run of period
``q`` covers a whole block of more than half of ``q`` words, and the same words
again ``q`` words later. So each block's occurrences are sought in the window
after it: a range of the suffix array holds all occurrences, and a wavelet tree
over that array gives the next one. Occurrences that overlap form arithmetic
progressions. Their step, and the distances between the ends of two
progressions, are the candidate periods; each is extended both ways as far as
it holds.

All texts of a batch that repeat eight words anywhere share one suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from souk.llm.batches import small_batches
from souk.llm.wavelet import WaveletTree

SHORTEST = 24
"""Fewest words of a run."""
REPEATS = 3
"""Fewest times that a run is as long as its period."""
BLOCK = 8
"""Words in the smallest blocks: any period up to this is seen within the shortest run."""
BATCH_BYTES = 1 << 21

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class _Suffixes:
    """The suffix array of a sequence, and the order of all its blocks of 2**k words."""

    def __init__(self, words: np.ndarray, longest: int):
        """Doubles the length that suffixes are sorted by until it exceeds ``longest``.

        ``names[k][i]`` is the place in sorted order of the first suffix that
        starts with the same ``2**k`` words as suffix ``i``.
        """
        n = len(words)
        self.array = np.argsort(words, kind="stable")
        self.names = [self._first_places(words[self.array])]
        while 1 << len(self.names) <= longest:
            width = 1 << (len(self.names) - 1)
            rest = np.zeros(n, np.int64)
            rest[: n - width] = self.names[-1][width:] + 1
            key = self.names[-1].astype(np.int64) * (n + 1) + rest
            self.array = np.argsort(key, kind="stable")
            self.names.append(self._first_places(key[self.array]))

    def _first_places(self, ordered: np.ndarray) -> np.ndarray:
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        places = np.empty(len(ordered), np.int32)
        places[self.array] = np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))
        return places

    def range_of(self, k: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the suffix array holds the occurrences of the blocks of ``2**k`` words at ``at``."""
        low = self.names[k][at].astype(np.int64)
        sizes = np.bincount(self.names[k], minlength=len(self.array))
        return low, low + sizes[low]

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, ``a`` being before ``b``."""
        n, length = len(self.array), np.zeros(len(a), np.int64)
        for k in [len(self.names) - 1, *reversed(range(len(self.names)))]:
            while True:
                x, y = a + length, b + length
                fits = y + (1 << k) <= n
                same = fits & (self.names[k][np.where(fits, x, 0)] == self.names[k][np.where(fits, y, 0)])
                length += same.astype(np.int64) << k
                if k < len(self.names) - 1 or not same.any():
                    break
        return length

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``, ``a`` being before ``b``."""
        length = np.zeros(len(a), np.int64)
        for k in [len(self.names) - 1, *reversed(range(len(self.names)))]:
            while True:
                x, y = a - length - (1 << k), b - length - (1 << k)
                fits = x >= 0
                same = fits & (self.names[k][np.where(fits, x, 0)] == self.names[k][np.where(fits, y, 0)])
                length += same.astype(np.int64) << k
                if k < len(self.names) - 1 or not same.any():
                    break
        return length


def _candidates(suffixes: _Suffixes, tree: WaveletTree, k: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(place, period)`` from the occurrences of blocks of ``2**k`` words in the window after them."""
    width = 1 << k
    low, high = suffixes.range_of(k, at)
    several = high - low > 1
    at, low, high = at[several], low[several], high[several]
    places, periods = [], []

    def progression(x: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last members of the progressions that ``x`` belongs to; ``x`` itself where nothing overlaps by half."""
        step = following - x
        joined = np.flatnonzero((following >= 0) & (step <= width // 2))
        first, last = x.copy(), x.copy()
        if len(joined):
            a, d = x[joined], step[joined]
            last[joined] = a + (suffixes.equal_after(a, a + d) + d - width) // d * d
            first[joined] = a - suffixes.equal_before(a, a + d) // d * d
        return first, last

    following = tree.successor(low, high, at + 1)
    near = (following >= 0) & (following - at <= 2 * width)
    at, low, high, following = at[near], low[near], high[near], following[near]
    places.append(at)
    periods.append(following - at)
    first, last = progression(at, following)
    now = last
    while len(at):
        other = tree.successor(low, high, now + 1)
        near = (other >= 0) & (other - at <= 2 * width)
        at, low, high, first, last, other = at[near], low[near], high[near], first[near], last[near], other[near]
        if not len(at):
            break
        other_first, now = progression(other, tree.successor(low, high, other + 1))
        for period in (other_first - first, now - last):
            places.append(at)
            periods.append(period)
    return np.concatenate(places), np.concatenate(periods)


def runs_in(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows ``(text, start, length, period)`` of the runs in texts, ``bounds`` being where each begins and the last ends.

    Equal words have equal numbers, from 0 on. Starts count from a text's first word.
    """
    sizes = np.diff(bounds)
    if not len(words) or sizes.max() < SHORTEST:
        return np.zeros((0, 4), np.int64)
    # A number of its own after every text keeps all matches within one.
    ends = np.arange(len(sizes))
    spaced = np.insert(words, bounds[1:], words.max() + 1 + ends)
    starts = bounds[:-1] + ends
    suffixes = _Suffixes(spaced, int(max(BLOCK, sizes.max() // REPEATS)))
    tree = WaveletTree(suffixes.array)
    places, periods = [], []
    for k in range(BLOCK.bit_length() - 1, len(suffixes.names)):
        n_blocks = sizes >> k
        first = np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
        at = np.repeat(starts, n_blocks) + (np.arange(n_blocks.sum()) - first << k)
        found = _candidates(suffixes, tree, k, at)
        places.append(found[0])
        periods.append(found[1])
    at, period = np.unique(np.stack([np.concatenate(places), np.concatenate(periods)]), axis=1)
    possible = (period > 0) & (at + period < len(spaced))
    at, period = at[possible], period[possible]
    start = at - suffixes.equal_before(at, at + period)
    length = at - start + suffixes.equal_after(at, at + period) + period
    long_enough = length >= np.maximum(SHORTEST, REPEATS * period)
    start, length, period = start[long_enough], length[long_enough], period[long_enough]
    order = np.lexsort((period, length, start))
    rows = np.stack([start, length, period], axis=1)[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)  # The smallest period of a stretch comes first.
    rows = rows[new]
    text = np.searchsorted(starts, rows[:, 0], "right") - 1
    rows = np.column_stack([text, rows[:, 0] - starts[text], rows[:, 1:]])
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _may_repeat(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The texts that have some eight words in a row twice; a hash that happens to match only costs time."""
    n = len(words) - BLOCK + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    hashes = np.zeros(n, np.uint64)
    for k in range(BLOCK):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n].astype(np.uint64) + np.uint64(1)
    text = np.searchsorted(bounds, np.arange(n), "right") - 1
    whole = np.arange(n) + BLOCK <= bounds[text + 1]
    hashes, text = (hashes ^ text.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9))[whole], text[whole]
    order = np.argsort(hashes)
    return np.unique(text[order][1:][hashes[order][1:] == hashes[order][:-1]])


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and where those of each text begin and the last end."""
    lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
    return words.filter(filled), before[ends].astype(np.int64)


def find_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for every row of ``docs``.

    A run is a stretch of words with smallest period ``q`` (words ``q`` apart
    are equal), at least 24 words and three periods long, that can't be
    extended either way. ``runs`` has them by start, then period.
    ``collapsed`` is the text without the repetitions: of each run only the
    first period stays, and single spaces separate the words.

    Missing, empty and blank texts have no words, no runs and an empty
    collapsed text. Repeated rows each get their row, as do rows without a
    ``doc_id``. An empty table gives an empty result. Other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            words, bounds = _words(batch.column("text"))
            numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            sizes = np.diff(bounds)
            chosen = _may_repeat(numbers, bounds)
            inside = np.zeros(len(sizes), bool)
            inside[chosen] = True
            rows = runs_in(numbers[np.repeat(inside, sizes)], np.concatenate([[0], np.cumsum(sizes[chosen])]).astype(np.int64))
            text, start, length, period = chosen[rows[:, 0]], *rows[:, 1:].T
            kept = np.ones(len(words), bool)
            for a, b in zip((bounds[text] + start + period).tolist(), (bounds[text] + start + length).tolist(), strict=True):
                kept[a:b] = False
            left = np.concatenate([[0], np.cumsum(kept)])[bounds]
            columns = {
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "n_words": pa.array(sizes),
                "runs": pa.ListArray.from_arrays(
                    np.searchsorted(text, np.arange(len(sizes) + 1)).astype(np.int32), pa.StructArray.from_arrays([start, length, period], ["start", "length", "period"])
                ),
                "collapsed": pc.binary_join(pa.ListArray.from_arrays(left.astype(np.int32), words.filter(pa.array(kept))), pa.scalar(" ", words.type)).cast(pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(find, RUNS)
