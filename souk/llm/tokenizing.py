"""Token ids of whole texts, each distinct word encoded once.

The vocabularies meant here drop white space and never join characters across
it, so a text's ids are those of its words in a row.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_WORDS = 1_000_000
"""Distinct words whose ids a worker keeps; it starts afresh beyond that."""

ENDING = re.compile(r"(?<=[^\W\d_])[.,!?;:*$%&#]+$")
"""Punctuation after a letter, which such vocabularies encode apart from the word."""


class _IdLists:
    """Lists of ids, one after the other in a single array."""

    def __init__(self, first: list[int]):
        self.ids, self.starts, self.lengths = np.array(first, np.uint32), np.zeros(1, np.int64), np.array([len(first)])

    def __len__(self) -> int:
        return len(self.lengths)

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def take(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the lists at ``slots`` in a row, and the length of each."""
        lengths = self.lengths[slots]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(self.starts[slots] - before, lengths) + np.arange(int(lengths.sum()))], lengths


class WordEncoder:
    """Encodes batches of texts with ``tokenizer_file``, and ends each with ``end_id``."""

    def __init__(self, tokenizer_file: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end_id = end_id
        self.largest_id = max(end_id, self.tokenizer.get_vocab_size() - 1)
        self._reset()

    def _reset(self) -> None:
        """Slot 0 of the words is the end of a text, that of the pieces is empty."""
        self.word_slots, self.words = {}, _IdLists([self.end_id])
        self.piece_slots, self.pieces = {"": 0}, _IdLists([])

    def _add(self, words: list[str]) -> None:
        """Encodes new words: each is a piece without its closing punctuation and a piece of that."""
        pieces = []
        for word in map(_plain, words):
            ending = None if word.isalpha() or "<|" in word else ENDING.search(word)
            if ending and not word[ending.start() - 1].lower()[-1].isalpha():  # A mark that lower-casing adds joins the punctuation.
                ending = None
            pieces += (word[: ending.start()], ending.group()) if ending else (word, "")
        if new := list(set(pieces).difference(self.piece_slots)):
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.piece_slots.update(zip(new, range(len(self.pieces), len(self.pieces) + len(new)), strict=True))
            self.pieces.add(np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(map(len, encoded), np.int64))
        ids, lengths = self.pieces.take(np.fromiter(map(self.piece_slots.__getitem__, pieces), np.int64))
        self.word_slots.update(zip(words, range(len(self.words), len(self.words) + len(words)), strict=True))
        self.words.add(ids, lengths.reshape(-1, 2).sum(axis=1))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has, the end included."""
        if len(self.words) > MAX_WORDS:
            self._reset()
        lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [word for word in distinct if word not in self.word_slots]:
            self._add(new)
        slots = np.fromiter(map(self.word_slots.__getitem__, distinct), np.int64)[words.indices.to_numpy()]
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        ids, lengths = self.words.take(np.insert(slots, ends, 0))
        return ids, np.diff(np.cumsum(lengths)[ends + np.arange(len(ends))], prepend=0)


def _plain(word: str) -> str:
    """ASCII words in lower case, as the vocabulary has them; a control string keeps its case."""
    return word.lower() if word.isascii() and "<|" not in word else word


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str, end_id: int) -> WordEncoder:
    """The worker's encoder, kept between tasks. It uses one thread, as Spark runs a task on each core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_file, end_id)
