"""Word rules shared by the operators, as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
"""What separates words: ASCII white space only."""


def words(text: Column) -> Column:
    """The words of a text in order; none for an empty or missing text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def n_words(text: Column) -> Column:
    """The number of words, 0 for a missing text."""
    return F.size(words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_hashes(words_column: Column, width: int, step: int = 1) -> Column:
    """A hash for the ``width`` words at every ``step``-th position; empty for shorter arrays.

    The inner function only sees its own element. Were it to use the whole
    array, Spark could split the text anew for each word.
    """
    size = F.size(words_column)
    shifted = [F.slice(words_column, k + 1, F.greatest(size, F.lit(1))).alias(f"w{k}") for k in range(width)]
    rows = F.slice(F.arrays_zip(*shifted), 1, F.greatest(size - (width - 1), F.lit(0)))
    if step > 1:
        rows = F.filter(rows, lambda _, i: i % step == 0)
    return F.transform(rows, lambda row: F.xxhash64(*[row[f"w{k}"] for k in range(width)]))
