"""Quality rules that judge lines first and documents second.

Every line is held against rules on punctuation, navigation and boilerplate.
Lines that fail are removed. A document that loses too much of its text that
way is rejected, as is one that is too short or repeats itself too much.
Everything is a Spark column over one row, so nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.text import shingle_hashes, words

SYMBOLS = "#*$%&|<>"

SENTENCE_END = r"""[.!?…。！？:;]["'”’»)\]]*\s*$"""

BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "we use cookies",
    "accept cookies",
    "enable javascript",
    "subscribe to our newsletter",
)
"""Phrases, in lower case, that mark a short line, or one that they fill, as boilerplate."""


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    A line of at least ``long_line`` characters needs the end of a sentence,
    unless the next line continues it. A line with a boilerplate phrase fails
    if it has at most ``short_line_words`` words or if phrases make up
    ``min_phrase_percent`` of its characters.
    A line fails as navigation with ``max_separators`` or more separators
    between entries, and on punctuation if it has at least ``min_symbols`` runs of
    symbols, and more than one for ``chars_per_symbol`` characters. A document goes if more than
    ``max_lost_percent`` of its characters were in failed lines.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    long_line: int = 100
    short_line_words: int = 20
    min_phrase_percent: int = 20
    max_separators: int = 2
    min_symbols: int = 3
    chars_per_symbol: int = 24
    max_lost_percent: int = 50


def _joined_length(parts: Column) -> Column:
    return F.length(F.array_join(parts, ""))


def _with_repeated_words(docs: DataFrame, windows: str) -> DataFrame:
    """Adds ``n_repeat_words``: words inside three-word windows that occur twice or more.

    Windows are sorted by hash, so that equal ones are neighbours; the words
    they cover are then counted in order of position. Texts without a
    repeated window skip both sorts. Each step is a column of its own that the
    next one uses more than once, which keeps Spark from repeating the sort.
    """
    hashes, ordered, places = F.col(windows), F.col("__ordered"), F.col("__places")
    pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeated = F.size(F.array_distinct(hashes)) < F.size(hashes)
    equal_next = F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
    marked = F.filter(
        F.zip_with(
            ordered,
            F.arrays_zip(F.col("__equal").alias("next"), F.concat(F.array(F.lit(False)), F.col("__equal")).alias("last")),
            lambda x, equal: F.when(equal["next"] | equal["last"], x["i"]),
        ),
        lambda i: i.isNotNull(),
    )
    gaps = F.zip_with(places, F.slice(places, 2, F.size(places)), lambda i, j: F.least(F.coalesce(j - i, F.lit(3)), F.lit(3)))
    return (
        docs.withColumn("__ordered", F.when(repeated, F.sort_array(pairs)))
        .withColumn("__equal", equal_next)
        .withColumn("__places", F.sort_array(marked))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(gaps, F.lit(0), lambda n, x: n + x), F.lit(0)).cast("long"))
        .drop("__ordered", "__equal", "__places")
    )


def _mentions_boilerplate(lowered: Column) -> Column:
    return reduce(or_, [lowered.contains(phrase) for phrase in BOILERPLATE])


def _is_boilerplate(line: Column, rules: LineRules) -> Column:
    lowered = F.lower(line)
    phrases = F.length(line) - F.length(F.regexp_replace(lowered, "|".join(BOILERPLATE), ""))
    short = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")) <= rules.short_line_words
    return _mentions_boilerplate(lowered) & (short | (100 * phrases >= rules.min_phrase_percent * F.length(line)))


def _continues(line: Column, following: Column, rules: LineRules) -> Column:
    """Whether a sentence goes on in the following line.

    That line begins in lower case, or its first word had no room: a line that
    was wrapped is followed by none that is longer than it with that word.
    """
    first_word = F.regexp_extract(following, r"^\s*(\S+)", 1)
    return F.coalesce(
        following.rlike(r"""^\s*["'“„«(\[]*[\p{L}\p{N}]""")
        & (F.regexp_count(following, F.lit("[|»›•]")) < rules.max_separators)
        & (following.rlike(r"""^\s*["'“„«(\[]*\p{Ll}""") | (F.length(following) <= F.length(line) + F.length(first_word))),
        F.lit(False),
    )


def _breaks_form(line: Column, following: Column, rules: LineRules) -> Column:
    """The rules on punctuation and navigation."""
    symbols = F.regexp_count(line, F.lit(r"[#*$%&<>]+"))
    return (
        ((symbols >= rules.min_symbols) & (symbols * rules.chars_per_symbol > F.length(line)))
        | (F.regexp_count(line, F.lit("[|»›•]")) >= rules.max_separators)
        | ((F.length(line) >= rules.long_line) & ~F.substring(line, -8, 8).rlike(SENTENCE_END) & ~_continues(line, following, rules))
    )


def _good_lines(lines: Column, lowered: Column, rules: LineRules) -> Column:
    """The lines that pass; phrases are only sought per line in texts that have one somewhere."""
    pairs = F.arrays_zip(lines.alias("line"), F.slice(lines, 2, F.size(lines)).alias("following"))
    formed = F.transform(F.filter(pairs, lambda x: ~_breaks_form(x["line"], x["following"], rules)), lambda x: x["line"])
    return F.when(_mentions_boilerplate(lowered), F.filter(formed, lambda line: ~_is_boilerplate(line, rules))).otherwise(formed)


def assess_quality(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` with the counts, the verdict and the cleaned text.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``clean_text``
    (lines that failed are gone, the others as they were) and ``kept``.
    Columns of ``docs`` with these names are replaced.

    A missing, empty or blank text has no words, fails and stays in the
    result with an empty clean text. Repeated rows are judged alike, each on
    its own. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.withColumns({"__words": words(text), "__lines": F.split(text, "\n"), "__lower": F.lower(text)})
    hashed = split.withColumns(
        {
            "__windows": shingle_hashes(F.col("__words"), 3),
            "__filled": F.filter("__lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            "__good": _good_lines(F.col("__lines"), F.col("__lower"), rules),
        }
    )
    counted = _with_repeated_words(hashed, "__windows").withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": _joined_length(F.col("__words")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
            "n_dup_lines": (F.size("__filled") - F.size(F.array_distinct("__filled"))).cast("long"),
            "clean_text": F.array_join("__good", "\n"),
        }
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    lost = F.col("word_chars") - F.length(F.regexp_replace("clean_text", r"[\x20\x09-\x0D]+", ""))
    return (
        counted.withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (100 * lost <= rules.max_lost_percent * F.col("word_chars")))
        .drop("__words", "__lines", "__windows", "__filled", "__good", "__lower")
    )


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, with ``text`` and ``n_chars`` as their failed lines leave them.

    The row number in the condition changes nothing in the result. It keeps
    Spark from moving the condition before the columns it is made of, where it
    would compute them once for each use.
    """
    judged = assess_quality(docs.select("text", F.struct("*").alias("__own")), rules).withColumn("__row", F.monotonically_increasing_id())
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return judged.where(F.col("kept") & (F.col("__row") >= 0)).select([new.get(c, F.col("__own").getField(c)).alias(c) for c in docs.columns])
