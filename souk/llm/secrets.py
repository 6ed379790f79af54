"""Scans texts for secrets, with a random forest that removes false findings.

A broad pattern finds candidates. Their length, the transitions between their
characters, how much of them dictionary words cover, whether they look like a
path, and the words around them go to a random forest, which is trained on
findings that people have labelled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.batches import small_batches

CANDIDATE = re.compile(
    r"(?<=[=:])>?[ ]{0,4}[\"']?(?!//|[\w.-]+=[\"']?\w)(?P<named>(?:[^\s\"'&]|&(?![\w.-]+=)){6,})"
    r"|(?<![\w+/.=-])(?P<bare>[A-Za-z0-9+/_-]{16,}={0,2})(?![\w@]|=[\"']?\w)",
    re.ASCII,
)
"""Any value after ``=`` or ``:``, up to the next parameter of a query, and long runs.

An address or another ``name=value`` is no value itself; what it holds is.
"""
WORD = re.compile(r"[a-z]{3,}")
AROUND = 40
"""Characters on either side in which neighbouring words are sought."""

FEATURES = ("length", "changes", "distinct", "surprise", "covered", "slashes", "named", "neighbours")
FINDINGS = "doc_id long, start int, end int, features array<double>"


@dataclass(frozen=True)
class Context:
    """What is learned from the labelled texts beside the forest: words, letter pairs and the weight of neighbours."""

    words: frozenset[str]
    pairs: dict[str, float]
    neighbours: dict[str, float]


@dataclass(frozen=True)
class SecretModel:
    context: Context
    forest: RandomForestClassificationModel


def _kind(c: str) -> str:
    return "0" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else "-"


def _neighbours(text: str, start: int, end: int) -> list[str]:
    return WORD.findall(f"{text[max(0, start - AROUND) : start]} {text[end : end + AROUND]}".lower())


def _covered(value: str, words: frozenset[str]) -> float:
    """The share of a value that dictionary words cover, longest first from each place."""
    lowered, at, hit = value.lower(), 0, 0
    while at < len(lowered):
        n = next((n for n in range(min(12, len(lowered) - at), 2, -1) if lowered[at : at + n] in words), 0)
        hit, at = hit + n, at + (n or 1)
    return hit / len(value)


def features(text: str, start: int, end: int, named: bool, context: Context) -> list[float]:
    """The numbers in ``FEATURES`` for the candidate at a place of a text."""
    value = text[start:end]
    kinds = [_kind(c) for c in value]
    lowered = value.lower()
    pairs = [context.pairs.get(lowered[i : i + 2], 12.0) for i in range(len(value) - 1)]
    weights = [context.neighbours.get(w, 0.0) for w in _neighbours(text, start, end)]
    return [
        float(min(len(value), 200)),
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / len(value),
        len(set(value)) / len(value),
        sum(pairs) / max(1, len(pairs)),
        _covered(value, context.words),
        (value.count("/") + value.count("_") + value.count("-")) / len(value),
        float(named),
        max(weights, default=0.0) + min(weights, default=0.0),
    ]


def _learn_context(rows: list) -> Context:
    """Counts over the labelled sample: its words, its letter pairs, and which neighbours secrets have."""
    words, pairs, near = Counter(), Counter(), {True: Counter(), False: Counter()}
    for row in rows:
        rest = row["text"][: row["start"]] + " " + row["text"][row["end"] :]
        found = WORD.findall(rest.lower())
        words.update(found)
        pairs.update(w[i : i + 2] for w in found for i in range(len(w) - 1))
        near[bool(row["is_secret"])].update(set(_neighbours(row["text"], row["start"], row["end"])))
    total = sum(pairs.values()) or 1
    common = {w for label in near.values() for w, n in label.items() if n >= 20}
    sizes = {label: 1 + sum(bool(r["is_secret"]) == label for r in rows) for label in near}
    weight = lambda w: log((near[True][w] + 1) / sizes[True]) - log((near[False][w] + 1) / sizes[False])
    return Context(
        frozenset(w for w, n in words.items() if n > 1), {p: -log(n / total) for p, n in pairs.items()}, {w: weight(w) for w in sorted(common)}
    )


def train(labelled: DataFrame, max_rows: int = 10_000, trees: int = 30, seed: int = 7) -> SecretModel:
    """A model from findings ``(text, start, end, is_secret)``.

    At most ``max_rows`` labelled findings are used, those with the smallest
    seeded hash. Both labels must occur. Rows with a null are left out.
    """
    findings = labelled.select("text", "start", "end", "is_secret").na.drop().withColumn("place", F.xxhash64(F.lit(seed), "text", "start"))
    # Hashes are even, so a bound on them leaves few more rows than wanted, and only those reach the driver.
    share = min(1.0, (max_rows + 6 * max_rows**0.5) / max(1, findings.count()))
    near = findings.where(F.col("place") <= int(-(2**63) + share * (2**64 - 1)) if share < 1 else F.lit(True))
    rows = sorted(near.collect(), key=lambda r: (r["place"], r["text"], r["start"]))[:max_rows]
    context = _learn_context(rows)
    numbers = [(float(r["is_secret"]), features(r["text"], r["start"], r["end"], _is_named(r["text"], r["start"]), context)) for r in rows]
    table = labelled.sparkSession.createDataFrame(numbers, "label double, features array<double>").withColumn("features", array_to_vector("features"))
    return SecretModel(context, RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed).fit(table))


def _is_named(text: str, start: int) -> bool:
    return bool(re.search(r"[=:]>? {0,4}[\"']?$", text[max(0, start - 7) : start]))


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Places that may hold a secret: named values, and long runs that aren't plain words."""
    for match in CANDIDATE.finditer(text):
        group = match.lastgroup
        value = match[group]
        if group == "named" or not value.isalpha() or value.isupper():
            yield match.span(group)


def find_secrets(docs: DataFrame, model: SecretModel, least_probability: float = 0.5) -> DataFrame:
    """``(doc_id, start, end, probability)`` of every secret, places counted in characters.

    Missing and empty texts hold none. Repeated rows give repeated findings,
    and rows without a ``doc_id`` findings without one. An empty table gives an
    empty result. Other columns are ignored.
    """
    context = model.context

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = [
                (doc_id, start, end, features(text, start, end, _is_named(text, start), context))
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                for start, end in candidates(text or "")
            ]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "start", "end", "features"])

    found = docs.select("doc_id", "text").mapInArrow(find, FINDINGS).withColumn("features", array_to_vector("features"))
    scored = model.forest.transform(found).withColumn("probability", vector_to_array("probability")[1])
    return scored.where(F.col("probability") >= least_probability).select("doc_id", "start", "end", "probability")
