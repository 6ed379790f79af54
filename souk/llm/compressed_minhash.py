"""Groups near copies by HyperMinHash signatures, and confirms them on their whole sets.

A set's shingles are dealt to buckets by the first bits of their hashes. Each
bucket keeps the smallest rest in 16 bits: how many zeros lead it, and the bits
after the first one. Two similar sets agree in most of these registers.

Bands of registers bring likely partners together. The share of equal registers,
less what two unlike sets would have in common by chance, estimates their
similarity. Sets that may be alike form a group, and within groups every link
is confirmed on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.components import connected_components
from souk.llm.near_groups import links_within
from souk.llm.scratch import only_ids, written
from souk.llm.set_tables import set_name, whole_sets, with_component_ids
from souk.llm.word_hashes import mix, shingle_sets

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
REST_BITS = 64 - BUCKET_BITS
MANTISSA_BITS = 10

BANDS, BAND_REGISTERS = 48, 8
"""Sets with 85% in common miss all bands once in some ten thousand pairs."""
LEAST_ESTIMATE = 0.5
"""Estimated similarity that joins sets to a group; the links asked for are far above it."""

PROFILE = "doc_id long, n_shingles long, node long, registers binary, bands array<long>"


@lru_cache(maxsize=1)
def _band_places() -> np.ndarray:
    """The registers of every band."""
    rng = np.random.default_rng(1)
    return np.stack([rng.permutation(BUCKETS)[:BAND_REGISTERS] for _ in range(BANDS)])


@lru_cache(maxsize=1)
def _substitutes() -> np.ndarray:
    """``[k, b]``: the bucket that stands in for ``b`` if it is empty, as are the ``k`` before."""
    rng = np.random.default_rng(2)
    return np.stack([rng.permutation(BUCKETS) for _ in range(BUCKETS)], axis=1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each set of sorted signed hashes; no set may be empty."""
    edges = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(REST_BITS)
    rests, filled = np.zeros((len(sets), BUCKETS), np.uint64), np.zeros((len(sets), BUCKETS), bool)
    for i, s in enumerate(sets):
        hashes = s.view(np.uint64) ^ np.uint64(1 << 63)
        first = np.searchsorted(hashes, edges)
        filled[i] = np.diff(first, append=len(hashes)) > 0
        rests[i] = hashes[np.minimum(first, len(hashes) - 1)] & np.uint64((1 << REST_BITS) - 1)
    mantissa, exponent = np.frexp(rests.astype(np.float64))
    bits = np.clip((mantissa * 2 - 1) * (1 << MANTISSA_BITS), 0, None).astype(np.int64)
    values = ((REST_BITS + 1 - exponent) << MANTISSA_BITS | bits).astype(np.uint16)
    found = values.copy()
    left, right = np.nonzero(~filled)
    for other in _substitutes():
        if not len(left):
            break
        known = filled[left, other[right]]
        found[left[known], right[known]] = values[left[known], other[right[known]]]
        left, right = left[~known], right[~known]
    return found


def _band_hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(rows), 1))
    for places in _band_places().T:
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + rows[:, places].astype(np.uint64))
    return hashes.view(np.int64)


@lru_cache(maxsize=1)
def _chance_matches() -> np.ndarray:
    """``[i, j]``: how likely registers of unlike sets are equal, with ``2**i`` and ``2**j`` shingles in a bucket."""
    low = np.concatenate([2.0**-e * (1 + np.arange(1 << MANTISSA_BITS) / (1 << MANTISSA_BITS)) for e in range(1, 40)])
    width = np.repeat(2.0 ** -np.arange(1, 40), 1 << MANTISSA_BITS) / (1 << MANTISSA_BITS)
    n = 2.0 ** np.arange(24)[:, None]
    cells = np.exp(n * np.log1p(-low)) * -np.expm1(n * np.log1p(-np.minimum(width / (1 - low), 1 - 1e-12)))
    return cells @ cells.T


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets of ``n_a`` and ``n_b`` shingles, from the rows of their registers."""
    level = lambda n: np.clip(np.log2(np.maximum(n, 1) / BUCKETS).round(), 0, 23).astype(np.int64)
    chance = _chance_matches()[level(n_a), level(n_b)]
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Sizes, names and signatures of all sets. Those too small for another set to be similar need no signature."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, large = [], [], []
            rows: list[np.ndarray] = []
            waiting: list[np.ndarray] = []

            def sign() -> None:
                if waiting:
                    rows.append(registers(waiting))
                    waiting.clear()

            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                nodes.append(set_name(s))
                large.append(len(s) * (100 - percent) >= percent)
                if large[-1]:
                    waiting.append(s)
                    if len(waiting) == 256:
                        sign()
            sign()
            signed = np.concatenate([*rows, np.zeros((0, BUCKETS), np.uint16)])
            bands = _band_hashes(signed)
            place = np.cumsum([0, *large])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.array([signed[place[i]].tobytes() if own else None for i, own in enumerate(large)], pa.binary()),
                    pa.ListArray.from_arrays((place * BANDS).astype(np.int32), bands.ravel()),
                ],
                ["doc_id", "n_shingles", "node", "registers", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(profile, PROFILE)


def _alike(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` with an estimated similarity that makes a link possible."""

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, BUCKETS) for c in ("r_a", "r_b")]
            likely = estimated_similarity(*rows, *(batch.column(c).to_numpy() for c in ("n_a", "n_b"))) >= LEAST_ESTIMATE
            yield batch.select(["a", "b"]).filter(pa.array(likely))

    side = lambda key: nodes.select(F.col("node").alias(key), F.col("n").alias(f"n_{key}"), F.col("registers").alias(f"r_{key}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(estimate, "a long, b long")


def group_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents link when the Jaccard similarity of their sets of ``width``
    words in a row is at least ``percent`` per cent. ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document's own included, and
    ``kept`` marks the documents that have it. A-Z count as a-z. A text with
    fewer than ``width`` words has its whole sequence as one shingle.

    Missing, empty and blank texts have an empty set, link with nothing and are
    kept. Repeated rows each get their row. A row without a ``doc_id`` gets the
    component of an equal text that has one, else null, and is kept only in the
    latter case. An empty table gives an empty result. Other columns are ignored.
    """
    profiles = written(_profiles(docs, width, percent), "signatures")
    nodes = profiles.where("registers is not null and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers"), F.first("bands").alias("bands")
    )
    nodes = written(nodes, "nodes")
    members = nodes.select("node", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    pairs = members.join(hubs, "band").select(F.col("node").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a <> b").distinct()
    families = connected_components(_alike(pairs, nodes)).withColumnRenamed("component", "family")

    chosen = written(nodes.join(families, "node").select("node", "doc_id", "n", "family"), "families")
    texts = only_ids(docs.select("doc_id", "text"), chosen, "doc_id").join(chosen.select("node", "doc_id"), "doc_id")
    sets = whole_sets(texts, width).dropDuplicates(["node"]).join(chosen.drop("doc_id"), "node").withColumn("alone", F.lit(0))
    grouped = with_component_ids(profiles, connected_components(links_within(written(sets, "sets"), percent)))
    kept = F.col("component_id").isNull() | F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return grouped.withColumn("kept", kept)
