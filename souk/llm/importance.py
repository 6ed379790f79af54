"""Draws the documents that look most like a target text collection.

A document's weight is the sum of its features' gains: how much more often a
feature's bucket occurs in the target than in the corpus. Gumbel noise from a
seeded hash of the id turns the highest scores into a weighted draw without
replacement.

Exact ranks come from parallel sorting by regular sampling. Each task sorts
what it has scored. Rows at regular places of these runs give the splitters.
The segments between splitters are exchanged and merged, each by a task of its
own, and the counts of the segments before it complete a row's rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.feature_buckets import text_features
from souk.llm.scratch import written

RUN_ROWS = 1 << 20
"""Most rows that a task sorts at once: about 50 MB."""
SAMPLES = 1 << 16
"""About how many rows, from all runs, the splitters are chosen from."""

SCORED = "doc_id long, n_features long, weight long, score long, eligible boolean, place long, run_rows long"


def bucket_counts(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; one number per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for *_, buckets in text_features(batch.column(0), n_buckets):
                counts += np.bincount(buckets, minlength=n_buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(n_buckets, np.int64)
    counts[rows["bucket"]] = rows["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and corpus, rounded down."""
    corpus, target = corpus.astype(float), target.astype(float)
    n = len(corpus)
    return np.floor(1000 * np.log((target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n)))).astype(np.int64)


def _noise(ids: list[int], seed: int) -> np.ndarray:
    """Gumbel noise in thousandths, the same for an id in every run."""
    h = np.array([int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) for i in ids], np.float64)
    return np.floor(-1000 * np.log(-np.log((h + 0.5) / 4294967296))).astype(np.int64)


def _scored_runs(docs: DataFrame, gain: np.ndarray, seed: int, min_words: int) -> DataFrame:
    """Every document with its score, in runs that are sorted by falling score."""
    n_buckets = len(gain)

    def run_of(columns: list[np.ndarray]) -> pa.RecordBatch:
        ids, named, n_features, weight, score, eligible = columns
        order = np.lexsort((n_features, ids, -score, ~eligible))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids[order], mask=~named[order]),
                pa.array(n_features[order]),
                pa.array(weight[order]),
                pa.array(score[order], mask=~named[order]),
                pa.array(eligible[order]),
                pa.array(np.arange(len(ids))),
                pa.array(np.full(len(ids), np.count_nonzero(eligible))),
            ],
            ["doc_id", "n_features", "weight", "score", "eligible", "place", "run_rows"],
        )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for batch in batches:
            ids = batch.column(0).cast(pa.int64())
            named, ids = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            noise = _noise(ids.tolist(), seed)
            for row, n_words, n_features, buckets in text_features(batch.column(1), n_buckets):
                sums = np.concatenate([[0], np.cumsum(gain[buckets])])
                ends = np.cumsum(n_features)
                weight, here = sums[ends] - sums[ends - n_features], slice(row, row + len(n_words))
                parts.append([ids[here], named[here], n_features, weight, weight + noise[here], named[here] & (n_words >= min_words)])
            rows += len(batch)
            if rows >= RUN_ROWS:
                yield run_of([np.concatenate(c) for c in zip(*parts, strict=True)])
                parts, rows = [], 0
        if parts:
            yield run_of([np.concatenate(c) for c in zip(*parts, strict=True)])

    return docs.select("doc_id", "text").mapInArrow(score, SCORED)


def _with_ranks(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with the rank of every drawn row."""
    eligible = scored.where("eligible")
    total, runs = eligible.agg(F.count("*"), F.count_if(F.col("place") == 0)).first()
    draw = total * percent // 100
    per_run = max(1, SAMPLES // max(1, runs))
    step = F.greatest(F.lit(1), F.floor(F.col("run_rows") / per_run))
    key = F.struct((-F.col("score")).alias("low"), "doc_id", "n_features")
    sample = sorted(tuple(r) for r in eligible.where(F.col("place") % step == F.floor(step / 2)).select((-F.col("score")), "doc_id", "n_features").collect())
    segments = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splitters = sorted({sample[len(sample) * i // segments] for i in range(1, segments)}) if sample else []
    after = F.array(*[F.struct(F.lit(s).cast("long").alias("low"), F.lit(d).cast("long").alias("doc_id"), F.lit(n).cast("long").alias("n_features")) for s, d, n in splitters])
    segment = F.size(F.filter(after, lambda s: s <= key)) if splitters else F.lit(0)
    placed = scored.withColumn("segment", F.when(F.col("eligible"), segment))

    before, offsets = 0, {}
    for row in sorted(placed.where("eligible").groupBy("segment").count().collect()):
        offsets[row["segment"]] = before
        before += row["count"]
    reached = [s for s, n in offsets.items() if n < draw]
    columns = ["doc_id", "n_features", "weight", "score"]
    rest = placed.where(~F.coalesce(F.col("segment").isin(reached), F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank"))
    if not reached:
        return rest
    offset = F.element_at(F.create_map(*[F.lit(x).cast("long") for s in reached for x in (s, offsets[s])]), F.col("segment").cast("long"))
    merged = Window.partitionBy("segment").orderBy(F.desc("score"), "doc_id", "n_features")
    rank = offset + F.row_number().over(merged)
    ranked = placed.where(F.col("segment").isin(reached)).withColumn("place", rank)
    return ranked.select(*columns, F.when(F.col("place") <= draw, F.col("place")).alias("rank")).union(rest)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, n_buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs``.

    Of the documents with at least ``min_words`` words, ``percent`` per cent are
    drawn and ranked from 1 by falling score, ties by ``doc_id``. The rank of
    all others is null.

    A missing, empty or blank text has no features and the weight 0. Rows
    without a ``doc_id`` have no score and are never drawn. Repeated rows count
    each on their own. An empty table gives an empty result; with an empty
    target, frequent features weigh less than rare ones. Other columns are
    ignored.
    """
    gain = gains(bucket_counts(docs, n_buckets), bucket_counts(target, n_buckets))
    return _with_ranks(written(_scored_runs(docs, gain, seed, min_words), "scored"), percent)
