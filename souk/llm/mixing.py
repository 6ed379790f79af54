"""Mixes sources to target weights by fitting word budgets.

Each source's documents are counted by exact length. Whole rounds over a
source come first. The rest of its budget is spread over the lengths in
proportion to their counts, and a bounded knapsack over the remaining counts
closes the last gap. Which documents of a length are taken is decided by a
seeded hash of their id.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.scratch import written
from souk.llm.text import n_words

PARTS = 1024
"""Parts of the hash range in which documents of one length are counted before any is ranked."""


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Shares of ``share * sum(sizes)`` by weight, none above ``most`` times its size.

    What a full source can't take is shared among the others by weight.
    """
    out = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i] if full else unit * weights[i])
        left -= sum(out[i] for i in full)
        open_ = open_ - full if full else set()
    return out


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near below ``budget`` as can be."""
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    wanted = counts * (budget / total) if total else counts * 0.0
    taken = np.floor(wanted).astype(np.int64)
    left = budget - int((taken * sizes).sum())
    order = np.lexsort((sizes, taken - wanted))
    order = order[taken[order] < counts[order]]
    fits = np.cumsum(sizes[order]) <= left - 4 * int(sizes.max())
    taken[order[fits]] += 1
    left = budget - int((taken * sizes).sum())

    reachable, steps = 1, []
    within = (1 << (left + 1)) - 1
    for i in np.argsort(sizes, kind="stable")[::-1].tolist():
        size, spare, chunk = int(sizes[i]), int(counts[i] - taken[i]), 1
        while spare and 0 < size <= left and not reachable >> left & 1:
            n = min(chunk, spare)
            steps.append((i, n, reachable))
            reachable |= reachable << size * n & within
            spare, chunk = spare - n, chunk * 2
            if size * chunk > left:
                spare = min(spare, left // size)
    at = reachable.bit_length() - 1
    for i, n, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += n
            at -= n * int(sizes[i])
    return taken


def _plan(rows: pd.DataFrame) -> pd.DataFrame:
    sizes, counts = rows["size"].to_numpy(np.int64), rows["docs"].to_numpy(np.int64)
    total, target = int((sizes * counts).sum()), float(rows["target"].iloc[0])
    rounds = int(target // total) if total else 0
    taken = fit_counts(sizes, counts, round(target - rounds * total)) if total else counts * 0
    return rows.assign(source_size=total, rounds=rounds, extra=taken)


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2, seed: int = 42
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)`` for every row of ``docs``.

    ``size`` counts words, ``taken`` the words that the mix takes from the
    document, whole copies only. Sources have the weights in turn, ordered by
    code point with a missing source last, and share ``share`` times all words;
    no source gives more than ``most`` times its words. A missing or empty text
    has size 0 and nothing taken. Repeated rows count as documents of their
    own. The same rows and seed always give the same mix. An empty table gives
    an empty result. Other columns are ignored.

    The totals per source go through the driver: one row for each source.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = written(
        docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), order.alias("order")).withColumn("part", F.pmod("order", F.lit(PARTS))),
        "sizes",
    )
    by_part = written(sized.groupBy("source", "size", "part").agg(F.count("*").alias("in_part")), "lengths")
    lengths = by_part.groupBy("source", "size").agg(F.sum("in_part").alias("docs"))
    totals = {r["source"]: r["words"] for r in lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("words")).collect()}
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    goals = targets([totals[n] for n in names], [weights[i % len(weights)] for i in range(len(names))], share, most)
    goal = docs.sparkSession.createDataFrame(list(zip(names, goals, strict=True)), "name string, target double")
    plan = written(
        lengths.join(goal, F.col("source").eqNullSafe(F.col("name")))
        .select("source", "size", "docs", "target")
        .groupBy("source")
        .applyInPandas(_plan, "source string, size long, docs long, target double, source_size long, rounds long, extra long"),
        "plan",
    ).withColumnsRenamed({"source": "p_source", "size": "p_size"})

    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        by_part.withColumn("before", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)))
        .join(plan, F.col("source").eqNullSafe(F.col("p_source")) & (F.col("size") == F.col("p_size")))
        .select("p_source", "p_size", F.col("part").alias("p_part"), "target", "source_size", "rounds", (F.col("extra") - F.col("before")).alias("open"), "in_part")
    )
    placed = sized.join(
        parts, F.col("source").eqNullSafe(F.col("p_source")) & (F.col("size") == F.col("p_size")) & (F.col("part") == F.col("p_part"))
    )
    split = (F.col("open") > 0) & (F.col("open") < F.col("in_part"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("order", "doc_id"))
    chosen = placed.where(~split).withColumn("more", (F.col("open") > 0).cast("int")).unionByName(
        placed.where(split).withColumn("more", (rank <= F.col("open")).cast("int"))
    )
    return chosen.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * (F.col("rounds") + F.col("more"))).alias("taken"))
