"""Jaccard join on word shingles with multi-match prefixes of adaptive length.

Shingles have one order over the whole corpus. Two sets that are similar
enough share ``m`` shingles within their prefixes of ``n - t + m`` shingles,
for any ``m``, where ``t`` is the overlap a set of ``n`` needs at least.

A first round takes short prefixes in hash order from all documents. It drops
those with too few prefix shingles that any other document has. The second
round orders the whole sets of the rest by frequency, rarest first. There each
document's prefix grows with the number of documents its shingles would be
compared with, and a pair has to share correspondingly more of them before it
is verified.

Documents with equal sets are one node throughout. Those that resemble the most
typical set among their likely partners form a group. Links within a group come
from what sets its members apart, so prefixes are only compared between groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.components import connected_components
from souk.llm.near_groups import links_within
from souk.llm.scratch import mostly_ids, only_ids, written
from souk.llm.set_tables import id_lists, set_name, with_component_ids
from souk.llm.word_hashes import shingle_sets

ALIKE_PERCENT = 25
"""Share of its prefix from which a set joins the group of its likely partner. It decides how links are sought, not which are found."""

HASH_BITS = 58
"""Bits of a shingle's hash that :func:`_ranked` keeps; those above hold how common the shingle is."""


def _least_overlap(n: int, percent: int) -> int:
    return -(-n * percent // 100)


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_name(s)) for s in shingle_sets(batch.column(1), width)]
            sizes, nodes = (pa.array([row[i] for row in found], pa.int64()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), sizes, nodes], ["doc_id", "n_shingles", "node"])

    return docs.select("doc_id", "text").mapInArrow(profile, "doc_id long, n_shingles long, node long")


def _sets(docs: DataFrame, width: int, percent: int | None = None) -> DataFrame:
    """``(node, shingles)`` of every text, in hash order; with ``percent`` only their prefixes.

    They take more room than the texts, so they are made anew where needed, not stored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, kept = [], []
            for s in shingle_sets(batch.column(0), width):
                overlap = _least_overlap(len(s), percent or 0)
                nodes.append(set_name(s))
                kept.append(s[: len(s) - overlap + min(overlap, 1 + len(s) // 20)])
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), id_lists(kept)], ["node", "shingles"])

    return docs.select("text").mapInArrow(build, "node long, shingles array<long>")


def _with_partners(profiles: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` of one document for each set that may be similar to another one.

    A smaller partner's prefix can be shorter, and the shingles past its end
    seem to stand alone; ``unseen`` makes up for them.
    """
    unseen = F.floor(F.col("n") / 20) - F.floor(F.ceil(F.col("n") * percent / F.lit(100)) / 20)
    alone = (
        prefixes.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .where("node = last")
        .groupBy("node")
        .agg(F.count("*").alias("alone"))
    )
    return (
        profiles.where("node is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
        .join(alone, "node", "left")
        .where((F.coalesce("alone", F.lit(0)) - unseen) * 100 <= F.col("n") * (100 - percent))
        .where("doc_id is not null")
        .select("doc_id")
    )


def _ranked(sets: DataFrame, percent: int) -> DataFrame:
    """``(node, n, alone, shingles, need, prefix)`` of the sets that still may have a partner.

    ``shingles`` are those that others have too, rarest first; ``alone`` counts
    the rest. ``need`` is how many of the prefix a partner has to share. Each
    shingle is one number: the logarithm of its count of sets, then its hash.
    """
    each = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    rarity = F.floor(F.log2("docs")).cast("long")
    shared = (
        each.withColumn("docs", F.count("*").over(Window.partitionBy("shingle")))
        .where("docs > 1")
        .select("node", "n", F.shiftleft(rarity, HASH_BITS).bitwiseOR(F.col("shingle").bitwiseAND(F.lit((1 << HASH_BITS) - 1))).alias("shingle"))
        .groupBy("node", "n")
        .agg(F.sort_array(F.collect_set("shingle")).alias("shingles"))
        .withColumn("alone", F.col("n") - F.size("shingles"))
        .withColumn("overlap", F.ceil(F.col("n") * percent / F.lit(100)).cast("int"))
        .withColumn("spare", F.col("n") - F.col("overlap") - F.col("alone"))
        .where("spare >= 0")
    )
    others = lambda shingle: F.pow(F.lit(2.0), F.shiftright(shingle, HASH_BITS)) - 1
    cost = F.aggregate(F.slice("shingles", 1, F.col("spare") + 1), F.lit(0.0), lambda total, x: total + others(x))
    need = F.least("overlap", 1 + F.floor(F.log2(1.0 + cost)).cast("int"))
    return (
        shared.withColumn("need", need)
        .withColumn("prefix", F.slice("shingles", 1, F.col("spare") + F.col("need")))
        .select("node", "n", "alone", "shingles", "need", "prefix")
    )


def _verified(pairs: DataFrame, ranked: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets have ``percent`` per cent of their union in common."""
    pairs = written(pairs, "pairs")
    sets = lambda key: ranked.select(F.col("node").alias(key), F.col("n").alias(f"n_{key}"), F.col("shingles").alias(f"s_{key}"))
    side = lambda key: only_ids(sets(key), pairs, key)
    common = F.size(F.array_intersect("s_a", "s_b"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(common * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
        .select("a", "b")
    )


def _typical_pairs(ranked: DataFrame) -> DataFrame:
    """Nodes with a likely partner that has much of their prefix: among those of its shingles, the one with the fewest shingles of its own."""
    postings = ranked.select("node", "alone", F.size("prefix").alias("width"), F.explode("prefix").alias("shingle"))
    hubs = postings.groupBy("shingle").agg(F.min(F.struct("alone", "node")).alias("hub"))
    return (
        postings.join(hubs, "shingle")
        .where("node <> hub.node")
        .groupBy("node", "hub", "width")
        .agg(F.count("*").alias("matches"))
        .where(100 * F.col("matches") >= ALIKE_PERCENT * F.col("width"))
        .groupBy(F.col("node").alias("a"))
        .agg(F.max_by("hub.node", F.struct("matches", "hub.node")).alias("b"))
    )


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether sizes and unshared shingles leave room for enough overlap."""
    most = F.least(F.col(f"{a}.n") - F.col(f"{a}.alone"), F.col(f"{b}.n") - F.col(f"{b}.alone"))
    return most * (100 + percent) >= (F.col(f"{a}.n") + F.col(f"{b}.n")) * percent


def _remaining_pairs(ranked: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Pairs of different families that share as many prefix shingles as the less demanding side needs.

    A node whose partner needs ``m`` of its shingles has at least ``m`` that a
    node of another family has too and that some node with a need of at most
    ``m`` has. Nodes without any such ``m`` are left out.
    """
    placed = ranked.join(families, "node", "left").withColumn("family", F.coalesce("family", "node")).drop("shingles")
    postings = placed.select("node", "family", "need", F.explode("prefix").alias("shingle"))
    across = (
        postings.groupBy("shingle")
        .agg(F.min("family").alias("low"), F.max("family").alias("high"), F.min("need").alias("least"))
        .where("low < high")
        .select("shingle", "least")
    )
    open_nodes = (
        postings.join(across, "shingle")
        .groupBy("node")
        .agg(F.collect_set("shingle").alias("open"), F.sort_array(F.collect_list("least")).alias("needs"))
        .where(F.exists(F.transform("needs", lambda need, i: need <= i + 1), lambda enough: enough))
    )
    # A pair of families can only share shingles that are open, so the rest of the prefix stays behind.
    rows = written(placed.drop("prefix").join(open_nodes.select("node", "open"), "node").withColumn("shingle", F.explode("open")), "postings")
    x, y = rows.alias("x"), rows.alias("y")
    common = F.array_intersect("x.open", "y.open")
    return x.join(
        y,
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.node") < F.col("y.node"))
        & (F.col("x.family") != F.col("y.family"))
        & _possible("x", "y", percent)
        & (F.array_min(common) == F.col("x.shingle"))
        & (F.size(common) >= F.least("x.need", "y.need")),
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def link_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents link when the Jaccard similarity of their sets of ``width``
    words in a row is at least ``percent`` per cent. ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document's own included. A-Z
    count as a-z. A text with fewer than ``width`` words has its whole
    sequence as one shingle. Missing, empty and blank texts have an empty set
    and link with nothing. Repeated rows each get their row. A row without a
    ``doc_id`` gets the component of an equal text that has one, else null.
    An empty table gives an empty result. Other columns are ignored.
    """
    profiles = written(_profiles(docs, width), "profiles")
    partners = written(_with_partners(profiles, _sets(docs, width, percent), percent), "partners")
    # Some texts without a partner may come along. They link with nothing, so an exact join would only move texts.
    texts = mostly_ids(docs.select("doc_id", "text").where("doc_id is not null"), partners, "doc_id")
    ranked = written(_ranked(_sets(texts, width), percent), "ranked")

    families = written(connected_components(_typical_pairs(ranked)).withColumnRenamed("component", "family"), "families")
    within = links_within(ranked.join(families, "node").select("family", "node", "n", "alone", "shingles"), percent)
    across = _verified(_remaining_pairs(ranked, families, percent), ranked, percent)
    return with_component_ids(profiles, connected_components(within.union(across)))
