"""Finds passages of benchmark items in documents.

Items and item-sized windows of documents get a 64-bit SimHash of their
five-word shingles. Fingerprints are looked up by four blocks of 16 bits: two
that differ in at most 19 bits differ in at most 4 within some block, so trying
every change of up to 4 bits in an item's blocks finds all of them.

A window that is similar enough to an item shares most of its shingles, wherever
in the window they stand, so it has one of them at a multiple of the stride.
Windows are cut around such places only, at every eighth of their length.

Documents and items that the fingerprints bring together are compared in full.
Each shingle is weighted by how often it occurs, and counts for a range of window
starts, so the best window is where most ranges overlap.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.scratch import only_ids, written
from souk.llm.text import ascii_lower, shingle_hashes, words

WIDTH = 5
BITS = 64
BLOCK = 16
BLOCK_ERRORS = 4
RADIUS = (BITS // BLOCK) * (BLOCK_ERRORS + 1) - 1
STARTS = 8
"""Windows that begin within one length of an item."""

CHANGES = [sum(1 << bit for bit in bits) for n in range(BLOCK_ERRORS + 1) for bits in combinations(range(BLOCK), n)]
"""Every change of at most four bits of a block."""


def _stride(shortest: int, min_similarity: float) -> int:
    """A step at which every similar window has a shingle of its item, for items of ``shortest`` shingles or more."""
    unlike = (1 - min_similarity) / (1 + min_similarity)
    return max(1, min(4, int(shortest * min_similarity), int(0.5 / unlike) if unlike > 0 else 4))


def _best_windows(found: DataFrame) -> DataFrame:
    """``(doc, item, shared, start)`` of the first window that shares most.

    ``found`` has a row ``(doc, item, at, in_item, n_item, n_doc)`` for each
    shingle of an item in a document, ``at`` being its places in order. Of a
    shingle that an item has ``k`` times, a window counts the first ``k``. So a
    place counts from the start after the ``k``-th place before it.
    """
    last = F.greatest(F.lit(0), F.col("n_doc") - F.col("n_item"))
    ranges = found.select("doc", "item", "n_item", "n_doc", "in_item", "at", F.posexplode("at").alias("i", "place")).select(
        "doc",
        "item",
        F.greatest(F.lit(0), F.col("place") - F.col("n_item") + 1, F.get("at", F.col("i") - F.col("in_item")) + 1).alias("low"),
        F.least("place", last).alias("high"),
    )
    steps = ranges.where("low <= high").select(
        "doc", "item", F.inline(F.array(F.struct(F.col("low").alias("start"), F.lit(1).alias("step")), F.struct((F.col("high") + 1).alias("start"), F.lit(-1).alias("step"))))
    )
    so_far = Window.partitionBy("doc", "item").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        steps.groupBy("doc", "item", "start")
        .agg(F.sum("step").alias("step"))
        .select("doc", "item", "start", F.sum("step").over(so_far).alias("shared"))
        .groupBy("doc", "item")
        .agg(F.max(F.struct("shared", (-F.col("start")).alias("back"))).alias("best"))
        .select("doc", "item", "best.shared", (-F.col("best.back")).alias("start"))
    )


def _simhash(hashes: DataFrame, *keys: str) -> DataFrame:
    """A fingerprint for each key: each bit takes the majority of the shingles ``h``, repeats counted."""
    votes = [F.sum(F.shiftrightunsigned("h", bit).bitwiseAND(F.lit(1)) * 2 - 1).alias(f"b{bit}") for bit in range(BITS)]
    bits = [F.when(F.col(f"b{bit}") > 0, F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")) for bit in range(BITS)]
    return hashes.groupBy(*keys).agg(*votes).select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def _windows(hits: DataFrame, whole: DataFrame) -> DataFrame:
    """``(doc, n_item, start, h)``: the shingles of item-sized windows around the places in ``hits``."""
    step = F.greatest(F.lit(1), F.floor(F.col("n_item") / STARTS))
    first = F.greatest(F.lit(0), F.ceil((F.col("place") - F.col("n_item") + 1) / step))
    starts = hits.select("doc", "n_item", F.explode(F.sequence(first, F.greatest(first, F.floor(F.col("place") / step)))).alias("k"), step.alias("step"))
    spots = starts.distinct().join(whole, "doc")
    start = F.greatest(F.lit(0), F.least(F.col("k") * F.col("step"), F.col("n_doc") - F.col("n_item"))).cast("int")
    return spots.select("doc", "n_item", "k", F.explode(F.slice("shingles", start + 1, F.col("n_item"))).alias("h"))


def _near(windows: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc, item)`` where a window's fingerprint differs from that of an item of its length in at most ``RADIUS`` bits."""
    value = lambda i: F.shiftrightunsigned("fingerprint", i * BLOCK).bitwiseAND(F.lit((1 << BLOCK) - 1))
    blocks = F.inline(F.array(*[F.struct(F.lit(i).alias("block"), value(i).alias("value")) for i in range(BITS // BLOCK)]))
    probes = (
        items.select("item", "n_item", F.col("fingerprint").alias("item_print"), blocks)
        .withColumn("change", F.explode(F.lit(CHANGES)))
        .select("item", "n_item", "item_print", "block", F.col("value").bitwiseXOR(F.col("change")).alias("value"))
    )
    return (
        windows.select("doc", "n_item", "fingerprint", blocks)
        .join(probes.hint("merge"), ["n_item", "block", "value"])  # Spark takes the exploded probes for a small table.
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("doc", "item")
        .distinct()
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Rows ``(doc_id, item_id, start_word, similarity)``, one per document and item found in it.

    ``start_word`` is where the most similar window begins (the first of
    equals). Case of A-Z and white space don't matter. Items with fewer than
    five words are too short to show contamination and match nothing, as do
    missing and empty texts. Documents without a ``doc_id`` can't be reported
    and are not searched. Repeated rows give one result row. An empty table on
    either side gives an empty result. Other columns are ignored.
    """
    items = (
        benchmark.select("item_id", shingle_hashes(words(ascii_lower(F.col("text"))), WIDTH).alias("shingles"))
        .where(F.size("shingles") > 0)
        .select(F.xxhash64("item_id", "shingles").alias("item"), "item_id", F.size("shingles").alias("n_item"), "shingles")
        .dropDuplicates(["item"])
    )
    stride = _stride(items.agg(F.min("n_item")).first()[0] or 1, min_similarity)
    in_items = items.select("item", "n_item", F.explode("shingles").alias("h")).groupBy("item", "n_item", "h").agg(F.count("*").cast("int").alias("in_item"))
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")
    with_words = lambda df: df.select("doc", "doc_id", words(ascii_lower(F.col("text"))).alias("words"))

    sampled = with_words(texts).select("doc", F.posexplode(shingle_hashes(F.col("words"), WIDTH, stride)).alias("step", "h"))
    known = in_items.select("h", "n_item").distinct()
    hits = written(only_ids(sampled, known, "h").join(known, "h").select("doc", "n_item", (F.col("step") * stride).alias("place")), "hits")

    whole = with_words(only_ids(texts, hits, "doc").dropDuplicates(["doc"])).select("doc", "doc_id", shingle_hashes(F.col("words"), WIDTH).alias("shingles"))
    whole = written(whole.withColumn("n_doc", F.size("shingles")), "searched")
    item_prints = _simhash(items.select("item", "n_item", F.explode("shingles").alias("h")), "item", "n_item")
    pairs = written(_near(_simhash(_windows(hits, whole), "doc", "n_item", "k").drop("k"), item_prints), "pairs")

    places = (
        whole.join(pairs.select("doc").distinct(), "doc", "left_semi")
        .select("doc", "n_doc", F.posexplode("shingles").alias("place", "h"))
        .groupBy("doc", "n_doc", "h")
        .agg(F.sort_array(F.collect_list("place")).alias("at"))
    )
    best = _best_windows(pairs.join(in_items, "item").join(places, ["doc", "h"]))
    total = F.least("n_doc", "n_item") + F.col("n_item") - F.col("shared")
    return (
        best.join(whole.select("doc", "doc_id", "n_doc"), "doc")
        .join(items.select("item", "item_id", "n_item"), "item")
        .select("doc_id", "item_id", "start", (F.col("shared") / total).alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.back")).cast("long").alias("start_word"), "best.similarity")
    )
