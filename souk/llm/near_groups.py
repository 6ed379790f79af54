"""Links within groups of sets that are nearly alike, without comparing all pairs.

Every group gets a core: the shingles that most of its members have. A set is
then held as its difference from the core, in either direction. Two sets differ
from each other by what is in one of these differences only, so they are similar
exactly if their differences share enough. For most members of a group that
takes nothing, or next to nothing, and they link with its centre. The others have
to share a good part of what sets them apart, which few members have in common.

The core decides nothing but the amount of work, so a sample of members is
enough to find it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.components import connected_components
from souk.llm.scratch import written

CORE_SAMPLE = 32
"""About how many members of a group its core is taken from."""
LARGE = 1 << 14
"""Members from which a group is dealt to several tasks. At most one row in that many is broadcast to say which are."""
SALTS = 64
"""Tasks that the members of one large group are dealt to."""
HEAD = 64
"""Most elements of a difference that are copied to each of its postings."""


def _with_group_row(members: DataFrame, groups: DataFrame, large: DataFrame) -> DataFrame:
    """``members`` joined with the one row of their group; ``large`` groups are dealt to many tasks."""
    salts = lambda df: df.join(F.broadcast(large), "family", "left")
    dealt = salts(members).withColumn("_salt", F.when(F.col("_large"), F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int")).otherwise(0))
    copied = salts(groups).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.when(F.col("_large"), SALTS - 1).otherwise(0))))
    return dealt.drop("_large").join(copied.drop("_large"), ["family", "_salt"]).drop("_salt")


def _cores(members: DataFrame, sizes: DataFrame, large: DataFrame) -> DataFrame:
    """``(family, core)``: the shingles that more than half of a family's sampled members have."""
    sample = _with_group_row(members.select("family", "node", "shingles"), sizes, large).where(F.pmod(F.xxhash64("node", F.lit(1)), F.col("members")) < CORE_SAMPLE)
    sampled = sample.groupBy("family").agg(F.count("*").alias("sampled"))
    often = sample.select("family", F.explode("shingles").alias("shingle")).groupBy("family", "shingle").agg(F.count("*").alias("n"))
    core = often.join(sampled, "family").where("2 * n > sampled").groupBy("family").agg(F.collect_list("shingle").alias("core"))
    return sizes.join(core, "family", "left").select("family", F.coalesce("core", F.array().cast("array<long>")).alias("core"))


def _shared(a: str, b: str):
    return F.size(F.array_intersect(a, b))


def _verified(pairs: DataFrame, placed: DataFrame, weight: int) -> DataFrame:
    """The pairs ``(a, b)`` whose differences share enough."""
    side = lambda key: placed.select(F.col("node").alias(key), F.col("slack").alias(f"s_{key}"), F.col("diff").alias(f"d_{key}"))
    enough = 2 * weight * _shared("d_a", "d_b") >= F.col("s_a") + F.col("s_b")
    return pairs.join(side("a"), "a").join(side("b"), "b").where(enough).select("a", "b")


def links_within(members: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect just those members of a family that similar pairs connect.

    ``members`` has a row ``(family, node, n, alone, shingles)`` for every set:
    ``n`` is its size, ``shingles`` are those that may occur in others too, and
    ``alone`` counts the rest. Two sets are similar if they share ``percent``
    per cent of their union, which is to say if ``weight`` times their
    difference is at most ``100 - percent`` times the sum of their sizes.
    """
    weight, free = 100 + percent, 100 - percent
    diff = F.concat(F.array_except("shingles", "core"), F.array_except("core", "shingles"))
    slack = (F.size("diff") + F.col("alone")) * weight - free * F.col("n")
    sizes = written(members.groupBy("family").agg(F.count("*").alias("members")), "family-sizes")
    large = sizes.where(F.col("members") >= LARGE).select("family", F.lit(True).alias("_large"))
    diffs = written(_with_group_row(members, _cores(members, sizes, large), large).select("family", "node", "n", "alone", diff.alias("diff")).withColumn("slack", slack.cast("long")), "differences")

    centres = diffs.groupBy("family").agg(F.min_by(F.struct("node", "slack", "diff"), F.struct("slack", "node")).alias("centre"))
    near = 2 * weight * _shared("diff", "centre.diff") >= F.col("slack") + F.col("centre.slack")
    placed = _with_group_row(diffs, centres, large).select(
        "family", "node", "n", "diff", "slack", F.col("centre.node").alias("centre"), F.col("centre.slack").alias("least"), (near | (F.col("node") == F.col("centre.node"))).alias("near")
    )
    placed = written(placed, "centred")
    star = placed.where("near and node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b"))

    apart = placed.where("not near")
    placed = placed.join(apart.select("family").distinct(), "family", "left_semi")
    each = placed.select("family", "node", "near", F.explode("diff").alias("shingle"))
    common = each.groupBy("family", "shingle").agg(F.count("*").alias("docs"), F.count_if(~F.col("near")).alias("outer")).where("docs > 1 and outer > 0")
    tokens = each.join(common, ["family", "shingle"]).groupBy("node").agg(F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("by_docs"))

    # Least number of elements that a member shares with any partner of another part of the family.
    with_outer = F.floor((F.col("slack") - F.col("least")) / (2 * weight)) + 1
    with_any = F.ceil((F.col("slack") + F.col("least")) / (2 * weight))
    by_size = F.ceil((F.col("slack") - free * 100 * F.col("n") / percent) / weight)
    need = F.greatest(F.lit(1), by_size, F.when(F.col("near"), with_outer).otherwise(with_any)).cast("int")
    ranked = (
        placed.join(tokens, "node")
        .withColumn("need", need)
        .where(F.size("by_docs") >= F.col("need"))
        .withColumn("shared", F.col("by_docs.shingle"))
        .select(
            "family", "node", "near", "centre", "slack",
            F.slice("shared", 1, F.size("shared") - F.col("need") + 1).alias("prefix"),
            F.slice("shared", 1, HEAD).alias("head"),
            F.greatest(F.lit(0), F.size("shared") - HEAD).alias("rest"),
        )
    )
    ranked = written(ranked, "apart")

    postings = ranked.select("family", "node", "near", "slack", F.explode("prefix").alias("shingle"))
    hubs = postings.groupBy("family", "shingle").agg(F.min(F.struct("slack", "node")).alias("hub"))
    likely = (
        postings.where("not near").join(hubs, ["family", "shingle"])
        .where("node <> hub.node")
        .groupBy("node", "hub")
        .agg(F.count("*").alias("matches"))
        .groupBy(F.col("node").alias("a"))
        .agg(F.max_by("hub.node", F.struct("matches", "hub.node")).alias("b"))
    )
    first = written(_verified(likely, placed, weight), "links")

    joined = connected_components(first.union(ranked.where("near").select(F.col("node").alias("a"), F.col("centre").alias("b"))))
    rows = ranked.join(joined, "node", "left").withColumn("part", F.coalesce("component", "node")).withColumn("shingle", F.explode("prefix"))
    across = rows.groupBy("family", "shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("family", "shingle")
    rows = written(rows.join(across, ["family", "shingle"]).select("family", "shingle", "node", "part", "slack", "head", "rest"), "postings")
    x, y = rows.alias("x"), rows.alias("y")
    most = _shared("x.head", "y.head") + F.col("x.rest") + F.col("y.rest")
    pairs = x.join(
        y,
        (F.col("x.family") == F.col("y.family"))
        & (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.node") < F.col("y.node"))
        & (F.col("x.part") != F.col("y.part"))
        & (2 * weight * most >= F.col("x.slack") + F.col("y.slack")),
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    return star.union(first).union(_verified(pairs.distinct(), placed, weight))
