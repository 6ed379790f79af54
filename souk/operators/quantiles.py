"""Exact and approximate percentiles per group, distributed.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, so a global quartile of a unique-valued column would land
whole on one task. :func:`exact_percentiles` therefore counts values per
(group, value) first, so repeated values travel once, and then
selects ranks through range partitioning: the counts are range-partitioned on
(group, value), which spreads even a single huge group over many tasks in
sorted order; per range partition and group the row total is summed, a window
over these few totals gives each partition's starting rank, and only the
partitions that hold a wanted rank are scanned with a running sum.

No step holds more than one range partition, and the driver only sees plans.
Percentiles interpolate linearly: with the n values of a group sorted as x0..x(n-1), percentile p is read at position p*(n-1).

:func:`approx_percentiles` is the one-pass alternative for very large
tables: ``percentile_approx`` merges bounded sketches map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.session import cut_lineage

# Relative rank error of the approximate percentiles is about 1 / accuracy.
DEFAULT_ACCURACY = 10_000

# Steps of the grid of percentiles that an approximate one is read from.
GRID = 400


def _range_partitions(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def exact_percentiles(
    values: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], partitions: int | None = None
) -> DataFrame:
    """Interpolated percentiles of ``value`` per group of ``keys``.

    Returns one row per group with at least one non-NULL value and per
    probability: ``keys..., prob, percentile`` (a double).
    """
    keys = list(keys)
    present = values.where(F.col(value).isNotNull())
    counts = present.groupBy(*keys, F.col(value).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    return _ranked_percentiles(counts, keys, probs, partitions or _range_partitions(values))


def _ranked_percentiles(counts: DataFrame, keys: list[str], probs: Sequence[float], partitions: int) -> DataFrame:
    """Percentiles by range partitioning of their (value, cnt) rows."""
    ranged = counts.repartitionByRange(partitions, *keys, "value").withColumn(
        "part", F.spark_partition_id()
    )
    # The partition number is used twice below, so it is fixed by writing it once.
    ranged = cut_lineage(ranged)

    per_part = ranged.groupBy(*keys, "part").agg(F.sum("cnt").alias("part_n"))
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumns(
        {
            "offset": F.coalesce(F.sum("part_n").over(before), F.lit(0)),
            "n": F.sum("part_n").over(Window.partitionBy(*keys)),
        }
    )

    prob_list = F.array(*[F.lit(float(p)) for p in probs])
    groups = per_part.select(*keys, "n").distinct()
    wanted = groups.select(*keys, "n", F.explode(prob_list).alias("prob")).withColumn(
        "position", F.col("prob") * (F.col("n") - 1)
    )
    wanted = wanted.withColumns(
        {"low_rank": F.floor("position").cast("long"), "fraction": F.col("position") - F.floor("position")}
    ).withColumn("high_rank", F.least(F.col("low_rank") + 1, F.col("n") - 1))
    ranks = wanted.select(
        *keys,
        "prob",
        "fraction",
        F.explode(
            F.array(
                F.struct(F.lit("low").alias("side"), F.col("low_rank").alias("rank")),
                F.struct(F.lit("high").alias("side"), F.col("high_rank").alias("rank")),
            )
        ).alias("r"),
    ).select(*keys, "prob", "fraction", "r.side", "r.rank")

    # Locate the range partition of every wanted rank (both sides are small).
    located = ranks.join(per_part.select(*keys, "part", "offset", "part_n"), keys).where(
        (F.col("rank") >= F.col("offset")) & (F.col("rank") < F.col("offset") + F.col("part_n"))
    )
    located = located.select(*keys, "part", "prob", "fraction", "side", (F.col("rank") - F.col("offset")).alias("local_rank"))

    # Running counts only inside the partitions that hold a wanted rank. The
    # located ranks are a few rows per group; adaptive execution broadcasts
    # them when they are small and shuffles them otherwise.
    needed = located.select(*keys, "part").distinct()
    within = Window.partitionBy(*keys, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        ranged.join(needed, keys + ["part"], "left_semi")
        .withColumn("span_end", F.sum("cnt").over(within))
        .withColumn("span_start", F.col("span_end") - F.col("cnt"))
    )
    hits = spans.join(located, keys + ["part"]).where(
        (F.col("local_rank") >= F.col("span_start")) & (F.col("local_rank") < F.col("span_end"))
    )
    picked = hits.groupBy(*keys, "prob").agg(
        F.first("fraction").alias("fraction"),
        F.max(F.when(F.col("side") == "low", F.col("value"))).alias("low"),
        F.max(F.when(F.col("side") == "high", F.col("value"))).alias("high"),
    )
    interpolated = F.when(F.col("fraction") == 0, F.col("low")).otherwise(
        F.col("low") + (F.col("high") - F.col("low")) * F.col("fraction")
    )
    return picked.select(*keys, "prob", interpolated.alias("percentile"))


def approx_percentiles(
    values: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Percentiles of ``value`` per group, off by well under 1% of the group's ranks.

    Same output as :func:`exact_percentiles`, from one pass of mergeable
    sketches. A sketch gives the values on a grid of ``GRID`` steps. With n
    values, the one at index i is read from the grid's entry nearest to
    (i + 0.5) * GRID / n, and percentile p interpolates between the indexes
    around p * (n - 1). Groups of fewer than ``GRID`` values come out exact.
    """
    keys = list(keys)
    grid = [i / GRID for i in range(GRID + 1)]
    sketch = F.percentile_approx(F.col(value).cast("double"), grid, accuracy)
    groups = (
        values.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(sketch.alias("__grid"), F.count(F.lit(1)).alias("__n"))
        .withColumn("prob", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("__at", F.col("prob") * (F.col("__n") - 1))
    )

    def at_index(index: Column) -> Column:
        return F.get("__grid", F.least(F.round((index + 0.5) * GRID / F.col("__n")), F.lit(GRID)).cast("int"))

    low = at_index(F.floor("__at"))
    high = at_index(F.least(F.floor("__at") + 1, F.col("__n") - 1))
    return groups.select(*keys, "prob", (low + (high - low) * (F.col("__at") - F.floor("__at"))).alias("percentile"))


def percentile_table(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    exact: bool = True,
) -> DataFrame:
    """Percentiles pivoted to one row per group, columns ``p<percent>`` (e.g. p25)."""
    keys = list(keys)
    if exact:
        long = exact_percentiles(values, keys, value, probs)
    else:
        long = approx_percentiles(values, keys, value, probs)
    columns = [
        F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("percentile"))).alias(percentile_column(p)) for p in probs
    ]
    return long.groupBy(*keys).agg(*columns)


def percentile_column(p: float) -> str:
    return f"p{round(p * 100):d}"
