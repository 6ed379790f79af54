"""Keeps the published fact table correct while deliveries of items and orders arrive.

A delivery affects the fact rows of the orders it names: an item gets its order's
columns once that order arrives, and a further record of a known order adds rows
for items delivered before. A refresh builds the rows of just these orders and
appends them. The published view leaves out the older rows of orders that a later
delivery has named again, so rows of other orders are never moved.

Delivered items and orders lie in buckets by a hash of their order. To find those
of the named orders takes a read of earlier deliveries, but no shuffle. Should two
orders share a hash, they are built anew together.

Nothing is changed in place. Every attempt at a delivery writes under a name of its
own; the last step appends one line to the log, which says what attempts count, and
points the published view there. A run that stops before that line leaves the fact
as it was, and a delivery that the log has is not taken again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.dates import month_bucket
from souk.operators import star
from souk.operators.metrics import PURCHASE_TS

LOG = "number int, delivery string, attempt string"
UNDATED = "undated"
"""The month of fact rows without a purchase date."""
ORDER = "order_hash"
BUCKETS = 16
"""Buckets of delivered rows. A fact that has deliveries keeps the number it began with."""


def _history(spark: SparkSession, fact: str) -> list:
    """The log's lines, oldest first: one for each delivery."""
    return spark.read.table(f"{fact}_log").orderBy("number").collect() if spark.catalog.tableExists(f"{fact}_log") else []


def _append(df: DataFrame, table: str, attempt: str) -> None:
    df.withColumn("attempt", F.lit(attempt)).write.mode("append").format("parquet").partitionBy("attempt").saveAsTable(table)


def _append_by_order(df: DataFrame, table: str, attempt: str) -> None:
    dealt = df.withColumn("attempt", F.lit(attempt)).repartition(BUCKETS, ORDER)
    dealt.write.mode("append").format("parquet").partitionBy("attempt").bucketBy(BUCKETS, ORDER).saveAsTable(table)


def _delivered(spark: SparkSession, table: str, attempts: list[str]) -> DataFrame:
    return spark.read.table(table).where(F.col("attempt").isin(attempts)).drop("attempt")


def refresh_fact(
    spark: SparkSession, fact: str, delivery: str, items: DataFrame, orders: DataFrame, products: DataFrame, translation: DataFrame | None
) -> DataFrame:
    """Take a delivery into the published fact ``fact`` and return the fact.

    ``delivery`` names it; one that was taken before is ignored. ``items`` and
    ``orders`` are new export rows, and either may be empty. Products and the
    category lookup are taken to stay as they are: rows of orders that no
    delivery touches keep the category they got. Afterwards the fact equals
    the one built from all rows delivered so far.
    """
    history = _history(spark, fact)
    if any(line["delivery"] == delivery for line in history):
        return publish_fact(spark, fact)
    # Names of attempts sort like their deliveries.
    attempt, earlier = f"a{len(history):09d}_{uuid.uuid4().hex}", [line["attempt"] for line in history]
    for df, table in ((items, f"{fact}_items"), (orders, f"{fact}_orders")):
        _append_by_order(df.withColumn(ORDER, F.xxhash64("order_id")), table, attempt)
    named = _delivered(spark, f"{fact}_items", [attempt]).select(ORDER).union(_delivered(spark, f"{fact}_orders", [attempt]).select(ORDER))
    _append_by_order(named.distinct(), f"{fact}_named", attempt)

    named = _delivered(spark, f"{fact}_named", [attempt]).hint("shuffle_hash")
    again = _delivered(spark, f"{fact}_named", earlier).join(named, ORDER, "left_semi").distinct()
    # Few orders make a small file, which readers of the fact then broadcast.
    _append(again.hint("rebalance"), f"{fact}_again", attempt)
    of_named = lambda table: _delivered(spark, table, [*earlier, attempt]).join(named, ORDER, "left_semi").drop(ORDER)
    rows = star.fact_order_items(of_named(f"{fact}_items"), of_named(f"{fact}_orders"), products, translation)
    _append(rows.withColumn("month", F.coalesce(month_bucket(F.col(PURCHASE_TS)), F.lit(UNDATED))), f"{fact}_parts", attempt)

    line = spark.createDataFrame([(len(history), delivery, attempt)], LOG)
    line.coalesce(1).write.mode("append").format("parquet").saveAsTable(f"{fact}_log")
    return publish_fact(spark, fact)


def publish_fact(spark: SparkSession, fact: str) -> DataFrame:
    """Point the view ``fact`` to what the log says, and return it. A refresh ends with this; after a stop it can be called alone."""
    attempts = ", ".join(f"'{line['attempt']}'" for line in _history(spark, fact))
    names = ", ".join(f"p.`{c}`" for c in spark.read.table(f"{fact}_parts").columns if c not in ("attempt", "month"))
    spark.sql(
        f"CREATE OR REPLACE VIEW {fact} AS SELECT {names} FROM {fact}_parts p"
        f" LEFT ANTI JOIN (SELECT {ORDER}, attempt FROM {fact}_again WHERE attempt IN ({attempts})) a"
        f" ON xxhash64(p.order_id) = a.{ORDER} AND p.attempt < a.attempt WHERE p.attempt IN ({attempts})"
    )
    return spark.read.table(fact)
