"""Order-level views: the current record of each order, its value against its payments, and products bought together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.amounts import coerce_amount, exact_sum
from souk.operators.cleaning import drop_repeated_rows
from souk.tables import ROW_NUMBER_COLUMN

LARGE_BASKET = 1000
"""Products from which a basket's pairs are made by several tasks."""
BASKET_TASKS = 32


def latest_records(df: DataFrame, key: str | Sequence[str], latest: bool = True) -> DataFrame:
    """One row per non-NULL key: the record with the highest row number, or the lowest if not ``latest``.

    All columns come from that one record, so an older one never fills a gap.
    Records are compared before the shuffle, so a key with very many of them
    sends one row from each task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in (*keys, ROW_NUMBER_COLUMN)]
    pick = F.max if latest else F.min
    # Row numbers never repeat, so no comparison gets past the first field.
    best = pick(F.struct(ROW_NUMBER_COLUMN, *rest)).alias("__best")
    found = df.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(best)
    return found.select([F.col(c) if c in keys else F.col(f"__best.{c}").alias(c) for c in df.columns])


def order_payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order's items cost against what was paid, for every order that either table has.

    Columns: order_id, n_items, items_value, n_payments, paid_value,
    difference (negative when too little was paid). Rows that were exported
    twice count once. Missing amounts count as 0, negative ones stay, and the
    sums are in cents.
    """

    def per_order(df: DataFrame, value: Column, count: str, total: str) -> DataFrame:
        once = drop_repeated_rows(df.where(F.col("order_id").isNotNull()))
        return once.groupBy("order_id").agg(F.count(F.lit(1)).alias(count), F.round(exact_sum(value), 2).alias(total))

    bought = per_order(items, coerce_amount(F.col("price")) + coerce_amount(F.col("freight_value")), "n_items", "items_value")
    paid = per_order(payments, coerce_amount(F.col("payment_value")), "n_payments", "paid_value")
    sums = {name: F.coalesce(name, F.lit(0)) for name in ("n_items", "items_value", "n_payments", "paid_value")}
    return (
        bought.join(paid, "order_id", "full")
        .withColumns(sums)
        .select(
            "order_id",
            "n_items",
            F.col("items_value").cast("double").alias("items_value"),
            "n_payments",
            F.col("paid_value").cast("double").alias("paid_value"),
            (F.col("paid_value") - F.col("items_value")).cast("double").alias("difference"),
        )
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that some order has both of, and how much more often than by chance.

    Columns: product_a, product_b (the smaller id first), n_orders,
    n_orders_a, n_orders_b, lift. Quantities and repeated rows don't matter.
    A basket's pairs are made where its order lies; a very large basket is
    dealt to several tasks. Pairs are counted before they are shuffled, so a
    product that many orders have travels as one row per pair and task.
    """
    baskets = items.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    # At most one order in LARGE_BASKET rows is in here.
    large = baskets.groupBy("order_id").count().where(F.col("count") >= LARGE_BASKET).select("order_id", F.lit(BASKET_TASKS - 1).alias("last"))
    sized = baskets.join(F.broadcast(large), "order_id", "left").withColumn("last", F.coalesce("last", F.lit(0)))
    first = sized.select("order_id", F.pmod(F.xxhash64("product_id"), F.col("last") + 1).cast("int").alias("task"), F.col("product_id").alias("product_a"))
    second = sized.select("order_id", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("task"), F.col("product_id").alias("product_b"))
    pairs = first.join(second, ["order_id", "task"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))

    orders_of = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    side = lambda name: orders_of.select(F.col("product_id").alias(f"product_{name}"), F.col("n").alias(f"n_orders_{name}"))
    n_baskets = baskets.agg(F.count_distinct("order_id")).scalar()
    return (
        pairs.join(side("a"), "product_a")
        .join(side("b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "n_orders",
            "n_orders_a",
            "n_orders_b",
            (F.col("n_orders").cast("double") * n_baskets / (F.col("n_orders_a").cast("double") * F.col("n_orders_b"))).alias("lift"),
        )
    )
