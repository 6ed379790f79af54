"""Business metrics over the fact table and the order and review exports.

Each metric is one grouped aggregate: Spark computes partial sums or means
on the map side and shuffles one small row per group and partition, so
the shuffle stays tiny however large the fact grows. Monthly tables come
out in ascending month order; the top-k report is a bounded
``TakeOrderedAndProject`` rather than a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.amounts import coerce_amount, exact_sum
from souk.functions.dates import elapsed_days, month_bucket
from souk.operators.cleaning import drop_null_rows, keep_valid_durations, parse_date_columns
from souk.operators.orders import latest_records
from souk.tables import ROW_NUMBER_COLUMN

PURCHASE_TS = "order_purchase_timestamp"
DELIVERED_TS = "order_delivered_customer_date"
REVIEW_SCORE = "review_score"
REVIEW_CREATED = "review_creation_date"


def _empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Sum of ``total_price`` per purchase month over dated fact rows.

    Columns: year_month, revenue. Order status is ignored; undated rows
    are left out.
    """
    if PURCHASE_TS not in fact.columns:
        return _empty(fact, "year_month string, revenue double")
    return (
        drop_null_rows(fact, [PURCHASE_TS])
        .groupBy(month_bucket(F.col(PURCHASE_TS)).alias("year_month"))
        .agg(exact_sum(F.col("total_price")).cast("double").alias("revenue"))
        .orderBy("year_month")
    )


def category_revenue(fact: DataFrame) -> DataFrame:
    """Sum of ``total_price`` per non-NULL category over the whole fact.

    Columns: product_category, revenue. Undated and orphan items count.
    """
    return (
        fact.where(F.col("category").isNotNull())
        .groupBy(F.col("category").alias("product_category"))
        .agg(exact_sum(F.col("total_price")).cast("double").alias("revenue"))
    )


def top_categories(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the largest revenue, largest first.

    Equal revenues are ordered by category name, which also settles which
    tie enters at the last place.
    """
    return category_revenue(fact).orderBy(F.desc("revenue"), F.asc("product_category")).limit(k)


def order_delivery_days(orders: DataFrame) -> DataFrame:
    """Per order record with both dates valid: the signed delivery time in whole days.

    Columns: index, order_id, order_purchase_timestamp,
    order_delivered_customer_date, delivery_days, year_month.
    """
    typed = parse_date_columns(orders.select(ROW_NUMBER_COLUMN, "order_id", PURCHASE_TS, DELIVERED_TS))
    return typed.where(F.col(PURCHASE_TS).isNotNull() & F.col(DELIVERED_TS).isNotNull()).select(
        ROW_NUMBER_COLUMN,
        "order_id",
        PURCHASE_TS,
        DELIVERED_TS,
        elapsed_days(F.col(PURCHASE_TS), F.col(DELIVERED_TS)).alias("delivery_days"),
        month_bucket(F.col(PURCHASE_TS)).alias("year_month"),
    )


def delivery_metrics(orders: DataFrame) -> DataFrame:
    """Mean whole delivery days per purchase month; negative durations are dropped.

    Reads the order export, so each order record counts once whatever its
    items. Columns: year_month, avg_delivery_days (unrounded).
    """
    if PURCHASE_TS not in orders.columns or DELIVERED_TS not in orders.columns:
        return _empty(orders, "year_month string, avg_delivery_days double")
    typed = parse_date_columns(orders.select(PURCHASE_TS, DELIVERED_TS))
    days = elapsed_days(F.col(PURCHASE_TS), F.col(DELIVERED_TS))
    return (
        keep_valid_durations(typed.select(month_bucket(F.col(PURCHASE_TS)).alias("year_month"), days.alias("delivery_days")))
        .groupBy("year_month")
        .agg(F.avg("delivery_days").alias("avg_delivery_days"))
        .orderBy("year_month")
    )


def reviews_monthly(reviews: DataFrame | None) -> DataFrame:
    """Mean review score per month of review creation.

    Rows need a score and a creation date that parses; scores are taken as
    stored. Columns: year_month, avg_review_score (unrounded).
    """
    schema = "year_month string, avg_review_score double"
    if reviews is None:
        raise ValueError("reviews_monthly needs the review export")
    if REVIEW_SCORE not in reviews.columns or REVIEW_CREATED not in reviews.columns:
        return _empty(reviews, schema)
    typed = parse_date_columns(reviews.select(REVIEW_SCORE, REVIEW_CREATED))
    return (
        drop_null_rows(typed, [REVIEW_SCORE, REVIEW_CREATED])
        .groupBy(month_bucket(F.col(REVIEW_CREATED)).alias("year_month"))
        .agg(F.avg(F.col(REVIEW_SCORE).cast("double")).alias("avg_review_score"))
        .orderBy("year_month")
    )


def fact_quality_counts(fact: DataFrame) -> DataFrame:
    """Data-quality counts of a built fact, in one aggregate.

    n_orphan_items counts items whose order matched no order row: their
    ``index_order`` is NULL (order rows always carry a row number), and the
    distinct item row numbers undo any multiplication by later joins.
    """
    orphan_item = F.when(F.col("index_order").isNull(), F.col("index_item"))
    return fact.agg(
        F.count(F.lit(1)).alias("n_fact_rows"),
        F.count_distinct(orphan_item).alias("n_orphan_items"),
        F.count_if(F.col(PURCHASE_TS).isNull()).cast("bigint").alias("n_undated"),
        F.count_if(F.col("product_category_name").isNull()).cast("bigint").alias("n_no_category"),
        F.count_if(
            F.col("product_category_name").isNotNull() & F.col("product_category_name_english").isNull()
        ).cast("bigint").alias("n_untranslated"),
    )


def payment_mix_monthly(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Number and value of payments per purchase month and payment type.

    Columns: year_month, payment_type, n_payments, payment_value. A payment's
    month is that of the earliest purchase time among its order's records, so
    an order that was exported twice doesn't double its payments. Payments
    without a type or a dated order are left out; a missing amount counts as 0.
    """
    purchased = (
        parse_date_columns(orders.select("order_id", PURCHASE_TS))
        .groupBy("order_id")
        .agg(month_bucket(F.min(PURCHASE_TS)).alias("year_month"))
        .where(F.col("year_month").isNotNull())
    )
    return (
        payments.where(F.col("payment_type").isNotNull())
        .join(purchased, "order_id")
        .groupBy("year_month", "payment_type")
        .agg(F.count(F.lit(1)).alias("n_payments"), F.sum(coerce_amount(F.col("payment_value"))).alias("payment_value"))
        .orderBy("year_month", "payment_type")
    )


def revenue_cube(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and fact rows by purchase month, category and customer state, with every subtotal.

    Columns: year_month, product_category, customer_state (NULL means all),
    n_rows, revenue. A fact row that lacks one of the three counts in the
    subtotals that don't ask for it. Subtotals are made from the finest
    groups, so the fact is shuffled once.
    """
    states = latest_records(customers.select(ROW_NUMBER_COLUMN, "customer_id", "customer_state"), "customer_id").drop(ROW_NUMBER_COLUMN)
    names = ["year_month", "product_category", "customer_state"]
    finest = (
        fact.select("customer_id", month_bucket(F.col(PURCHASE_TS)).alias(names[0]), F.col("category").alias(names[1]), "total_price")
        .join(states, "customer_id", "left")
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("rows"), exact_sum(F.col("total_price")).alias("amount"))
    )
    cube = finest.cube(*names).agg(F.sum("rows").alias("n_rows"), F.sum("amount").cast("double").alias("revenue"), *[F.grouping(n).alias(f"all_{n}") for n in names])
    for name in names:
        cube = cube.where((F.col(f"all_{name}") == 1) | F.col(name).isNotNull())
    return cube.where("n_rows is not null").select(*names, "n_rows", "revenue")


def seller_revenue_ranking(fact: DataFrame) -> DataFrame:
    """Sellers by revenue, with their share of it and their number of fact rows.

    Columns: revenue_rank, seller_id, n_rows, revenue, revenue_share. Revenues
    that are equal in cents share a rank. The ranking itself is one task over
    one row per seller.
    """
    sellers = fact.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(F.count(F.lit(1)).alias("n_rows"), exact_sum(F.col("total_price")).cast("double").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    rank = F.rank().over(Window.orderBy(F.desc(F.round("revenue", 2))))
    return sellers.select(
        rank.cast("long").alias("revenue_rank"), "seller_id", "n_rows", "revenue", F.when(total != 0, F.col("revenue") / total).alias("revenue_share")
    ).orderBy("revenue_rank", "seller_id")
