"""Properties of the results over the medium table set: invariance and conservation."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from souk import tables as t
from souk.operators import metrics, star
from souk.plans import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _close_rows(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float):
                assert math.isclose(u, v, rel_tol=1e-12)
            else:
                assert u == v


def test_results_do_not_depend_on_time_zone_or_partitions(spark, medium_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    names = ("monthly_revenue", "delivery_metrics", "reviews_monthly", "order_delivery_days", "top_categories")
    try:
        baseline = {name: _rows(getattr(jobs, name)(spark, medium_dir)) for name in names}
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        for name in names:
            _close_rows(_rows(getattr(jobs, name)(spark, medium_dir)), baseline[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_monthly_revenue_sums_to_the_dated_fact_total(spark, medium_dir):
    fact = jobs.fact_order_items(spark, medium_dir)
    dated = fact.where(F.col("order_purchase_timestamp").isNotNull()).agg(F.sum("total_price")).first()[0]
    monthly = metrics.monthly_revenue(fact).agg(F.sum("revenue")).first()[0]
    assert math.isclose(dated, monthly, rel_tol=1e-12)


def test_unique_right_keys_keep_one_fact_row_per_item(spark, medium_dir):
    items = t.read_table(spark, medium_dir, t.ORDER_ITEMS)
    orders = t.read_table(spark, medium_dir, t.ORDER_HEADERS).dropDuplicates(["order_id"])
    products = t.read_table(spark, medium_dir, t.PRODUCTS).dropDuplicates(["product_id"])
    translation = t.read_table(spark, medium_dir, t.CATEGORY_TRANSLATION).dropDuplicates(["product_category_name"])
    fact = star.fact_order_items(items, orders, products, translation)
    assert fact.count() == items.count()


def test_strict_keys_never_add_rows(spark, medium_dir):
    loose = jobs.fact_order_items(spark, medium_dir).count()
    strict = jobs.fact_order_items_strict_keys(spark, medium_dir).count()
    items = t.read_table(spark, medium_dir, t.ORDER_ITEMS).count()
    assert items <= strict <= loose


def test_a_hot_key_holding_a_third_of_the_rows(spark):
    # Made-up rows: one order holds a third of all items, and another third have no order id.
    items = spark.range(3000).selectExpr(
        "id AS index",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN NULL ELSE concat('o', CAST(id AS STRING)) END AS order_id",
        "concat('p', CAST(id % 7 AS STRING)) AS product_id",
        "1.0D AS price",
        "0.5D AS freight_value",
    )
    orders = spark.range(3000).selectExpr(
        "id AS index",
        "CASE WHEN id = 0 THEN 'hot' WHEN id = 1 THEN NULL ELSE concat('o', CAST(id AS STRING)) END AS order_id",
        "'2021-05-01 00:00:00' AS order_purchase_timestamp",
    )
    products = spark.range(7).selectExpr("id AS index", "concat('p', CAST(id AS STRING)) AS product_id", "'c' AS product_category_name")
    previous = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
        fact = star.fact_order_items(items, orders, products, None)
        assert fact.count() == 3000
        revenue = metrics.monthly_revenue(fact).collect()
        assert [(r.year_month, r.revenue) for r in revenue] == [("2021-05", 4500.0)]
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
