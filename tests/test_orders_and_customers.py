"""Orders, customers and baskets on hand-made rows with repeats, NULLs and late records."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from souk.operators import customers, metrics, orders
from souk.plans.refresh import refresh_fact
from souk.operators.star import fact_order_items
from souk.streaming.current_orders import start_current_orders
from souk.streaming.metrics import run_to_completion, stream_table
from tests.compare import assert_same_rows

NAN = float("nan")
ORDERS = "index long, order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_delivered_customer_date string"
ITEMS = "index long, order_id string, product_id string, seller_id string, price double, freight_value double"


def test_reconciliation_ignores_rows_exported_twice(spark):
    items = spark.createDataFrame([(1, "a", "p", "s", 10.1, 0.2), (2, "a", "p", "s", 10.1, 0.2), (3, "a", "q", "s", NAN, None), (4, None, "p", "s", 9.0, 0.0), (5, "b", "p", "s", 5.0, 0.0)], ITEMS)
    payments = spark.createDataFrame([(1, "a", 1, 10.0), (2, "a", 2, 0.3), (3, "a", 2, 0.3), (4, "c", 1, -2.0)], "index long, order_id string, payment_sequential long, payment_value double")
    got = {tuple(r) for r in orders.order_payment_reconciliation(items, payments).collect()}
    assert got == {("a", 2, 10.3, 2, 10.3, 0.0), ("b", 1, 5.0, 0, 0.0, -5.0), ("c", 0, 0.0, 1, -2.0, -2.0)}
    again = lambda df: df.union(df.withColumn("index", F.col("index") + 100))
    assert {tuple(r) for r in orders.order_payment_reconciliation(again(items), again(payments)).collect()} == got


@pytest.mark.parametrize("large", [2, 1000])
def test_pairs_equal_every_basket_taken_apart(spark, monkeypatch, large):
    monkeypatch.setattr(orders, "LARGE_BASKET", large)
    rng = random.Random(1)
    rows = [(i, rng.choice([None, *"abcdefgh"]), rng.choice([None, *"pqrstuv"]), "s", 1.0, 0.0) for i in range(120)]
    baskets: dict = {}
    for _, order, product, *_ in rows:
        if order and product:
            baskets.setdefault(order, set()).add(product)
    n = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in itertools.combinations(sorted(b), 2))
    got = {tuple(r)[:5]: r.lift for r in orders.products_bought_together(spark.createDataFrame(rows, ITEMS)).collect()}
    assert got == {(a, b, k, n[a], n[b]): pytest.approx(k * len(baskets) / (n[a] * n[b])) for (a, b), k in pairs.items()}


@pytest.fixture(scope="module")
def people(spark):
    """Two customer records of one person, one of them exported again under another person's name."""
    rows = [(1, "c1", "ann"), (2, "c2", "ann"), (3, "c3", "ann"), (4, "c3", "bob"), (5, "c4", None)]
    return spark.createDataFrame(rows, "index long, customer_id string, customer_unique_id string")


@pytest.fixture(scope="module")
def headers(spark):
    rows = [
        (1, "o1", "c1", "shipped", "2022-01-31 10:00:00", None),
        (2, "o1", "c1", "delivered", "2022-01-31 10:00:00", "2022-02-02 10:00:00"),
        (3, "o2", "c2", "delivered", "2022-02-01 00:00:00", "2022-02-03 10:00:00"),
        (4, "o3", "c3", "created", "2022-04-05 09:00:00", None),
        (5, "o4", "c4", "created", "2022-04-05 09:00:00", None),
        (6, None, "c1", "created", "2022-04-05 09:00:00", None),
        (7, "o5", None, "created", "0000-00-00 00:00:00", None),
    ]
    return spark.createDataFrame(rows, ORDERS)


def test_repeated_records_never_multiply_a_persons_value(spark, people, headers):
    items = spark.createDataFrame([(1, "o1", "p", "s", 10.0, 1.0), (2, "o1", "p", "s", 10.0, 1.0), (3, "o3", "p", "s", NAN, -1.0), (4, None, "p", "s", 7.0, 0.0)], ITEMS)
    reviews = spark.createDataFrame([("o1", 5), ("o1", 2), ("o2", 5), ("o2", None)], "order_id string, review_score long")
    got = {r.customer_unique_id: (r.n_orders, r.revenue, r.avg_review_score) for r in customers.customer_value(people, headers, items, reviews).collect()}
    assert got == {"ann": (2, 22.0, 4.0), "bob": (1, -1.0, None)}


def test_cohorts_count_calendar_months(people, headers):
    got = [tuple(r) for r in customers.customer_cohort_retention(people, headers).collect()]
    assert got == [("2022-01", 0, 1, 1, 1.0), ("2022-01", 1, 1, 1, 1.0), ("2022-04", 0, 1, 1, 1.0)]


def test_distance(spark):
    rows = [(0.0, 0.0, 0.0, 180.0), (0.0, 0.0, 0.0, 90.0), (5.0, 5.0, 5.0, 5.0), (None, 0.0, 0.0, 0.0), (NAN, 0.0, 0.0, 0.0)]
    got = spark.createDataFrame(rows, "a double, b double, c double, d double").select(customers.great_circle_km(*map(F.col, "abcd")).alias("km")).collect()
    assert [r.km for r in got] == [pytest.approx(20015.087), pytest.approx(10007.543), 0, None, None]


def test_equal_revenues_are_ordered_by_name_whatever_the_order_of_rows(spark):
    amounts = [0.1, 0.2, 0.3, 1e9, 0.7, 123456.78]
    for seed in range(4):
        rows = [(c, a) for c in "cab" for a in random.Random(f"{c}{seed}").sample(amounts, len(amounts))]
        top = metrics.top_categories(spark.createDataFrame(rows, "category string, total_price double").repartition(5), 2).collect()
        assert [r.product_category for r in top] == ["a", "b"] and top[0].revenue == top[1].revenue


def test_current_orders_whatever_the_order_of_arrival(spark, headers, scratch_dir):
    folder = f"{scratch_dir}/orders_arriving"
    want = {(r.order_id, r["index"], r.order_status) for r in orders.latest_records(headers, "order_id").collect()}
    for i, part in enumerate(["index > 4", "index < 3", "index in (3, 4)"]):
        headers.where(part).coalesce(1).write.parquet(f"{folder}/part{i}")
        for _ in range(2):  # The second run finds nothing new.
            run_to_completion(start_current_orders(stream_table(spark, f"{folder}/*", headers.schema), "current_orders_test", f"{scratch_dir}/current_orders"))
    got = spark.read.table("current_orders_test")
    assert {(r.order_id, r["index"], r.order_status) for r in got.collect()} == want and len(want) == 5
    assert dict(got.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"


def test_refreshed_fact_equals_a_full_build_after_each_delivery(spark, headers, monkeypatch):
    from souk.plans import refresh

    items = spark.createDataFrame([(i, o, "p", "s", 1.0 * i, None) for i, o in enumerate(["o1", "o3", "o1", None, "o9", "o2", "o5", "o4", None])], ITEMS)
    products = spark.createDataFrame([("p", "toys")], "product_id string, product_category_name string")
    lookup = spark.createDataFrame([("toys", "Toys")], "product_category_name string, product_category_name_english string")
    deliveries = [("index < 4", "index > 3"), ("index > 20", "index = 1"), ("index >= 4", "index > 20"), ("index > 20", "index in (2, 3)")]
    so_far_items, so_far_orders = items.limit(0), headers.limit(0)
    for n, (i, o) in enumerate(deliveries):
        new = items.where(i), headers.where(o)
        so_far_items, so_far_orders = so_far_items.union(new[0]), so_far_orders.union(new[1])
        if n == 2:
            # A run that stops before its last step leaves the fact as it was.
            before = spark.read.table("refreshed").collect()
            with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
                stopped.setattr(refresh, "LOG", None)
                stopped.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
                refresh_fact(spark, "refreshed", f"day {n}", *new, products, lookup)
            assert sorted(map(str, spark.read.table("refreshed").collect())) == sorted(map(str, before))
        for _ in range(2):
            got = refresh_fact(spark, "refreshed", f"day {n}", *new, products, lookup)
        assert_same_rows(got, fact_order_items(so_far_items, so_far_orders, products, lookup).toPandas())
    written = {r.month for r in spark.read.table("refreshed_parts").where(F.col("attempt") == spark.read.table("refreshed_log").orderBy(F.desc("number")).first().attempt).select("month").distinct().collect()}
    assert "2022-04" not in written  # The last delivery doesn't touch that month.


def test_refresh_writes_only_rows_of_named_orders(spark):
    orders_schema = "index bigint, order_id string, order_purchase_timestamp string"
    products, month = spark.createDataFrame([("p", "toys")], "product_id string, product_category_name string"), "2021-03-04 10:00:00"
    for n, order in enumerate(["first", "second", "first"]):
        new = spark.createDataFrame([(n, order, "p", "s", 1.0, None)], ITEMS), spark.createDataFrame([(n, order, month)], orders_schema)
        fact = refresh_fact(spark, "fact_by_order", f"day {n}", *new, products, None)
    # The second order has the same month and isn't written again; both records of the first now meet both of its items.
    assert sorted((r.order_id, r.index_item, r.index_order) for r in fact.collect()) == [("first", 0, 0), ("first", 0, 2), ("first", 2, 0), ("first", 2, 2), ("second", 1, 1)]
    parts = spark.read.table("fact_by_order_parts").groupBy("attempt").agg(F.collect_set("order_id").alias("orders"), F.count("*").alias("n")).orderBy("n", "orders")
    assert [(r.orders, r.n) for r in parts.collect()] == [(["first"], 1), (["second"], 1), (["first"], 4)]
