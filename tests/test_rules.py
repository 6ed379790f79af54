"""Edge cases of the fact build and the metrics, on small rows built here.

All identifiers, amounts and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from souk.functions.dates import elapsed_days, parse_timestamp
from souk.operators import cleaning, metrics, star

ITEMS = "index bigint, order_id string, order_item_id bigint, product_id string, price double, freight_value double"
ORDERS = "index bigint, order_id string, order_status string, order_purchase_timestamp string, order_delivered_customer_date string"
PRODUCTS = "index bigint, product_id string, product_category_name string"
LOOKUP = "index bigint, product_category_name string, product_category_name_english string"


def test_dates_parse_row_by_row(spark):
    texts = [
        ("2020-01-31 10:00:00",), ("2020-02-30 10:00:00",), ("junk",), ("2021-03-04",),
        ("2021-03-04T05:06:07",), ("31/12/2022 18:40",), ("0000-00-00 00:00:00",), ("",), (" 2021-03-04",), (None,),
    ]
    got = [r[0] for r in spark.createDataFrame(texts, "t string").select(parse_timestamp(F.col("t"))).collect()]
    assert got == [
        dt.datetime(2020, 1, 31, 10), None, None, dt.datetime(2021, 3, 4), dt.datetime(2021, 3, 4, 5, 6, 7),
        None, None, None, None, None,
    ]


def test_dates_of_a_stated_layout(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 8 March 2020 does not exist on New York clocks.
        texts = [("02/03/2020 00:00",), ("08/03/2020 02:30",), ("2020-03-02 00:00",), ("31/02/2020 00:00",), (None,)]
        df = cleaning.parse_date_columns(spark.createDataFrame(texts, "order_date string"), "dd/MM/yyyy HH:mm")
        assert df.dtypes == [("order_date", "timestamp_ntz")]
        assert [r[0] for r in df.collect()] == [dt.datetime(2020, 3, 2), dt.datetime(2020, 3, 8, 2, 30), None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_date_named_text_columns_are_parsed(spark):
    df = spark.createDataFrame([("2020-01-01 00:00:00", "2020-01-01", "2020-01-01 00:00:00")], "Ship_DATE string, updated_by string, approved_at string")
    typed = cleaning.parse_date_columns(df)
    assert dict(typed.dtypes) == {"Ship_DATE": "timestamp_ntz", "updated_by": "timestamp_ntz", "approved_at": "string"}


def test_elapsed_days_are_floored(spark):
    pairs = [
        ("2021-01-01 23:00:00", "2021-01-02 01:00:00"),
        ("2021-01-01 00:00:00", "2021-01-02 23:00:00"),
        ("2021-01-01 00:00:00", "2021-01-03 00:00:00"),
        ("2021-01-01 12:00:00", "2021-01-01 11:00:00"),
        ("2021-01-01 12:00:00", None),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(elapsed_days(parse_timestamp(F.col("a")), parse_timestamp(F.col("b")))).collect()]
    assert got == [0, 1, 2, -1, None]


def test_delivery_metrics_drop_negative_durations(spark):
    rows = [
        (1, "o1", "delivered", "2021-01-01 23:00:00", "2021-01-02 01:00:00"),
        (2, "o2", "delivered", "2021-01-01 00:00:00", "2021-01-02 23:00:00"),
        (3, "o3", "delivered", "2021-01-01 00:00:00", "2021-01-03 00:00:00"),
        (4, "o4", "delivered", "2021-01-01 12:00:00", "2021-01-01 11:00:00"),
        (5, "o5", "shipped", "2021-01-05 12:00:00", None),
    ]
    result = metrics.delivery_metrics(spark.createDataFrame(rows, ORDERS)).collect()
    assert [(r.year_month, r.avg_delivery_days) for r in result] == [("2021-01", 1.0)]


def _fact(spark, items, orders, products, lookup, **kwargs):
    return star.fact_order_items(
        spark.createDataFrame(items, ITEMS),
        spark.createDataFrame(orders, ORDERS),
        spark.createDataFrame(products, PRODUCTS),
        None if lookup is None else spark.createDataFrame(lookup, LOOKUP),
        **kwargs,
    )


def test_amounts_are_coerced(spark):
    items = [(1, "o1", 1, "p1", 10.5, 2.0), (2, "o1", 2, "p1", float("nan"), None), (3, "o1", 3, "p1", -4.0, 1.0)]
    fact = _fact(spark, items, [(1, "o1", "delivered", "2021-01-01 00:00:00", None)], [(1, "p1", "a")], [(1, "a", "A")])
    assert sorted(r.total_price for r in fact.collect()) == [-3.0, 0.0, 12.5]


def test_null_keys_match_unless_strict(spark):
    items = [(1, None, 1, "p1", 1.0, 0.0)]
    orders = [(7, None, "delivered", "2021-01-01 00:00:00", None)]
    loose = _fact(spark, items, orders, [(1, "p1", "a")], [(1, "a", "A")]).collect()
    strict = _fact(spark, items, orders, [(1, "p1", "a")], [(1, "a", "A")], strict_keys=True).collect()
    assert [r.index_order for r in loose] == [7]
    assert [r.index_order for r in strict] == [None]


def test_category_fallbacks(spark):
    items = [(1, "o1", 1, "p1", 1.0, 0.0), (2, "o1", 2, "p2", 1.0, 0.0), (3, "o1", 3, "p3", 1.0, 0.0)]
    orders = [(1, "o1", "delivered", "2021-01-01 00:00:00", None)]
    products = [(1, "p1", "a"), (2, "p2", "b"), (3, "p3", None)]
    with_lookup = _fact(spark, items, orders, products, [(1, "a", "A")])
    assert {r.index_item: r.category for r in with_lookup.collect()} == {1: "A", 2: "b", 3: None}
    for lookup in (None, []):
        without = _fact(spark, items, orders, products, lookup)
        assert {r.category for r in without.collect()} == {"UNKNOWN"}


def test_two_labels_double_fact_rows(spark):
    items = [(1, "o1", 1, "p1", 5.0, 0.0)]
    lookup = [(1, "a", "x"), (2, "a", "x"), (3, "a", "y")]
    fact = _fact(spark, items, [(1, "o1", "delivered", "2021-01-01 00:00:00", None)], [(1, "p1", "a")], lookup)
    assert sorted(r.category for r in fact.collect()) == ["x", "y"]


def test_fact_columns_in_order(spark):
    fact = _fact(spark, [(1, "o1", 1, "p1", 5.0, 0.0)], [(1, "o1", "delivered", "2021-01-01 00:00:00", None)], [(1, "p1", "a")], [(1, "a", "A")])
    assert fact.columns == [
        "index_item", "order_id", "order_item_id", "product_id", "price", "freight_value", "index_order",
        "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "product_category_name",
        "product_category_name_english", "category", "total_price",
    ]


def test_orphan_item_counts_by_category_not_by_month(spark):
    items = [(1, "o1", 1, "p1", 10.0, 0.0), (2, "gone", 1, "p1", 5.0, 0.0), (3, "o2", 1, "p1", 1.0, 0.0)]
    orders = [(1, "o1", "delivered", "2021-01-10 00:00:00", None), (2, "o2", "canceled", "2021-03-10 00:00:00", None)]
    fact = _fact(spark, items, orders, [(1, "p1", "a")], [(1, "a", "A")])
    assert [(r.year_month, r.revenue) for r in metrics.monthly_revenue(fact).collect()] == [("2021-01", 10.0), ("2021-03", 1.0)]
    assert [(r.product_category, r.revenue) for r in metrics.category_revenue(fact).collect()] == [("A", 16.0)]
    counts = metrics.fact_quality_counts(fact).first()
    assert (counts.n_fact_rows, counts.n_orphan_items, counts.n_undated) == (3, 1, 1)


def test_top_categories_skip_null_and_break_ties_by_name(spark):
    items = [(i, "o1", i, f"p{i}", float(100 - i // 2), 0.0) for i in range(12)] + [(99, "o1", 99, "pnull", 1e6, 0.0)]
    products = [(i, f"p{i}", f"c{i:02d}") for i in range(12)] + [(99, "pnull", None)]
    fact = _fact(spark, items, [(1, "o1", "delivered", "2021-01-01 00:00:00", None)], products, [(1, "zzz", "Z")])
    top = [(r.product_category, r.revenue) for r in metrics.top_categories(fact).collect()]
    assert len(top) == 10
    assert top[:3] == [("c00", 100.0), ("c01", 100.0), ("c02", 99.0)]
    assert all(name is not None for name, _ in top)


def test_reviews_monthly_mean(spark):
    rows = [(5, "2021-01-03"), (2, "2021-01-20 10:00:00"), (None, "2021-01-21"), (1, None), (4, "N/A")]
    df = spark.createDataFrame(rows, "review_score bigint, review_creation_date string")
    assert [(r.year_month, r.avg_review_score) for r in metrics.reviews_monthly(df).collect()] == [("2021-01", 3.5)]


def test_customer_fan_out(spark):
    customers = spark.createDataFrame([(1, "c1", 100), (2, "c2", 200), (3, "c3", None)], "index bigint, customer_id string, customer_zip_code_prefix bigint")
    geoloc = spark.createDataFrame(
        [(1, 100, 1.0), (2, 100, 2.0), (3, 100, 3.0), (4, None, 9.0)],
        "index bigint, geolocation_zip_code_prefix bigint, geolocation_lat double",
    )
    dim = star.dim_customers(customers, geoloc)
    assert dim.columns == ["index_x", "customer_id", "customer_zip_code_prefix", "index_y", "geolocation_zip_code_prefix", "geolocation_lat"]
    assert sorted((r.index_x, r.index_y) for r in dim.collect()) == [(1, 1), (1, 2), (1, 3), (2, None), (3, 4)]
    single = star.dim_customers_single_point(customers, geoloc)
    assert sorted((r.index_x, r.index_y) for r in single.collect()) == [(1, 1), (2, None), (3, 4)]
    fanout = {r.zip_code_prefix: r.n_rows for r in star.customer_geo_fanout(customers, geoloc).collect()}
    assert fanout == {100: 3, None: 1}
    assert star.dim_customers(customers, geoloc.limit(0)).columns == customers.columns


def test_translation_conflicts(spark):
    lookup = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (3, "a", "y"), (4, "b", None), (5, "b", "z"), (6, "c", "w")], LOOKUP)
    got = {r.product_category_name: (r.n_labels, r.labels) for r in star.translation_conflicts(lookup).collect()}
    assert got == {"a": (2, ["x", "y"]), "b": (2, ["z"])}


def test_missing_english_column_is_a_clear_error(spark):
    items = spark.createDataFrame([(1, "o1", 1, "p1", 1.0, 0.0)], ITEMS)
    orders = spark.createDataFrame([(1, "o1", "delivered", "2021-01-01 00:00:00", None)], ORDERS)
    products = spark.createDataFrame([(1, "p1", "a")], PRODUCTS)
    translation = spark.createDataFrame([(1, "a")], "index bigint, product_category_name string")
    with pytest.raises(KeyError, match="product_category_name_english"):
        star.fact_order_items(items, orders, products, translation)


def test_rejects(spark):
    items = spark.createDataFrame(
        [(1, "o1", 1, "p1", float("nan"), 1.0), (2, "o1", 2, "p1", 1.0, None), (3, "o1", 3, "p1", -1.0, 0.0)], ITEMS
    )
    got = sorted(tuple(r) for r in cleaning.amount_rejects(items).collect())
    assert got == [(1, "o1", True, False), (2, "o1", False, True)]
    orders = spark.createDataFrame([(1, "o1", "x", "2021-02-30 00:00:00", ""), (2, "o2", "x", None, "2021-01-01")], ORDERS)
    rejects = sorted(tuple(r) for r in cleaning.date_parse_rejects({"order_headers": orders}).collect())
    assert rejects == [
        ("order_headers", "order_delivered_customer_date", 1, ""),
        ("order_headers", "order_purchase_timestamp", 1, "2021-02-30 00:00:00"),
    ]


def test_duplicates_ignore_the_row_number(spark):
    rows = [(1, "a", float("nan")), (2, "a", float("nan")), (3, "a", None), (4, "a", None), (5, "b", 1.0)]
    df = spark.createDataFrame(rows, "index bigint, k string, v double")
    assert cleaning.deduplicate_rows(df).count() == 3
    report = cleaning.duplicate_row_report({"t": df}).first()
    assert (report.n_rows, report.n_distinct, report.n_repeated) == (5, 3, 2)
    kept = sorted(r["index"] for r in cleaning.drop_repeated_rows(df).collect())
    assert kept == [1, 3, 5]


def test_drop_null_rows_and_line_totals(spark):
    from souk.functions.amounts import line_total

    df = spark.createDataFrame([(1, 2.0, "a"), (2, float("nan"), "b"), (3, None, None), (4, 1.0, None)], "k bigint, x double, s string")
    assert sorted(r.k for r in cleaning.drop_null_rows(df, ["x"]).collect()) == [1, 4]
    assert sorted(r.k for r in cleaning.drop_null_rows(df, ["x", "s"]).collect()) == [1]
    totals = [r[0] for r in df.orderBy("k").select(line_total(F.col("x"), F.lit("3"))).collect()]
    assert totals == [5.0, 3.0, 3.0, 4.0]
