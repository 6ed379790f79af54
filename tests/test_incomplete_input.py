"""Behaviour on incomplete input: absent columns and tables (all rows made up)."""

from __future__ import annotations

from souk.operators import metrics, profiling, star


def test_missing_amount_column_counts_as_zero(spark):
    items = spark.createDataFrame([(1, "o1", "p1", 2.5)], "index bigint, order_id string, product_id string, freight_value double")
    orders = spark.createDataFrame([(1, "o1", "2021-01-01 00:00:00")], "index bigint, order_id string, order_purchase_timestamp string")
    products = spark.createDataFrame([(1, "p1", "a")], "index bigint, product_id string, product_category_name string")
    fact = star.fact_order_items(items, orders, products, None)
    assert [r.total_price for r in fact.collect()] == [2.5]
    assert "price" not in fact.columns


def test_missing_product_key_skips_the_category_join(spark):
    items = spark.createDataFrame([(1, "o1", 1.0, 0.0)], "index bigint, order_id string, price double, freight_value double")
    orders = spark.createDataFrame([(1, "o1", "2021-01-01 00:00:00")], "index bigint, order_id string, order_purchase_timestamp string")
    products = spark.createDataFrame([(1, "p1", "a")], "index bigint, product_id string, product_category_name string")
    fact = star.fact_order_items(items, orders, products, None)
    assert "product_category_name" not in fact.columns
    assert [r.category for r in fact.collect()] == ["UNKNOWN"]


def test_metrics_over_tables_without_their_columns_are_empty_and_typed(spark):
    bare = spark.createDataFrame([(1, "x")], "index bigint, order_id string")
    for result, columns in (
        (metrics.delivery_metrics(bare), [("year_month", "string"), ("avg_delivery_days", "double")]),
        (metrics.reviews_monthly(bare), [("year_month", "string"), ("avg_review_score", "double")]),
        (metrics.monthly_revenue(bare), [("year_month", "string"), ("revenue", "double")]),
    ):
        assert result.dtypes == columns
        assert result.count() == 0


def test_other_types_get_contextual_advice(spark):
    tables = {"t": spark.createDataFrame([(0, True), (1, None)], "index bigint, flag boolean")}
    advice = profiling.imputation_advice(tables).first()
    assert (advice.column_name, advice.data_type, advice.strategy) == ("flag", "boolean", "contextual")
    assert profiling.describe_categorical(tables).count() == 0
    assert profiling.describe_numeric(tables).count() == 1
