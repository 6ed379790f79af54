"""Payment mix and seller ranking on made-up rows."""

from __future__ import annotations

from souk.operators import metrics


def test_payment_mix_counts_each_payment_once(spark):
    orders = spark.createDataFrame(
        [("a", "2021-03-04 10:00:00"), ("a", "2021-04-01 00:00:00"), ("b", "N/A"), (None, "2021-03-01 00:00:00")], "order_id string, order_purchase_timestamp string"
    )
    payments = spark.createDataFrame(
        [("a", "card", 2.5), ("a", "card", None), ("a", "card", float("nan")), ("a", None, 1.0), ("b", "card", 1.0), (None, "card", 1.0), ("c", "card", 1.0)],
        "order_id string, payment_type string, payment_value double",
    )
    assert [tuple(r) for r in metrics.payment_mix_monthly(payments, orders).collect()] == [("2021-03", "card", 3, 2.5)]


def test_sellers_with_equal_cents_share_a_rank(spark):
    fact = spark.createDataFrame([("x", 6.0), ("y", 3.001), ("z", 1.0), ("z", 2.0), ("w", 1.0), (None, 50.0)], "seller_id string, total_price double")
    rows = metrics.seller_revenue_ranking(fact).collect()
    assert [(r.revenue_rank, r.seller_id, r.n_rows) for r in rows] == [(1, "x", 1), (2, "y", 1), (2, "z", 2), (4, "w", 1)]
    assert abs(sum(r.revenue_share for r in rows) - 1) < 1e-12
