"""The risk of a poor review: how well it ranks orders, and that later reviews never leak into it."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from souk import tables as t
from souk.operators.review_risk import poor_review_risk


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    return [t.read_table(spark, medium_dir, name) for name in (t.ORDER_HEADERS, t.ORDER_ITEMS, t.ORDER_REVIEWS)]


@pytest.fixture(scope="module")
def risks(tables):
    return {r.order_id: r.risk for r in poor_review_risk(*tables).collect()}


def test_poor_orders_rank_above_others(tables, risks):
    scores = {r.order_id: r.s for r in tables[2].where("review_score is not null").groupBy("order_id").agg(F.min("review_score").alias("s")).collect()}
    rated = [(risks[o], s <= 2) for o, s in scores.items() if o in risks]
    poor, good = (np.array([r for r, p in rated if p is which]) for which in (True, False))
    above = (poor[:, None] > good).mean() + (poor[:, None] == good).mean() / 2
    assert len(rated) > 500 and above >= 0.58


def test_later_reviews_change_no_risk(tables, risks):
    orders, items, reviews = tables
    later = F.coalesce(F.col("review_creation_date") >= "2023", F.lit(False))
    changed = reviews.withColumn("review_score", F.when(later, 6 - F.col("review_score")).otherwise(F.col("review_score"))).repartition(5)
    assert {r.order_id: r.risk for r in poor_review_risk(orders, items, changed).collect()} == risks
    assert {r.order_id: r.risk for r in poor_review_risk(orders, items, reviews.where(~later)).collect()} == risks


def test_without_reviews_all_orders_are_alike(tables):
    orders, items, reviews = tables
    got = poor_review_risk(orders, items, reviews.limit(0))
    assert got.select("risk").distinct().count() == 1 and got.count() == orders.select("order_id").na.drop().distinct().count()
