"""Estimates which orders risk a poor review, from reviews written before a given day."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.amounts import coerce_amount
from souk.operators.cleaning import parse_date_columns
from souk.operators.metrics import DELIVERED_TS, PURCHASE_TS, REVIEW_CREATED, REVIEW_SCORE
from souk.operators.orders import latest_records

ESTIMATED_TS = "order_estimated_delivery_date"
POOR_SCORE = 2
UNKNOWN = -99

FEATURES = ["days_late", "weeks_to_delivery", "days_promised", "cancelled", "delivered", "n_items", "freight_level"]


def _steps(value: Column, width: int, low: int, high: int) -> Column:
    """A number in steps of ``width``, held between two bounds; UNKNOWN if missing."""
    step = F.floor(value / width)
    return F.coalesce(F.when(step < low, low).when(step > high, high).otherwise(step), F.lit(UNKNOWN)).cast("int")


def order_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``order_id`` and ``FEATURES``, whole numbers in a few steps each, for the current record of every order."""
    names = ["index", "order_id", "order_status", PURCHASE_TS, DELIVERED_TS, ESTIMATED_TS]
    current = parse_date_columns(latest_records(orders.select(*names), "order_id"))
    status = F.lower(F.trim("order_status"))
    basket = items.where("order_id is not null").groupBy("order_id").agg(F.count(F.lit(1)).alias("count"), F.max(coerce_amount(F.col("freight_value"))).alias("freight"))
    return current.join(basket, "order_id", "left").select(
        "order_id",
        _steps(F.datediff(DELIVERED_TS, ESTIMATED_TS), 2, -8, 8).alias("days_late"),
        _steps(F.datediff(DELIVERED_TS, PURCHASE_TS), 7, 0, 8).alias("weeks_to_delivery"),
        _steps(F.datediff(ESTIMATED_TS, PURCHASE_TS), 7, 0, 8).alias("days_promised"),
        F.coalesce(status.isin("canceled", "unavailable"), F.lit(False)).cast("int").alias("cancelled"),
        F.coalesce(status == "delivered", F.lit(False)).cast("int").alias("delivered"),
        _steps(F.col("count"), 1, 0, 5).alias("n_items"),
        _steps(F.col("freight"), 20, 0, 4).alias("freight_level"),
    )


def poor_review_risk(orders: DataFrame, items: DataFrame, reviews: DataFrame, before: str = "2023-01-01") -> DataFrame:
    """``(order_id, risk)`` for every order without a review from before the day ``before``.

    The risk is between 0 and 1, higher for a likelier poor review (a lowest
    score of 2 or less). The model learns from orders reviewed before that day
    only, so later reviews change nothing. Equal orders are counted before it
    is trained, so the training table has one row per combination of features,
    however many orders there are, and always the same order of rows. Without
    both poor and good reviews to learn from, all orders get the same risk.
    """
    past = (
        parse_date_columns(reviews.select("order_id", REVIEW_SCORE, REVIEW_CREATED))
        .where(F.col("order_id").isNotNull() & F.col(REVIEW_SCORE).isNotNull() & (F.col(REVIEW_CREATED) < F.lit(before).cast("timestamp_ntz")))
        .groupBy("order_id")
        .agg((F.min(REVIEW_SCORE) <= POOR_SCORE).cast("double").alias("poor"))
    )
    rated = order_features(orders, items).join(past, "order_id", "left")
    known = rated.where("poor is not null").groupBy(*FEATURES, "poor").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    counts = {r["poor"]: r["n"] for r in known.groupBy("poor").agg(F.sum("weight").alias("n")).collect()}
    open_orders = rated.where("poor is null")
    if len(counts) < 2:
        return open_orders.select("order_id", F.lit(float(next(iter(counts), 0.5))).alias("risk"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    table = assembler.transform(known).repartition(1).sortWithinPartitions(*FEATURES, "poor")
    model = GBTClassifier(labelCol="poor", weightCol="weight", maxDepth=3, maxIter=20, stepSize=0.2, seed=1).fit(table)
    return model.transform(assembler.transform(open_orders)).select("order_id", vector_to_array("probability")[1].alias("risk"))
