"""Customer analysis: the persons behind customer records, their value, their return, and the ways goods take to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.amounts import coerce_amount, exact_sum
from souk.functions.dates import elapsed_days, month_bucket
from souk.operators.cleaning import parse_date_columns
from souk.operators.metrics import DELIVERED_TS, PURCHASE_TS, REVIEW_SCORE
from souk.operators.orders import latest_records
from souk.operators.star import GEO_ZIP

ESTIMATED_TS = "order_estimated_delivery_date"
PERSON = "customer_unique_id"
EARTH_RADIUS_KM = 6371.0


def orders_of_persons(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``(customer_unique_id, order_id, order_purchase_timestamp)`` for the current record of each order.

    A customer record that was exported again never doubles an order: the one
    with the highest row number names the person. Orders without a person are
    left out.
    """
    current = parse_date_columns(latest_records(orders.select("index", "order_id", "customer_id", PURCHASE_TS), "order_id"))
    persons = latest_records(customers.select("index", "customer_id", PERSON), "customer_id").where(F.col(PERSON).isNotNull())
    return current.join(persons.select("customer_id", PERSON), "customer_id").select(PERSON, "order_id", PURCHASE_TS)


def customer_value(customers: DataFrame, orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per person with an order: orders, first and last purchase, revenue, mean review score.

    Items and reviews are summed per order before they meet the orders, so
    neither multiplies the other.
    """
    amount = coerce_amount(F.col("price")) + coerce_amount(F.col("freight_value"))
    revenue = items.where("order_id is not null").groupBy("order_id").agg(exact_sum(amount).alias("revenue"))
    scores = (
        reviews.where(F.col("order_id").isNotNull() & F.col(REVIEW_SCORE).isNotNull())
        .groupBy("order_id")
        .agg(F.sum(REVIEW_SCORE).alias("score_sum"), F.count(F.lit(1)).alias("n_scores"))
    )
    return (
        orders_of_persons(customers, orders)
        .join(revenue, "order_id", "left")
        .join(scores, "order_id", "left")
        .groupBy(PERSON)
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.min(PURCHASE_TS).alias("first_purchase"),
            F.max(PURCHASE_TS).alias("last_purchase"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
            (F.sum("score_sum").cast("double") / F.sum("n_scores")).alias("avg_review_score"),
        )
    )


def customer_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Of the persons who first bought in a month, how many bought again so many months later.

    Columns: cohort_month, months_since, n_customers, cohort_size, retention.
    Months in which nobody of a cohort bought have no row.
    """
    number = lambda ts: F.year(ts) * 12 + F.month(ts)
    bought = orders_of_persons(customers, orders).where(F.col(PURCHASE_TS).isNotNull())
    months = bought.groupBy(PERSON, number(F.col(PURCHASE_TS)).alias("month")).agg(F.min(PURCHASE_TS).alias("earliest"))
    first = months.groupBy(PERSON).agg(F.min("earliest").alias("first"))
    counts = (
        months.join(first, PERSON)
        .groupBy(month_bucket(F.col("first")).alias("cohort_month"), (F.col("month") - number(F.col("first"))).cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("n_customers").alias("cohort_size"))
    return (
        counts.join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "n_customers", "cohort_size", (F.col("n_customers") / F.col("cohort_size")).alias("retention"))
        .orderBy("cohort_month", "months_since")
    )


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance of two points given in degrees; NULL if a coordinate is missing."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    h = F.nanvl(h, F.lit(None).cast("double"))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def shipping_lanes(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, geoloc: DataFrame) -> DataFrame:
    """Delivery time, lateness, freight and distance per pair of seller and customer state, over delivered items.

    Columns: seller_state, customer_state, n_items, avg_delivery_days,
    avg_freight, late_share, avg_distance_km. Every master record counts in
    its latest version only, so repeated ones never multiply items.
    """
    points = latest_records(geoloc.select("index", GEO_ZIP, "geolocation_lat", "geolocation_lng"), GEO_ZIP, latest=False)

    def placed(df: DataFrame, key: str, side: str) -> DataFrame:
        zip_code, state = f"{side}_zip_code_prefix", f"{side}_state"
        own = latest_records(df.select("index", key, zip_code, state), key).where(F.col(state).isNotNull())
        point = points.select(F.col(GEO_ZIP).alias(zip_code), F.col("geolocation_lat").alias(f"{side}_lat"), F.col("geolocation_lng").alias(f"{side}_lng"))
        return own.join(point, zip_code, "left").select(key, state, f"{side}_lat", f"{side}_lng")

    current = parse_date_columns(latest_records(orders.select("index", "order_id", "customer_id", PURCHASE_TS, DELIVERED_TS, ESTIMATED_TS), "order_id"))
    late = F.to_date(DELIVERED_TS) > F.to_date(ESTIMATED_TS)
    delivered = current.select("order_id", "customer_id", elapsed_days(F.col(PURCHASE_TS), F.col(DELIVERED_TS)).alias("days"), late.cast("int").alias("late")).where("days >= 0")
    return (
        items.select("order_id", "seller_id", coerce_amount(F.col("freight_value")).alias("freight"))
        .join(delivered.join(placed(customers, "customer_id", "customer"), "customer_id"), "order_id")
        .join(placed(sellers, "seller_id", "seller"), "seller_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.avg("days").alias("avg_delivery_days"),
            F.avg("freight").alias("avg_freight"),
            F.avg("late").alias("late_share"),
            F.avg(great_circle_km(F.col("seller_lat"), F.col("seller_lng"), F.col("customer_lat"), F.col("customer_lng"))).alias("avg_distance_km"),
        )
    )
