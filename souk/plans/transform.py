"""The transform step: three dimensions, the fact table and four metrics.

The fact feeds three results (itself, monthly revenue and the category
ranking), so it is built once: written to the shared checkpoint folder,
or read back from the published table, and every user reads that copy.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk import tables as t
from souk.operators import metrics, star
from souk.session import cut_lineage

DIM_CUSTOMERS = "dim_customers"
DIM_SELLERS = "dim_sellers"
DIM_PRODUCTS = "dim_products"
FACT_ORDER_ITEMS = "fact_order_items"
MONTHLY_REVENUE = "monthly_revenue"
TOP_CATEGORIES = "top_categories"
DELIVERY_METRICS = "delivery_metrics"
REVIEWS_MONTHLY = "reviews_monthly"

RESULT_NAMES = (
    DIM_CUSTOMERS,
    DIM_SELLERS,
    DIM_PRODUCTS,
    FACT_ORDER_ITEMS,
    MONTHLY_REVENUE,
    TOP_CATEGORIES,
    DELIVERY_METRICS,
    REVIEWS_MONTHLY,
)

# The small results written as CSV files.
METRIC_NAMES = (MONTHLY_REVENUE, TOP_CATEGORIES, DELIVERY_METRICS, REVIEWS_MONTHLY)

# Row order of each metric file: (column, ascending) pairs.
METRIC_ORDER = {
    MONTHLY_REVENUE: (("year_month", True),),
    TOP_CATEGORIES: (("revenue", False), ("product_category", True)),
    DELIVERY_METRICS: (("year_month", True),),
    REVIEWS_MONTHLY: (("year_month", True),),
}


def metric_order(name: str) -> list:
    """Sort columns of a metric file."""
    return [F.asc(c) if ascending else F.desc(c) for c, ascending in METRIC_ORDER.get(name, ())]


def build_fact(tables: Mapping[str, DataFrame], strict_keys: bool = False) -> DataFrame:
    t.require_tables(tables)
    return star.fact_order_items(
        tables[t.ORDER_ITEMS],
        tables[t.ORDER_HEADERS],
        tables[t.PRODUCTS],
        tables.get(t.CATEGORY_TRANSLATION),
        strict_keys=strict_keys,
    )


def build_results(
    tables: Mapping[str, DataFrame],
    share_fact: Callable[[DataFrame], DataFrame] = cut_lineage,
    strict_keys: bool = False,
) -> dict[str, DataFrame]:
    """All eight results, keyed by name, sharing one materialised fact.

    ``share_fact`` materialises the fact once (by default a checkpoint in
    the session's checkpoint folder) and returns the copy the metrics read.
    """
    t.require_tables(tables)
    fact = share_fact(build_fact(tables, strict_keys))
    reviews = tables.get(t.ORDER_REVIEWS)
    orders = tables[t.ORDER_HEADERS]
    if reviews is None:
        reviews_metric = orders.sparkSession.createDataFrame([], "year_month string, avg_review_score double")
    else:
        reviews_metric = metrics.reviews_monthly(reviews)
    return {
        DIM_CUSTOMERS: star.dim_customers(tables[t.CUSTOMERS], tables.get(t.GEOLOCATION)),
        DIM_SELLERS: star.dim_sellers(tables[t.SELLERS]),
        DIM_PRODUCTS: star.dim_products(tables[t.PRODUCTS]),
        FACT_ORDER_ITEMS: fact,
        MONTHLY_REVENUE: metrics.monthly_revenue(fact),
        TOP_CATEGORIES: metrics.top_categories(fact),
        DELIVERY_METRICS: metrics.delivery_metrics(orders),
        REVIEWS_MONTHLY: reviews_metric,
    }


def row_counts(results: Mapping[str, DataFrame]) -> DataFrame:
    """One row per result: table_name and n_rows (one job per result, all lazy until acted on)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in results.items()]
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary


def etl_transform(tables: Mapping[str, DataFrame], strict_keys: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    """The transform alone: the eight results and their row-count summary."""
    results = build_results(tables, strict_keys=strict_keys)
    return results, row_counts(results)
