"""Ready-to-run jobs over a folder of Parquet exports.

Every job takes a session and the folder holding ``<table>.parquet`` files
and returns a DataFrame; nothing runs until the caller acts on it (jobs
that publish or write do their writes and return a report). They are thin
compositions of the operators, so that a data team can schedule them one
by one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from souk import tables as t
from souk.operators import cleaning, customers, metrics, orders, profiling, quality, review_risk, star
from souk.plans import publish, run, transform
from souk.session import cut_lineage
from souk.sources import extract
from souk.sources.warehouse import replace_table


def _fact(spark: SparkSession, folder: str, strict_keys: bool = False) -> DataFrame:
    names = (t.ORDER_ITEMS, t.ORDER_HEADERS, t.PRODUCTS, t.CATEGORY_TRANSLATION)
    tables = run.load_parquet_exports(spark, folder, names)
    t.require_tables(tables, names[:3])
    return star.fact_order_items(*(tables.get(name) for name in names), strict_keys=strict_keys)


def _published(df: DataFrame, name: str, source: DataFrame | None = None) -> DataFrame:
    """``df`` written as warehouse table ``name``, as the table has it.

    With an empty ``source`` (``df`` itself by default) an older table stays.
    """
    if (df if source is None else source).isEmpty():
        return df
    replace_table(df, name)
    return df.sparkSession.read.table(name)


def _published_metric(df: DataFrame, name: str) -> DataFrame:
    """A metric written as warehouse table and CSV file, in its order."""
    written = _published(cut_lineage(df), name).orderBy(*transform.metric_order(name))
    publish.write_metric_csvs(df.sparkSession, {name: written}, default_output_dir(df.sparkSession, "metric_exports"))
    return written


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """The item-level fact table (NULL keys match NULL keys), published in the warehouse."""
    return _published(_fact(spark, folder), "fact_order_items", t.read_table(spark, folder, t.ORDER_ITEMS))


def fact_order_items_strict_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The item-level fact table where a NULL join key matches nothing."""
    return _fact(spark, folder, strict_keys=True)


def join_items_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw items left-joined to every export row of their order."""
    return star.join_items_orders(t.read_table(spark, folder, t.ORDER_ITEMS), t.read_table(spark, folder, t.ORDER_HEADERS))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per purchase month over the fact."""
    return _published_metric(metrics.monthly_revenue(_fact(spark, folder)), "monthly_revenue")


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category over the whole fact."""
    return metrics.category_revenue(_fact(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Ten categories with the largest revenue."""
    return _published_metric(metrics.top_categories(_fact(spark, folder)), "top_categories")


def delivery_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delivery days per purchase month from the order export."""
    return _published_metric(metrics.delivery_metrics(t.read_table(spark, folder, t.ORDER_HEADERS)), "delivery_metrics")


def reviews_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review score per creation month."""
    return _published_metric(metrics.reviews_monthly(t.read_table(spark, folder, t.ORDER_REVIEWS)), "reviews_monthly")


def order_delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    """Signed delivery days per order record."""
    return metrics.order_delivery_days(t.read_table(spark, folder, t.ORDER_HEADERS))


def fact_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan, undated, uncategorised and untranslated fact rows."""
    return metrics.fact_quality_counts(_fact(spark, folder))


def monthly_revenue_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue after exported-twice rows are dropped from the four fact inputs."""
    items, orders, products, translation = (
        cleaning.drop_repeated_rows(t.read_table(spark, folder, name))
        for name in (t.ORDER_ITEMS, t.ORDER_HEADERS, t.PRODUCTS, t.CATEGORY_TRANSLATION)
    )
    return metrics.monthly_revenue(star.fact_order_items(items, orders, products, translation))


def category_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (category name, English label) pairs."""
    return star.category_lookup(t.read_table(spark, folder, t.CATEGORY_TRANSLATION))


def translation_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Category names with two or more labels."""
    return star.translation_conflicts(t.read_table(spark, folder, t.CATEGORY_TRANSLATION))


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with every point of their zip prefix."""
    customers = t.read_table(spark, folder, t.CUSTOMERS)
    return _published(star.dim_customers(customers, t.read_table(spark, folder, t.GEOLOCATION)), "dim_customers", customers)


def dim_customers_single_point(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with at most one point each."""
    return star.dim_customers_single_point(
        t.read_table(spark, folder, t.CUSTOMERS), t.read_table(spark, folder, t.GEOLOCATION)
    )


def dim_customers_distinct_points(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with every distinct point of their zip prefix."""
    return star.dim_customers_distinct_points(
        t.read_table(spark, folder, t.CUSTOMERS), t.read_table(spark, folder, t.GEOLOCATION)
    )


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The seller export unchanged."""
    return _published(star.dim_sellers(t.read_table(spark, folder, t.SELLERS)), "dim_sellers")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product export unchanged."""
    return _published(star.dim_products(t.read_table(spark, folder, t.PRODUCTS)), "dim_products")


def customer_geo_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, points and added rows per zip prefix."""
    return star.customer_geo_fanout(t.read_table(spark, folder, t.CUSTOMERS), t.read_table(spark, folder, t.GEOLOCATION))


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The order export with its date columns typed."""
    return cleaning.parse_date_columns(t.read_table(spark, folder, t.ORDER_HEADERS))


def date_parse_rejects(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Date texts of orders, items and reviews that fail to parse, written as a quarantine table."""
    rejects = cleaning.date_parse_rejects(t.read_tables(spark, folder, (t.ORDER_HEADERS, t.ORDER_ITEMS, t.ORDER_REVIEWS)))
    return publish.write_quarantine(spark, rejects, "date_parse_rejects", database)


def amount_rejects(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Item rows whose price or freight is missing, written as a quarantine table."""
    rejects = cleaning.amount_rejects(t.read_table(spark, folder, t.ORDER_ITEMS))
    return publish.write_quarantine(spark, rejects, "amount_rejects", database)


def deduplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct geolocation rows, row number ignored."""
    return cleaning.deduplicate_rows(t.read_table(spark, folder, t.GEOLOCATION))


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and repeats per table."""
    return cleaning.duplicate_row_report(t.read_tables(spark, folder))


def _all_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The exports that the folder has; a job that needs an absent one says so itself."""
    return run.load_parquet_exports(spark, folder)


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of every non-empty export."""
    return profiling.profile_shape(_all_tables(spark, folder))


def profile_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Columns per stored type of every non-empty export."""
    return profiling.profile_type_counts(_all_tables(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Column inventory of every non-empty export."""
    return profiling.profile_columns(_all_tables(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values of every column with gaps."""
    return profiling.profile_nulls(_all_tables(spark, folder))


def profile_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of numeric columns with gaps."""
    return profiling.profile_quartiles(_all_tables(spark, folder))


def profile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """1.5 IQR outliers of numeric columns with gaps."""
    return profiling.profile_outliers(_all_tables(spark, folder))


def imputation_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Fill strategy per column with gaps."""
    return profiling.imputation_advice(_all_tables(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of numeric columns."""
    return profiling.describe_numeric(_all_tables(spark, folder))


def describe_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of text columns."""
    return profiling.describe_categorical(_all_tables(spark, folder))


def profile_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """All column statistics of every non-empty export in one table."""
    return profiling.profile_dataset(_all_tables(spark, folder))


def profile_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Types and gaps of the built fact table."""
    return profiling.profile_fact(_fact(spark, folder))


def approx_profile_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of numeric columns with gaps."""
    return profiling.profile_quartiles(_all_tables(spark, folder), exact=False)


def approx_profile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Outliers against approximate quartiles."""
    return profiling.profile_outliers(_all_tables(spark, folder), exact=False)


def approx_describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric statistics with approximate percentiles."""
    return profiling.describe_numeric(_all_tables(spark, folder), exact=False)


def approx_describe_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics; the frequencies needed for the top value already give the distinct count, so no sketch is made."""
    return profiling.describe_categorical(_all_tables(spark, folder))


def approx_imputation_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Fill strategy driven by approximate outlier rates."""
    return profiling.imputation_advice(_all_tables(spark, folder), exact=False)


def impute_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The product export with its gaps filled as the profile advises."""
    return quality.impute_missing(t.read_table(spark, folder, t.PRODUCTS), t.PRODUCTS)


def winsorize_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """The product export with measurements clipped to their 1.5 IQR fences."""
    return quality.winsorize_outliers(t.read_table(spark, folder, t.PRODUCTS))


def validate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Presence and missing columns of every expected export."""
    return extract.validate_sources(_all_tables(spark, folder), spark)


def etl_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the eight results of the transform."""
    _, summary = transform.etl_transform(_all_tables(spark, folder))
    return summary


def default_output_dir(spark: SparkSession, name: str) -> str:
    """A folder named ``name`` beside the session's warehouse tables."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), name)


def metric_csv_export(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write the four metrics as CSV files; report rows and writes."""
    results = transform.build_results(_all_tables(spark, folder))
    metrics_only = {name: results[name] for name in transform.METRIC_NAMES}
    return publish.write_metric_csvs(spark, metrics_only, output_dir or default_output_dir(spark, "metric_exports"))


def warehouse_publish(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Publish the eight results as warehouse tables; report rows and status."""
    results = transform.build_results(_all_tables(spark, folder))
    return publish.publish_tables(spark, results, database)


def reconcile_exports(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Publish the eight results, read them back and count missing and extra rows."""
    results = transform.build_results(_all_tables(spark, folder))
    publish.publish_tables(spark, results, database)
    return publish.reconcile_tables(spark, results, database)


def etl_run(spark: SparkSession, folder: str, output_dir: str | None = None, database: str | None = None) -> DataFrame:
    """The whole batch job over Parquet exports; one report row per result."""
    return run.etl_run(spark, run.load_parquet_exports(spark, folder), output_dir or default_output_dir(spark, "etl_outputs"), database)


def join_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Raw items with the category name of their product."""
    return star.join_product_category(t.read_table(spark, folder, t.ORDER_ITEMS), t.read_table(spark, folder, t.PRODUCTS))


def join_category_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw items with their product category, its English label and the resulting category."""
    with_names = join_product_category(spark, folder)
    return star.join_category_translation(with_names, t.read_table(spark, folder, t.CATEGORY_TRANSLATION))


def coerce_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw items with amounts as doubles (NULL or NaN as 0) and their line totals."""
    return star.coerce_amounts(t.read_table(spark, folder, t.ORDER_ITEMS))


def payment_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Number and value of payments per purchase month and payment type."""
    return metrics.payment_mix_monthly(t.read_table(spark, folder, t.ORDER_PAYMENTS), t.read_table(spark, folder, t.ORDER_HEADERS))


def seller_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers by revenue over the fact, to see hot sellers before joining or grouping on them."""
    return metrics.seller_revenue_ranking(_fact(spark, folder))


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [t.read_table(spark, folder, name) for name in names]


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by month, category and customer state with every subtotal, for reports that drill down."""
    return metrics.revenue_cube(_fact(spark, folder), t.read_table(spark, folder, t.CUSTOMERS))


def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What each order's items cost against what was paid, to find unpaid, underpaid and overpaid orders."""
    return orders.order_payment_reconciliation(*_tables(spark, folder, t.ORDER_ITEMS, t.ORDER_PAYMENTS))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share orders, with their lift, for recommendations and bundles."""
    return orders.products_bought_together(t.read_table(spark, folder, t.ORDER_ITEMS))


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, purchases, revenue and review score of every person, the start of segmentation."""
    return customers.customer_value(*_tables(spark, folder, t.CUSTOMERS, t.ORDER_HEADERS, t.ORDER_ITEMS, t.ORDER_REVIEWS))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of a month's new customers buy again in each later month."""
    return customers.customer_cohort_retention(*_tables(spark, folder, t.CUSTOMERS, t.ORDER_HEADERS))


def shipping_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery time, lateness, freight and distance from each seller state to each customer state."""
    return customers.shipping_lanes(*_tables(spark, folder, t.ORDER_ITEMS, t.ORDER_HEADERS, t.CUSTOMERS, t.SELLERS, t.GEOLOCATION))


def orders_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current record of every order, typed, from the whole order export."""
    return orders.latest_records(parse_order_dates(spark, folder), "order_id")


def poor_review_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The risk of a poor review for every order not yet reviewed by the end of 2022, so that customer service can step in."""
    return review_risk.poor_review_risk(*_tables(spark, folder, t.ORDER_HEADERS, t.ORDER_ITEMS, t.ORDER_REVIEWS))
