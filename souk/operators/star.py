"""Star schema: the item-level fact table, the category lookup and the dimensions.

The fact joins each order item to every export row of its order, then to
the category of its product, then to the English label of that category.
All three are left outer equi-joins without a cardinality check, so
repeated rows on the right multiply fact rows, exactly as the exports say.

Scale notes. The item-to-order join is the one big-to-big join and is
shuffled on ``order_id``. Products and the category lookup carry no hint, so
Spark broadcasts them if their bytes allow. Adaptive execution splits skewed
join partitions (a hot product, or many NULL keys under NULL-matching) on the
item side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.amounts import coerce_amount
from souk.operators.cleaning import parse_date_columns
from souk.operators.joins import key_match, left_join_suffixed, select_present
from souk.tables import ROW_NUMBER_COLUMN

ORDER_KEY = "order_id"
PRODUCT_KEY = "product_id"
CATEGORY_NAME = "product_category_name"
CATEGORY_LABEL = "product_category_name_english"
CUSTOMER_ZIP = "customer_zip_code_prefix"
GEO_ZIP = "geolocation_zip_code_prefix"

# Category given to every fact row when no translation lookup is available.
UNKNOWN_CATEGORY = "UNKNOWN"


class MissingKeyError(KeyError):
    """A table lacks the column a join needs."""


def join_items_orders(items: DataFrame, orders: DataFrame, strict_keys: bool = False) -> DataFrame:
    """Every order item with every export row of its order; items without an order stay once.

    Columns: item columns, then order columns without ``order_id``; names on
    both sides (the row number ``index``) become ``<name>_item`` and
    ``<name>_order``. Values are not touched.
    """
    if ORDER_KEY not in items.columns or ORDER_KEY not in orders.columns:
        raise MissingKeyError("order_id is missing from order_items or order_headers")
    return left_join_suffixed(items, orders, on=ORDER_KEY, suffixes=("_item", "_order"), strict_keys=strict_keys)


def category_lookup(translation: DataFrame) -> DataFrame:
    """Distinct (category name, English label) pairs; a name with two labels keeps both."""
    if CATEGORY_LABEL not in translation.columns:
        raise MissingKeyError(
            "the category translation has product_category_name but no product_category_name_english"
        )
    return translation.select(CATEGORY_NAME, CATEGORY_LABEL).distinct()


def translation_conflicts(translation: DataFrame) -> DataFrame:
    """Category names that the lookup maps to two or more labels.

    Columns: product_category_name, n_labels (distinct pairs, a NULL label
    counting as one) and labels (non-NULL labels once each, ascending).
    """
    return (
        category_lookup(translation)
        .groupBy(CATEGORY_NAME)
        .agg(
            F.count(F.lit(1)).alias("n_labels"),
            F.array_sort(F.collect_set(CATEGORY_LABEL)).alias("labels"),
        )
        .where(F.col("n_labels") >= 2)
    )


def join_product_category(
    fact: DataFrame,
    products: DataFrame,
    strict_keys: bool = False,
) -> DataFrame:
    """Add the product's category name on product_id; skipped when either side lacks the key."""
    if PRODUCT_KEY not in fact.columns or PRODUCT_KEY not in products.columns:
        return fact
    product_categories = select_present(products, [PRODUCT_KEY, CATEGORY_NAME])
    return _left_join_on(fact, product_categories, PRODUCT_KEY, strict_keys)


def join_category_translation(
    fact: DataFrame,
    translation: DataFrame | None,
    strict_keys: bool = False,
) -> DataFrame:
    """Add the English label and ``category``: the label, else the source name, else NULL.

    Without a lookup, with an empty one, or without a category column in
    the fact, every row's category is ``'UNKNOWN'``; a lookup without the
    name column leaves the source name as the category.
    """
    unknown = fact.withColumn("category", F.lit(UNKNOWN_CATEGORY))
    if CATEGORY_NAME not in fact.columns or translation is None:
        return unknown
    if CATEGORY_NAME not in translation.columns or CATEGORY_LABEL not in translation.columns:
        if translation.isEmpty():
            return unknown
        if CATEGORY_NAME not in translation.columns:
            return fact.withColumn("category", F.col(CATEGORY_NAME))
        raise MissingKeyError(
            "the category translation has product_category_name but no product_category_name_english"
        )
    lookup = category_lookup(translation)
    if translation.isEmpty():
        return unknown
    joined = _left_join_on(fact, lookup, CATEGORY_NAME, strict_keys)
    return joined.withColumn("category", F.coalesce(F.col(CATEGORY_LABEL), F.col(CATEGORY_NAME)))


def coerce_amounts(df: DataFrame) -> DataFrame:
    """``price`` and ``freight_value`` as doubles with NULL/NaN as 0, plus ``total_price``.

    A missing amount column counts as 0 in the total.
    """
    amounts = {name: coerce_amount(F.col(name)) for name in ("price", "freight_value") if name in df.columns}
    df = df.withColumns(amounts) if amounts else df
    price = F.col("price") if "price" in df.columns else F.lit(0.0)
    freight = F.col("freight_value") if "freight_value" in df.columns else F.lit(0.0)
    return df.withColumn("total_price", price + freight)


def fact_order_items(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    translation: DataFrame | None = None,
    strict_keys: bool = False,
) -> DataFrame:
    """The item-level fact table.

    1. Items and orders are typed (date columns parsed) and joined on order_id.
    2. The product category name is added on product_id.
    3. The English label is added from the deduplicated lookup; ``category``
       is the label, else the source name, else NULL. Without a lookup (or
       with an empty one) every row's category is ``'UNKNOWN'``.
    4. ``price`` and ``freight_value`` become doubles with NULL/NaN as 0 and
       ``total_price`` is their sum.
    """
    fact = join_items_orders(parse_date_columns(items), parse_date_columns(orders), strict_keys)
    fact = join_product_category(fact, products, strict_keys)
    fact = join_category_translation(fact, translation, strict_keys)
    return coerce_amounts(fact)


def _left_join_on(left: DataFrame, right: DataFrame, key: str, strict_keys: bool) -> DataFrame:
    """Left join on a key both sides share; the right key is dropped."""
    return left_join_suffixed(left, right, on=key, strict_keys=strict_keys)


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """The seller export unchanged."""
    return sellers


def dim_products(products: DataFrame) -> DataFrame:
    """The product export unchanged: no deduplication, translation or filling."""
    return products


def _zip_columns_present(customers: DataFrame, geoloc: DataFrame | None) -> bool:
    return geoloc is not None and CUSTOMER_ZIP in customers.columns and GEO_ZIP in geoloc.columns


def dim_customers(customers: DataFrame, geoloc: DataFrame | None = None, strict_keys: bool = False) -> DataFrame:
    """Every customer record with every geolocation point of its zip prefix.

    A customer without a point stays once with NULL point columns; names on
    both sides (the row number) become ``<name>_x`` and ``<name>_y``. With
    no geolocation table, an empty one, or a missing zip column, customers
    come back unchanged. The fan-out is intended: dense prefixes multiply.
    """
    if not _zip_columns_present(customers, geoloc) or geoloc.isEmpty():
        return customers
    return left_join_suffixed(customers, geoloc, on=CUSTOMER_ZIP, right_on=GEO_ZIP, strict_keys=strict_keys)


def first_point_per_prefix(geoloc: DataFrame, order_column: str = ROW_NUMBER_COLUMN) -> DataFrame:
    """One geolocation row per zip prefix: the one with the smallest ``order_column``.

    NULL prefixes form one group. The minimum is a map-side partial
    aggregate, so a dense prefix never travels whole to one task.
    """
    others = [c for c in geoloc.columns if c not in (order_column,)]
    best = F.min(F.struct(F.col(order_column), *[F.col(c) for c in others])).alias("__best")
    return geoloc.groupBy(GEO_ZIP).agg(best).select([F.col(f"__best.{c}").alias(c) for c in geoloc.columns])


def dim_customers_single_point(customers: DataFrame, geoloc: DataFrame, strict_keys: bool = False) -> DataFrame:
    """Customer dimension at customer grain: at most one point per customer record."""
    return dim_customers(customers, first_point_per_prefix(geoloc), strict_keys)


def dim_customers_distinct_points(customers: DataFrame, geoloc: DataFrame, strict_keys: bool = False) -> DataFrame:
    """Customer dimension joined to the distinct geolocation points (row number ignored)."""
    points = geoloc.drop(ROW_NUMBER_COLUMN).dropDuplicates()
    renamed = customers.withColumnRenamed(ROW_NUMBER_COLUMN, f"{ROW_NUMBER_COLUMN}_x")
    return left_join_suffixed(renamed, points, on=CUSTOMER_ZIP, right_on=GEO_ZIP, strict_keys=strict_keys)


def customer_geo_fanout(customers: DataFrame, geoloc: DataFrame) -> DataFrame:
    """Per zip prefix present on both sides: customers, points, and the rows they add.

    Both sides are counted before the join, so the join sees one row per
    prefix and side however dense a prefix is. A NULL prefix is a value.
    """
    customer_counts = customers.groupBy(F.col(CUSTOMER_ZIP).alias("zip_code_prefix")).agg(
        F.count(F.lit(1)).alias("n_customers")
    )
    point_counts = geoloc.groupBy(F.col(GEO_ZIP).alias("zip_code_prefix_geo")).agg(
        F.count(F.lit(1)).alias("n_points")
    )
    joined = customer_counts.join(
        point_counts, key_match(customer_counts, point_counts, "zip_code_prefix", "zip_code_prefix_geo", False), "inner"
    )
    return joined.select(
        F.col("zip_code_prefix").cast("bigint").alias("zip_code_prefix"),
        "n_customers",
        "n_points",
        (F.col("n_customers") * F.col("n_points")).alias("n_rows"),
    )
