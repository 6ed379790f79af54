"""Names of the marketplace exports and how to load them.

Each export is one table. Parquet copies live as ``<table>.parquet`` in a
folder; CSV exports use the source names of the export files
(``orders.csv`` holds the order headers, ``translation.csv`` the category
translation lookup).
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

CUSTOMERS = "customers"
SELLERS = "sellers"
PRODUCTS = "products"
ORDER_HEADERS = "order_headers"
ORDER_ITEMS = "order_items"
ORDER_PAYMENTS = "order_pymts"
ORDER_REVIEWS = "order_reviews"
GEOLOCATION = "geoloc"
CATEGORY_TRANSLATION = "category_translation"

# Every export, in the order the extraction step visits them.
ALL_TABLES = (
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    ORDER_HEADERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    GEOLOCATION,
    CATEGORY_TRANSLATION,
)

# Tables the transform cannot run without.
REQUIRED_TABLES = (ORDER_HEADERS, ORDER_ITEMS, PRODUCTS, CUSTOMERS, SELLERS)

# File name (without '.csv') of each table in a CSV export folder.
SOURCE_FILE_NAMES = {
    CUSTOMERS: "customers",
    SELLERS: "sellers",
    PRODUCTS: "products",
    ORDER_HEADERS: "orders",
    ORDER_ITEMS: "order_items",
    ORDER_PAYMENTS: "order_pymts",
    ORDER_REVIEWS: "order_reviews",
    GEOLOCATION: "geoloc",
    CATEGORY_TRANSLATION: "translation",
}

# Columns the transform names, per table; other columns pass through.
COLUMNS_USED = {
    ORDER_HEADERS: ("order_id", "order_purchase_timestamp", "order_delivered_customer_date"),
    ORDER_ITEMS: ("order_id", "product_id", "price", "freight_value"),
    PRODUCTS: ("product_id", "product_category_name"),
    CUSTOMERS: ("customer_zip_code_prefix",),
    ORDER_REVIEWS: ("review_score", "review_creation_date"),
    GEOLOCATION: ("geolocation_zip_code_prefix",),
    CATEGORY_TRANSLATION: ("product_category_name", "product_category_name_english"),
    SELLERS: (),
    ORDER_PAYMENTS: (),
}

# The export's row-number column, never part of a row's content.
ROW_NUMBER_COLUMN = "index"


class MissingTablesError(KeyError):
    """Raised when required tables are absent; names all of them."""

    def __init__(self, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(f"missing required tables: {', '.join(self.missing)}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet export ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_tables(spark: SparkSession, folder: str, names: Iterable[str] = ALL_TABLES) -> dict[str, DataFrame]:
    """Read several Parquet exports from one folder, keyed by table name."""
    return {name: read_table(spark, folder, name) for name in names}


def require_tables(tables: Mapping[str, DataFrame | None], required: Iterable[str] = REQUIRED_TABLES) -> None:
    """Raise :class:`MissingTablesError` naming every required table that is absent."""
    missing = [name for name in required if tables.get(name) is None]
    if missing:
        raise MissingTablesError(missing)
