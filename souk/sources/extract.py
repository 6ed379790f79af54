"""Extraction of a folder of CSV exports, and the input contract of the transform."""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from souk import tables as t
from souk.sources.csv import read_csv_export

log = logging.getLogger(__name__)

LOADED = "loaded"
MISSING = "missing"
UNREADABLE = "unreadable"


class NoSourcesError(RuntimeError):
    """Raised when no export of a folder could be loaded."""


def source_path(folder: str, table_name: str) -> str:
    return os.path.join(folder, f"{t.SOURCE_FILE_NAMES[table_name]}.csv")


def _is_missing_path(error: Exception) -> bool:
    condition = getattr(error, "getCondition", lambda: None)() or ""
    return condition == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def extract_sources(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load every expected CSV export of ``folder``.

    Returns the loaded tables keyed by table name (``order_headers``,
    ``category_translation``, ...) and a manifest with one row per expected
    source file: table_name (the source name: ``orders``, ``translation``,
    ...), status ('loaded', 'missing' or 'unreadable'), n_rows and n_cols. A missing or unreadable file is
    reported and skipped; the reading of each file is forced inside its
    own error handling, because a bad file fails only when read.
    """
    loaded: dict[str, DataFrame] = {}
    manifest = []
    for name in t.ALL_TABLES:
        path = source_path(folder, name)
        source = t.SOURCE_FILE_NAMES[name]
        try:
            df = read_csv_export(spark, path)
            n_rows = df.count()
        except PySparkException as error:
            status = MISSING if _is_missing_path(error) else UNREADABLE
            log.warning("%s %s: %s", status, path, error)
            manifest.append((source, status, None, None))
            continue
        if not df.columns:
            # A file without even a header row has no columns to parse.
            log.warning("%s %s: no header", UNREADABLE, path)
            manifest.append((source, UNREADABLE, None, None))
            continue
        loaded[name] = df
        manifest.append((source, LOADED, n_rows, len(df.columns)))
        log.info("loaded %s: %d rows x %d columns", name, n_rows, len(df.columns))
    if not loaded:
        raise NoSourcesError(f"no export could be loaded from {folder}")
    report = spark.createDataFrame(manifest, "table_name string, status string, n_rows bigint, n_cols int")
    return loaded, report


def validate_sources(tables: Mapping[str, DataFrame | None], spark: SparkSession | None = None) -> DataFrame:
    """Check the transform's input contract.

    Returns one row per expected table: table_name, required, present and
    missing_columns (the columns the transform names but the table lacks,
    ascending). Raises when required tables are missing (naming them all)
    or when order_id is absent from order_items or order_headers.
    """
    session = spark or next(df for df in tables.values() if df is not None).sparkSession
    t.require_tables(tables)
    rows = []
    for name in t.ALL_TABLES:
        df = tables.get(name)
        present = df is not None
        columns = set(df.columns) if present else set()
        missing = sorted(c for c in t.COLUMNS_USED[name] if c not in columns) if present else sorted(t.COLUMNS_USED[name])
        rows.append((name, name in t.REQUIRED_TABLES, present, missing))
    for name in (t.ORDER_ITEMS, t.ORDER_HEADERS):
        if "order_id" not in tables[name].columns:
            raise KeyError(f"order_id is missing from {name}")
    schema = "table_name string, required boolean, present boolean, missing_columns array<string>"
    return session.createDataFrame(rows, schema)
