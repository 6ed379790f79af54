"""Warehouse tables that a job can replace again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, table: str) -> None:
    """Replace ``table`` (``name`` or ``database.name``) with the rows of ``df``.

    The path is stated, so a folder that an interrupted write or another
    session's catalog has left in the warehouse is overwritten as well.
    """
    catalog = df.sparkSession.catalog
    database, _, name = table.rpartition(".")
    location = catalog.getDatabase(database or catalog.currentDatabase()).locationUri
    df.write.mode("overwrite").format("parquet").option("path", f"{location.rstrip('/')}/{name}").saveAsTable(table)
