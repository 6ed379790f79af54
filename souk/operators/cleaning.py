"""Typing and cleaning steps applied to raw exports.

Raw exports keep dates as text and amounts as stored. These operators type
the dates, quarantine values that fail to parse or that are silently
replaced, and remove exported-twice rows where a job asks for it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.dates import is_date_column, parse_timestamp
from souk.functions.missing import is_missing
from souk.tables import ROW_NUMBER_COLUMN


def date_columns(df: DataFrame) -> list[str]:
    """Columns whose lower-cased name contains 'date' or 'timestamp', in table order."""
    return [c for c in df.columns if is_date_column(c)]


def _parsed(column: str, data_type: T.DataType, layout: str | None) -> Column:
    col = F.col(column)
    if isinstance(data_type, T.TimestampNTZType):
        return col
    if isinstance(data_type, (T.TimestampType, T.DateType)):
        return col.cast("timestamp_ntz")
    if isinstance(data_type, T.StringType):
        return parse_timestamp(col, layout)
    # Numbers are left alone: they are not dates in any layout the exports use.
    return col


def parse_date_columns(df: DataFrame, layout: str | None = None) -> DataFrame:
    """Parse every date or timestamp column of ``df`` into ``timestamp_ntz``.

    Text that does not parse becomes NULL; other columns are unchanged.
    ``layout`` is the pattern of the texts where they aren't ISO dates.
    """
    names = date_columns(df)
    if not names:
        return df
    return df.withColumns({c: _parsed(c, df.schema[c].dataType, layout) for c in names})


def date_parse_rejects(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Date texts that fail to parse, one row per rejected value.

    Columns: table_name, column_name, index (the export row number) and
    raw_value as stored. NULL values are not rejects; blank text is.
    """
    parts = []
    for table_name, df in tables.items():
        text_dates = [c for c in date_columns(df) if isinstance(df.schema[c].dataType, T.StringType)]
        if not text_dates:
            continue
        candidates = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).alias("raw_value"),
                    (F.col(c).isNotNull() & parse_timestamp(F.col(c)).isNull()).alias("rejected"),
                )
                for c in text_dates
            ]
        )
        rejected = F.filter(candidates, lambda s: s["rejected"])
        parts.append(
            df.select(F.col(ROW_NUMBER_COLUMN).alias("index"), F.explode(rejected).alias("r")).select(
                F.lit(table_name).alias("table_name"),
                F.col("r.column_name").alias("column_name"),
                F.col("index").cast("bigint").alias("index"),
                F.col("r.raw_value").alias("raw_value"),
            )
        )
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, index bigint, raw_value string")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def amount_rejects(items: DataFrame, amount_columns: Iterable[str] = ("price", "freight_value")) -> DataFrame:
    """Item rows whose price or freight is missing (NULL or NaN) and would count as 0.

    Columns: index, order_id, price_missing, freight_missing.
    """
    price_col, freight_col = tuple(amount_columns)
    price_missing = is_missing(price_col, items.schema[price_col].dataType)
    freight_missing = is_missing(freight_col, items.schema[freight_col].dataType)
    return items.where(price_missing | freight_missing).select(
        F.col(ROW_NUMBER_COLUMN).alias("index"),
        "order_id",
        price_missing.alias("price_missing"),
        freight_missing.alias("freight_missing"),
    )


def content_columns(df: DataFrame, ignore: Iterable[str] = (ROW_NUMBER_COLUMN,)) -> list[str]:
    skip = set(ignore)
    return [c for c in df.columns if c not in skip]


def deduplicate_rows(df: DataFrame, ignore: Iterable[str] = (ROW_NUMBER_COLUMN,)) -> DataFrame:
    """Drop the ignored columns, then keep one copy of each distinct row.

    NULLs equal NULLs and NaN equals NaN; text compares exactly. Copies are
    collapsed map-side before the shuffle, so a hot group of copies does not
    land whole on one task.
    """
    return df.select(content_columns(df, ignore)).dropDuplicates()


def drop_repeated_rows(df: DataFrame, ignore: Iterable[str] = (ROW_NUMBER_COLUMN,)) -> DataFrame:
    """Keep one row of each group of rows equal apart from the ignored columns.

    Unlike :func:`deduplicate_rows` the ignored columns are kept; the copy
    with the smallest value of the first ignored column survives, so the
    result does not depend on partitioning.
    """
    ignored = [c for c in ignore if c in df.columns]
    content = content_columns(df, ignored)
    if not ignored:
        return df.dropDuplicates()
    keeper = F.min(F.struct(*[F.col(c) for c in ignored])).alias("__keep")
    grouped = df.groupBy(*content).agg(keeper)
    return grouped.select([F.col(f"__keep.{c}").alias(c) if c in ignored else F.col(c) for c in df.columns])


def duplicate_row_report(tables: Mapping[str, DataFrame], ignore: Iterable[str] = (ROW_NUMBER_COLUMN,)) -> DataFrame:
    """Per table: all rows, distinct rows ignoring the row number, and repeats.

    Columns: table_name, n_rows, n_distinct, n_repeated.
    """
    parts = []
    for table_name, df in tables.items():
        copies = df.groupBy(*content_columns(df, ignore)).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            copies.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.count(F.lit(1)).alias("n_distinct"),
            ).select(
                F.lit(table_name).alias("table_name"),
                "n_rows",
                "n_distinct",
                (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def drop_null_rows(df: DataFrame, subset: Iterable[str]) -> DataFrame:
    """Rows where none of ``subset`` is missing (NULL, or NaN in floating-point columns)."""
    return df.na.drop(how="any", subset=list(subset))


def keep_valid_durations(df: DataFrame, column: str = "delivery_days") -> DataFrame:
    """Rows with a non-negative duration; a missing duration is dropped too."""
    return df.where(F.col(column) >= 0)
