"""Data-quality treatments: imputation, winsorising and export reconciliation.

Imputation and winsorising need one statistic per column (a mean, a
median, a most frequent value, two fences). These are computed with
distributed aggregates; only the handful of resulting numbers, one row
bounded by the table's width, reaches the driver to become literals of
the rewriting projection, as Spark ML's imputer does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.missing import is_missing, is_numeric_type, missing_aware_value
from souk.operators import profiling
from souk.operators.quantiles import percentile_table

RECONCILE_BUCKETS = 1024
"""Parts of a table that are compared by checksum."""


def _fill_values(table_name: str, df: DataFrame, exact: bool) -> dict[str, object]:
    tables = {table_name: df}
    advice = {r["column_name"]: r["strategy"] for r in profiling.imputation_advice(tables, exact=exact).collect()}
    if not advice:
        return {}
    fills: dict[str, object] = {}
    medians = [c for c, s in advice.items() if s == "median"]
    means = [c for c, s in advice.items() if s == "mean"]
    modes = [c for c, s in advice.items() if s == "mode"]
    if means:
        row = df.agg(*[F.avg(missing_aware_value(c, df.schema[c].dataType)).alias(c) for c in means]).first()
        fills.update({c: row[c] for c in means})
    if medians:
        numeric = profiling.numeric_cells(tables, {table_name: medians})
        table = percentile_table(numeric, ["column_name"], "num", (0.5,), exact=exact)
        fills.update({r["column_name"]: r["p50"] for r in table.collect()})
    if modes:
        frequencies = profiling.value_frequencies(tables).where(F.col("column_name").isin(*modes))
        best = frequencies.groupBy("column_name").agg(
            F.min(F.struct((-F.col("freq")).alias("neg_freq"), F.col("value").alias("value"))).alias("best")
        )
        fills.update({r["column_name"]: r["best"]["value"] for r in best.collect()})
    return {c: v for c, v in fills.items() if v is not None}


def _filled(name: str, data_type: T.DataType, fill) -> Column:
    value = F.lit(fill)
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        value = F.round(value)
    return F.when(is_missing(name, data_type), value.cast(data_type)).otherwise(F.col(name)).alias(name)


def impute_missing(df: DataFrame, table_name: str = "table", exact: bool = True) -> DataFrame:
    """Fill the gaps of ``df`` as the imputation advice says.

    'median' fills with the interpolated median, 'mean' with the mean and
    'mode' with the most frequent text (ties to the smallest). Present
    values, columns without gaps and all-missing columns are unchanged,
    and so are the column types; no row or column is dropped.
    """
    fills = _fill_values(table_name, df, exact)
    return df.select([_filled(f.name, f.dataType, fills[f.name]) if f.name in fills else F.col(f.name) for f in df.schema.fields])


def iqr_fences(df: DataFrame, columns: Sequence[str], exact: bool = True, factor: float = 1.5) -> dict[str, tuple[float, float]]:
    """Low and high 1.5 IQR fences of each column, from its non-missing values."""
    if not columns:
        return {}
    numeric = profiling.numeric_cells({"table": df}, {"table": list(columns)})
    table = percentile_table(numeric, ["column_name"], "num", (0.25, 0.75), exact=exact)
    fences = {}
    for row in table.collect():
        iqr = row["p75"] - row["p25"]
        fences[row["column_name"]] = (row["p25"] - factor * iqr, row["p75"] + factor * iqr)
    return fences


def winsorize_outliers(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """Clip values outside the 1.5 IQR fences to the fences.

    By default every floating-point column is clipped; missing values stay
    missing and other columns are unchanged.
    """
    chosen = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]
    fences = iqr_fences(df, chosen, exact)

    def clipped(field: T.StructField) -> Column:
        if field.name not in fences or not is_numeric_type(field.dataType):
            return F.col(field.name)
        low, high = fences[field.name]
        value = F.col(field.name)
        return (
            F.when(is_missing(field.name, field.dataType), value)
            .when(value < F.lit(low), F.lit(low))
            .when(value > F.lit(high), F.lit(high))
            .otherwise(value)
            .cast(field.dataType)
            .alias(field.name)
        )

    return df.select([clipped(f) for f in df.schema.fields])


def reconcile(expected: DataFrame, written: DataFrame) -> DataFrame:
    """Compare two tables as multisets of rows.

    Returns one row: n_expected, n_written, n_missing (expected rows
    without a written copy) and n_extra (written rows without an expected
    copy), counting repeats by multiplicity; NULLs equal NULLs.

    Rows fall into buckets by a hash of all their values, and each bucket is
    first compared by its checksum. Only rows of buckets that differ are
    shuffled and compared themselves, so checking a correct export takes one
    pass over either side.
    """
    columns = expected.columns
    digest = F.xxhash64(*[value for c in columns for value in (F.col(c).isNull(), F.col(c))])
    bucket = F.pmod(digest, F.lit(RECONCILE_BUCKETS))
    sums: dict[int, list[tuple]] = {}
    for side, df in enumerate((expected, written.select(*columns))):
        halves = F.sum(F.shiftright(digest, 32)), F.sum(digest.bitwiseAND(F.lit(0xFFFFFFFF)))
        for row in df.groupBy(bucket).agg(F.count(F.lit(1)), *halves).collect():
            sums.setdefault(row[0], [(0, 0, 0), (0, 0, 0)])[side] = tuple(row[1:])
    n_expected, n_written = (sum(pair[side][0] for pair in sums.values()) for side in (0, 1))

    differing = [b for b, (left, right) in sums.items() if left != right]
    side = lambda df, here: df.where(bucket.isin(differing)).select(*columns, F.lit(here).alias("__expected"), F.lit(1 - here).alias("__written"))
    surplus = (
        side(expected, 1)
        .union(side(written.select(*columns), 0))
        .groupBy(*columns)
        .agg((F.sum("__expected") - F.sum("__written")).alias("__surplus"))
    )
    total = lambda column: F.coalesce(F.sum(F.greatest(column, F.lit(0))), F.lit(0)).cast("bigint")
    return surplus.agg(total(F.col("__surplus")).alias("n_missing"), total(-F.col("__surplus")).alias("n_extra")).select(
        F.lit(n_expected).cast("bigint").alias("n_expected"), F.lit(n_written).cast("bigint").alias("n_written"), "n_missing", "n_extra"
    )
