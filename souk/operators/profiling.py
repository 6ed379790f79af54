"""Profiles of raw exports: shape, types, gaps, quartiles, outliers and advice.

All tables are profiled together in a fixed number of passes, whatever
their number of columns:

* one wide aggregate per table gives rows, gaps, mean, standard deviation,
  minimum and maximum of every column; its one-row result is reshaped to
  one row per column and kept (it is tiny) for the later passes;
* percentiles come from :mod:`souk.operators.quantiles` over "numeric
  cells": the numeric columns only, turned into (table, column, value)
  rows inside the scan's stage, so text columns are never read;
* outliers are counted in one more pass over the numeric cells of the
  columns with gaps, against broadcast fences (one row per column);
* text columns get value frequencies in one pass over "text cells",
  reduced per column with map-side partial aggregates.

A value is missing when it is NULL, or NaN in a floating-point column.
Empty tables are skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.missing import is_numeric_type, type_name
from souk.operators.quantiles import percentile_table
from souk.session import cut_lineage

QUARTILES = (0.25, 0.75)
DESCRIBE_PROBS = (0.25, 0.5, 0.75)
OUTLIER_FENCE = 1.5
MEDIAN_OUTLIER_PCT = 5.0

KEYS = ["table_name", "column_name"]


def _union_all(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _numeric_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if is_numeric_type(f.dataType)]


def _text_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _ident(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _text_literal(text: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _missing_sql(field: T.StructField) -> str:
    column = _ident(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return f"({column} IS NULL OR isnan({column}))"
    return f"({column} IS NULL)"


def _number_sql(field: T.StructField) -> str:
    """The value as a double, NaN turned into NULL."""
    column = _ident(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return f"CAST(nanvl({column}, NULL) AS DOUBLE)"
    return f"CAST({column} AS DOUBLE)"


# The wide expressions below are written as SQL text: one call per table
# instead of hundreds of column objects keeps planning cheap for wide tables.


def numeric_cells(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Non-missing numeric values as rows: table_name, column_name, num (a double).

    Only the numeric columns (or those listed in ``columns``) are read, so
    the scans skip everything else.
    """
    parts = []
    for name, df in tables.items():
        wanted = [f for f in _numeric_fields(df) if columns is None or f.name in columns.get(name, ())]
        if not wanted:
            continue
        cells = ", ".join(f"named_struct('column_name', {_text_literal(f.name)}, 'num', {_number_sql(f)})" for f in wanted)
        parts.append(
            df.selectExpr(f"{_text_literal(name)} AS table_name", f"inline(array({cells}))").where("num IS NOT NULL")
        )
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, num double")
    return _union_all(parts)


def text_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL text values as rows: table_name, column_name, text."""
    parts = []
    for name, df in tables.items():
        wanted = _text_fields(df)
        if not wanted:
            continue
        cells = ", ".join(f"named_struct('column_name', {_text_literal(f.name)}, 'text', {_ident(f.name)})" for f in wanted)
        parts.append(
            df.selectExpr(f"{_text_literal(name)} AS table_name", f"inline(array({cells}))").where("text IS NOT NULL")
        )
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, text string")
    return _union_all(parts)


def _table_summary(name: str, df: DataFrame, moments: bool = True) -> DataFrame:
    """One wide aggregate over ``df``, reshaped to one row per column; without ``moments`` it holds counts of gaps only."""
    aggregates = ["count(1) AS n_rows"]
    per_column = []
    no_number = "CAST(NULL AS DOUBLE)"
    for i, field in enumerate(df.schema.fields):
        aggregates.append(f"CAST(count_if({_missing_sql(field)}) AS BIGINT) AS m{i}")
        numeric = is_numeric_type(field.dataType)
        if numeric and moments:
            value = _number_sql(field)
            aggregates += [
                f"count({value}) AS c{i}",
                f"avg({value}) AS a{i}",
                f"stddev_samp({value}) AS s{i}",
                f"min({value}) AS lo{i}",
                f"max({value}) AS hi{i}",
            ]
            stats = [f"c{i}", f"a{i}", f"s{i}", f"lo{i}", f"hi{i}"]
        else:
            stats = ["CAST(NULL AS BIGINT)", no_number, no_number, no_number, no_number]
        text = isinstance(field.dataType, T.StringType)
        per_column.append(
            "named_struct("
            f"'column_name', {_text_literal(field.name)}, 'position', {i}, "
            f"'data_type', {_text_literal(type_name(field.dataType))}, "
            f"'numeric', {str(numeric).lower()}, 'text', {str(text).lower()}, "
            f"'n_rows', n_rows, 'n_non_null', n_rows - m{i}, 'n_null', m{i}, "
            f"'count', {stats[0]}, 'mean', {stats[1]}, 'std', {stats[2]}, 'min', {stats[3]}, 'max', {stats[4]})"
        )
    return (
        df.selectExpr(*aggregates)
        .where("n_rows > 0")
        .selectExpr(f"{_text_literal(name)} AS table_name", f"inline(array({', '.join(per_column)}))")
    )


def column_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pass 1: per column of a non-empty table, counts and moments.

    Columns: table_name, column_name, position, data_type, numeric, text,
    n_rows, n_non_null, n_null, count, mean, std, min, max (the numeric
    statistics are NULL for other types).
    Each table is read once by a single wide aggregate. The result has one
    row per column, so it is written once and reused by every later step
    instead of being recomputed from the tables.
    """
    return cut_lineage(_union_all([_table_summary(name, df) for name, df in tables.items()]))


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and columns per non-empty table: table_name, n_rows, n_cols."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_cols")
        )
        for name, df in tables.items()
    ]
    return _union_all(parts).where(F.col("n_rows") > 0)


def profile_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts of every non-empty table."""
    return table_sizes(tables)


def profile_type_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns of each stored type per non-empty table: table_name, data_type, n_cols.

    The types come from the schemas; of the rows, only whether there is one is asked.
    """
    parts = []
    for name, df in tables.items():
        counts = Counter(type_name(f.dataType) for f in df.schema.fields)
        if counts:
            cells = ", ".join(f"named_struct('data_type', {_text_literal(kind)}, 'n_cols', {n})" for kind, n in counts.items())
            parts.append(df.limit(1).selectExpr(f"{_text_literal(name)} AS table_name", f"inline(array({cells}))"))
    return _union_all(parts)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Position, name, non-missing count and type of every column of every non-empty table."""
    summary = _union_all([_table_summary(name, df, moments=False) for name, df in tables.items()])
    return summary.select("table_name", "position", "column_name", "n_non_null", "data_type")


def _with_null_pct(summary: DataFrame) -> DataFrame:
    return summary.withColumn("null_pct", F.col("n_null") * 100.0 / F.col("n_rows"))


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns with gaps: table_name, column_name, n_null, null_pct (of all rows)."""
    summary = _union_all([_table_summary(name, df, moments=False) for name, df in tables.items()])
    return _with_null_pct(summary).where(F.col("n_null") > 0).select(*KEYS, "n_null", "null_pct")


class _Profiler:
    """The shared steps of one profile over a set of tables.

    The per-column summary is computed once and reused; the names of the
    columns with gaps (one entry per column, bounded by the schemas) decide
    which columns the later passes read.
    """

    def __init__(self, tables: Mapping[str, DataFrame], exact: bool):
        self.tables = tables
        self.exact = exact
        self.summary = column_summary(tables)
        numeric = {(t, f.name) for t, df in tables.items() for f in _numeric_fields(df)}
        with_gaps = {(r.table_name, r.column_name) for r in self.summary.where(F.col("n_null") > 0).select(*KEYS).collect()}
        self.gap_numeric = _by_table(with_gaps & numeric)
        self.all_numeric = _by_table(numeric)

    def percentiles(self, columns: Mapping[str, Sequence[str]], probs) -> DataFrame:
        """One row per column, written once, so that counts and results use the same values."""
        return cut_lineage(percentile_table(numeric_cells(self.tables, columns), KEYS, "num", probs, exact=self.exact))

    def outliers(self, percentiles: DataFrame | None = None) -> DataFrame:
        """q1, q3, iqr, n_outliers and outlier_pct of numeric columns with gaps."""
        gaps = self.summary.where((F.col("n_null") > 0) & F.col("numeric")).select(*KEYS)
        quartiles = percentiles if percentiles is not None else self.percentiles(self.gap_numeric, QUARTILES)
        fences = gaps.join(quartiles, KEYS, "left").select(
            *KEYS,
            F.col("p25").alias("q1"),
            F.col("p75").alias("q3"),
            (F.col("p75") - F.col("p25")).alias("iqr"),
        )
        fences = fences.withColumns(
            {
                "low_fence": F.col("q1") - OUTLIER_FENCE * F.col("iqr"),
                "high_fence": F.col("q3") + OUTLIER_FENCE * F.col("iqr"),
            }
        )
        outside = (F.col("num") < F.col("low_fence")) | (F.col("num") > F.col("high_fence"))
        # One row per numeric column with a gap: bounded by the schemas' width.
        counted = (
            numeric_cells(self.tables, self.gap_numeric)
            .join(F.broadcast(fences.select(*KEYS, "low_fence", "high_fence")), KEYS)
            .groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("n_values"), F.count_if(outside).cast("bigint").alias("n_outliers"))
        )
        return fences.join(counted, KEYS, "left").select(
            *KEYS,
            "q1",
            "q3",
            "iqr",
            F.coalesce(F.col("n_outliers"), F.lit(0).cast("bigint")).alias("n_outliers"),
            F.when(F.col("n_values") > 0, F.col("n_outliers") * 100.0 / F.col("n_values"))
            .otherwise(F.lit(0.0))
            .alias("outlier_pct"),
        )

    def advice(self, outliers: DataFrame) -> DataFrame:
        gaps = _with_null_pct(self.summary).where(F.col("n_null") > 0)
        return gaps.join(outliers, KEYS, "left").select(
            *KEYS,
            "data_type",
            "n_null",
            "null_pct",
            _strategy(F.col("numeric"), F.col("text"), F.col("outlier_pct")).alias("strategy"),
        )


def _by_table(pairs) -> dict[str, list[str]]:
    grouped: dict[str, list[str]] = {}
    for table_name, column_name in sorted(pairs):
        grouped.setdefault(table_name, []).append(column_name)
    return grouped


def _numeric_only(tables: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """The numeric columns of the tables that have any; all tables as they are if none has."""
    fields = {name: [_ident(f.name) for f in _numeric_fields(df)] for name, df in tables.items()}
    return {name: tables[name].select(*columns) for name, columns in fields.items() if columns} or tables


def profile_quartiles(tables: Mapping[str, DataFrame], exact: bool = True) -> DataFrame:
    """q1, q3 and iqr of every numeric column with a gap; NULL without any value."""
    return _Profiler(_numeric_only(tables), exact).outliers().select(*KEYS, "q1", "q3", "iqr")


def profile_outliers(tables: Mapping[str, DataFrame], exact: bool = True) -> DataFrame:
    """Values strictly outside the 1.5 IQR fences per numeric column with a gap.

    The approximate variant also returns the q1 and q3 its counts used.
    """
    rows = _Profiler(_numeric_only(tables), exact).outliers()
    if exact:
        return rows.select(*KEYS, "n_outliers", "outlier_pct")
    return rows.select(*KEYS, "q1", "q3", "n_outliers", "outlier_pct")


def _strategy(numeric: Column, text: Column, outlier_pct: Column) -> Column:
    return (
        F.when(numeric & (F.coalesce(outlier_pct, F.lit(0.0)) > MEDIAN_OUTLIER_PCT), F.lit("median"))
        .when(numeric, F.lit("mean"))
        .when(text, F.lit("mode"))
        .otherwise(F.lit("contextual"))
    )


def imputation_advice(tables: Mapping[str, DataFrame], exact: bool = True) -> DataFrame:
    """How to fill each column with gaps: median, mean, mode or contextual.

    Numeric columns with more than 5% outliers get the median, other
    numeric columns the mean, text columns the most frequent value, and
    any other type a contextual rule. Advice only: nothing is changed.
    """
    profiler = _Profiler(tables, exact)
    return profiler.advice(profiler.outliers())


def describe_numeric(tables: Mapping[str, DataFrame], exact: bool = True) -> DataFrame:
    """count, mean, std, min, p25, p50, p75 and max of every numeric column."""
    tables = _numeric_only(tables)
    summary = column_summary(tables)
    numeric = summary.where("numeric")
    columns = _by_table({(t, f.name) for t, df in tables.items() for f in _numeric_fields(df)})
    percentiles = percentile_table(numeric_cells(tables, columns), KEYS, "num", DESCRIBE_PROBS, exact=exact)
    return numeric.join(percentiles, KEYS, "left").select(
        *KEYS, "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def value_frequencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Occurrences of each non-NULL text value per text column: table_name, column_name, value, freq."""
    return text_cells(tables).groupBy(*KEYS, F.col("text").alias("value")).agg(F.count(F.lit(1)).alias("freq"))


def _most_frequent(frequencies: DataFrame) -> DataFrame:
    # min of (-freq, value) is the largest frequency, then the smallest value.
    return frequencies.groupBy(*KEYS).agg(
        F.sum("freq").alias("count"),
        F.count(F.lit(1)).alias("n_unique"),
        F.min(F.struct((-F.col("freq")).alias("neg_freq"), F.col("value").alias("value"))).alias("best"),
    )


def describe_categorical(tables: Mapping[str, DataFrame]) -> DataFrame:
    """count, n_unique, top and freq of every text column.

    ``top`` is the most frequent value, ties going to the smallest value in
    code-point order.
    """
    spark = next(iter(tables.values())).sparkSession
    # Text columns of the non-empty tables, from the schemas: one row per column.
    names = [(name, f.name) for name, df in tables.items() if not df.isEmpty() for f in _text_fields(df)]
    text_columns = spark.createDataFrame(names, "table_name string, column_name string")
    counted = text_columns.join(_most_frequent(value_frequencies(tables)), KEYS, "left")
    return counted.select(
        *KEYS,
        F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count"),
        F.coalesce(F.col("n_unique"), F.lit(0).cast("bigint")).alias("n_unique"),
        F.col("best.value").alias("top"),
        (-F.col("best.neg_freq")).alias("freq"),
    )


def profile_dataset(tables: Mapping[str, DataFrame], exact: bool = True) -> DataFrame:
    """Everything above, one row per (table, column) of every non-empty table.

    Passes per table, whatever its width: one summary aggregate, one
    percentile computation over all numeric columns, one outlier count
    over the numeric columns with gaps, one frequency count over the text
    columns.
    """
    profiler = _Profiler(tables, exact)
    percentiles = profiler.percentiles(profiler.all_numeric, DESCRIBE_PROBS)
    outliers = profiler.outliers(percentiles)
    frequencies = _most_frequent(value_frequencies(tables)).drop("count")
    joined = (
        _with_null_pct(profiler.summary)
        .join(outliers, KEYS, "left")
        .join(percentiles, KEYS, "left")
        .join(frequencies, KEYS, "left")
    )
    numeric = F.col("numeric")
    text = F.col("text")

    def numeric_only(name: str) -> Column:
        return F.when(numeric, F.col(name)).alias(name)

    return joined.select(
        "table_name",
        "position",
        "column_name",
        "data_type",
        "n_non_null",
        "n_null",
        "null_pct",
        "q1",
        "q3",
        "iqr",
        "n_outliers",
        "outlier_pct",
        F.when(F.col("n_null") > 0, _strategy(numeric, text, F.col("outlier_pct"))).alias("strategy"),
        F.when(numeric, F.col("count")).when(text, F.col("n_non_null")).alias("count"),
        numeric_only("mean"),
        numeric_only("std"),
        numeric_only("min"),
        numeric_only("p25"),
        numeric_only("p50"),
        numeric_only("p75"),
        numeric_only("max"),
        F.when(text, F.coalesce(F.col("n_unique"), F.lit(0).cast("bigint"))).alias("n_unique"),
        F.when(text, F.col("best.value")).alias("top"),
        F.when(text, -F.col("best.neg_freq")).alias("freq"),
    ).orderBy("table_name", "position")


def profile_fact(fact: DataFrame) -> DataFrame:
    """Per fact column: position, column_name, data_type, n_null, null_pct."""
    summary = _table_summary("fact", fact)
    return _with_null_pct(summary).select("position", "column_name", "data_type", "n_null", "null_pct")
