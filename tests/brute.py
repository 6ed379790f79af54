"""Brute-force pandas versions of the profiling statistics, for comparison."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from souk.tables import ALL_TABLES

NUMERIC_KINDS = {"int64": "bigint", "float64": "double", "Int64": "bigint", "Float64": "double"}


ARROW_KINDS = {"int64": "bigint", "double": "double", "string": "string", "large_string": "string"}


def load(folder: str) -> dict[str, pd.DataFrame]:
    tables = {}
    for name in ALL_TABLES:
        arrow = pq.read_table(os.path.join(folder, f"{name}.parquet"))
        df = arrow.to_pandas()
        for field in arrow.schema:
            df[field.name].attrs["kind"] = ARROW_KINDS[str(field.type)]
        df.attrs["kinds"] = {field.name: ARROW_KINDS[str(field.type)] for field in arrow.schema}
        tables[name] = df
    return tables


def type_of(series: pd.Series) -> str:
    return series.attrs.get("kind") or NUMERIC_KINDS.get(str(series.dtype), "string")


def numeric_values(series: pd.Series) -> np.ndarray:
    values = pd.to_numeric(series, errors="coerce").astype("float64").to_numpy()
    return np.sort(values[~np.isnan(values)])


def interpolated(values: np.ndarray, p: float):
    if len(values) == 0:
        return None
    position = p * (len(values) - 1)
    low = int(np.floor(position))
    high = min(low + 1, len(values) - 1)
    fraction = position - low
    return float(values[low]) if fraction == 0 else float(values[low] + (values[high] - values[low]) * fraction)


def column_rows(tables: dict[str, pd.DataFrame]):
    for table_name, df in tables.items():
        if len(df) == 0:
            continue
        for position, column in enumerate(df.columns):
            series = df[column]
            series.attrs["kind"] = df.attrs["kinds"][column]
            yield table_name, position, column, series


def profile_columns(tables) -> pd.DataFrame:
    rows = [(t, p, c, int(s.notna().sum()), type_of(s)) for t, p, c, s in column_rows(tables)]
    return pd.DataFrame(rows, columns=["table_name", "position", "column_name", "n_non_null", "data_type"])


def quartile_rows(tables):
    for t, _, c, s in column_rows(tables):
        kind = type_of(s)
        n_null = int(s.isna().sum())
        if kind == "string" or n_null == 0:
            continue
        values = numeric_values(s)
        q1, q3 = interpolated(values, 0.25), interpolated(values, 0.75)
        iqr = None if q1 is None else q3 - q1
        if q1 is None:
            n_out, pct = 0, 0.0
        else:
            outside = (values < q1 - 1.5 * iqr) | (values > q3 + 1.5 * iqr)
            n_out = int(outside.sum())
            pct = 100.0 * n_out / len(values)
        yield t, c, kind, n_null, q1, q3, iqr, n_out, pct


def profile_quartiles(tables) -> pd.DataFrame:
    rows = [(t, c, q1, q3, iqr) for t, c, _, _, q1, q3, iqr, _, _ in quartile_rows(tables)]
    return pd.DataFrame(rows, columns=["table_name", "column_name", "q1", "q3", "iqr"])


def profile_outliers(tables) -> pd.DataFrame:
    rows = [(t, c, n, pct) for t, c, _, _, _, _, _, n, pct in quartile_rows(tables)]
    return pd.DataFrame(rows, columns=["table_name", "column_name", "n_outliers", "outlier_pct"])


def imputation_advice(tables) -> pd.DataFrame:
    outliers = {(t, c): pct for t, c, _, _, _, _, _, _, pct in quartile_rows(tables)}
    rows = []
    for t, _, c, s in column_rows(tables):
        n_null = int(s.isna().sum())
        if n_null == 0:
            continue
        kind = type_of(s)
        if kind == "string":
            strategy = "mode"
        else:
            strategy = "median" if outliers[(t, c)] > 5 else "mean"
        rows.append((t, c, kind, n_null, 100.0 * n_null / len(s), strategy))
    return pd.DataFrame(rows, columns=["table_name", "column_name", "data_type", "n_null", "null_pct", "strategy"])


def describe_numeric(tables) -> pd.DataFrame:
    rows = []
    for t, _, c, s in column_rows(tables):
        if type_of(s) == "string":
            continue
        values = numeric_values(s)
        n = len(values)
        rows.append(
            (
                t,
                c,
                n,
                float(values.mean()) if n else None,
                float(values.std(ddof=1)) if n >= 2 else None,
                float(values.min()) if n else None,
                interpolated(values, 0.25),
                interpolated(values, 0.5),
                interpolated(values, 0.75),
                float(values.max()) if n else None,
            )
        )
    return pd.DataFrame(
        rows, columns=["table_name", "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    )


def describe_categorical(tables) -> pd.DataFrame:
    rows = []
    for t, _, c, s in column_rows(tables):
        if type_of(s) != "string":
            continue
        values = s.dropna()
        if len(values) == 0:
            rows.append((t, c, 0, 0, None, None))
            continue
        counts = values.value_counts()
        best = max(counts.values)
        top = min((v for v, n in counts.items() if n == best), key=lambda v: v.encode("utf-8"))
        rows.append((t, c, len(values), len(counts), top, int(best)))
    return pd.DataFrame(rows, columns=["table_name", "column_name", "count", "n_unique", "top", "freq"])


def profile_dataset(tables) -> pd.DataFrame:
    """Every statistic per column of every non-empty table, in table and position order."""
    quartiles = {(t, c): (q1, q3, iqr, n, pct) for t, c, _, _, q1, q3, iqr, n, pct in quartile_rows(tables)}
    numeric = {(r.table_name, r.column_name): r for r in describe_numeric(tables).itertuples(index=False)}
    text = {(r.table_name, r.column_name): r for r in describe_categorical(tables).itertuples(index=False)}
    advice = {(r.table_name, r.column_name): r.strategy for r in imputation_advice(tables).itertuples(index=False)}
    rows = []
    for t, p, c, s in column_rows(tables):
        kind = type_of(s)
        n_null = int(s.isna().sum())
        q = quartiles.get((t, c), (None,) * 5)
        num = numeric.get((t, c))
        txt = text.get((t, c))
        rows.append(
            (
                t, p, c, kind, int(s.notna().sum()), n_null, 100.0 * n_null / len(s),
                *q,
                advice.get((t, c)),
                num[2] if num else (txt[2] if txt else None),
                *(tuple(num[3:]) if num else (None,) * 7),
                txt[3] if txt else None,
                txt[4] if txt else None,
                txt[5] if txt else None,
            )
        )
    columns = [
        "table_name", "position", "column_name", "data_type", "n_non_null", "n_null", "null_pct", "q1", "q3", "iqr",
        "n_outliers", "outlier_pct", "strategy", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
        "n_unique", "top", "freq",
    ]
    return pd.DataFrame(rows, columns=columns).sort_values(["table_name", "position"], kind="stable")
