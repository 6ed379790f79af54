"""Helpers that compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from souk.tables import ALL_TABLES


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "tolist") and not isinstance(value, str):
        plain = value.tolist()
        return tuple(plain) if isinstance(plain, list) else _normal(plain)
    if isinstance(value, list):
        return tuple(value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, repr(type(v)) if v is not None else "", v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9) -> None:
    """Same columns, same number of rows, equal values (doubles within ``rel``)."""
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    left, right = _rows(actual), _rows(expected)
    assert len(left) == len(right), (len(left), len(right))
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for a_row, e_row in zip(left, right):
        assert all(_close(a, e, rel) for a, e in zip(a_row, e_row)), (a_row, e_row)
