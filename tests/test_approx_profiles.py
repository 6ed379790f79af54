"""Approximate profiles: bounded rank error, exact recounts, bounded distinct-count error."""

from __future__ import annotations

import numpy as np
import pytest

from souk.plans import jobs
from tests import brute


def _values(tables, table_name, column_name):
    return brute.numeric_values(tables[table_name][column_name])


def _rank_ok(values: np.ndarray, returned: float, p: float) -> bool:
    """Some position of ``returned`` among the sorted values lies within 1% of n of p * (n - 1)."""
    n = len(values)
    low = np.searchsorted(values, returned, side="left")
    high = np.searchsorted(values, returned, side="right")
    # A value between two neighbours sits between their positions.
    first, last = (low, high - 1) if high > low else (low - 1, low)
    target = p * (n - 1)
    nearest = min(max(target, first), last)
    return abs(nearest - target) <= 0.01 * n


@pytest.mark.parametrize("folder_fixture", ["medium_dir", "odd_dir"])
def test_approx_quartiles_and_outliers(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    tables = brute.load(folder)
    quartiles = jobs.approx_profile_quartiles(spark, folder).collect()
    assert {(r.table_name, r.column_name) for r in quartiles} == {
        (t, c) for t, c in brute.profile_quartiles(tables)[["table_name", "column_name"]].itertuples(index=False)
    }
    for r in quartiles:
        values = _values(tables, r.table_name, r.column_name)
        if len(values) == 0:
            assert r.q1 is None and r.q3 is None
            continue
        assert _rank_ok(values, r.q1, 0.25) and _rank_ok(values, r.q3, 0.75)
        assert r.iqr == pytest.approx(r.q3 - r.q1)
    for r in jobs.approx_profile_outliers(spark, folder).collect():
        values = _values(tables, r.table_name, r.column_name)
        if len(values) == 0:
            assert (r.n_outliers, r.outlier_pct) == (0, 0.0)
            continue
        iqr = r.q3 - r.q1
        expected = int(((values < r.q1 - 1.5 * iqr) | (values > r.q3 + 1.5 * iqr)).sum())
        assert r.n_outliers == expected
        assert r.outlier_pct == pytest.approx(100.0 * expected / len(values))


def test_approx_describe(spark, medium_dir):
    tables = brute.load(medium_dir)
    exact_text = {(r.table_name, r.column_name): r for r in brute.describe_categorical(tables).itertuples(index=False)}
    rows = jobs.approx_describe_categorical(spark, medium_dir).collect()
    assert len(rows) == len(exact_text)
    close = 0
    for r in rows:
        e = exact_text[(r.table_name, r.column_name)]
        assert (r["count"], r.top, r.freq) == (e[2], e[4], e[5])
        assert r.n_unique <= r["count"]
        close += abs(r.n_unique - e[3]) <= 0.05 * e[3]
    assert close >= 0.95 * len(rows)
    for r in jobs.approx_describe_numeric(spark, medium_dir).collect():
        values = _values(tables, r.table_name, r.column_name)
        for p, returned in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(values, returned, p)
