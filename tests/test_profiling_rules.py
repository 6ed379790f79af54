"""Profiling and quantile edge cases on small rows built here (values are made up)."""

from __future__ import annotations

import numpy as np
import pytest

from souk.operators import profiling
from souk.operators.quantiles import approx_percentiles, exact_percentiles


def _table(spark, values, kind="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"index bigint, x {kind}")


def test_quartiles_outliers_and_advice(spark):
    tables = {"t": _table(spark, [1.0, 2.0, 3.0, 10.0, None])}
    q = profiling.profile_quartiles(tables).first()
    assert (q.q1, q.q3, q.iqr) == (1.75, 4.75, 3.0)
    o = profiling.profile_outliers(tables).first()
    assert (o.n_outliers, o.outlier_pct) == (1, 25.0)
    a = profiling.imputation_advice(tables).first()
    assert (a.n_null, a.null_pct, a.strategy) == (1, 20.0, "median")


def test_exactly_five_percent_outliers_gives_mean(spark):
    tables = {"t": _table(spark, [1.0] * 19 + [100.0, None])}
    o = profiling.profile_outliers(tables).first()
    assert (o.n_outliers, o.outlier_pct) == (1, 5.0)
    assert profiling.imputation_advice(tables).first().strategy == "mean"


def test_all_missing_numeric_column(spark):
    tables = {"t": _table(spark, [None, float("nan")])}
    q = profiling.profile_quartiles(tables).first()
    assert (q.q1, q.q3, q.iqr) == (None, None, None)
    o = profiling.profile_outliers(tables).first()
    assert (o.n_outliers, o.outlier_pct) == (0, 0.0)
    assert profiling.imputation_advice(tables).first().strategy == "mean"


def test_no_gap_no_advice(spark):
    tables = {"t": _table(spark, [1.0, 2.0, 3.0, 10.0])}
    assert profiling.imputation_advice(tables).count() == 0
    assert profiling.profile_quartiles(tables).count() == 0


def test_describe_single_value_and_text_ties(spark):
    tables = {"t": spark.createDataFrame([(0, 5.0, "b"), (1, None, "a"), (2, None, "b"), (3, None, "a"), (4, None, None)], "index bigint, x double, s string")}
    numeric = {r.column_name: r for r in profiling.describe_numeric(tables).collect()}
    assert numeric["x"]["count"] == 1 and numeric["x"]["std"] is None and numeric["x"]["p50"] == 5.0
    text = profiling.describe_categorical(tables).first()
    assert (text["count"], text.n_unique, text.top, text.freq) == (4, 2, "a", 2)


def test_empty_tables_are_skipped(spark):
    tables = {"full": _table(spark, [1.0, None]), "empty": _table(spark, []).limit(0)}
    assert {r.table_name for r in profiling.profile_shape(tables).collect()} == {"full"}
    assert {r.table_name for r in profiling.profile_columns(tables).collect()} == {"full"}
    assert {r.table_name for r in profiling.profile_type_counts(tables).collect()} == {"full"}
    rows = profiling.profile_dataset(tables).collect()
    assert [(r.table_name, r.column_name) for r in rows] == [("full", "index"), ("full", "x")]


def test_text_missing_is_only_null(spark):
    tables = {"t": spark.createDataFrame([(0, ""), (1, "N/A"), (2, None)], "index bigint, s string")}
    n = profiling.profile_nulls(tables).first()
    assert (n.column_name, n.n_null) == ("s", 1)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_exact_percentiles_match_numpy_on_many_groups(spark, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for group in range(5):
        size = int(rng.integers(1, 400))
        values = rng.integers(-50, 50, size) * rng.choice([0.5, 1.0, 3.25])
        rows += [(f"g{group}", float(v)) for v in values]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = (0.0, 0.25, 0.5, 0.75, 1.0)
    result = exact_percentiles(df, ["g"], "v", probs, partitions=7)
    got = {(r.g, r.prob): r.percentile for r in result.collect()}
    for group in {g for g, _ in rows}:
        values = np.array([v for g, v in rows if g == group])
        for p in probs:
            assert got[(group, p)] == pytest.approx(float(np.quantile(values, p)), rel=1e-12, abs=1e-12)


def test_approx_percentiles_stay_within_rank_bound(spark):
    values = [float(v) for v in range(10_000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    got = {r.prob: r.percentile for r in approx_percentiles(df, ["g"], "v", (0.25, 0.75)).collect()}
    for p, value in got.items():
        assert abs(value - p * (len(values) - 1)) <= 0.01 * len(values)


def test_shape_and_type_counts(spark):
    tables = {
        "a": spark.createDataFrame([(1, 2, "x"), (3, None, "y")], "i bigint, j bigint, s string"),
        "none": spark.createDataFrame([], "i bigint"),
    }
    assert [tuple(r) for r in profiling.profile_shape(tables).collect()] == [("a", 2, 3)]
    counts = profiling.profile_type_counts(tables)
    assert sorted(tuple(r) for r in counts.collect()) == [("a", "bigint", 2), ("a", "string", 1)]


def test_type_counts_read_no_column(spark, medium_dir):
    plan = profiling.profile_type_counts({"orders": spark.read.parquet(f"{medium_dir}/order_headers.parquet")})
    assert "ReadSchema: struct<>" in plan._jdf.queryExecution().toString()
