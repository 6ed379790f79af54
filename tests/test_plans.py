"""Shapes of the physical plans: what runs where, and what is read."""

from __future__ import annotations

import contextlib
import io

import pytest

from souk.operators import metrics
from souk.plans import jobs, run, transform


def physical_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def fact(spark, folder):
    return transform.build_fact(run.load_parquet_exports(spark, folder))


@pytest.mark.parametrize(
    "name",
    ["fact_order_items", "monthly_revenue", "top_categories", "delivery_metrics", "reviews_monthly", "dim_customers",
     "profile_columns", "describe_categorical", "date_parse_rejects", "duplicate_row_report"],
)
def test_no_python_in_the_plan(spark, medium_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, medium_dir))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert operator not in plan


def test_top_k_is_bounded_not_a_global_sort(spark, medium_dir):
    plan = physical_plan(metrics.top_categories(fact(spark, medium_dir)))
    assert "TakeOrderedAndProject" in plan
    assert "Sort " not in plan.split("\n\n")[0]


def test_lookup_is_broadcast_and_items_scan_is_pruned(spark, medium_dir):
    plan = physical_plan(metrics.monthly_revenue(fact(spark, medium_dir)))
    assert "BroadcastHashJoin" in plan
    items_scan = next(block for block in plan.split("\n\n") if "order_items.parquet" in block)
    assert "ReadSchema: struct<order_id:string,product_id:string,price:double,freight_value:double>" in items_scan


def test_metrics_aggregate_map_side(spark, medium_dir):
    plan = physical_plan(metrics.delivery_metrics(run.load_parquet_exports(spark, medium_dir)["order_headers"]))
    assert "partial_avg" in plan
