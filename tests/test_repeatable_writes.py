"""Tables can be replaced over whatever an earlier run has left."""

from __future__ import annotations

import os

import pytest

from souk.functions.dates import parse_timestamp
from souk.plans import jobs
from souk.sources.warehouse import replace_table


def test_replace_over_a_leftover_folder_and_again(spark, scratch_dir):
    left = os.path.join(scratch_dir, "warehouse", "leftover_table")
    spark.range(5).write.parquet(left)
    for n in (3, 2):
        replace_table(spark.range(n), "leftover_table")
        assert spark.read.table("leftover_table").count() == n


@pytest.mark.parametrize("job", [jobs.monthly_revenue, jobs.top_categories, jobs.dim_sellers])
def test_job_returns_what_it_publishes(spark, small_dir, job):
    rows = job(spark, small_dir).collect()
    assert rows
    assert sorted(map(str, spark.read.table(job.__name__).collect())) == sorted(map(str, rows))


def test_published_results_match_their_tables(spark, small_dir):
    for _ in range(2):
        report = jobs.reconcile_exports(spark, small_dir).collect()
        assert all((r.n_missing, r.n_extra) == (0, 0) for r in report)


def test_a_final_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2021-03-04\n",), ("2021-03-04",)], "s string")
    assert [r[0] is None for r in df.select(parse_timestamp(df.s)).collect()] == [True, False]
