"""Every job that has reference SQL returns what that SQL returns, on two table sets."""

from __future__ import annotations

import pytest

from souk.plans import jobs
from souk.plans.sql import reference_sql, sql_names
from tests.compare import assert_same_rows, duckdb_result

ORDERED = {"monthly_revenue", "delivery_metrics", "reviews_monthly", "top_categories", "monthly_revenue_dedup"}


@pytest.mark.parametrize("name", sql_names())
@pytest.mark.parametrize("folder_fixture", ["medium_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    job = getattr(jobs, name)
    expected = duckdb_result(folder, reference_sql(name))
    assert_same_rows(job(spark, folder), expected, ordered=name in ORDERED)
