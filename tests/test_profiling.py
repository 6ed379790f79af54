"""Profiles of the raw exports against brute-force pandas versions."""

from __future__ import annotations

import pytest

from souk.plans import jobs
from tests import brute
from tests.compare import assert_same_rows

CASES = [
    "profile_columns",
    "profile_quartiles",
    "profile_outliers",
    "imputation_advice",
    "describe_numeric",
    "describe_categorical",
    "profile_dataset",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder_fixture", ["medium_dir", "odd_dir"])
def test_profile_matches_brute_force(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    expected = getattr(brute, name)(brute.load(folder))
    assert_same_rows(getattr(jobs, name)(spark, folder), expected, rel=1e-9)
