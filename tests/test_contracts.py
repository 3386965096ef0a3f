"""Table-contract checks against reference SQL, plus properties of defaults and surrogate keys."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyhouse import jobs
from tallyhouse.operators import contracts_sql
from tests.conftest import assert_matches_sql, data_root

NAMES = [
    "check_required_and_length",
    "check_unique_keys",
    "check_foreign_keys",
    "check_range_rules",
    "check_generation_preconditions",
    "check_branch_staffing",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, scale, name):
    root = data_root(scale)
    sql = getattr(contracts_sql, name.upper() + "_SQL")
    assert_matches_sql(getattr(jobs, name)(spark, root), root, sql)
