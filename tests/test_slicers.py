"""Stored slicer totals and buyer summaries against reference SQL and today's reports."""

from __future__ import annotations

import pytest

from tallyhouse import jobs
from tallyhouse.operators import slicers_sql
from tests.conftest import assert_matches_sql, data_root, duck_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_totals_match_reference_sql(spark, scale):
    root = data_root(scale)
    assert_matches_sql(jobs.sales_slicer_totals(spark, root), root, slicers_sql.SALES_SLICER_TOTALS_SQL)


def test_buyers_are_estimated_from_summaries(spark, sf001):
    exact = {r[:3]: r[3] for r in duck_rows(sf001, slicers_sql.EXACT_BUYERS_SQL)}
    got = {tuple(r)[:3]: r["buyers"] for r in jobs.estimate_buyers_by_slice(spark, sf001).collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
