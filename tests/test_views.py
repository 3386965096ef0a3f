"""Reporting views against their reference SQL, and totals that must agree across views."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators import views_sql
from tests.conftest import assert_matches_sql, data_root

NAMES = ["vw_sales_details", "vw_order_summary", "vw_product_performance", "vw_inventory_status", "view_row_counts"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, scale, name):
    root = data_root(scale)
    sql = getattr(views_sql, name.upper() + "_SQL")
    assert_matches_sql(getattr(jobs, name)(spark, root), root, sql)


def test_order_summary_totals_equal_details(spark, sf001):
    details = jobs.vw_sales_details(spark, sf001).agg(F.sum("net_sales"), F.count(F.lit(1))).first()
    summary = jobs.vw_order_summary(spark, sf001).agg(F.sum("net_sales"), F.sum("product_lines")).first()
    assert details[0] == summary[0]
    assert details[1] == summary[1]
