"""Measures and report datasets against reference SQL, and slicer behaviour."""

from __future__ import annotations

import pytest

from tallyhouse import jobs
from tallyhouse.operators.warehouse import build_warehouse
ORDERED = {"report_monthly_net_sales", "report_top_products", "report_top_customers", "report_top_employees"}


def test_only_completed_orders_are_read(spark, sf0001):
    plan = jobs.report_top_products(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(order_status,Completed)" in plan
