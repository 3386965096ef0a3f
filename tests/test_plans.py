"""Physical-plan properties of every read-only job, and independence from the partition count."""

from __future__ import annotations

import re

import pytest

from tallyhouse import jobs
from tests.conftest import assert_same_rows, spark_rows

READ_ONLY = [
    "overall_kpis", "order_status_distribution", "monthly_sales_trend", "category_performance", "top_products",
    "product_rank_by_units", "branch_performance", "employee_performance", "sales_by_customer_city", "top_customers",
    "average_order_value", "discount_analysis", "sales_by_weekday", "sales_by_hour", "inventory_status",
    "cancel_return_rates", "dq_row_counts", "dq_duplicate_customer_emails", "dq_orders_without_customer",
    "dq_details_without_product", "dq_orders_before_registration", "dq_employee_branch_mismatch",
    "dq_orders_without_details", "dq_duplicate_order_products", "dq_invalid_line_values", "dq_products_per_order",
    "vw_sales_details", "vw_order_summary", "vw_product_performance", "view_row_counts",
    "check_required_and_length", "check_unique_keys", "check_foreign_keys", "check_range_rules",
    "check_branch_staffing", "assign_surrogate_keys", "load_fact_sales", "sales_measures",
    "report_product_details", "report_top_customers", "approx_monthly_buyers", "approx_order_value_quantiles",
    "generation_summary",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_udf_and_no_pair_explosion(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_status_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.overall_kpis(spark, sf0001))
    assert "EqualTo(order_status,Completed)" in plan and "PushedFilters" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.sales_by_hour(spark, sf0001))
    headers_scan = [line for line in plan.splitlines() if "order_headers" in line and "ReadSchema" in line]
    assert headers_scan and all("employee_id" not in line and "branch_id" not in line for line in headers_scan)


@pytest.mark.parametrize("name", ["overall_kpis", "category_performance", "product_rank_by_units", "assign_surrogate_keys", "vw_order_summary"])
def test_results_do_not_depend_on_partition_count(spark, sf0001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(getattr(jobs, name)(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = spark_rows(getattr(jobs, name)(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many)
