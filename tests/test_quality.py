"""Quality checks against their reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from tallyhouse import jobs
from tallyhouse.operators import quality_sql, quality_suite
from tallyhouse.sources.tables import read_source
from tests.conftest import assert_matches_sql, data_root, spark_rows

NAMES = [
    "dq_row_counts",
    "dq_duplicate_customer_emails",
    "dq_duplicate_employee_emails",
    "dq_orders_without_customer",
    "dq_orders_without_employee",
    "dq_orders_without_branch",
    "dq_details_without_order",
    "dq_details_without_product",
    "dq_orders_before_registration",
    "dq_employee_branch_mismatch",
    "dq_orders_without_details",
    "dq_duplicate_order_products",
    "dq_invalid_line_values",
    "dq_invalid_product_values",
    "dq_products_per_order",
    "dq_order_date_range",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, scale, name):
    root = data_root(scale)
    sql = getattr(quality_sql, name.upper() + "_SQL")
    assert_matches_sql(getattr(jobs, name)(spark, root), root, sql)


def test_run_reads_each_table_once(spark, sf001):
    plan = quality_suite.run_quality_checks(read_source(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 6 and "ReusedExchange" not in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_matches_single_checks(spark, scale):
    """The one-job suite reports exactly what the single checks find."""
    sf001 = data_root(scale)
    counts = dict(spark_rows(jobs.run_quality_checks(spark, sf001)))
    assert len(counts) == 17

    def first(name):
        return spark_rows(getattr(jobs, name)(spark, sf001))[0]

    expected = {
        "duplicate_customer_emails": len(spark_rows(jobs.dq_duplicate_customer_emails(spark, sf001))),
        "duplicate_employee_emails": len(spark_rows(jobs.dq_duplicate_employee_emails(spark, sf001))),
        "orders_without_customer": first("dq_orders_without_customer")[0],
        "orders_without_employee": first("dq_orders_without_employee")[0],
        "orders_without_branch": first("dq_orders_without_branch")[0],
        "details_without_order": first("dq_details_without_order")[0],
        "details_without_product": first("dq_details_without_product")[0],
        "orders_before_registration": first("dq_orders_before_registration")[0],
        "employee_branch_mismatch": first("dq_employee_branch_mismatch")[0],
        "orders_without_details": first("dq_orders_without_details")[0],
        "duplicate_order_products": len(spark_rows(jobs.dq_duplicate_order_products(spark, sf001))),
    }
    lines = first("dq_invalid_line_values")
    products = first("dq_invalid_product_values")
    expected.update(zip(["invalid_quantity_rows", "invalid_price_rows", "invalid_discount_rows"], lines))
    expected.update(zip(["invalid_product_prices", "invalid_product_costs", "invalid_stock_quantities"], products))
    assert counts == expected
    assert counts["orders_without_customer"] > 0 and counts["duplicate_order_products"] > 0
