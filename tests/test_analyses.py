"""Business analyses against their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from tallyhouse import jobs
from tallyhouse.operators import analyses_sql
from tests.conftest import assert_matches_sql

CASES = [
    ("overall_kpis", analyses_sql.OVERALL_KPIS_SQL, False),
    ("order_status_distribution", analyses_sql.ORDER_STATUS_DISTRIBUTION_SQL, False),
    ("monthly_sales_trend", analyses_sql.MONTHLY_SALES_TREND_SQL, True),
    ("category_performance", analyses_sql.CATEGORY_PERFORMANCE_SQL, False),
    ("top_products", analyses_sql.TOP_PRODUCTS_SQL, True),
    ("product_rank_by_units", analyses_sql.PRODUCT_RANK_BY_UNITS_SQL, False),
    ("branch_performance", analyses_sql.BRANCH_PERFORMANCE_SQL, False),
    ("employee_performance", analyses_sql.EMPLOYEE_PERFORMANCE_SQL, False),
    ("sales_by_customer_city", analyses_sql.SALES_BY_CUSTOMER_CITY_SQL, False),
    ("top_customers", analyses_sql.TOP_CUSTOMERS_SQL, True),
    ("average_order_value", analyses_sql.AVERAGE_ORDER_VALUE_SQL, False),
    ("discount_analysis", analyses_sql.DISCOUNT_ANALYSIS_SQL, True),
    ("sales_by_weekday", analyses_sql.SALES_BY_WEEKDAY_SQL, True),
    ("sales_by_hour", analyses_sql.SALES_BY_HOUR_SQL, True),
    ("inventory_status", analyses_sql.INVENTORY_STATUS_SQL, False),
    ("cancel_return_rates", analyses_sql.CANCEL_RETURN_RATES_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql, ordered):
    from tests.conftest import data_root

    root = data_root(scale)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, sql, ordered=ordered)
