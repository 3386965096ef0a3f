"""Jobs with deterministic results against their reference SQL, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from tallyhouse import jobs
from tallyhouse.operators import generate_sql, views_sql, warehouse_sql
from tallyhouse.plans import ingest_sql, layouts_sql
from tallyhouse.streaming import orders_sql
from tests.conftest import assert_matches_sql, data_root

CASES = [
    ("generate_customers", generate_sql.GENERATE_CUSTOMERS_SQL),
    ("generation_summary", generate_sql.GENERATION_SUMMARY_SQL),
    ("load_summary", warehouse_sql.LOAD_SUMMARY_SQL),
    ("reconcile_load", warehouse_sql.RECONCILE_LOAD_SQL),
    ("load_warehouse", ingest_sql.LOAD_WAREHOUSE_SQL),
    ("materialize_reporting_views", views_sql.MATERIALIZE_REPORTING_VIEWS_SQL),
    ("write_orders_partitioned", layouts_sql.WRITE_ORDERS_PARTITIONED_SQL),
    ("write_lines_bucketed_by_order", layouts_sql.WRITE_LINES_BUCKETED_BY_ORDER_SQL),
    ("write_clustered_copies", layouts_sql.WRITE_CLUSTERED_COPIES_SQL),
    ("stream_order_line_ingest", orders_sql.STREAM_ORDER_LINE_INGEST_SQL),
    ("stream_daily_completed_sales", orders_sql.STREAM_DAILY_COMPLETED_SALES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    root = data_root(scale)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, sql)
