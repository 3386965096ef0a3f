"""Reference SQL for what the storage layouts read back, written for DuckDB over the raw tables
registered as views under their own names."""

from __future__ import annotations

WRITE_ORDERS_PARTITIONED_SQL = """
SELECT DISTINCT order_id, customer_id, employee_id, branch_id, order_date, order_status,
       CAST(year(order_date) AS INTEGER) AS order_year
FROM order_headers
"""

WRITE_LINES_BUCKETED_BY_ORDER_SQL = """
SELECT DISTINCT d.order_detail_id, d.order_id, d.product_id, d.quantity, o.order_date, o.order_status
FROM order_details d JOIN (SELECT DISTINCT * FROM order_headers) o USING (order_id)
"""

WRITE_CLUSTERED_COPIES_SQL = """
WITH h AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM order_headers)),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM order_details))
SELECT 'order_headers__customer_id' AS copy_name, CAST(n AS BIGINT) AS total_rows FROM h
UNION ALL SELECT 'order_headers__employee_id', n FROM h
UNION ALL SELECT 'order_headers__branch_id', n FROM h
UNION ALL SELECT 'order_details__product_id', n FROM d
UNION ALL SELECT 'order_details__order_id', n FROM d
"""
