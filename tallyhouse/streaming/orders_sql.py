"""Reference SQL for the final state of the order streams, written for DuckDB over the raw tables
registered as views under their own names."""

from __future__ import annotations

STREAM_ORDER_LINE_INGEST_SQL = """
SELECT DISTINCT d.order_detail_id, d.order_id, d.product_id, d.quantity, d.unit_price, d.discount_percent,
       o.customer_id, o.employee_id, o.branch_id, o.order_date, o.order_status
FROM order_details d JOIN (SELECT DISTINCT * FROM order_headers) o USING (order_id)
"""

STREAM_DAILY_COMPLETED_SALES_SQL = """
WITH l AS (
  SELECT DISTINCT d.*, CAST(o.order_date AS DATE) AS sales_date
  FROM order_details d JOIN (SELECT DISTINCT * FROM order_headers) o USING (order_id)
  WHERE o.order_status = 'Completed'
),
a AS (
  SELECT sales_date, count(DISTINCT order_id) AS orders, sum(quantity) AS units,
         sum(CAST(l.quantity AS HUGEINT) * CAST(l.unit_price * 100 AS HUGEINT) * (10000 - CAST(l.discount_percent * 100 AS HUGEINT))) AS net_u,
         sum(CAST(l.quantity AS HUGEINT) * CAST(l.unit_price * 100 AS HUGEINT) * (10000 - CAST(l.discount_percent * 100 AS HUGEINT))
             - CAST(l.quantity AS HUGEINT) * CAST(p.unit_cost * 100 AS HUGEINT) * 10000) AS profit_u
  FROM l JOIN products p USING (product_id) GROUP BY sales_date
)
SELECT sales_date, CAST(orders AS BIGINT) AS completed_orders, CAST(units AS BIGINT) AS units_sold,
       CAST(CAST(sign(net_u) * ((abs(net_u) + 5000) // 10000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS net_sales,
       CAST(CAST(sign(profit_u) * ((abs(profit_u) + 5000) // 10000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS profit
FROM a ORDER BY sales_date
"""
