"""Reference SQL for the sales fact's content, written for DuckDB over the raw tables registered as
views under their own names. Surrogate keys and the load time are left out: their assignment is
the loader's choice."""

from __future__ import annotations

from tallyhouse.operators.views_sql import _C, _D, _P, _Q, _r

FACT_CONTENT_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_headers), d AS (SELECT DISTINCT * FROM order_details)
SELECT d.order_detail_id, d.order_id,
       date_trunc('second', o.order_date + INTERVAL 500 MILLISECOND) AS order_date_time,
       CAST(hour(o.order_date) AS TINYINT) AS order_hour, o.order_status, d.quantity, d.unit_price,
       p.unit_cost, d.discount_percent,
       {_r(f"{_Q} * {_P} * 10000")} AS gross_sales,
       {_r(f"{_Q} * {_P} * {_D}")} AS discount_amount,
       {_r(f"{_Q} * {_P} * (10000 - {_D})")} AS net_sales,
       {_r(f"{_Q} * {_C} * 10000")} AS total_cost,
       {_r(f"{_Q} * {_P} * (10000 - {_D}) - {_Q} * {_C} * 10000")} AS profit
FROM d
JOIN o ON o.order_id = d.order_id
JOIN customers cu ON cu.customer_id = o.customer_id
JOIN cities cc ON cc.city_id = cu.city_id
JOIN branches b ON b.branch_id = o.branch_id
JOIN cities bc ON bc.city_id = b.city_id
JOIN employees e ON e.employee_id = o.employee_id
JOIN branches eb ON eb.branch_id = e.branch_id
JOIN products p ON p.product_id = d.product_id
JOIN categories ca ON ca.category_id = p.category_id
"""

# Rows each first-load table holds: days between the first and last order date, entities whose
# lookup exists, and lines whose order, customer, cities, branch, employee and product all do.
_FIRST_LOAD_COUNTS = """
o AS (SELECT DISTINCT * FROM order_headers),
dc AS (SELECT DISTINCT cu.customer_id FROM customers cu JOIN cities c USING (city_id)),
dp AS (SELECT DISTINCT p.product_id FROM products p JOIN categories c USING (category_id)),
db AS (SELECT DISTINCT b.branch_id FROM branches b JOIN cities c USING (city_id)),
de AS (SELECT DISTINCT e.employee_id FROM employees e JOIN branches b USING (branch_id)),
f AS (
  SELECT DISTINCT d.order_detail_id FROM (SELECT DISTINCT * FROM order_details) d
  JOIN o USING (order_id) JOIN dc ON dc.customer_id = o.customer_id JOIN db ON db.branch_id = o.branch_id
  JOIN de ON de.employee_id = o.employee_id JOIN dp ON dp.product_id = d.product_id
)
"""

LOAD_SUMMARY_SQL = f"""
WITH {_FIRST_LOAD_COUNTS}
SELECT 'dim_date' AS table_name,
       CAST(date_diff('day', min(CAST(order_date AS DATE)), max(CAST(order_date AS DATE))) + 1 AS BIGINT) AS total_rows
FROM order_headers
UNION ALL SELECT 'dim_customer', count(*) FROM dc
UNION ALL SELECT 'dim_product', count(*) FROM dp
UNION ALL SELECT 'dim_branch', count(*) FROM db
UNION ALL SELECT 'dim_employee', count(*) FROM de
UNION ALL SELECT 'fact_sales', count(*) FROM f
"""

RECONCILE_LOAD_SQL = f"""
WITH {_FIRST_LOAD_COUNTS},
s AS (
  SELECT 'dim_customer' AS table_name, (SELECT count(DISTINCT customer_id) FROM customers) AS source_rows, (SELECT count(*) FROM dc) AS target_rows
  UNION ALL SELECT 'dim_product', (SELECT count(DISTINCT product_id) FROM products), (SELECT count(*) FROM dp)
  UNION ALL SELECT 'dim_branch', (SELECT count(DISTINCT branch_id) FROM branches), (SELECT count(*) FROM db)
  UNION ALL SELECT 'dim_employee', (SELECT count(DISTINCT employee_id) FROM employees), (SELECT count(*) FROM de)
  UNION ALL SELECT 'fact_sales', (SELECT count(DISTINCT order_detail_id) FROM order_details), (SELECT count(*) FROM f)
)
SELECT table_name, CAST(source_rows AS BIGINT) AS source_rows, CAST(target_rows AS BIGINT) AS target_rows,
       CASE WHEN table_name = 'fact_sales' THEN target_rows = source_rows ELSE target_rows >= source_rows END AS passed
FROM s
"""
