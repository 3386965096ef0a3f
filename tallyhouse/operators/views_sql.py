"""Reference SQL for the reporting views, written for DuckDB over the raw tables registered as
views under their own names. Line amounts are rounded per line, half away from zero."""

from __future__ import annotations

# Each amount in integer micro-units (1e-6), then rounded per line to cents.
_ROUND = "CAST(CAST(sign({x}) * ((abs({x}) + 5000) // 10000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"


def _r(x: str) -> str:
    return _ROUND.format(x=x)


_Q = "CAST(d.quantity AS HUGEINT)"
_P = "CAST(d.unit_price * 100 AS HUGEINT)"
_D = "CAST(d.discount_percent * 100 AS HUGEINT)"
_C = "CAST(p.unit_cost * 100 AS HUGEINT)"

SALES_DETAILS_SELECT = f"""
o AS (SELECT DISTINCT * FROM order_headers),
d AS (SELECT DISTINCT * FROM order_details),
v1 AS (
SELECT d.order_detail_id, o.order_id, o.order_date, CAST(o.order_date AS DATE) AS order_date_only,
       CAST(year(o.order_date) AS INTEGER) AS sales_year, CAST(month(o.order_date) AS INTEGER) AS sales_month_number,
       monthname(o.order_date) AS sales_month_name, strftime(o.order_date, '%Y-%m') AS sales_year_month,
       CAST(quarter(o.order_date) AS INTEGER) AS sales_quarter, dayname(o.order_date) AS sales_day_name,
       CAST(hour(o.order_date) AS INTEGER) AS sales_hour, o.order_status,
       CASE WHEN o.order_status = 'Completed' THEN 1 ELSE 0 END AS is_completed_order,
       cu.customer_id, concat(coalesce(cu.first_name, ''), ' ', coalesce(cu.last_name, '')) AS customer_name,
       cu.city_id AS customer_city_id, cc.city_name AS customer_city_name, cc.region AS customer_region,
       cu.registration_date,
       b.branch_id, b.branch_name, b.city_id AS branch_city_id, bc.city_name AS branch_city_name,
       bc.region AS branch_region,
       e.employee_id, concat(coalesce(e.first_name, ''), ' ', coalesce(e.last_name, '')) AS employee_name,
       p.product_id, p.product_name, p.category_id, ca.category_name,
       d.quantity, d.unit_price, p.unit_cost, d.discount_percent,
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
JOIN products p ON p.product_id = d.product_id
JOIN categories ca ON ca.category_id = p.category_id
)
"""

VW_SALES_DETAILS_SQL = f"WITH {SALES_DETAILS_SELECT} SELECT * FROM v1"

VW_ORDER_SUMMARY_SQL = f"""
WITH {SALES_DETAILS_SELECT}
SELECT order_id, order_date, order_date_only, sales_year, sales_month_number, sales_month_name, sales_year_month,
       sales_quarter, sales_day_name, sales_hour, order_status, is_completed_order, customer_id, customer_name,
       customer_city_name, customer_region, branch_id, branch_name, branch_city_name, branch_region,
       employee_id, employee_name,
       CAST(count(*) AS BIGINT) AS product_lines, CAST(sum(quantity) AS BIGINT) AS total_units,
       CAST(sum(gross_sales) AS DECIMAL(18,2)) AS gross_sales, CAST(sum(discount_amount) AS DECIMAL(18,2)) AS discount_amount,
       CAST(sum(net_sales) AS DECIMAL(18,2)) AS net_sales, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_cost,
       CAST(sum(profit) AS DECIMAL(18,2)) AS profit
FROM v1
GROUP BY ALL
"""

VW_PRODUCT_PERFORMANCE_SQL = f"""
WITH {SALES_DETAILS_SELECT},
g AS (
SELECT product_id, product_name, category_id, category_name,
       CAST(count(DISTINCT order_id) AS BIGINT) AS completed_orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(gross_sales) AS DECIMAL(18,2)) AS gross_sales, CAST(sum(discount_amount) AS DECIMAL(18,2)) AS discount_amount,
       CAST(sum(net_sales) AS DECIMAL(18,2)) AS net_sales, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_cost,
       CAST(sum(profit) AS DECIMAL(18,2)) AS profit
FROM v1 WHERE is_completed_order = 1
GROUP BY product_id, product_name, category_id, category_name
)
SELECT *, CASE WHEN net_sales = 0 THEN NULL ELSE CAST(CAST(
         sign(CAST(profit * 100 AS HUGEINT)) * sign(CAST(net_sales * 100 AS HUGEINT))
         * ((2 * abs(CAST(profit * 100 AS HUGEINT)) * 10000 + abs(CAST(net_sales * 100 AS HUGEINT)))
            // (2 * abs(CAST(net_sales * 100 AS HUGEINT))))
       AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS profit_margin_percent
FROM g
"""

VW_INVENTORY_STATUS_SQL = """
SELECT p.product_id, p.product_name, p.category_id, c.category_name, p.unit_price, p.unit_cost, p.stock_quantity,
       CAST(p.stock_quantity * p.unit_cost AS DECIMAL(18,2)) AS inventory_cost_value,
       CAST(p.stock_quantity * p.unit_price AS DECIMAL(18,2)) AS potential_sales_value,
       CASE WHEN p.stock_quantity = 0 THEN 'Out of Stock' WHEN p.stock_quantity <= 20 THEN 'Low Stock'
            WHEN p.stock_quantity <= 50 THEN 'Medium Stock' ELSE 'Healthy Stock' END AS stock_status,
       p.is_active
FROM products p JOIN categories c USING (category_id)
"""

VIEW_ROW_COUNTS_SQL = f"""
SELECT 'vw_sales_details' AS view_name, CAST(count(*) AS BIGINT) AS total_rows FROM ({VW_SALES_DETAILS_SQL})
UNION ALL SELECT 'vw_order_summary', count(*) FROM ({VW_ORDER_SUMMARY_SQL})
UNION ALL SELECT 'vw_product_performance', count(*) FROM ({VW_PRODUCT_PERFORMANCE_SQL})
UNION ALL SELECT 'vw_inventory_status', count(*) FROM ({VW_INVENTORY_STATUS_SQL})
"""

MATERIALIZE_REPORTING_VIEWS_SQL = VIEW_ROW_COUNTS_SQL
