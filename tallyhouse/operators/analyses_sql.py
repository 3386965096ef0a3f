"""Reference SQL for the business analyses, written for DuckDB over the raw tables registered as
views under their own names. Tests run each statement and compare it with the Spark job.

Money is computed in integer micro-units (1e-6) so the SQL is exact in any engine: a line's
``quantity * unit_price * (100 - discount_percent) / 100`` is
``quantity * price_cents * (10000 - discount_basis_points)`` micro-units.
"""

from __future__ import annotations

# Distinct headers and lines, completed lines, and exact micro-unit amounts.
_LINES = """
o AS (SELECT DISTINCT * FROM order_headers),
d AS (SELECT DISTINCT * FROM order_details),
l AS (
  SELECT d.order_detail_id, d.order_id, d.product_id, d.quantity, d.unit_price, d.discount_percent,
         o.customer_id, o.employee_id, o.branch_id, o.order_date, o.order_status,
         CAST(d.quantity AS HUGEINT) * CAST(d.unit_price * 100 AS HUGEINT) * 10000 AS gross_u,
         CAST(d.quantity AS HUGEINT) * CAST(d.unit_price * 100 AS HUGEINT)
           * CAST(d.discount_percent * 100 AS HUGEINT) AS disc_u,
         CAST(d.quantity AS HUGEINT) * CAST(d.unit_price * 100 AS HUGEINT)
           * (10000 - CAST(d.discount_percent * 100 AS HUGEINT)) AS net_u
  FROM d JOIN o USING (order_id)
),
cl AS (SELECT * FROM l WHERE order_status = 'Completed'),
pl AS (
  SELECT cl.*, p.category_id, p.unit_cost,
         CAST(cl.quantity AS HUGEINT) * CAST(p.unit_cost * 100 AS HUGEINT) * 10000 AS cost_u,
         cl.net_u - CAST(cl.quantity AS HUGEINT) * CAST(p.unit_cost * 100 AS HUGEINT) * 10000 AS profit_u
  FROM cl JOIN products p USING (product_id)
)
"""


def _money(x: str) -> str:
    """Round a micro-unit integer expression half away from zero to DECIMAL(18,2)."""
    return f"CAST(CAST(sign({x}) * ((abs({x}) + 5000) // 10000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"


def _pct(num: str, den: str, dtype: str = "DECIMAL(10,2)") -> str:
    """``num * 100 / den`` rounded half away from zero to two places; NULL when ``den`` is 0."""
    n, dd = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    q = f"sign({n}) * sign({dd}) * ((2 * abs({n}) * 10000 + abs({dd})) // (2 * abs({dd})))"
    return f"CASE WHEN {dd} = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS {dtype}) END"


OVERALL_KPIS_SQL = f"""
WITH {_LINES}
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_completed_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       {_money('sum(gross_u)')} AS gross_sales,
       {_money('sum(disc_u)')} AS total_discount,
       {_money('sum(net_u)')} AS net_sales,
       {_money('sum(cost_u)')} AS total_cost,
       {_money('sum(profit_u)')} AS total_profit
FROM pl
"""

ORDER_STATUS_DISTRIBUTION_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_headers),
g AS (SELECT order_status, count(*) AS n FROM o GROUP BY order_status)
SELECT order_status, CAST(n AS BIGINT) AS total_orders,
       {_pct('n', '(SELECT count(*) FROM o)', 'DECIMAL(5,2)')} AS percentage_of_orders
FROM g ORDER BY total_orders DESC
"""

MONTHLY_SALES_TREND_SQL = f"""
WITH {_LINES}
SELECT CAST(year(order_date) AS INTEGER) AS sales_year, CAST(month(order_date) AS INTEGER) AS sales_month,
       monthname(order_date) AS month_name,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       {_money('sum(net_u)')} AS net_sales, {_money('sum(profit_u)')} AS profit
FROM pl GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH {_LINES}
SELECT category_id, c.category_name, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       {_money('sum(net_u)')} AS net_sales, {_money('sum(profit_u)')} AS profit,
       {_pct('sum(profit_u)', 'sum(net_u)')} AS profit_margin_percent
FROM pl JOIN categories c USING (category_id)
GROUP BY category_id, c.category_name ORDER BY net_sales DESC
"""

TOP_PRODUCTS_SQL = f"""
WITH {_LINES}
SELECT product_id, p.product_name, c.category_name, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(count(DISTINCT order_id) AS BIGINT) AS number_of_orders,
       {_money('sum(net_u)')} AS net_sales, {_money('sum(profit_u)')} AS profit
FROM pl JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id
GROUP BY product_id, p.product_name, c.category_name
ORDER BY net_sales DESC, product_id LIMIT 10
"""

PRODUCT_RANK_BY_UNITS_SQL = f"""
WITH {_LINES},
u AS (SELECT product_id, p.product_name, CAST(sum(quantity) AS BIGINT) AS units_sold
      FROM pl JOIN products p USING (product_id) GROUP BY product_id, p.product_name)
SELECT product_id, product_name, units_sold,
       CAST(dense_rank() OVER (ORDER BY units_sold DESC) AS BIGINT) AS sales_rank
FROM u ORDER BY sales_rank, product_id
"""

BRANCH_PERFORMANCE_SQL = f"""
WITH {_LINES}
SELECT branch_id, b.branch_name, ci.city_name, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers, CAST(sum(quantity) AS BIGINT) AS units_sold,
       {_money('sum(net_u)')} AS net_sales, {_money('sum(profit_u)')} AS profit
FROM pl JOIN branches b USING (branch_id) JOIN cities ci ON ci.city_id = b.city_id
GROUP BY branch_id, b.branch_name, ci.city_name ORDER BY net_sales DESC
"""

EMPLOYEE_PERFORMANCE_SQL = f"""
WITH {_LINES}
SELECT employee_id, concat(coalesce(e.first_name, ''), ' ', coalesce(e.last_name, '')) AS employee_name,
       b.branch_name, CAST(count(DISTINCT order_id) AS BIGINT) AS completed_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS served_customers,
       {_money('sum(net_u)')} AS net_sales, {_money('sum(profit_u)')} AS profit
FROM pl JOIN employees e USING (employee_id) JOIN branches b ON b.branch_id = e.branch_id
GROUP BY employee_id, employee_name, b.branch_name ORDER BY net_sales DESC
"""

SALES_BY_CUSTOMER_CITY_SQL = f"""
WITH {_LINES}
SELECT ci.city_name, ci.region, CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders, {_money('sum(net_u)')} AS net_sales
FROM cl JOIN customers cu USING (customer_id) JOIN cities ci ON ci.city_id = cu.city_id
GROUP BY ci.city_name, ci.region ORDER BY net_sales DESC
"""

TOP_CUSTOMERS_SQL = f"""
WITH {_LINES}
SELECT customer_id, concat(coalesce(cu.first_name, ''), ' ', coalesce(cu.last_name, '')) AS customer_name,
       ci.city_name, CAST(count(DISTINCT order_id) AS BIGINT) AS completed_orders,
       CAST(sum(quantity) AS BIGINT) AS units_purchased, {_money('sum(net_u)')} AS total_spending
FROM cl JOIN customers cu USING (customer_id) JOIN cities ci ON ci.city_id = cu.city_id
GROUP BY customer_id, customer_name, ci.city_name
ORDER BY total_spending DESC, customer_id LIMIT 10
"""

AVERAGE_ORDER_VALUE_SQL = f"""
WITH {_LINES},
v AS (SELECT order_id, sum(net_u) AS value_u FROM cl GROUP BY order_id),
s AS (SELECT count(*) AS n, sum(value_u) AS total_u, min(value_u) AS lo, max(value_u) AS hi FROM v)
SELECT CAST(n AS BIGINT) AS total_completed_orders,
       CASE WHEN n = 0 THEN NULL ELSE CAST(CAST(sign(total_u) * ((2 * abs(total_u) + 10000 * n) // (20000 * n))
            AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS average_order_value,
       {_money('lo')} AS minimum_order_value, {_money('hi')} AS maximum_order_value
FROM s
"""

DISCOUNT_ANALYSIS_SQL = f"""
WITH {_LINES}
SELECT discount_percent, CAST(count(*) AS BIGINT) AS detail_rows, CAST(sum(quantity) AS BIGINT) AS units_sold,
       {_money('sum(gross_u)')} AS gross_sales, {_money('sum(disc_u)')} AS discount_amount,
       {_money('sum(net_u)')} AS net_sales
FROM cl GROUP BY discount_percent ORDER BY discount_percent
"""

SALES_BY_WEEKDAY_SQL = f"""
WITH {_LINES}
SELECT CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_number, dayname(order_date) AS day_name,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders, {_money('sum(net_u)')} AS net_sales
FROM cl GROUP BY 1, 2 ORDER BY 1
"""

SALES_BY_HOUR_SQL = f"""
WITH {_LINES}
SELECT CAST(hour(order_date) AS INTEGER) AS sales_hour, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       {_money('sum(net_u)')} AS net_sales
FROM cl GROUP BY 1 ORDER BY 1
"""

INVENTORY_STATUS_SQL = """
SELECT p.product_id, p.product_name, c.category_name, p.stock_quantity, p.unit_cost,
       CAST(p.stock_quantity * p.unit_cost AS DECIMAL(18,2)) AS inventory_cost_value,
       CAST(p.stock_quantity * p.unit_price AS DECIMAL(18,2)) AS potential_sales_value,
       CASE WHEN p.stock_quantity = 0 THEN 'Out of Stock' WHEN p.stock_quantity <= 20 THEN 'Low Stock'
            WHEN p.stock_quantity <= 50 THEN 'Medium Stock' ELSE 'Healthy Stock' END AS stock_status
FROM products p JOIN categories c USING (category_id)
ORDER BY p.stock_quantity, p.product_name
"""

CANCEL_RETURN_RATES_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_headers),
g AS (SELECT b.branch_name, count(*) AS n, count(*) FILTER (WHERE order_status = 'Cancelled') AS c,
             count(*) FILTER (WHERE order_status = 'Returned') AS r
      FROM o JOIN branches b USING (branch_id) GROUP BY b.branch_name)
SELECT branch_name, CAST(n AS BIGINT) AS total_orders, CAST(c AS BIGINT) AS cancelled_orders,
       CAST(r AS BIGINT) AS returned_orders,
       {_pct('c', 'n', 'DECIMAL(5,2)')} AS cancellation_rate_percent,
       {_pct('r', 'n', 'DECIMAL(5,2)')} AS return_rate_percent
FROM g ORDER BY cancellation_rate_percent DESC
"""
