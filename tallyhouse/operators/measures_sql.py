"""Reference SQL for the dashboard measures and report datasets (no slicers), written for DuckDB
over the raw tables registered as views under their own names."""

from __future__ import annotations

from tallyhouse.operators.views_sql import _C, _D, _P, _Q, _r

_FACT = f"""
o AS (SELECT DISTINCT * FROM order_headers), d AS (SELECT DISTINCT * FROM order_details),
f AS (
SELECT d.order_id, o.order_status, o.customer_id, concat(coalesce(cu.first_name, ''), ' ', coalesce(cu.last_name, '')) AS customer_name,
       cu.city_id, cc.city_name, strftime(o.order_date, '%Y-%m') AS year_month,
       p.product_id, p.product_name, p.category_id, ca.category_name, b.branch_id, b.branch_name,
       e.employee_id, concat(coalesce(e.first_name, ''), ' ', coalesce(e.last_name, '')) AS employee_name,
       d.quantity,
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
),
c AS (SELECT * FROM f WHERE order_status = 'Completed')
"""


def _ratio(num: str, den: str, dtype: str = "DECIMAL(10,2)") -> str:
    """Round ``num * 100 / den`` (two-place decimals or integers) half away from zero."""
    n, dd = f"CAST(({num}) * 100 AS HUGEINT)", f"CAST(({den}) * 100 AS HUGEINT)"
    q = f"sign({n}) * sign({dd}) * ((2 * abs({n}) * 10000 + abs({dd})) // (2 * abs({dd})))"
    return f"CASE WHEN {dd} = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS {dtype}) END"


def _mean(num: str, den: str, dtype: str) -> str:
    """Round ``num / den`` half away from zero to two places."""
    n, dd = f"CAST(({num}) * 100 AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    q = f"sign({n}) * ((2 * abs({n}) + {dd}) // (2 * {dd}))"
    return f"CASE WHEN {dd} = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS {dtype}) END"


SALES_MEASURES_SQL = f"""
WITH {_FACT},
a AS (
SELECT count(DISTINCT order_id) AS total_orders,
       count(DISTINCT CASE WHEN order_status = 'Completed' THEN order_id END) AS completed_orders,
       count(DISTINCT CASE WHEN order_status = 'Pending' THEN order_id END) AS pending_orders,
       count(DISTINCT CASE WHEN order_status = 'Cancelled' THEN order_id END) AS cancelled_orders,
       count(DISTINCT CASE WHEN order_status = 'Returned' THEN order_id END) AS returned_orders,
       count(DISTINCT CASE WHEN order_status = 'Completed' THEN customer_id END) AS purchasing_customers,
       sum(CASE WHEN order_status = 'Completed' THEN quantity END) AS units,
       sum(CASE WHEN order_status = 'Completed' THEN gross_sales END) AS gross,
       sum(CASE WHEN order_status = 'Completed' THEN discount_amount END) AS disc,
       sum(CASE WHEN order_status = 'Completed' THEN net_sales END) AS net,
       sum(CASE WHEN order_status = 'Completed' THEN total_cost END) AS cost,
       sum(CASE WHEN order_status = 'Completed' THEN profit END) AS prof
FROM f)
SELECT CAST(total_orders AS BIGINT) AS total_orders, CAST(completed_orders AS BIGINT) AS completed_orders,
       CAST(pending_orders AS BIGINT) AS pending_orders, CAST(cancelled_orders AS BIGINT) AS cancelled_orders,
       CAST(returned_orders AS BIGINT) AS returned_orders,
       {_ratio('completed_orders', 'total_orders')} AS completion_rate,
       CAST(purchasing_customers AS BIGINT) AS purchasing_customers, CAST(units AS BIGINT) AS total_units_sold,
       CAST(gross AS DECIMAL(18,2)) AS gross_sales, CAST(disc AS DECIMAL(18,2)) AS total_discount,
       CAST(net AS DECIMAL(18,2)) AS net_sales, CAST(cost AS DECIMAL(18,2)) AS total_cost,
       CAST(prof AS DECIMAL(18,2)) AS total_profit,
       {_ratio('prof', 'net')} AS profit_margin, {_ratio('disc', 'gross')} AS discount_rate,
       {_mean('net', 'completed_orders', 'DECIMAL(18,2)')} AS average_order_value,
       {_mean('units', 'completed_orders', 'DECIMAL(10,2)')} AS average_units_per_order
FROM a
"""

REPORT_EXECUTIVE_KPIS_SQL = f"""
WITH {_FACT},
a AS (SELECT sum(CASE WHEN order_status = 'Completed' THEN net_sales END) AS net,
             sum(CASE WHEN order_status = 'Completed' THEN profit END) AS prof,
             count(DISTINCT order_id) AS orders,
             count(DISTINCT CASE WHEN order_status = 'Completed' THEN order_id END) AS sales_orders,
             sum(CASE WHEN order_status = 'Completed' THEN quantity END) AS units FROM f)
SELECT CAST(net AS DECIMAL(18,2)) AS net_sales, CAST(prof AS DECIMAL(18,2)) AS total_profit,
       {_ratio('prof', 'net')} AS profit_margin, CAST(orders AS BIGINT) AS total_orders,
       {_mean('net', 'sales_orders', 'DECIMAL(18,2)')} AS average_order_value, CAST(units AS BIGINT) AS total_units_sold
FROM a
"""

REPORT_MONTHLY_NET_SALES_SQL = f"""
WITH {_FACT} SELECT year_month, CAST(sum(net_sales) AS DECIMAL(18,2)) AS net_sales FROM c GROUP BY 1 ORDER BY 1
"""

REPORT_NET_SALES_BY_CATEGORY_SQL = f"""
WITH {_FACT} SELECT category_id, category_name, CAST(sum(net_sales) AS DECIMAL(18,2)) AS net_sales
FROM c GROUP BY 1, 2 ORDER BY net_sales DESC
"""

REPORT_NET_SALES_BY_BRANCH_SQL = f"""
WITH {_FACT} SELECT branch_id, branch_name, CAST(sum(net_sales) AS DECIMAL(18,2)) AS net_sales
FROM c GROUP BY 1, 2 ORDER BY net_sales DESC
"""

REPORT_TOP_PRODUCTS_SQL = f"""
WITH {_FACT} SELECT product_id, product_name, CAST(sum(net_sales) AS DECIMAL(18,2)) AS net_sales
FROM c GROUP BY 1, 2 ORDER BY net_sales DESC, product_id LIMIT 5
"""

REPORT_STATUS_DISTRIBUTION_SQL = f"""
WITH {_FACT}, g AS (SELECT order_status, count(DISTINCT order_id) AS n FROM f GROUP BY 1)
SELECT order_status, CAST(n AS BIGINT) AS total_orders,
       {_ratio('n', '(SELECT count(DISTINCT order_id) FROM f)', 'DECIMAL(5,2)')} AS share_percent
FROM g ORDER BY total_orders DESC
"""

REPORT_PRODUCT_DETAILS_SQL = f"""
WITH {_FACT},
g AS (SELECT product_id, product_name, category_name, count(DISTINCT order_id) AS completed_orders,
             sum(quantity) AS units_sold, sum(gross_sales) AS gross, sum(discount_amount) AS disc,
             sum(net_sales) AS net, sum(total_cost) AS cost, sum(profit) AS prof
      FROM c GROUP BY 1, 2, 3)
SELECT product_id, product_name, category_name, CAST(completed_orders AS BIGINT) AS completed_orders,
       CAST(units_sold AS BIGINT) AS units_sold, CAST(gross AS DECIMAL(18,2)) AS gross_sales,
       CAST(disc AS DECIMAL(18,2)) AS discount_amount, CAST(net AS DECIMAL(18,2)) AS net_sales,
       CAST(cost AS DECIMAL(18,2)) AS total_cost, CAST(prof AS DECIMAL(18,2)) AS profit,
       {_ratio('prof', 'net')} AS profit_margin_percent
FROM g
"""

REPORT_TOP_CUSTOMERS_SQL = f"""
WITH {_FACT} SELECT customer_id, customer_name, CAST(sum(net_sales) AS DECIMAL(18,2)) AS net_sales
FROM c GROUP BY 1, 2 ORDER BY net_sales DESC, customer_id LIMIT 10
"""

REPORT_NET_SALES_BY_CITY_SQL = f"""
WITH {_FACT} SELECT city_id, city_name, CAST(sum(net_sales) AS DECIMAL(18,2)) AS net_sales
FROM c GROUP BY 1, 2 ORDER BY net_sales DESC
"""

REPORT_TOP_EMPLOYEES_SQL = f"""
WITH {_FACT} SELECT employee_id, employee_name, CAST(sum(net_sales) AS DECIMAL(18,2)) AS net_sales
FROM c GROUP BY 1, 2 ORDER BY net_sales DESC, employee_id LIMIT 5
"""
