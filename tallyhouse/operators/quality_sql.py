"""Reference SQL for the data-quality checks, written for DuckDB over the raw tables registered as
views under their own names."""

from __future__ import annotations

_DISTINCT = "o AS (SELECT DISTINCT * FROM order_headers), d AS (SELECT DISTINCT * FROM order_details)"

DQ_ROW_COUNTS_SQL = """
SELECT 'cities' AS table_name, CAST(count(*) AS BIGINT) AS total_rows FROM cities
UNION ALL SELECT 'branches', count(*) FROM branches
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'order_details', count(*) FROM order_details
"""

DQ_DUPLICATE_CUSTOMER_EMAILS_SQL = """
SELECT rtrim(lower(email)) AS email, CAST(count(DISTINCT customer_id) AS BIGINT) AS duplicate_count
FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) > 1
"""

DQ_DUPLICATE_EMPLOYEE_EMAILS_SQL = """
SELECT rtrim(lower(email)) AS email, CAST(count(DISTINCT employee_id) AS BIGINT) AS duplicate_count
FROM employees WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT employee_id) > 1
"""

DQ_ORDERS_WITHOUT_CUSTOMER_SQL = f"""
WITH {_DISTINCT}
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS invalid_orders_without_customer FROM o
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
"""

DQ_ORDERS_WITHOUT_EMPLOYEE_SQL = f"""
WITH {_DISTINCT}
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS invalid_orders_without_employee FROM o
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = o.employee_id)
"""

DQ_ORDERS_WITHOUT_BRANCH_SQL = f"""
WITH {_DISTINCT}
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS invalid_orders_without_branch FROM o
WHERE NOT EXISTS (SELECT 1 FROM branches b WHERE b.branch_id = o.branch_id)
"""

DQ_DETAILS_WITHOUT_ORDER_SQL = f"""
WITH {_DISTINCT}
SELECT CAST(count(DISTINCT order_detail_id) AS BIGINT) AS invalid_details_without_order FROM d
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = d.order_id)
"""

DQ_DETAILS_WITHOUT_PRODUCT_SQL = f"""
WITH {_DISTINCT}
SELECT CAST(count(DISTINCT order_detail_id) AS BIGINT) AS invalid_details_without_product FROM d
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id)
"""

DQ_ORDERS_BEFORE_REGISTRATION_SQL = f"""
WITH {_DISTINCT}
SELECT CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders_before_registration
FROM o JOIN customers c USING (customer_id) WHERE CAST(o.order_date AS DATE) < c.registration_date
"""

DQ_EMPLOYEE_BRANCH_MISMATCH_SQL = f"""
WITH {_DISTINCT}
SELECT CAST(count(DISTINCT o.order_id) AS BIGINT) AS employee_branch_mismatch
FROM o JOIN employees e USING (employee_id) WHERE o.branch_id IS DISTINCT FROM e.branch_id
"""

DQ_ORDERS_WITHOUT_DETAILS_SQL = f"""
WITH {_DISTINCT}
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS orders_without_details FROM o
WHERE NOT EXISTS (SELECT 1 FROM order_details x WHERE x.order_id = o.order_id)
"""

DQ_DUPLICATE_ORDER_PRODUCTS_SQL = f"""
WITH {_DISTINCT}
SELECT order_id, product_id, CAST(count(DISTINCT order_detail_id) AS BIGINT) AS duplicate_count
FROM d GROUP BY order_id, product_id HAVING count(DISTINCT order_detail_id) > 1
"""

DQ_INVALID_LINE_VALUES_SQL = f"""
WITH {_DISTINCT}
SELECT CAST(sum(CASE WHEN quantity <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS invalid_quantity_rows,
       CAST(sum(CASE WHEN unit_price < 0 THEN 1 ELSE 0 END) AS BIGINT) AS invalid_price_rows,
       CAST(sum(CASE WHEN discount_percent < 0 OR discount_percent > 100 THEN 1 ELSE 0 END) AS BIGINT)
         AS invalid_discount_rows
FROM d
"""

DQ_INVALID_PRODUCT_VALUES_SQL = """
SELECT CAST(sum(CASE WHEN unit_price < 0 THEN 1 ELSE 0 END) AS BIGINT) AS invalid_product_prices,
       CAST(sum(CASE WHEN unit_cost < 0 THEN 1 ELSE 0 END) AS BIGINT) AS invalid_product_costs,
       CAST(sum(CASE WHEN stock_quantity < 0 THEN 1 ELSE 0 END) AS BIGINT) AS invalid_stock_quantities
FROM products
"""

DQ_PRODUCTS_PER_ORDER_SQL = f"""
WITH {_DISTINCT},
g AS (SELECT order_id, count(*) AS n FROM d GROUP BY order_id),
s AS (SELECT min(n) AS lo, max(n) AS hi, sum(n) AS total, count(*) AS k FROM g)
SELECT CAST(lo AS BIGINT) AS minimum_products_per_order, CAST(hi AS BIGINT) AS maximum_products_per_order,
       CASE WHEN k = 0 THEN NULL ELSE CAST(CAST((2 * total * 100 + k) // (2 * k) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(10,2)) END AS average_products_per_order
FROM s
"""

DQ_ORDER_DATE_RANGE_SQL = """
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM order_headers
"""
