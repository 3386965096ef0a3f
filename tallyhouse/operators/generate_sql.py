"""Reference SQL for the generators, written for DuckDB over the raw tables registered as views
under their own names."""

from __future__ import annotations

from tallyhouse.operators.generate import EMAIL_DOMAIN, FIRST_NAMES, LAST_NAMES

_FIRST = ", ".join(f"'{n}'" for n in FIRST_NAMES)
_LAST = ", ".join(f"'{n}'" for n in LAST_NAMES)

# As many customers as the stored customers table holds, over the stored cities.
GENERATE_CUSTOMERS_SQL = f"""
WITH k AS (SELECT range + 1 AS k FROM range((SELECT count(*) FROM customers))),
c AS (SELECT city_id, row_number() OVER (ORDER BY city_id) AS pos FROM cities),
n AS (SELECT count(*) AS cnt FROM cities),
g AS (
  SELECT k, [{_FIRST}][((k - 1) % 200) // 10 + 1] AS first_name, [{_LAST}][((k - 1) % 200) % 10 + 1] AS last_name
  FROM k
)
SELECT CAST(k AS BIGINT) AS customer_id, first_name, last_name,
       lower(first_name || '.' || last_name || lpad(CAST(k AS VARCHAR), CAST(greatest(3, length(CAST(k AS VARCHAR))) AS INTEGER), '0')
             || '@{EMAIL_DOMAIN}') AS email,
       '05' || CAST(10000000 + k AS VARCHAR) AS phone, c.city_id,
       CAST(DATE '2023-01-01' + CAST((13 * k) % 730 AS INTEGER) AS DATE) AS registration_date, true AS is_active
FROM g JOIN c ON c.pos = (g.k - 1) % (SELECT cnt FROM n) + 1
"""

GENERATION_SUMMARY_SQL = """
SELECT CAST((SELECT count(DISTINCT customer_id) FROM customers) AS BIGINT) AS total_customers,
       CAST((SELECT count(DISTINCT order_id) FROM order_headers) AS BIGINT) AS total_orders,
       CAST((SELECT count(DISTINCT order_detail_id) FROM order_details) AS BIGINT) AS total_order_details
"""
