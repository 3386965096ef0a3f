"""Reference SQL for the analyses of customers, baskets and stock, for DuckDB over the raw tables.
Tests run each statement and compare it with the Spark job."""

from __future__ import annotations

from tallyhouse.operators.analyses_sql import _LINES, _money
from tallyhouse.operators.views_sql import VW_INVENTORY_STATUS_SQL, VW_SALES_DETAILS_SQL

_BOUGHT = f"""
WITH {_LINES},
b AS (SELECT * FROM cl WHERE customer_id IN (SELECT customer_id FROM customers))
"""

CUSTOMER_RETENTION_SQL = f"""
{_BOUGHT},
m AS (SELECT *, date_trunc('month', order_date) AS month FROM b),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_customers FROM c GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       CAST(((count(DISTINCT customer_id) * 20000 + cohort_customers) // (2 * cohort_customers)) * 0.01 AS DECIMAL(5,2)) AS retention_percent,
       {_money('sum(net_u)')} AS net_sales
FROM m JOIN c USING (customer_id) JOIN s USING (cohort)
GROUP BY cohort, month, cohort_customers
"""

CUSTOMER_VALUE_SCORES_SQL = f"""
{_BOUGHT},
v AS (
  SELECT customer_id,
         CAST(date_diff('day', max(CAST(order_date AS DATE)), (SELECT max(CAST(order_date AS DATE)) FROM b)) AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS completed_orders,
         {_money('sum(net_u)')} AS net_sales
  FROM b GROUP BY 1
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY completed_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY net_sales) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM v
"""

FREQUENTLY_BOUGHT_TOGETHER_SQL = f"""
WITH {_LINES},
i AS (SELECT DISTINCT order_id, product_id FROM cl WHERE product_id IN (SELECT product_id FROM products)),
n AS (SELECT product_id, count(*) AS baskets FROM i GROUP BY 1),
j AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS joint_orders
  FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY ALL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY joint_orders DESC, companion_id) AS INTEGER) AS companion_rank FROM j)
SELECT r.product_id, companion_rank, companion_id, joint_orders,
       CAST(joint_orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM i) / (CAST(p.baskets AS DOUBLE) * c.baskets) AS lift
FROM r JOIN n p ON p.product_id = r.product_id JOIN n c ON c.product_id = companion_id
WHERE companion_rank <= 5
"""

STOCK_COVER_SQL = f"""
WITH s AS ({VW_SALES_DETAILS_SQL}),
i AS ({VW_INVENTORY_STATUS_SQL}),
u AS (
  SELECT product_id, sum(quantity) AS units FROM s
  WHERE is_completed_order = 1 AND order_date_only > (SELECT max(order_date_only) FROM s) - 90
  GROUP BY 1
)
SELECT product_id, product_name, category_name, stock_quantity, stock_status,
       CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CASE WHEN units > 0 THEN
         CAST(sign(stock_quantity) * ((abs(stock_quantity) * 1800 + units) // (2 * units)) * 0.1 AS DECIMAL(18,1))
       END AS days_of_cover
FROM i LEFT JOIN u USING (product_id)
"""
