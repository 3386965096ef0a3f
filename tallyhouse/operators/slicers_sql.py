"""Reference SQL for the stored slicer totals, written for DuckDB over the raw tables registered as
views under their own names."""

from __future__ import annotations

from tallyhouse.operators.measures_sql import _FACT

_STATUS = "count(DISTINCT CASE WHEN order_status = '{0}' THEN order_id END)"
_SUM = "CAST(coalesce(sum(CASE WHEN order_status = 'Completed' THEN {0} END), 0) AS {1})"

SALES_SLICER_TOTALS_SQL = f"""
WITH {_FACT}
SELECT CAST(left(year_month, 4) AS INTEGER) AS order_year, branch_id, category_id, city_id,
       count(DISTINCT order_id) AS total_orders,
       {_STATUS.format('Completed')} AS completed_orders,
       {_STATUS.format('Pending')} AS pending_orders,
       {_STATUS.format('Cancelled')} AS cancelled_orders,
       {_STATUS.format('Returned')} AS returned_orders,
       count(DISTINCT CASE WHEN order_status = 'Completed' THEN customer_id END) AS purchasing_customers,
       {_SUM.format('quantity', 'BIGINT')} AS total_units_sold,
       {_SUM.format('gross_sales', 'DECIMAL(18,2)')} AS gross_sales,
       {_SUM.format('discount_amount', 'DECIMAL(18,2)')} AS total_discount,
       {_SUM.format('net_sales', 'DECIMAL(18,2)')} AS net_sales,
       {_SUM.format('total_cost', 'DECIMAL(18,2)')} AS total_cost,
       {_SUM.format('profit', 'DECIMAL(18,2)')} AS total_profit
FROM f GROUP BY CUBE (CAST(left(year_month, 4) AS INTEGER), branch_id, category_id, city_id)
"""

EXACT_BUYERS_SQL = f"""
WITH {_FACT}
SELECT CAST(left(c.year_month, 4) AS INTEGER) AS order_year, ci.region, c.category_id, CAST(count(DISTINCT c.customer_id) AS DOUBLE) AS buyers
FROM c JOIN branches b ON b.branch_id = c.branch_id JOIN cities ci ON ci.city_id = b.city_id GROUP BY ALL
"""
