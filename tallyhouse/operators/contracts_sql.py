"""Reference SQL for the table-contract checks, written for DuckDB over the raw tables registered
as views under their own names."""

from __future__ import annotations

# Required columns and text limits, table by table: (column, required, max characters or None).
_COLUMNS = {
    "cities": [("city_id", 1, None), ("city_name", 1, 100), ("region", 1, 50)],
    "categories": [("category_id", 1, None), ("category_name", 1, 100), ("description", 0, 300), ("is_active", 1, None)],
    "branches": [
        ("branch_id", 1, None), ("branch_name", 1, 100), ("city_id", 1, None), ("address", 1, 250),
        ("phone", 0, 20), ("opening_date", 1, None), ("is_active", 1, None),
    ],
    "products": [
        ("product_id", 1, None), ("product_name", 1, 150), ("category_id", 1, None), ("unit_price", 1, None),
        ("unit_cost", 1, None), ("stock_quantity", 1, None), ("is_active", 1, None),
    ],
    "employees": [
        ("employee_id", 1, None), ("first_name", 1, 100), ("last_name", 1, 100), ("email", 1, 150),
        ("phone", 0, 20), ("hire_date", 1, None), ("salary", 1, None), ("branch_id", 1, None), ("is_active", 1, None),
    ],
    "customers": [
        ("customer_id", 1, None), ("first_name", 1, 100), ("last_name", 1, 100), ("email", 1, 150),
        ("phone", 0, 20), ("city_id", 1, None), ("registration_date", 1, None), ("is_active", 1, None),
    ],
    "order_headers": [
        ("order_id", 1, None), ("customer_id", 1, None), ("employee_id", 1, None), ("branch_id", 1, None),
        ("order_date", 1, None), ("order_status", 1, 30),
    ],
    "order_details": [
        ("order_detail_id", 1, None), ("order_id", 1, None), ("product_id", 1, None), ("quantity", 1, None),
        ("unit_price", 1, None), ("discount_percent", 1, None),
    ],
}


def _required_and_length() -> str:
    parts = []
    for table, cols in _COLUMNS.items():
        key = cols[0][0]
        for col, required, limit in cols:
            if required:
                parts.append(f"SELECT '{table}' AS table_name, {key} AS row_id, '{col}' AS column_name, 'null' AS problem "
                             f"FROM {table} WHERE {col} IS NULL")
            if limit:
                parts.append(f"SELECT '{table}', {key}, '{col}', 'too_long' FROM {table} WHERE length({col}) > {limit}")
    return "SELECT DISTINCT * FROM (" + "\nUNION ALL ".join(parts) + ")"


CHECK_REQUIRED_AND_LENGTH_SQL = _required_and_length()

CHECK_UNIQUE_KEYS_SQL = """
SELECT * FROM (
  SELECT 'cities' AS table_name, 'city_id' AS key_column, CAST(city_id AS VARCHAR) AS key_value, count(*) AS duplicate_count FROM cities GROUP BY 3
  UNION ALL SELECT 'categories', 'category_id', CAST(category_id AS VARCHAR), count(*) FROM categories GROUP BY 3
  UNION ALL SELECT 'branches', 'branch_id', CAST(branch_id AS VARCHAR), count(*) FROM branches GROUP BY 3
  UNION ALL SELECT 'products', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM products GROUP BY 3
  UNION ALL SELECT 'employees', 'employee_id', CAST(employee_id AS VARCHAR), count(*) FROM employees GROUP BY 3
  UNION ALL SELECT 'customers', 'customer_id', CAST(customer_id AS VARCHAR), count(*) FROM customers GROUP BY 3
  UNION ALL SELECT 'order_headers', 'order_id', CAST(order_id AS VARCHAR), count(*) FROM order_headers GROUP BY 3
  UNION ALL SELECT 'order_details', 'order_detail_id', CAST(order_detail_id AS VARCHAR), count(*) FROM order_details GROUP BY 3
  UNION ALL SELECT 'cities', 'city_name', rtrim(lower(city_name)), count(*) FROM cities WHERE city_name IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'categories', 'category_name', rtrim(lower(category_name)), count(*) FROM categories WHERE category_name IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'customers', 'email', rtrim(lower(email)), count(*) FROM customers WHERE email IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'employees', 'email', rtrim(lower(email)), count(*) FROM employees WHERE email IS NOT NULL GROUP BY 3
) WHERE duplicate_count > 1 AND key_value IS NOT NULL
"""

_FK = [
    ("branches", "branch_id", "city_id", "cities", "city_id"),
    ("products", "product_id", "category_id", "categories", "category_id"),
    ("employees", "employee_id", "branch_id", "branches", "branch_id"),
    ("customers", "customer_id", "city_id", "cities", "city_id"),
    ("order_headers", "order_id", "customer_id", "customers", "customer_id"),
    ("order_headers", "order_id", "employee_id", "employees", "employee_id"),
    ("order_headers", "order_id", "branch_id", "branches", "branch_id"),
    ("order_details", "order_detail_id", "order_id", "order_headers", "order_id"),
    ("order_details", "order_detail_id", "product_id", "products", "product_id"),
]

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, "
    f"CAST(count(DISTINCT x.{ck}) AS BIGINT) AS orphan_rows FROM {c} x "
    f"WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pk} = x.{col})"
    for c, ck, col, p, pk in _FK
)

CHECK_RANGE_RULES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'products' AS table_name, product_id AS row_id, list_filter([
      CASE WHEN unit_price < 0 THEN 'product_price_nonnegative' END,
      CASE WHEN unit_cost < 0 THEN 'product_cost_nonnegative' END,
      CASE WHEN stock_quantity < 0 THEN 'product_stock_nonnegative' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM products
  UNION ALL
  SELECT 'employees', employee_id, list_filter([CASE WHEN salary <= 0 THEN 'employee_salary_positive' END], lambda x: x IS NOT NULL)
  FROM employees
  UNION ALL
  SELECT 'order_details', order_detail_id, list_filter([
      CASE WHEN quantity <= 0 THEN 'line_quantity_positive' END,
      CASE WHEN unit_price < 0 THEN 'line_price_nonnegative' END,
      CASE WHEN discount_percent < 0 OR discount_percent > 100 THEN 'line_discount_0_100' END], lambda x: x IS NOT NULL)
  FROM order_details
) WHERE len(failed_rules) > 0
"""

CHECK_GENERATION_PRECONDITIONS_SQL = """
SELECT rule, CAST(observed AS BIGINT) AS observed, CAST(required AS BIGINT) AS required,
       CASE WHEN at_least THEN observed >= required ELSE observed = required END AS passed
FROM (
  SELECT 'cities' AS rule, (SELECT count(*) FROM cities) AS observed, 10 AS required, true AS at_least
  UNION ALL SELECT 'active_branches', (SELECT count(*) FROM branches WHERE is_active), 5, true
  UNION ALL SELECT 'active_products', (SELECT count(*) FROM products WHERE is_active), 15, true
  UNION ALL SELECT 'active_employees', (SELECT count(*) FROM employees WHERE is_active), 10, true
  UNION ALL SELECT 'customers_empty', (SELECT count(*) FROM customers), 0, false
  UNION ALL SELECT 'orders_empty', (SELECT count(*) FROM order_headers), 0, false
  UNION ALL SELECT 'order_details_empty', (SELECT count(*) FROM order_details), 0, false
)
"""

CHECK_BRANCH_STAFFING_SQL = """
SELECT b.branch_id, b.branch_name FROM branches b
WHERE b.is_active AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.branch_id = b.branch_id AND e.is_active)
"""
