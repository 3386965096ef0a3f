"""Reference SQL for the ingest counts, written for DuckDB over the raw tables registered as views
under their own names. Each table's accepted rows feed its children's parent checks."""

from __future__ import annotations

# Per table: key, required columns, (column, max length), extra row rules that reject, unique
# text columns (all but the lowest id rejected), and (column, parent table, parent key).
_TABLES = [
    ("cities", "city_id", ["city_id", "city_name", "region"], [("city_name", 100), ("region", 50)], [], ["city_name"], []),
    ("categories", "category_id", ["category_id", "category_name", "is_active"],
     [("category_name", 100), ("description", 300)], [], ["category_name"], []),
    ("branches", "branch_id", ["branch_id", "branch_name", "city_id", "address", "opening_date", "is_active"],
     [("branch_name", 100), ("address", 250), ("phone", 20)], [], [], [("city_id", "cities", "city_id")]),
    ("products", "product_id", ["product_id", "product_name", "category_id", "unit_price", "unit_cost", "stock_quantity", "is_active"],
     [("product_name", 150)], ["unit_price < 0", "unit_cost < 0", "stock_quantity < 0"], [],
     [("category_id", "categories", "category_id")]),
    ("employees", "employee_id", ["employee_id", "first_name", "last_name", "email", "hire_date", "salary", "branch_id", "is_active"],
     [("first_name", 100), ("last_name", 100), ("email", 150), ("phone", 20)], ["salary <= 0"], ["email"],
     [("branch_id", "branches", "branch_id")]),
    ("customers", "customer_id", ["customer_id", "first_name", "last_name", "email", "city_id", "registration_date", "is_active"],
     [("first_name", 100), ("last_name", 100), ("email", 150), ("phone", 20)], [], ["email"],
     [("city_id", "cities", "city_id")]),
    ("order_headers", "order_id", ["order_id", "customer_id", "employee_id", "branch_id", "order_date", "order_status"],
     [("order_status", 30)], [], [],
     [("customer_id", "customers", "customer_id"), ("employee_id", "employees", "employee_id"), ("branch_id", "branches", "branch_id")]),
    ("order_details", "order_detail_id", ["order_detail_id", "order_id", "product_id", "quantity", "unit_price", "discount_percent"],
     [], ["quantity <= 0", "unit_price < 0", "discount_percent < 0", "discount_percent > 100"], [],
     [("order_id", "order_headers", "order_id"), ("product_id", "products", "product_id")]),
]


def _statement() -> str:
    ctes, counts = [], []
    for table, key, required, lengths, rules, unique, parents in _TABLES:
        bad = [f"{c} IS NULL" for c in required]
        bad += [f"length({c}) > {n}" for c, n in lengths]
        bad += rules
        bad.append(f"{key} IN (SELECT {key} FROM {table}_all GROUP BY {key} HAVING count(*) > 1)")
        bad += [
            f"({c} IS NOT NULL AND {key} <> (SELECT min(x.{key}) FROM {table}_all x "
            f"WHERE rtrim(lower(x.{c})) = rtrim(lower(t.{c}))))"
            for c in unique
        ]
        bad += [f"NOT EXISTS (SELECT 1 FROM {p}_ok p WHERE p.{pk} = t.{c})" for c, p, pk in parents]
        flag = " OR ".join(f"coalesce({b}, false)" for b in bad)
        ctes.append(f"{table}_all AS (SELECT DISTINCT * FROM {table})")
        ctes.append(f"{table}_flag AS (SELECT t.*, ({flag}) AS rejected FROM {table}_all t)")
        ctes.append(f"{table}_ok AS (SELECT * FROM {table}_flag WHERE NOT rejected)")
        counts.append(
            f"SELECT '{table}' AS table_name, CAST((SELECT count(*) FROM {table}) AS BIGINT) AS rows_read, "
            f"CAST((SELECT count(*) FROM {table}_ok) AS BIGINT) AS rows_loaded, "
            f"CAST((SELECT count(*) FROM {table}_flag WHERE rejected) AS BIGINT) AS rows_rejected"
        )
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL ".join(counts)


INGEST_OPERATIONAL_TABLES_SQL = _statement()


def _load_statement() -> str:
    """Warehouse table sizes after loading the accepted rows into an empty warehouse."""
    with_part = _statement().rsplit("\nSELECT 'cities'", 1)[0]
    return with_part + """
SELECT 'dim_date' AS table_name,
       CAST(date_diff('day', min(CAST(order_date AS DATE)), max(CAST(order_date AS DATE))) + 1 AS BIGINT) AS total_rows
FROM order_headers_ok
UNION ALL SELECT 'dim_customer', count(*) FROM customers_ok
UNION ALL SELECT 'dim_product', count(*) FROM products_ok
UNION ALL SELECT 'dim_branch', count(*) FROM branches_ok
UNION ALL SELECT 'dim_employee', count(*) FROM employees_ok
UNION ALL SELECT 'fact_sales', count(*) FROM order_details_ok
"""


LOAD_WAREHOUSE_SQL = _load_statement()
