"""All quality checks in one pass: every table is read once, whatever the number of checks.

Orders and their lines meet at the order id, where repeated rows drop out and the checks within an
order are settled. What is left of them, and every master row, becomes tagged entries
``(kind, id, text, detail, n)``: a reference to a parent, a parent, an email, or a finding. Entries are
summed before they move, so a customer or product with a large share of all rows is one entry per task
and day. They meet at the kind and id, and one sum over them gives all counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold_key
from tallyhouse.sources.tables import Source

ENTRY = "struct<kind: string, id: bigint, text: string, detail: bigint, n: bigint, known: boolean, value: bigint>"
#: When a line is a finding, and which column of a product must not be negative.
LINE_FINDINGS = {
    "invalid_quantity_rows": "quantity <= 0",
    "invalid_price_rows": "unit_price < 0",
    "invalid_discount_rows": "discount_percent < 0 or discount_percent > 100",
}
PRODUCT_FINDINGS = {"invalid_product_prices": "unit_price", "invalid_product_costs": "unit_cost", "invalid_stock_quantities": "stock_quantity"}


def _entry(kind: str, id: Column | str | None = None, text=None, detail=None, n=1, known=False, value=None) -> Column:
    cells = [F.lit(kind), id, text, detail, n, known, value]
    return F.struct(*[F.col(c) if isinstance(c, str) else c if isinstance(c, Column) else F.lit(c) for c in cells]).cast(ENTRY)


def _entries(rows: DataFrame, *entries: Column) -> DataFrame:
    """One row per entry that stands for something: a parent, an email or a number of rows."""
    told = F.filter(F.array(*entries), lambda e: e["known"] | (e["n"] > 0))
    return rows.select(F.explode(told).alias("e")).select("e.*")


def _order_entries(src: Source) -> DataFrame:
    headers = src.order_headers.select(
        "order_id", F.lit(True).alias("is_order"), "customer_id", "employee_id", "branch_id", F.unix_date(F.to_date("order_date")).alias("day")
    )
    lines = src.order_details.select("order_id", F.lit(False).alias("is_order"), "order_detail_id", "product_id", *[F.expr(c).alias(n) for n, c in LINE_FINDINGS.items()])
    rows = headers.unionByName(lines, allowMissingColumns=True).repartition("order_id")
    values = [c for c in rows.columns if c not in ("order_id", "is_order", "order_detail_id")]
    distinct = rows.groupBy("order_id", "is_order", "order_detail_id").agg(F.first(F.struct(*values)).alias("row")).select("order_id", "is_order", "row.*")
    header = ("customer_id", "employee_id", "branch_id", "day")
    products = distinct.groupBy("order_id", "is_order", "product_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(f)).alias(f) for f in LINE_FINDINGS], *[F.first(c).alias(c) for c in header]
    )
    order = Window.partitionBy("order_id")
    met = products.withColumns({"has_order": F.max("is_order").over(order), "has_lines": F.max(~F.col("is_order")).over(order) & F.col("order_id").isNotNull()})
    is_order, is_line = F.col("is_order"), ~F.col("is_order")
    only = lambda condition, n=1: F.when(condition, n).otherwise(0)
    return _entries(
        met,
        _entry("customer", "customer_id", detail="day", n=only(is_order)),
        _entry("employee", "employee_id", detail="branch_id", n=only(is_order)),
        _entry("branch", "branch_id", n=only(is_order)),
        _entry("orders_without_details", n=only(is_order & ~F.col("has_lines"))),
        _entry("product", "product_id", n=only(is_line, F.col("n"))),
        _entry("details_without_order", n=only(is_line & ~F.col("has_order") & F.col("order_id").isNotNull(), F.col("n"))),
        _entry("duplicate_order_products", n=only(is_line & (F.col("n") > 1))),
        *[_entry(f, n=f) for f in LINE_FINDINGS],
    )


def _master_entries(src: Source) -> DataFrame:
    email = lambda kind, id: _entry(kind, text=fold_key(F.col("email")), detail=id, n=F.when(F.col("email").isNotNull(), 1).otherwise(0))
    findings = [_entry(f, "product_id", n=F.when(F.col(c) < 0, 1).otherwise(0)) for f, c in PRODUCT_FINDINGS.items()]
    parent = lambda kind, value=None: _entry(kind, f"{kind}_id", n=0, known=True, value=value)
    registered = F.unix_date("registration_date")
    return (
        _entries(src.customers, parent("customer", registered), email("customer_email", "customer_id"))
        .unionByName(_entries(src.employees, parent("employee", "branch_id"), email("employee_email", "employee_id")))
        .unionByName(_entries(src.branches, parent("branch")))
        .unionByName(_entries(src.products, parent("product"), *findings))
    )


def run_quality_checks(src: Source) -> DataFrame:
    """Every check as one row ``(check_name, violations)``; repeated rows count once."""
    summed = (
        _order_entries(src)
        .unionByName(_master_entries(src))
        .groupBy("kind", "id", "text", "detail")
        .agg(F.sum("n").alias("n"), F.max("known").alias("known"), F.max("value").alias("value"))
    )
    same = Window.partitionBy("kind", "id", "text")
    met = summed.withColumns(
        {"known": F.max("known").over(same), "value": F.max("value").over(same), "holders": F.count(F.lit(1)).over(same), "first": F.min("detail").over(same)}
    )
    kind = lambda name: F.col("kind") == name
    orphans = lambda name: F.when(kind(name) & ~F.col("known") & F.col("id").isNotNull(), F.col("n"))
    shared = lambda name: F.when(kind(name) & (F.col("holders") > 1) & F.col("detail").eqNullSafe(F.col("first")), 1)
    found = lambda name: F.when(kind(name), F.col("n"))
    elsewhere = F.col("known") & ~F.col("detail").eqNullSafe(F.col("value"))
    checks = {
        "duplicate_customer_emails": shared("customer_email"),
        "duplicate_employee_emails": shared("employee_email"),
        "orders_without_customer": orphans("customer"),
        "orders_without_employee": orphans("employee"),
        "orders_without_branch": orphans("branch"),
        "details_without_order": found("details_without_order"),
        "details_without_product": orphans("product"),
        "orders_before_registration": F.when(kind("customer") & F.col("known") & (F.col("detail") < F.col("value")), F.col("n")),
        "employee_branch_mismatch": F.when(kind("employee") & elsewhere, F.col("n")),
        "orders_without_details": found("orders_without_details"),
        "duplicate_order_products": found("duplicate_order_products"),
        **{name: found(name) for name in LINE_FINDINGS},
        **{name: F.when(kind(name), 1) for name in PRODUCT_FINDINGS},
    }
    totals = met.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in checks.items()])
    rows = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("violations")) for name in checks])
    return totals.select(F.explode(rows).alias("r")).select("r.*")
