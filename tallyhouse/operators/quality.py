"""Data-quality checks over the raw operational tables.

Most checks should find nothing on clean data. Repeated identical rows count once: headers and
lines are de-duplicated on their key first (see :mod:`tallyhouse.operators.lines`).

Reference checks (``orders whose customer does not exist`` and the like) first count the child
rows per foreign-key value and only then anti-join the parent at key grain. The map-side partial
count collapses a hot key (one customer may place a third of all orders) to one row per task, so
no join partition is skewed and the join moves one row per distinct key instead of every child.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions import money
from tallyhouse.functions.text import fold_key
from tallyhouse.operators.lines import unique_lines, unique_orders
from tallyhouse.sources.tables import TABLE_ORDER, Source


def orphan_keys(children: DataFrame, fk: str, parents: DataFrame, pk: str) -> DataFrame:
    """Non-null ``fk`` values of (already distinct) children that match no parent ``pk``, with
    the number of children ``_n`` holding each."""
    per_key = children.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.join(parents.select(F.col(pk).alias(fk)), fk, "left_anti")


def _count_orphans(children: DataFrame, fk: str, parents: DataFrame, pk: str, name: str) -> DataFrame:
    missing = orphan_keys(children, fk, parents, pk)
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias(name))


def dq_row_counts(src: Source) -> DataFrame:
    """Stored rows (repeats included) of each of the eight operational tables."""
    parts = [
        src.table(name).agg(F.count(F.lit(1)).alias("total_rows")).select(
            F.lit(name).alias("table_name"), "total_rows"
        )
        for name in TABLE_ORDER
    ]
    return reduce(DataFrame.unionByName, parts)


def _duplicate_emails(df: DataFrame, id_col: str) -> DataFrame:
    holders = df.where(F.col("email").isNotNull()).select(id_col, fold_key(F.col("email")).alias("email")).distinct()
    return (
        holders.groupBy("email")
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def dq_duplicate_customer_emails(src: Source) -> DataFrame:
    """Folded emails (lower case, no trailing spaces) held by two or more customers."""
    return _duplicate_emails(src.customers, "customer_id")


def dq_duplicate_employee_emails(src: Source) -> DataFrame:
    """Folded emails held by two or more employees."""
    return _duplicate_emails(src.employees, "employee_id")


def dq_orders_without_customer(src: Source) -> DataFrame:
    return _count_orphans(unique_orders(src), "customer_id", src.customers, "customer_id", "invalid_orders_without_customer")


def dq_orders_without_employee(src: Source) -> DataFrame:
    return _count_orphans(unique_orders(src), "employee_id", src.employees, "employee_id", "invalid_orders_without_employee")


def dq_orders_without_branch(src: Source) -> DataFrame:
    return _count_orphans(unique_orders(src), "branch_id", src.branches, "branch_id", "invalid_orders_without_branch")


def dq_details_without_order(src: Source) -> DataFrame:
    orders = unique_orders(src).select("order_id")
    return _count_orphans(unique_lines(src), "order_id", orders, "order_id", "invalid_details_without_order")


def dq_details_without_product(src: Source) -> DataFrame:
    return _count_orphans(unique_lines(src), "product_id", src.products, "product_id", "invalid_details_without_product")


def dq_orders_before_registration(src: Source) -> DataFrame:
    """Distinct orders dated (as a calendar day) strictly before their existing customer registered."""
    per_day = unique_orders(src).groupBy("customer_id", F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    early = per_day.join(src.customers.select("customer_id", "registration_date"), "customer_id").where(
        F.col("order_day") < F.col("registration_date")
    )
    return early.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orders_before_registration"))


def dq_employee_branch_mismatch(src: Source) -> DataFrame:
    """Distinct orders of an existing employee booked at a branch other than the employee's."""
    per_pair = unique_orders(src).groupBy("employee_id", "branch_id").agg(F.count(F.lit(1)).alias("_n"))
    home = src.employees.select("employee_id", F.col("branch_id").alias("home_branch_id"))
    mismatched = per_pair.join(home, "employee_id").where(~F.col("branch_id").eqNullSafe(F.col("home_branch_id")))
    return mismatched.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("employee_branch_mismatch"))


def dq_orders_without_details(src: Source) -> DataFrame:
    """Distinct orders that appear on no order line."""
    with_lines = src.order_details.select("order_id").distinct()
    return unique_orders(src).join(with_lines, "order_id", "left_anti").agg(
        F.count(F.lit(1)).alias("orders_without_details")
    )


def dq_duplicate_order_products(src: Source) -> DataFrame:
    """(order, product) pairs carried by two or more distinct lines."""
    return (
        unique_lines(src)
        .groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def _flag_sum(cond: Column) -> Column:
    """Rows meeting ``cond``; NULL over an empty table, like a SQL ``SUM(CASE ...)``."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def dq_invalid_line_values(src: Source) -> DataFrame:
    d = F.col("discount_percent")
    return unique_lines(src).agg(
        _flag_sum(F.col("quantity") <= 0).alias("invalid_quantity_rows"),
        _flag_sum(F.col("unit_price") < 0).alias("invalid_price_rows"),
        _flag_sum((d < 0) | (d > 100)).alias("invalid_discount_rows"),
    )


def dq_invalid_product_values(src: Source) -> DataFrame:
    return src.products.agg(
        _flag_sum(F.col("unit_price") < 0).alias("invalid_product_prices"),
        _flag_sum(F.col("unit_cost") < 0).alias("invalid_product_costs"),
        _flag_sum(F.col("stock_quantity") < 0).alias("invalid_stock_quantities"),
    )


def dq_status_distribution(src: Source) -> DataFrame:
    """Share of all distinct orders per exact status: the same figures as the status analysis."""
    from tallyhouse.operators.analyses import order_status_distribution

    return order_status_distribution(src)


def dq_products_per_order(src: Source) -> DataFrame:
    """Minimum, maximum and mean number of distinct lines per order id that has lines."""
    per_order = unique_lines(src).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.agg(
        F.min("n").cast("bigint").alias("minimum_products_per_order"),
        F.max("n").cast("bigint").alias("maximum_products_per_order"),
        money.exact_mean(F.sum("n"), F.count(F.lit(1)), T.DecimalType(10, 2)).alias(
            "average_products_per_order"
        ),
    )


def dq_order_date_range(src: Source) -> DataFrame:
    return src.order_headers.agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")
    )
