"""Business analyses over the operational tables.

Sales figures count orders whose status is exactly ``'Completed'`` and sum the *exact* line
amounts, rounding once at the end (see :mod:`tallyhouse.functions.money`).

Plans aggregate to the order grain first, then to the reported grain: a distinct count of orders
becomes a plain row count and no ``Expand`` multiplies rows. Where a result is per customer or
per product, lines are aggregated to that entity *before* joining its attributes, so the hot
customer and the hot product are reduced by map-side partial aggregation instead of forming a
skewed join partition. Small lookups (cities, categories, branches) are joined after aggregation
and Spark broadcasts them by its size threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions import calendar, money
from tallyhouse.functions.keys import dense_rank_desc
from tallyhouse.functions.text import full_name
from tallyhouse.operators.lines import COMPLETED, completed_lines, unique_orders, with_amounts, with_product_cost
from tallyhouse.sources import store
from tallyhouse.sources.tables import Source

PCT = T.DecimalType(5, 2)
MARGIN = T.DecimalType(10, 2)


def _costed_completed_lines(src: Source) -> DataFrame:
    """Completed lines of existing products with all five exact amounts."""
    return with_amounts(with_product_cost(completed_lines(src), src.products))


def overall_kpis(src: Source) -> DataFrame:
    """One row of headline figures over completed orders."""
    per_order = _costed_completed_lines(src).groupBy("order_id", "customer_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("gross").alias("gross"),
        F.sum("disc").alias("disc"),
        F.sum("net").alias("net"),
        F.sum("cost").alias("cost"),
        F.sum("profit").alias("profit"),
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.sum(c).alias(c) for c in ("units", "gross", "disc", "net", "cost", "profit")],
    )
    return per_customer.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_completed_orders"),
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("units").cast("bigint").alias("total_units_sold"),
        money.round_amount(F.sum("gross")).alias("gross_sales"),
        money.round_amount(F.sum("disc")).alias("total_discount"),
        money.round_amount(F.sum("net")).alias("net_sales"),
        money.round_amount(F.sum("cost")).alias("total_cost"),
        money.round_amount(F.sum("profit")).alias("total_profit"),
    )


def order_status_distribution(src: Source) -> DataFrame:
    """Share of all distinct orders per exact status, orders without lines included."""
    counts = unique_orders(src).groupBy("order_status").agg(F.count(F.lit(1)).alias("total_orders"))
    # The window runs over one row per status value: a handful of rows.
    everything = F.sum("total_orders").over(Window.partitionBy())
    return counts.select(
        "order_status",
        "total_orders",
        money.percent(F.col("total_orders"), everything, PCT).alias("percentage_of_orders"),
    ).orderBy(F.desc("total_orders"), "order_status")


def monthly_sales_trend(src: Source) -> DataFrame:
    """Completed orders, units, net sales and profit per calendar month with sales."""
    lines = _costed_completed_lines(src)
    per_order = lines.groupBy("order_id", "order_date").agg(
        F.sum("quantity").alias("units"), F.sum("net").alias("net"), F.sum("profit").alias("profit")
    )
    return (
        per_order.groupBy(
            F.year("order_date").alias("sales_year"),
            F.month("order_date").alias("sales_month"),
            calendar.month_name(F.col("order_date")).alias("month_name"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("units").cast("bigint").alias("units_sold"),
            money.rounded_sum(F.col("net")).alias("net_sales"),
            money.rounded_sum(F.col("profit")).alias("profit"),
        )
        .orderBy("sales_year", "sales_month")
    )


def category_performance(src: Source) -> DataFrame:
    """Completed sales, units, profit and margin per product category."""
    lines = completed_lines(src)
    # Line -> (product, order) sums, then product attributes at that grain.
    per_product_order = lines.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum(money.net()).alias("net")
    )
    products = src.products.select("product_id", "category_id", "unit_cost")
    costed = per_product_order.join(products, "product_id").withColumn(
        "profit", F.col("net") - F.col("units") * F.col("unit_cost")
    )
    per_category_order = costed.groupBy("category_id", "order_id").agg(
        F.sum("units").alias("units"), F.sum("net").alias("net"), F.sum("profit").alias("profit")
    )
    per_category = per_category_order.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("net").alias("net"),
        F.sum("profit").alias("profit"),
    )
    categories = src.categories.select("category_id", "category_name")
    return (
        per_category.join(categories, "category_id")
        .select(
            "category_id",
            "category_name",
            "total_orders",
            "units_sold",
            money.round_amount(F.col("net")).alias("net_sales"),
            money.round_amount(F.col("profit")).alias("profit"),
            money.percent(F.col("profit"), F.col("net"), MARGIN).alias("profit_margin_percent"),
        )
        .orderBy(F.desc("net_sales"), "category_id")
    )


def _per_product(src: Source) -> DataFrame:
    """Completed sales per existing product: units, distinct orders, exact net and profit.

    Lines are reduced to (product, order) and then product grain before the product table is
    joined, so the profit ``net - units * cost`` is exact and no line-grain join touches the hot
    product.
    """
    per_product_order = completed_lines(src).groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum(money.net()).alias("net")
    )
    per_product = per_product_order.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("net").alias("net")
    )
    products = src.products.select("product_id", "product_name", "category_id", "unit_cost")
    return per_product.join(products, "product_id").withColumn(
        "profit", F.col("net") - F.col("units") * F.col("unit_cost")
    )


def top_products(src: Source, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest completed net sales (ties by product id)."""
    categories = src.categories.select("category_id", "category_name")
    return (
        _per_product(src)
        .join(categories, "category_id")
        .select(
            "product_id",
            "product_name",
            "category_name",
            F.col("units").cast("bigint").alias("units_sold"),
            F.col("orders").alias("number_of_orders"),
            money.round_amount(F.col("net")).alias("net_sales"),
            money.round_amount(F.col("profit")).alias("profit"),
        )
        .orderBy(F.desc("net_sales"), "product_id")
        .limit(n)
    )


def product_rank_by_units(src: Source) -> DataFrame:
    """Dense rank of every sold product by completed units.

    Ranking reads the per-product totals several times (slice boundaries, slice counts,
    numbering, the join back), so the totals, one row per product, are materialized once and the
    completed lines are aggregated only once.
    """
    per_product = store.materialize(
        _per_product(src).select("product_id", "product_name", F.col("units").cast("bigint").alias("units_sold"))
    )
    return dense_rank_desc(per_product, "units_sold", "sales_rank").select(
        "product_id", "product_name", "units_sold", "sales_rank"
    ).orderBy("sales_rank", "product_id")


def _costed_orders(src: Source) -> DataFrame:
    """Completed orders of existing products at order grain with exact units, net and profit."""
    return _costed_completed_lines(src).groupBy("order_id", "customer_id", "employee_id", "branch_id").agg(
        F.sum("quantity").alias("units"), F.sum("net").alias("net"), F.sum("profit").alias("profit")
    )


def _per_entity(orders: DataFrame, entity: str) -> DataFrame:
    """Per ``entity``: distinct orders, distinct customers, units, exact net and profit."""
    per_customer = orders.groupBy(entity, "customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").alias("units"),
        F.sum("net").alias("net"),
        F.sum("profit").alias("profit"),
    )
    return per_customer.groupBy(entity).agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("net").alias("net"),
        F.sum("profit").alias("profit"),
    )


def branch_performance(src: Source) -> DataFrame:
    """Completed sales per branch where the order was booked, with the branch's city."""
    per_branch = _per_entity(_costed_orders(src), "branch_id")
    branches = src.branches.select("branch_id", "branch_name", "city_id").join(
        src.cities.select("city_id", "city_name"), "city_id"
    )
    return (
        per_branch.join(branches, "branch_id")
        .select(
            "branch_id",
            "branch_name",
            "city_name",
            F.col("orders").alias("total_orders"),
            F.col("customers").alias("unique_customers"),
            F.col("units").alias("units_sold"),
            money.round_amount(F.col("net")).alias("net_sales"),
            money.round_amount(F.col("profit")).alias("profit"),
        )
        .orderBy(F.desc("net_sales"), "branch_id")
    )


def employee_performance(src: Source) -> DataFrame:
    """Completed sales per employee, shown with the employee's home branch."""
    per_employee = _per_entity(_costed_orders(src), "employee_id")
    employees = src.employees.select(
        "employee_id", full_name(F.col("first_name"), F.col("last_name")).alias("employee_name"), "branch_id"
    ).join(src.branches.select("branch_id", "branch_name"), "branch_id")
    return (
        per_employee.join(employees, "employee_id")
        .select(
            "employee_id",
            "employee_name",
            "branch_name",
            F.col("orders").alias("completed_orders"),
            F.col("customers").alias("served_customers"),
            money.round_amount(F.col("net")).alias("net_sales"),
            money.round_amount(F.col("profit")).alias("profit"),
        )
        .orderBy(F.desc("net_sales"), "employee_id")
    )


def _completed_net_per_customer(src: Source) -> DataFrame:
    """Completed lines (product need not exist) reduced to customer grain."""
    per_order = completed_lines(src).groupBy("order_id", "customer_id").agg(
        F.sum("quantity").alias("units"), F.sum(money.net()).alias("net")
    )
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("net").alias("net")
    )


def sales_by_customer_city(src: Source) -> DataFrame:
    """Completed net sales, buyers and orders per customer city (name and region as stored)."""
    customers = src.customers.select("customer_id", "city_id").join(
        src.cities.select("city_id", "city_name", "region"), "city_id"
    )
    per_customer = _completed_net_per_customer(src).join(customers, "customer_id")
    return (
        per_customer.groupBy("city_name", "region")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.sum("orders").cast("bigint").alias("total_orders"),
            money.rounded_sum(F.col("net")).alias("net_sales"),
        )
        .orderBy(F.desc("net_sales"), "city_name", "region")
    )


def top_customers(src: Source, n: int = 10) -> DataFrame:
    """The ``n`` customers who spent the most on completed orders (ties by customer id)."""
    customers = src.customers.select(
        "customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"), "city_id"
    ).join(src.cities.select("city_id", "city_name"), "city_id")
    return (
        _completed_net_per_customer(src)
        .join(customers, "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "city_name",
            F.col("orders").alias("completed_orders"),
            F.col("units").cast("bigint").alias("units_purchased"),
            money.round_amount(F.col("net")).alias("total_spending"),
        )
        .orderBy(F.desc("total_spending"), "customer_id")
        .limit(n)
    )


def completed_order_values(src: Source) -> DataFrame:
    """One row per completed order with lines: ``order_id``, exact unrounded ``order_value``."""
    return completed_lines(src).groupBy("order_id").agg(F.sum(money.net()).alias("order_value"))


def average_order_value(src: Source) -> DataFrame:
    """Count, exact mean, minimum and maximum of completed order values."""
    return completed_order_values(src).agg(
        F.count(F.lit(1)).alias("total_completed_orders"),
        money.exact_mean(F.sum("order_value"), F.count(F.lit(1))).alias("average_order_value"),
        money.round_amount(F.min("order_value")).alias("minimum_order_value"),
        money.round_amount(F.max("order_value")).alias("maximum_order_value"),
    )


def discount_analysis(src: Source) -> DataFrame:
    """Completed lines, units and amounts per exact discount percentage."""
    return (
        with_amounts(completed_lines(src))
        .groupBy("discount_percent")
        .agg(
            F.count(F.lit(1)).alias("detail_rows"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            money.rounded_sum(F.col("gross")).alias("gross_sales"),
            money.rounded_sum(F.col("disc")).alias("discount_amount"),
            money.rounded_sum(F.col("net")).alias("net_sales"),
        )
        .orderBy("discount_percent")
    )


def _completed_net_per_order_time(src: Source) -> DataFrame:
    return completed_lines(src).groupBy("order_id", "order_date").agg(F.sum(money.net()).alias("net"))


def sales_by_weekday(src: Source) -> DataFrame:
    """Completed orders and net sales per weekday, Sunday = 1."""
    return (
        _completed_net_per_order_time(src)
        .groupBy(
            calendar.weekday_sunday_first(F.col("order_date")).alias("day_number"),
            calendar.day_name(F.col("order_date")).alias("day_name"),
        )
        .agg(F.count(F.lit(1)).alias("total_orders"), money.rounded_sum(F.col("net")).alias("net_sales"))
        .orderBy("day_number")
    )


def sales_by_hour(src: Source) -> DataFrame:
    """Completed orders and net sales per hour of the day."""
    return (
        _completed_net_per_order_time(src)
        .groupBy(F.hour("order_date").alias("sales_hour"))
        .agg(F.count(F.lit(1)).alias("total_orders"), money.rounded_sum(F.col("net")).alias("net_sales"))
        .orderBy("sales_hour")
    )


def stock_status(stock: Column) -> Column:
    """Stock band: 0 out of stock, up to 20 low (negative included), up to 50 medium, else healthy."""
    return (
        F.when(stock == 0, "Out of Stock")
        .when(stock <= 20, "Low Stock")
        .when(stock <= 50, "Medium Stock")
        .otherwise("Healthy Stock")
    )


def inventory_rows(src: Source) -> DataFrame:
    """Every product whose category exists, with stock values and band (unordered)."""
    stock = F.col("stock_quantity")
    return src.products.join(src.categories.select("category_id", "category_name"), "category_id").select(
        "product_id",
        "product_name",
        "category_id",
        "category_name",
        "unit_price",
        "unit_cost",
        "stock_quantity",
        money.round_amount(stock * F.col("unit_cost")).alias("inventory_cost_value"),
        money.round_amount(stock * F.col("unit_price")).alias("potential_sales_value"),
        stock_status(stock).alias("stock_status"),
        "is_active",
    )


def inventory_status(src: Source) -> DataFrame:
    """Stock position of every product, sorted by stock then name."""
    return inventory_rows(src).select(
        "product_id",
        "product_name",
        "category_name",
        "stock_quantity",
        "unit_cost",
        "inventory_cost_value",
        "potential_sales_value",
        "stock_status",
    ).orderBy("stock_quantity", "product_name", "product_id")


def cancel_return_rates(src: Source) -> DataFrame:
    """Cancellation and return rates of all distinct orders per branch name."""
    status = F.col("order_status")
    per_branch = unique_orders(src).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status == "Cancelled").alias("cancelled"),
        F.count_if(status == "Returned").alias("returned"),
    )
    per_name = (
        per_branch.join(src.branches.select("branch_id", "branch_name"), "branch_id")
        .groupBy("branch_name")
        .agg(
            F.sum("total").cast("bigint").alias("total_orders"),
            F.sum("cancelled").cast("bigint").alias("cancelled_orders"),
            F.sum("returned").cast("bigint").alias("returned_orders"),
        )
    )
    return per_name.select(
        "branch_name",
        "total_orders",
        "cancelled_orders",
        "returned_orders",
        money.percent(F.col("cancelled_orders"), F.col("total_orders"), PCT).alias("cancellation_rate_percent"),
        money.percent(F.col("returned_orders"), F.col("total_orders"), PCT).alias("return_rate_percent"),
    ).orderBy(F.desc("cancellation_rate_percent"), "branch_name")


__all__ = [
    "COMPLETED",
    "average_order_value",
    "branch_performance",
    "cancel_return_rates",
    "category_performance",
    "completed_order_values",
    "discount_analysis",
    "employee_performance",
    "inventory_rows",
    "inventory_status",
    "monthly_sales_trend",
    "order_status_distribution",
    "overall_kpis",
    "product_rank_by_units",
    "sales_by_customer_city",
    "sales_by_hour",
    "sales_by_weekday",
    "stock_status",
    "top_customers",
    "top_products",
]
