"""How customers come back and what they are worth.

Both analyses first reduce the lines to a few rows per customer, so a customer who places a large
share of all orders costs no task more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.keys import part_ends
from tallyhouse.operators.lines import completed_lines
from tallyhouse.sources import store
from tallyhouse.sources.tables import Source

SCORES = 5


def customer_retention(src: Source) -> DataFrame:
    """Per cohort (month of the first purchase) and later month: the customers who still buy, their
    share of the cohort and their net sales."""
    month = F.trunc(F.to_date("order_date"), "month")
    monthly = (
        completed_lines(src)
        .groupBy("customer_id", month.alias("month"))
        .agg(F.sum(money.net()).alias("net"))
        .join(src.customers.select("customer_id"), "customer_id", "left_semi")
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort").cast("int")
    active = (
        monthly.withColumn("cohort", first)
        .groupBy("cohort", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), money.rounded_sum(F.col("net")).alias("net_sales"))
    )
    # One row per pair of months is left; everyone in a cohort buys in its own month.
    whole = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_customers", whole).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        "months_since",
        "cohort_customers",
        "active_customers",
        money.percent(F.col("active_customers"), F.col("cohort_customers"), money.T.DecimalType(5, 2)).alias("retention_percent"),
        "net_sales",
    )


def _score(value: Column, ends: list) -> Column:
    """1, and one more for each fifth of the customers whose highest value is below ``value``."""
    score = F.lit(1)
    for end in ends:
        score = score + (value > F.lit(end)).cast("int")
    return score


def customer_value_scores(src: Source) -> DataFrame:
    """Recency, frequency and value of every buying customer, each scored from 1 (worst) to 5.

    A score is one plus the whole part of five times the share of customers who do strictly worse,
    so equal values get equal scores.
    """
    per_order = completed_lines(src).groupBy("customer_id", "order_id").agg(
        F.max(F.to_date("order_date")).alias("day"), F.sum(money.net()).alias("net")
    )
    buyers = store.materialize(
        per_order.groupBy("customer_id")
        .agg(F.max("day").alias("day"), F.count(F.lit(1)).alias("completed_orders"), money.rounded_sum(F.col("net")).alias("net_sales"))
        .join(src.customers.select("customer_id"), "customer_id", "left_semi")
    )
    last = buyers.agg(F.max("day")).first()[0]
    return buyers.select(
        "customer_id",
        F.date_diff(F.lit(last), "day").alias("recency_days"),
        "completed_orders",
        "net_sales",
        _score(F.col("day"), part_ends(buyers, "day", SCORES)).alias("recency_score"),
        _score(F.col("completed_orders"), part_ends(buyers, "completed_orders", SCORES)).alias("frequency_score"),
        _score(F.col("net_sales"), part_ends(buyers, "net_sales", SCORES)).alias("monetary_score"),
    )
