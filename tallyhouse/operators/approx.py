"""Approximate dashboard figures for very large order histories.

Both use mergeable sketches that Spark computes with partial aggregation, so their state per
group is bounded no matter how many orders a month or the whole history holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import calendar, money
from tallyhouse.operators.analyses import completed_order_values
from tallyhouse.operators.lines import COMPLETED, lines_by_order, unique_orders
from tallyhouse.sources.tables import Source


def approx_monthly_buyers(src: Source, relative_sd: float = 0.01) -> DataFrame:
    """Per month with completed orders that have lines: approximate distinct buyers and orders
    (HyperLogLog++, about 1% standard error by default). Orders are reduced to one row each by a
    semi-join with the line ids, so no line is de-duplicated or carried past the join."""
    with_lines = lines_by_order(src).select("order_id")
    orders = (
        unique_orders(src, [COMPLETED])
        .join(with_lines, "order_id", "left_semi")
        .select("order_id", "customer_id", calendar.year_month(F.col("order_date")).alias("year_month"))
    )
    return (
        orders.groupBy("year_month")
        .agg(
            F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("buyers"),
            F.approx_count_distinct("order_id", relative_sd).cast("double").alias("completed_orders"),
        )
        .orderBy("year_month")
    )


def approx_order_value_quantiles(src: Source, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentiles of completed order values.

    ``percentile_approx`` returns actual order values whose rank error is at most about
    ``1 / accuracy`` of the count.
    """
    values = completed_order_values(src)
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    return values.agg(F.count(F.lit(1)).alias("order_count"), q.alias("q")).select(
        "order_count",
        money.round_amount(F.col("q")[0]).alias("p50"),
        money.round_amount(F.col("q")[1]).alias("p90"),
        money.round_amount(F.col("q")[2]).alias("p99"),
    )
