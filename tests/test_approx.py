"""Approximate figures stay within their stated error of the exact answers."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.functions import calendar
from tallyhouse.operators.analyses import completed_order_values
from tallyhouse.operators.lines import completed_lines
from tallyhouse.sources.tables import read_source


def test_monthly_buyers_within_five_percent(spark, sf001):
    approx = {r["year_month"]: r for r in jobs.approx_monthly_buyers(spark, sf001).collect()}
    exact = (
        completed_lines(read_source(spark, sf001))
        .groupBy(calendar.year_month(F.col("order_date")).alias("year_month"))
        .agg(F.count_distinct("customer_id").alias("buyers"), F.count_distinct("order_id").alias("orders"))
        .collect()
    )
    assert set(approx) == {r["year_month"] for r in exact}
    for r in exact:
        a = approx[r["year_month"]]
        assert abs(a["buyers"] - r["buyers"]) <= 0.05 * r["buyers"]
        assert abs(a["completed_orders"] - r["orders"]) <= 0.05 * r["orders"]


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    row = jobs.approx_order_value_quantiles(spark, sf001).first()
    values = sorted(
        r[0].quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        for r in completed_order_values(read_source(spark, sf001)).select("order_value").collect()
    )
    n = len(values)
    assert row["order_count"] == n
    for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        ranks = [i for i, v in enumerate(values, start=1) if v == got]
        assert ranks, f"{got} is not an order value"
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n
