"""Customers, baskets, stock and demand: reference SQL, and the promise of the forecast."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators import customers_sql, demand
from tallyhouse.sources.tables import read_source
from tests.conftest import assert_matches_sql, data_root

CASES = [
    ("customer_retention", customers_sql.CUSTOMER_RETENTION_SQL),
    ("customer_value_scores", customers_sql.CUSTOMER_VALUE_SCORES_SQL),
    ("frequently_bought_together", customers_sql.FREQUENTLY_BOUGHT_TOGETHER_SQL),
    ("stock_cover", customers_sql.STOCK_COVER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    root = data_root(scale)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_repeating_the_month_before(spark, scale):
    rows = jobs.forecast_product_demand(spark, data_root(scale)).collect()
    assert all(r.backtest_units >= 0 and r.forecast_units >= 0 for r in rows)
    error = lambda column: sum((r[column] - r.actual_units) ** 2 for r in rows)
    assert 0 < error("backtest_units") <= error("previous_units")


def test_backtest_does_not_see_the_last_month(spark, sf0001):
    src = read_source(spark, sf0001)
    in_last_month = F.col("order_date") >= F.lit("2026-07-01").cast("timestamp_ntz")
    changed = src.replace(order_headers=src.order_headers.withColumn("order_status", F.when(in_last_month, "Pending").otherwise(F.col("order_status"))))
    backtest = lambda s: {r.product_id: r.backtest_units for r in demand.forecast_product_demand(s).collect()}
    assert backtest(src) == pytest.approx(backtest(changed))
