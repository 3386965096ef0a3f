"""Hand-computed cases on tiny tables built here (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import analyses, quality, warehouse
from tallyhouse.sources.tables import OPERATIONAL_SCHEMAS, Source

D = Decimal


def _source(spark, **rows) -> Source:
    tables = {}
    for name, schema in OPERATIONAL_SCHEMAS.items():
        tables[name] = spark.createDataFrame(rows.get(name, []), schema)
    return Source(**tables)


@pytest.fixture(scope="module")
def tiny(spark):
    sunday = dt.datetime(2024, 1, 7, 10, 30, 0, 600000)
    return _source(
        spark,
        cities=[(1, "Alpha", "North")],
        categories=[(1, "Cheap", None, True), (2, "Free", "given away", True)],
        branches=[(1, "Main", 1, "1 Road", None, dt.date(2020, 1, 1), True)],
        products=[
            (1, "Pin", 1, D("0.10"), D("0.20"), -1, True),
            (2, "Gift", 2, D("5.00"), D("1.00"), 0, True),
            (3, "Box", 1, D("1.00"), D("0.50"), 20, True),
            (4, "Bag", 1, D("1.00"), D("0.50"), 21, True),
            (5, "Jar", 1, D("1.00"), D("0.50"), 50, True),
            (6, "Pot", 1, D("1.00"), D("0.50"), 51, True),
        ],
        employees=[(1, "Em", "Ploy", "e@x", None, dt.date(2020, 1, 1), D("10.00"), 1, True)],
        customers=[(1, "Cu", "Stomer", "c@x", None, 1, dt.date(2024, 1, 7), True)],
        order_headers=[
            (10, 1, 1, 1, sunday, "Completed"),
            (10, 1, 1, 1, sunday, "Completed"),  # the same order sent twice
            (11, 1, 1, 1, dt.datetime(2024, 1, 8, 9, 0), "Completed"),
        ],
        order_details=[
            (100, 10, 1, 1, D("0.10"), D("5.00")),
            (101, 10, 1, 1, D("0.10"), D("5.00")),
            (101, 10, 1, 1, D("0.10"), D("5.00")),  # the same line sent twice
            (102, 11, 2, 9, D("5.00"), D("100.00")),
            (103, 11, 3, 9, D("1.00"), D("0.00")),
            (104, 11, 4, 4, D("1.00"), D("0.00")),
        ],
    )


def test_margin_is_null_at_full_discount(spark, tiny):
    rows = {r["category_name"]: r for r in analyses.category_performance(tiny).collect()}
    assert rows["Free"]["net_sales"] == D("0.00") and rows["Free"]["profit_margin_percent"] is None


def test_stock_bands(spark, tiny):
    bands = {r["product_name"]: r["stock_status"] for r in analyses.inventory_status(tiny).collect()}
    assert bands == {
        "Pin": "Low Stock", "Gift": "Out of Stock", "Box": "Low Stock", "Bag": "Medium Stock", "Jar": "Medium Stock",
        "Pot": "Healthy Stock",
    }


def test_dense_rank_shares_ranks_without_gaps(spark, tiny):
    ranks = {r["product_id"]: r["sales_rank"] for r in analyses.product_rank_by_units(tiny).collect()}
    # Units: Gift 9, Box 9, Bag 4, Pin 2.
    assert ranks == {2: 1, 3: 1, 4: 2, 1: 3}


def test_sunday_in_both_calendars(spark, tiny):
    weekday = {r["day_name"]: r["day_number"] for r in analyses.sales_by_weekday(tiny).collect()}
    assert weekday["Sunday"] == 1 and weekday["Monday"] == 2
    day = warehouse.load_dim_date(tiny).where(F.col("full_date") == dt.date(2024, 1, 7)).first()
    assert (day["date_key"], day["day_of_week_number"], day["is_weekend"]) == (20240107, 7, True)


def test_order_on_registration_day_is_not_early(spark, tiny):
    assert quality.dq_orders_before_registration(tiny).first()[0] == 0


def test_fact_time_rounds_to_the_second_and_keeps_the_hour(spark, tiny):
    wh = warehouse.build_warehouse(tiny, dt.datetime(2026, 8, 1))
    row = wh.fact_sales.where(F.col("order_detail_id") == 100).first()
    assert row["order_date_time"] == dt.datetime(2024, 1, 7, 10, 30, 1) and row["order_hour"] == 10
    assert wh.fact_sales.count() == 5
