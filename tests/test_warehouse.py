"""Warehouse load: calendar, Type 1 dimensions, the rebuilt fact and its audits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators import warehouse, warehouse_sql
from tallyhouse.sources import store
from tallyhouse.sources.tables import Warehouse, read_source
from tests.conftest import assert_same_rows, data_root, duck_rows, spark_rows

T1 = dt.datetime(2026, 8, 1, 2, 0, 0)
T2 = dt.datetime(2026, 8, 2, 2, 0, 0)
CONTENT = [
    "order_detail_id", "order_id", "order_date_time", "order_hour", "order_status", "quantity", "unit_price",
    "unit_cost", "discount_percent", "gross_sales", "discount_amount", "net_sales", "total_cost", "profit",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fact_content_matches_reference_sql(spark, scale):
    root = data_root(scale)
    fact = jobs.load_fact_sales(spark, root, T1)
    assert_same_rows(spark_rows(fact.select(*CONTENT)), duck_rows(root, warehouse_sql.FACT_CONTENT_SQL))
    keys = fact.agg(F.min("sales_key"), F.max("sales_key"), F.count_distinct("sales_key"), F.count(F.lit(1))).first()
    assert keys[0] == 1 and keys[1] == keys[2] == keys[3]
    assert fact.where(F.col("dw_load_date") != F.lit("2026-08-01 02:00:00").cast("timestamp_ntz")).count() == 0


def test_amounts_are_not_stored_before_rows_have_numbers(spark, sf0001, monkeypatch):
    stored, materialize = [], store.materialize
    monkeypatch.setattr(store, "materialize", lambda df: stored.append(df.columns) or materialize(df))
    wh = warehouse.build_warehouse(read_source(spark, sf0001), T1)
    assert any("quantity" in columns for columns in stored)
    assert not any("net_sales" in columns for columns in stored)
    assert "net_sales" in wh.fact_sales.columns


def test_dim_date_is_gap_free_and_named(spark, sf001):
    dim = jobs.load_dim_date(spark, sf001)
    span = dim.agg(F.min("full_date"), F.max("full_date"), F.count(F.lit(1))).first()
    assert (span[1] - span[0]).days + 1 == span[2]
    sunday = dim.where(F.col("full_date") == dt.date(2024, 1, 7)).first()
    assert sunday["date_key"] == 20240107 and sunday["day_of_week_number"] == 7 and sunday["is_weekend"]
    assert sunday["day_name"] == "Sunday" and sunday["month_name"] == "January" and sunday["year_month"] == "2024-01"


def test_dim_date_adds_only_missing_days(spark, sf001):
    src = read_source(spark, sf001)
    full = warehouse.load_dim_date(src)
    partial = full.where(F.col("full_date") < dt.date(2024, 1, 1)).withColumn("day_name", F.lit("kept"))
    merged = warehouse.load_dim_date(src, partial)
    assert merged.count() == full.count()
    assert merged.where(F.col("day_name") == "kept").count() == partial.count()


def test_empty_orders_fail(spark, sf001):
    src = read_source(spark, sf001)
    with pytest.raises(warehouse.EmptySourceError):
        warehouse.load_dim_date(src.replace(order_headers=src.order_headers.limit(0)))


def test_scd1_updates_inserts_and_keeps(spark, sf001):
    src = read_source(spark, sf001)
    # An earlier snapshot: some customers missing, others renamed or with a phone that is now NULL.
    early = src.customers.where(F.col("customer_id") % 4 != 0).withColumn(
        "last_name", F.when(F.col("customer_id") % 4 == 1, F.lit("Old")).otherwise(F.col("last_name"))
    ).withColumn("phone", F.lit("0500000000"))
    first = warehouse.load_dim_customer(src.replace(customers=early), T1)
    first = spark.createDataFrame(first.collect(), first.schema)
    second = warehouse.load_dim_customer(src, T2, first)
    second = spark.createDataFrame(second.collect(), second.schema)
    old_keys = dict(first.select("customer_id", "customer_key").collect())
    new_rows = {r["customer_id"]: r for r in second.collect()}
    n_src = src.customers.join(src.cities, "city_id").count()
    assert len(new_rows) == n_src
    for cid, key in old_keys.items():
        assert new_rows[cid]["customer_key"] == key
    max_old = max(old_keys.values())
    inserted = [r for cid, r in new_rows.items() if cid not in old_keys]
    assert inserted and sorted(r["customer_key"] for r in inserted) == list(range(max_old + 1, max_old + 1 + len(inserted)))
    truth = {r["customer_id"]: r for r in src.customers.collect()}
    for cid, r in new_rows.items():
        assert r["last_name"] == truth[cid]["last_name"] and r["phone"] == truth[cid]["phone"]
        assert r["dw_load_date"] == T2


def test_vanished_rows_stay(spark, sf001):
    src = read_source(spark, sf001)
    first = warehouse.load_dim_branch(src, T1)
    kept = spark.createDataFrame(first.collect(), first.schema)
    fewer = src.replace(branches=src.branches.where(F.col("branch_id") != src.branches.first()["branch_id"]))
    second = warehouse.load_dim_branch(fewer, T2, kept)
    gone_id = src.branches.first()["branch_id"]
    row = second.where(F.col("branch_id") == gone_id).first()
    assert row is not None and row["dw_load_date"] == T1
    assert second.count() == kept.count()


def test_reconcile_and_summary(spark, sf001):
    rec = {r["table_name"]: r for r in jobs.reconcile_load(spark, sf001, T1).collect()}
    assert set(rec) == {"dim_customer", "dim_product", "dim_branch", "dim_employee", "fact_sales"}
    # Lines of unknown orders and products exist in the raw data, so the fact audit fails.
    assert rec["fact_sales"]["passed"] is False
    summary = dict(jobs.load_summary(spark, sf001, T1).collect())
    assert list(summary) == ["dim_date", "dim_customer", "dim_product", "dim_branch", "dim_employee", "fact_sales"]
    assert summary["fact_sales"] == rec["fact_sales"]["target_rows"]


def test_previews_are_the_first_rows_of_a_full_load(spark, sf0001):
    full = jobs.load_fact_sales(spark, sf0001).drop("dw_load_date")
    preview = jobs.fact_preview(spark, sf0001)
    assert spark_rows(preview.drop("dw_load_date")) == spark_rows(full.orderBy("sales_key").limit(20))
    star = jobs.star_join_preview(spark, sf0001).select("order_id", "order_status", "quantity", "net_sales", "profit")
    assert spark_rows(star) == spark_rows(full.orderBy("order_id", "sales_key").limit(20).select(star.columns))


def test_previews(spark, sf001):
    preview = jobs.fact_preview(spark, sf001).collect()
    assert [r["sales_key"] for r in preview] == list(range(1, 21))
    star = jobs.star_join_preview(spark, sf001).collect()
    assert len(star) == 20
    ids = [r["order_id"] for r in star]
    assert ids == sorted(ids)
    fact = jobs.load_fact_sales(spark, sf001, T1)
    smallest = [r[0] for r in fact.select("order_id").distinct().orderBy("order_id").limit(3).collect()]
    assert ids[0] == smallest[0]
    assert isinstance(star[0]["net_sales"], Decimal)
