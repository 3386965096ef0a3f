"""Stored dimensions, audited constraints, and layouts with one dominant value."""

from __future__ import annotations

import dataclasses
import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import layouts
from tallyhouse.sources.tables import OPERATIONAL_SCHEMAS, read_source

FIRST, SECOND = dt.datetime(2026, 8, 1), dt.datetime(2026, 8, 2)


def stored(src) -> str:
    root = tempfile.mkdtemp(prefix="run-")
    for table in OPERATIONAL_SCHEMAS:
        src.table(table).write.parquet(f"{root}/{table}.parquet")
    return root


@pytest.mark.parametrize("entity", ["customer", "product", "branch", "employee"])
def test_second_load_keeps_keys_and_overwrites_values(spark, sf0001, entity):
    table = {"branch": "branches"}.get(entity, f"{entity}s")
    number, flag = f"{entity}_id", F.col("is_active")
    job, out = getattr(jobs, f"load_dim_{entity}"), tempfile.mkdtemp(prefix="run-")
    before = {r[number]: r for r in job(spark, sf0001, FIRST, out).collect()}
    gone, copied = sorted(before)[:2]
    src = read_source(spark, sf0001)
    rows = src.table(table).where(F.col(number) != gone).withColumn("is_active", F.lit(None).cast("boolean"))
    arrived = rows.where(F.col(number) == copied).withColumn(number, F.lit(10**9).cast("long"))
    after = {r[number]: r for r in job(spark, stored(src.replace(**{table: rows.unionByName(arrived)})), SECOND, out).collect()}
    key = f"{entity}_key"
    assert after[gone] == before[gone]
    assert after.pop(10**9)[key] == len(before) + 1
    assert {i: r[key] for i, r in after.items()} == {i: r[key] for i, r in before.items()}
    assert all(r.is_active is None and r.dw_load_date == SECOND for i, r in after.items() if i != gone)


def test_one_dominant_value_is_written_by_several_tasks(spark, sf0001):
    src = read_source(spark, sf0001)
    day = F.lit("2025-05-05 10:00:00").cast("timestamp_ntz")
    same = src.replace(
        order_headers=src.order_headers.withColumns({"order_status": F.lit("Completed"), "order_date": day, "customer_id": F.lit(1).cast("long")}),
        order_details=src.order_details.withColumn("product_id", F.lit(1).cast("long")),
    )
    root = tempfile.mkdtemp(prefix="run-")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        layouts.write_orders_partitioned(spark, same, f"{root}/orders")
        layouts.write_clustered_copies(spark, same, root)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for path in ("orders", "order_headers__customer_id", "order_details__product_id"):
        files = [r["count"] for r in spark.read.parquet(f"{root}/{path}").groupBy(F.input_file_name()).count().collect()]
        assert max(files) < sum(files) / 2
