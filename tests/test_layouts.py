"""Storage layouts: exact round trips, pruned reads and an exchange-free bucketed join."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tallyhouse.operators.lines import order_lines, unique_lines, unique_orders
from tallyhouse.plans import layouts
from tallyhouse.sources.tables import read_source
from tests.conftest import assert_same_rows, spark_rows


def test_partitioned_orders_round_trip_and_prune(spark, sf001):
    src = read_source(spark, sf001)
    path = tempfile.mkdtemp(prefix="run-") + "/orders"
    back = layouts.write_orders_partitioned(spark, src, path)
    expected = unique_orders(src).withColumn("order_year", F.year("order_date"))
    assert_same_rows(spark_rows(back), spark_rows(expected))
    plan = back.where((F.col("order_status") == "Pending") & (F.col("order_year") == 2024))._jdf.queryExecution().executedPlan().toString()
    assert "substring(status" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert back.where(F.col("order_status") == "completed").count() == unique_orders(src).where(F.col("order_status") == "completed").count()


def test_bucketed_join_needs_no_exchange(spark, sf001):
    src = read_source(spark, sf001)
    joined = layouts.write_lines_bucketed_by_order(spark, src, "tallyhouse_test_layouts", 8)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    expected = order_lines(src).select("order_detail_id", "order_id", "product_id", "quantity", "order_date", "order_status")
    assert_same_rows(spark_rows(joined), spark_rows(expected))


def test_clustered_copies_hold_the_distinct_rows(spark, sf001):
    src = read_source(spark, sf001)
    root = tempfile.mkdtemp(prefix="run-")
    sizes = dict(spark_rows(layouts.write_clustered_copies(spark, src, root)))
    assert sizes["order_headers__customer_id"] == unique_orders(src).count()
    assert sizes["order_details__product_id"] == unique_lines(src).count()
    copy = spark.read.parquet(f"{root}/order_details__product_id")
    assert_same_rows(spark_rows(copy), spark_rows(unique_lines(src)))


def test_an_empty_status_is_not_null(spark, sf0001, tmp_path):
    src = read_source(spark, sf0001)
    status = F.when(F.col("order_id") % 3 == 0, "").when(F.col("order_id") % 3 == 1, None).otherwise(F.col("order_status"))
    src = src.replace(order_headers=src.order_headers.withColumn("order_status", status))
    back = layouts.write_orders_partitioned(spark, src, str(tmp_path / "orders"))
    assert_same_rows(spark_rows(back.drop("order_year")), spark_rows(unique_orders(src)))


def test_one_copy_serves_lookups_by_three_keys(spark, sf001, tmp_path):
    src, path = read_source(spark, sf001), str(tmp_path / "orders")
    costs = layouts.write_orders_for_combined_lookups(spark, src, path).collect()
    assert_same_rows(spark_rows(spark.read.parquet(path)), spark_rows(unique_orders(src)))
    ranges = [r[1:] for r in spark.read.parquet(path).groupBy(F.input_file_name()).agg(*[f(c) for c in layouts.LOOKUP_COLUMNS for f in (F.min, F.max)]).collect()]
    for i, cost in enumerate(costs):
        values = [r[0] for r in unique_orders(src).select(layouts.LOOKUP_COLUMNS[i]).distinct().collect()]
        expected = sum(r[2 * i] <= v <= r[2 * i + 1] for v in values for r in ranges) / len(values)
        assert tuple(cost) == (layouts.LOOKUP_COLUMNS[i], unique_orders(src).count(), len(values), len(ranges), expected)
        assert cost["blocks"] >= 64 and cost["mean_blocks_read"] <= 2 / 3 * cost["blocks"]
