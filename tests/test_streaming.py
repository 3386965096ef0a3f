"""The order-line stream: joins late lines, drops repeats, and resumes without double counting."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators.lines import order_lines
from tallyhouse.sources.tables import read_source
from tallyhouse.streaming import orders as order_stream
from tests.conftest import assert_same_rows, spark_rows


def test_stream_equals_batch_join(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    streamed = jobs.stream_order_line_ingest(spark, sf001, out=out)
    batch = order_lines(read_source(spark, sf001)).select(*order_stream.LINE_COLUMNS)
    assert_same_rows(spark_rows(streamed), spark_rows(batch))
    # A second run over the same checkpoint finds nothing new and adds nothing.
    again = jobs.stream_order_line_ingest(spark, sf001, out=out)
    assert again.count() == streamed.count()


def test_lines_before_orders_and_restart(spark, sf001):
    """Lines arrive in a first file, their orders only in a later one; a restart picks up the rest."""
    src = read_source(spark, sf001)
    base = tempfile.mkdtemp(prefix="run-")
    headers_dir, lines_dir = f"{base}/headers", f"{base}/lines"
    src.order_details.write.mode("append").parquet(lines_dir)
    src.order_headers.where(F.col("order_id") % 2 == 0).write.mode("append").parquet(headers_dir)
    schema_h = order_stream.read_stream(spark, headers_dir, "order_headers")
    schema_d = order_stream.read_stream(spark, lines_dir, "order_details")
    order_stream.start_line_ingest(schema_h, schema_d, f"{base}/sink", f"{base}/ckpt").awaitTermination()
    first = spark.read.parquet(f"{base}/sink").count()
    # The remaining orders and a repeated copy of every header arrive later.
    src.order_headers.write.mode("append").parquet(headers_dir)
    schema_h = order_stream.read_stream(spark, headers_dir, "order_headers")
    schema_d = order_stream.read_stream(spark, lines_dir, "order_details")
    order_stream.start_line_ingest(schema_h, schema_d, f"{base}/sink", f"{base}/ckpt").awaitTermination()
    final = spark.read.parquet(f"{base}/sink")
    expected = order_lines(src).count()
    assert first < expected
    assert final.count() == expected == final.select("order_detail_id").distinct().count()


def test_daily_tally_matches_batch(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    daily = jobs.stream_daily_completed_sales(spark, sf001, out=out)
    totals = daily.agg(F.sum("completed_orders"), F.sum("units_sold")).first()
    kpis = jobs.overall_kpis(spark, sf001).first()
    assert totals[0] == kpis["total_completed_orders"] and totals[1] == kpis["total_units_sold"]


def test_daily_tally_resumes_without_double_counting(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    first = spark_rows(jobs.stream_daily_completed_sales(spark, sf001, out=out))
    again = spark_rows(jobs.stream_daily_completed_sales(spark, sf001, out=out))
    assert_same_rows(first, again)


def test_tables_of_several_files(spark, sf0001):
    """A table stored as a folder of part files streams the same rows as one file."""
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("order_headers", "order_details"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert_same_rows(spark_rows(jobs.stream_order_line_ingest(spark, folder)), spark_rows(jobs.stream_order_line_ingest(spark, sf0001)))


def test_rows_that_arrive_again_in_later_batches_add_nothing(spark, sf0001):
    """Every file is a micro-batch of its own, and both tables arrive twice."""
    base = tempfile.mkdtemp(prefix="run-")
    src = read_source(spark, sf0001)
    for _ in range(2):
        src.order_details.repartition(2).write.mode("append").parquet(f"{base}/lines")
        src.order_headers.repartition(2).write.mode("append").parquet(f"{base}/headers")
    headers = order_stream.read_stream(spark, f"{base}/headers", "order_headers", files_per_batch=1)
    details = order_stream.read_stream(spark, f"{base}/lines", "order_details", files_per_batch=1)
    order_stream.start_line_ingest(headers, details, f"{base}/sink", f"{base}/ckpt").awaitTermination()
    stored = spark.read.parquet(f"{base}/sink")
    assert stored.select("batch_id").distinct().count() > 1
    assert_same_rows(spark_rows(stored.select(*order_stream.LINE_COLUMNS)), spark_rows(order_lines(src).select(*order_stream.LINE_COLUMNS)))


def test_a_stream_takes_little_more_disk_than_its_feeds(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    jobs.stream_order_line_ingest(spark, sf001, out=out)
    written = sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(out) for f in files)
    assert written < 5 * sum(os.path.getsize(f"{sf001}/{t}.parquet") for t in order_stream.FEEDS)
