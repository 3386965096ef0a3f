"""Structured Streaming ingest of order headers and lines.

Both feeds are file streams read under their declared schemas, and one streaming query takes both. Each
micro-batch first stores what arrived, as Parquet files under its batch id in the checkpoint folder. It
then joins the lines to their orders: a joined line belongs to the batch in which the later of the two
first arrived. So a line that arrives before its order, or long after it, joins once, and repeated rows
add nothing.

Neither feed has an event-time bound on lateness, so every row must be kept. The arrived rows take about
as much disk as the feeds themselves. A later batch reads only those whose order ids are in the range of
its own, and the files' statistics let it skip the others.

The checkpoint folder records progress. A stopped query restarts from it, and a retried micro-batch
overwrites its own folders, so no row is lost or repeated.

The daily tally runs on the same joined lines: each micro-batch is reduced to partial sums per
(order day, order) and written under its batch id, and the tally adds the partials up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import money
from tallyhouse.sources.tables import OPERATIONAL_SCHEMAS

LINE_COLUMNS = (
    "order_detail_id",
    "order_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount_percent",
    "customer_id",
    "employee_id",
    "branch_id",
    "order_date",
    "order_status",
)


def read_stream(
    spark: SparkSession, folder: str, table: str, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Files arriving in ``folder`` (optionally only names matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(OPERATIONAL_SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


FEEDS = ("order_headers", "order_details")
ARRIVED_SCHEMA = T.StructType(
    list({f.name: f for feed in FEEDS for f in OPERATIONAL_SCHEMAS[feed]}.values())
    + [T.StructField("batch_id", T.LongType()), T.StructField("feed", T.StringType())]
)


def _first_arrivals(arrived: DataFrame, feed: str, key: list[str], batch: str) -> DataFrame:
    """Distinct rows of a feed with the ``batch`` that brought them first, partitioned by ``order_id``."""
    others = [c for c in OPERATIONAL_SCHEMAS[feed].fieldNames() if c not in key]
    rows = arrived.where(F.col("feed") == feed).select(*key, *others, "batch_id").repartition("order_id")
    return rows.groupBy(*key).agg(F.min("batch_id").alias(batch), *[F.first(c).alias(c) for c in others])


def joined_lines(arrived: DataFrame, batch_id: int) -> DataFrame:
    """Distinct lines joined to their distinct order, of which one arrived first in this batch."""
    arrived = arrived.where(F.col("batch_id") <= batch_id)
    if batch_id:
        ids = arrived.where(F.col("batch_id") == batch_id).agg(F.min("order_id"), F.max("order_id")).first()
        arrived = arrived.where(F.col("order_id").between(*ids))
    lines = _first_arrivals(arrived, "order_details", ["order_id", "order_detail_id"], "line_batch")
    orders = _first_arrivals(arrived, "order_headers", ["order_id"], "order_batch")
    joined = lines.join(orders, "order_id").where(F.greatest("line_batch", "order_batch") == batch_id)
    return joined.select(*LINE_COLUMNS)


def _start(
    headers: DataFrame, details: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Start a query that hands the newly joined lines of every micro-batch to ``write``."""
    spark = headers.sparkSession
    kept = f"{checkpoint}/arrived"

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("feed").parquet(f"{kept}/batch_id={batch_id}")
        # Read in the session that started the query: a stream's own session has no adaptive execution.
        write(joined_lines(spark.read.schema(ARRIVED_SCHEMA).parquet(kept), batch_id), batch_id)

    feeds = [rows.withColumn("feed", F.lit(feed)) for feed, rows in zip(FEEDS, (headers, details))]
    writer = feeds[0].unionByName(feeds[1], allowMissingColumns=True).writeStream.foreachBatch(run)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start()


def start_line_ingest(headers: DataFrame, details: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start appending joined, de-duplicated lines to the Parquet table at ``sink``, partitioned by ``batch_id``."""

    def write_lines(lines: DataFrame, batch_id: int) -> None:
        lines.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return _start(headers, details, write_lines, checkpoint, available_now)


def completed_parts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Completed lines of existing products summed per (order day, order): units, exact net and
    profit. Partial sums of the same (day, order) from different micro-batches add up."""
    completed = lines.where(F.col("order_status") == "Completed").join(products.select("product_id", "unit_cost"), "product_id")
    return completed.groupBy(F.to_date("order_date").alias("sales_date"), "order_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(money.net()).alias("net"),
        F.sum(money.profit()).alias("profit"),
    )


def start_daily_tally(
    headers: DataFrame, details: DataFrame, products: DataFrame, parts: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the running tally: every micro-batch of newly joined lines is reduced to per-(day,
    order) partial sums and written under ``parts/batch_id=<n>``. A retried micro-batch
    overwrites its own folder, so a restart never counts a line twice."""

    def write_parts(lines: DataFrame, batch_id: int) -> None:
        completed_parts(lines, products).write.mode("overwrite").parquet(f"{parts}/batch_id={batch_id}")

    return _start(headers, details, write_parts, checkpoint, available_now)


PARTS_SCHEMA = T.StructType(
    [
        T.StructField("sales_date", T.DateType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("net", T.DecimalType(38, 6)),
        T.StructField("profit", T.DecimalType(38, 6)),
    ]
)


def read_parts(spark: SparkSession, parts: str) -> DataFrame:
    """The tally's partial sums; empty before the first micro-batch has written any."""
    try:
        return spark.read.schema(PARTS_SCHEMA).parquet(parts)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], PARTS_SCHEMA)
        raise


def daily_tally(parts: DataFrame) -> DataFrame:
    """Per order day: distinct completed orders, units, net sales and profit, rounded once."""
    per_order = parts.groupBy("sales_date", "order_id").agg(
        F.sum("units").alias("units"), F.sum("net").alias("net"), F.sum("profit").alias("profit")
    )
    return (
        per_order.groupBy("sales_date")
        .agg(
            F.count(F.lit(1)).alias("completed_orders"),
            F.sum("units").cast("bigint").alias("units_sold"),
            money.rounded_sum(F.col("net")).alias("net_sales"),
            money.rounded_sum(F.col("profit")).alias("profit"),
        )
        .orderBy("sales_date")
    )
