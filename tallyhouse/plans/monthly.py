"""Append orders and their lines to stored tables month by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import calendar
from tallyhouse.sources.batches import BatchTable
from tallyhouse.sources.tables import OPERATIONAL_SCHEMAS, Source

ORPHANS = "unknown"


def monthly_batches(src: Source) -> dict[str, DataFrame]:
    """Headers and lines with the ``batch_id`` (``yyyy-MM``) of their order; lines without one are ``unknown``.

    An order belongs to one month: if its headers name several, its lines go with the earliest.
    """
    month = F.coalesce(calendar.year_month(F.col("order_date")), F.lit(ORPHANS))
    headers = src.order_headers.withColumn("batch_id", month)
    months = headers.where("order_id is not null").groupBy("order_id").agg(F.min("batch_id").alias("batch_id"))
    lines = src.order_details.join(months, "order_id", "left").withColumn("batch_id", F.coalesce("batch_id", F.lit(ORPHANS)))
    return {"order_headers": headers, "order_details": lines}


def append_monthly_orders(spark: SparkSession, src: Source, database: str, location: str | None = None) -> DataFrame:
    """Deliver all months to the tables in ``database``, a year at a time; returns both tables' logs.

    Batches that the tables hold already add nothing, so the job can be run again at any time.
    """
    logs = []
    for name, rows in monthly_batches(src).items():
        table = BatchTable(spark, database, name, OPERATIONAL_SCHEMAS[name], location)
        year = F.left("batch_id", F.lit(4))
        for (delivery,) in rows.select(year.alias("year")).distinct().orderBy("year").collect():
            table.append(rows.where(year == delivery))
        logs.append(table.log().select(F.lit(name).alias("table_name"), "batch_id", "rows_added", "total_rows"))
    return reduce(DataFrame.unionByName, logs)
