"""Catalog tables that grow by batches, each of which is stored once however often it is delivered.

A table is partitioned by ``batch_id`` and ``delivery``. Beside it lies its log, with one row per batch that
was stored in full and the delivery that brought it. A delivery appends only the batches that the log lacks,
and logs them when all their rows are stored. Rows of a delivery that was stopped before that are in no
log, so readers never see them and the next delivery brings the batch again. Stored rows are never
rewritten or removed. One writer at a time appends to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITIONS = [T.StructField("batch_id", T.StringType()), T.StructField("delivery", T.StringType())]
LOG = T.StructType([*PARTITIONS, T.StructField("rows_added", T.LongType()), T.StructField("total_rows", T.LongType())])


def _create(spark: SparkSession, table: str, schema: T.StructType, partitions: str = "") -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {partitions}")


class BatchTable:
    """The table ``database.name`` with the columns of ``schema`` and two that tell the batch, and its log.

    Both are created if missing, and so is the database, at ``location`` if that is given.
    """

    def __init__(self, spark: SparkSession, database: str, name: str, schema: T.StructType, location: str | None = None):
        self.spark, self.table, self.columns = spark, f"{database}.{name}", schema.fieldNames()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}" + (f" LOCATION '{location}'" if location else ""))
        _create(spark, self.table, T.StructType([*schema.fields, *PARTITIONS]), "PARTITIONED BY (batch_id, delivery)")
        _create(spark, f"{self.table}_batches", LOG)

    def log(self) -> DataFrame:
        """``(batch_id, delivery, rows_added, total_rows)`` of each stored batch, as it was when it was appended."""
        return self.spark.table(f"{self.table}_batches")

    def read(self) -> DataFrame:
        """The rows of all batches that were stored in full."""
        return self.spark.table(self.table).join(self.log(), ["batch_id", "delivery"], "left_semi").select(*self.columns)

    def append(self, rows: DataFrame) -> int:
        """Append the batches of ``rows (batch_id, ...)`` that are not stored yet, in the order of their
        ids; returns how many those were. Repeated rows are all kept, rows without a batch are ignored."""
        delivery = uuid.uuid4().hex
        new = rows.join(self.log().select("batch_id"), "batch_id", "left_anti").where("batch_id is not null")
        # A batch may be most of the delivery, so its rows are written by as many tasks as they need.
        dealt = new.select(*self.columns, "batch_id", F.lit(delivery).alias("delivery")).hint("rebalance", "batch_id")
        dealt.write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        sizes = self.spark.table(self.table).where(F.col("delivery") == delivery).groupBy("batch_id", "delivery").agg(F.count(F.lit(1)).alias("rows_added"))
        before = self.log().agg(F.coalesce(F.max("total_rows"), F.lit(0))).first()[0]
        # One row per batch: a small table whatever the number of rows.
        running = F.lit(before) + F.sum("rows_added").over(Window.orderBy("batch_id"))
        added = sizes.withColumn("total_rows", running).collect()
        if added:
            self.spark.createDataFrame(added, LOG).coalesce(1).write.insertInto(f"{self.table}_batches")
            self.spark.catalog.refreshTable(f"{self.table}_batches")
        return len(added)
