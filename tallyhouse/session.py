"""Session settings the jobs are designed around.

The plans leave join strategy to Spark: adaptive execution broadcasts a side that turns out small
and splits a skewed partition (a hot product or customer) across tasks. These are Spark's
defaults; setting them explicitly keeps a cluster profile from silently turning them off.

A task that joins or sums up rows holds them in memory at many times their shuffled size. Spark merges
shuffled blocks until a task reads 64 MB of them, so :func:`bound_tasks` lowers that size and deals the
rows over enough blocks to reach it on large tables. The rows of one hot product are one block however
many there are, so joins split such blocks from a lower size on, also where that takes another shuffle.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}

TASK_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}

SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# A task that reads files also holds its rows in memory until it has sorted them by their next task.
SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16MB"}

# Customers and products are sent to every task up to this size, so that the lines need not move to be joined.
JOIN_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "64MB"}


def bound_tasks(spark: SparkSession) -> None:
    """Keep the memory of a task the same however large the tables are. What the session chose itself stays."""
    for key, value in (TASK_SETTINGS | SKEW_SETTINGS | SCAN_SETTINGS | JOIN_SETTINGS).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def builder(app_name: str, checkpoint_dir: str) -> SparkSession.Builder:
    """A session builder with the recommended settings and the shared checkpoint folder that the
    jobs write under."""
    b = SparkSession.builder.appName(app_name).config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (RECOMMENDED_SETTINGS | TASK_SETTINGS | SKEW_SETTINGS | SCAN_SETTINGS | JOIN_SETTINGS).items():
        b = b.config(key, value)
    return b
