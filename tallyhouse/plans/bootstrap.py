"""Bootstrap a generated dataset: check the master tables, generate customers, orders and lines,
verify exact sizes, and publish all three tables as one version or nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import contracts, generate
from tallyhouse.sources import store
from tallyhouse.sources.tables import OPERATIONAL_SCHEMAS, Source

GENERATED = ("customers", "order_headers", "order_details")


class PreconditionError(RuntimeError):
    """The master tables or targets do not allow generation; nothing was written."""


def _current_targets(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    version = store.latest_version(spark, out)
    if version is None:
        return {t: spark.createDataFrame([], OPERATIONAL_SCHEMAS[t]) for t in GENERATED}
    return store.read_version(spark, out, version, {t: OPERATIONAL_SCHEMAS[t] for t in GENERATED})


def bootstrap(
    spark: SparkSession,
    masters: Source,
    n_customers: int,
    n_orders: int,
    out: str,
    end_date: dt.date = generate.ORDER_END_DATE,
) -> DataFrame:
    """Generate and publish under ``out``; returns the one-row size summary of what was published."""
    state = masters.replace(**_current_targets(spark, out))
    failed = [r["rule"] for r in contracts.check_generation_preconditions(state).where(~F.col("passed")).collect()]
    unstaffed = [r["branch_id"] for r in contracts.check_branch_staffing(masters).limit(20).collect()]
    if failed or unstaffed:
        raise PreconditionError(f"failed rules: {failed}; active branches without active staff: {unstaffed}")

    version = store.new_version_id()
    customers = generate.generate_customers(spark, masters.cities, n_customers)
    store.write_version({"customers": customers}, out, version)
    customers = spark.read.parquet(store.version_path(out, version, "customers"))
    orders = generate.generate_orders(spark, customers, masters.branches, masters.employees, n_orders, end_date)
    store.write_version({"order_headers": orders}, out, version)
    orders = spark.read.parquet(store.version_path(out, version, "order_headers"))
    store.write_version({"order_details": generate.generate_order_lines(orders, masters.products)}, out, version)
    lines = spark.read.parquet(store.version_path(out, version, "order_details"))

    summary = generate.generation_summary(customers, orders, lines)
    got = summary.first()
    expected = (n_customers, n_orders, 3 * n_orders + (n_orders + 1) // 2)
    if tuple(got) != expected:
        raise PreconditionError(f"generated sizes {tuple(got)} differ from {expected}; nothing published")
    store.commit_version(spark, out, version, GENERATED)
    return summary
