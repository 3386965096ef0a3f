"""Jobs keep their tasks small on large tables and leave the session's own choices alone."""

from __future__ import annotations

import datetime as dt

from tallyhouse.operators.warehouse import build_reporting_warehouse
from tallyhouse.session import SCAN_SETTINGS, SKEW_SETTINGS, TASK_SETTINGS
from tallyhouse.sources.tables import read_source


def test_reading_tables_bounds_the_tasks(spark, sf0001):
    before = {key: spark.conf.get(key, None) for key in TASK_SETTINGS}
    size, blocks = TASK_SETTINGS
    try:
        spark.conf.unset(size)
        spark.conf.set(blocks, "7")
        read_source(spark, sf0001)
        assert spark.conf.get(size) == TASK_SETTINGS[size]
        assert spark.conf.get(blocks) == "7"
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_joins_may_split_the_rows_of_a_hot_product(spark, sf0001):
    # Spark does not split a hot key where the other side of the join was de-duplicated in the same step.
    wh = build_reporting_warehouse(read_source(spark, sf0001), dt.datetime(2024, 1, 1))
    for dimension in (wh.dim_product, wh.dim_customer):
        assert "Aggregate" not in dimension._jdf.queryExecution().optimizedPlan().toString()
    assert all(spark.conf.get(key, None) is not None for key in SKEW_SETTINGS)


def test_a_large_table_is_read_by_many_tasks(spark, sf0001):
    for key in SCAN_SETTINGS:
        spark.conf.unset(key)
    read_source(spark, sf0001)
    assert int(spark.conf.get("spark.sql.files.maxPartitionBytes").removesuffix("MB")) <= 16
