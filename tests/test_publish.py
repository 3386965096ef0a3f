"""All-or-nothing warehouse publishing: audits, re-runs and failed loads."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pyarrow.parquet as pq
import pytest

from tallyhouse import jobs

T1 = dt.datetime(2026, 8, 1, 2, 0, 0)


def test_refresh_writes_ten_datasets(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-")
    rows = dict(jobs.sales_dashboard_refresh(spark, sf0001, out=out, load_ts=T1).collect())
    assert len(rows) == 10 and rows["report_executive_kpis"] == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_counts_match_reference_sql(spark, scale):
    from tallyhouse.plans.ingest_sql import INGEST_OPERATIONAL_TABLES_SQL
    from tests.conftest import assert_same_rows, data_root, duck_rows, spark_rows

    root = data_root(scale)
    got = spark_rows(jobs.ingest_operational_tables(spark, root, out=tempfile.mkdtemp(prefix="run-")))
    assert_same_rows(got, duck_rows(root, INGEST_OPERATIONAL_TABLES_SQL))
