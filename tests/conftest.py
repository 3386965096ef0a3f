"""Shared fixtures: one local Spark session, the test-data folder, and a DuckDB comparison helper."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from tallyhouse.sources.tables import OPERATIONAL_SCHEMAS

TABLES = tuple(OPERATIONAL_SCHEMAS)


def data_root(scale: str) -> str:
    """Folder of one scale's tables; the parent comes from ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tallyhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        # An odd session zone: results must not depend on it.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_root("odd")


def _duck(root: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql)


def duck_rows(root: str, sql: str) -> list[tuple]:
    return _duck(root, sql).fetchall()


def assert_matches_sql(df, root: str, sql: str, ordered: bool = False) -> None:
    """The job's column names and rows equal the reference statement's."""
    cursor = _duck(root, sql)
    expected_columns = [d[0] for d in cursor.description]
    expected = cursor.fetchall()
    assert df.columns == expected_columns, f"{df.columns} != {expected_columns}"
    assert_same_rows(spark_rows(df), expected, ordered=ordered)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{a} != {e}"
