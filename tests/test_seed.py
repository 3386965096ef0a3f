"""New master rows: rules, ids that continue, batches added whole or not at all; and the change log."""

from __future__ import annotations

import tempfile

import pytest
from tallyhouse.sources import seed
from tallyhouse.sources.tables import OPERATIONAL_SCHEMAS, read_source

SHEET = "line_no long, table_name string, city_name string, region string, category_name string, description string, branch_name string, city_id long, address string, phone string, opening_date date"


def sheet_of(spark, *rows):
    """A sheet of rows made up for the test; a row names only its own columns."""
    names = [part.split()[0] for part in SHEET.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SHEET).selectExpr(
        "*", "null::string product_name", "null::long category_id", "null::decimal(10,2) unit_price", "null::decimal(10,2) unit_cost",
        "null::string first_name", "null::string last_name", "null::string email", "null::date hire_date", "null::decimal(10,2) salary", "null::long branch_id",
    )


@pytest.fixture
def src(spark, sf0001):
    src = read_source(spark, sf0001)
    cities = spark.createDataFrame([(4, "Oldtown", "North"), (7, "Mill", "South")], OPERATIONAL_SCHEMAS["cities"])
    categories = spark.createDataFrame([(3, "Toys", None, True)], OPERATIONAL_SCHEMAS["categories"])
    return src.replace(cities=cities, categories=categories, branches=src.branches.limit(0))


def told(df):
    return {r.line_no: (r.table_name, r.failed_rules, r.new_id) for r in df.collect()}


def test_ids_continue_and_a_bad_row_keeps_its_whole_batch_out(spark, src):
    out = tempfile.mkdtemp(prefix="run-")
    branch = {"table_name": "branches", "branch_name": "Centre", "address": "Main Street 1"}
    sheet = sheet_of(
        spark,
        {"line_no": 5, "table_name": "cities", "city_name": "Ford", "region": "East"},
        {"line_no": 2, "table_name": "cities", "city_name": "Lake", "region": "East"},
        {"line_no": 3, "table_name": "categories", "category_name": "TOYS "},
        {"line_no": 4, "table_name": "categories", "category_name": "Books"},
        {"line_no": 6, **branch, "city_id": 9},
        {"line_no": 7, **branch, "city_id": 99},
        {"line_no": 8, "table_name": "elsewhere"},
    )
    assert told(seed.seed_master_data(sheet, src, out)) == {
        2: ("cities", [], 8),
        5: ("cities", [], 9),
        3: ("categories", ["unique"], None),
        4: ("categories", [], None),
        6: ("branches", ["required"], None),
        7: ("branches", ["required", "parent"], None),
    }
    assert seed.stored_table(src, out, "cities").count() == 4
    assert seed.stored_table(src, out, "categories").count() == 1

    again = sheet_of(
        spark,
        {"line_no": 1, "table_name": "cities", "city_name": "Lake", "region": "West"},
        {"line_no": 2, "table_name": "categories", "category_name": "Books", "description": "x" * 300},
    )
    assert told(seed.seed_master_data(again, src, out)) == {1: ("cities", ["unique"], None), 2: ("categories", [], 4)}
    assert [r.is_active for r in seed.stored_table(src, out, "categories").collect()] == [True, True]
