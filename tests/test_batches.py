"""Batches are appended once, whatever is delivered twice or stopped half-way."""

from __future__ import annotations

import uuid

import pytest

from tallyhouse import jobs
from tallyhouse.sources.batches import BatchTable
from tallyhouse.sources.tables import OPERATIONAL_SCHEMAS, read_source
from tests.conftest import assert_same_rows, data_root, duck_rows, spark_rows

MONTHS_SQL = """
WITH h AS (SELECT *, strftime(order_date, '%Y-%m') AS batch_id FROM order_headers),
m AS (SELECT order_id, min(batch_id) AS batch_id FROM h GROUP BY 1),
r AS (SELECT 'order_headers' AS t, batch_id FROM h
      UNION ALL SELECT 'order_details', coalesce(m.batch_id, 'unknown') FROM order_details d LEFT JOIN m USING (order_id)),
n AS (SELECT t, batch_id, count(*) AS n FROM r GROUP BY ALL)
SELECT t, batch_id, n, CAST(sum(n) OVER (PARTITION BY t ORDER BY batch_id) AS BIGINT) FROM n
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_months_are_appended_once(spark, scale, tmp_path):
    root, database = data_root(scale), f"orders_{uuid.uuid4().hex}"
    log = spark_rows(jobs.append_monthly_orders(spark, root, database, str(tmp_path)))
    assert_same_rows(log, duck_rows(root, MONTHS_SQL))
    files = set(spark.table(f"{database}.order_details").inputFiles())
    assert spark_rows(jobs.append_monthly_orders(spark, root, database, deliveries=1)) == log
    assert set(spark.table(f"{database}.order_details").inputFiles()) == files
    src = read_source(spark, root)
    for name in ("order_headers", "order_details"):
        stored = BatchTable(spark, database, name, OPERATIONAL_SCHEMAS[name]).read()
        assert_same_rows(spark_rows(stored), spark_rows(src.table(name)))


def test_a_stopped_batch_is_replaced(spark, tmp_path):
    schema = OPERATIONAL_SCHEMAS["cities"]
    table = BatchTable(spark, f"cities_{uuid.uuid4().hex}", "cities", schema, str(tmp_path))
    rows = spark.createDataFrame([(1, "A", "N", "b1"), (1, "A", "N", "b1"), (2, "B", "S", "b2")], f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schema)}, batch_id string")
    assert table.append(rows.where("batch_id = 'b1'")) == 1
    # What a delivery leaves behind that was stopped before its batch was logged.
    rows.where("batch_id = 'b2'").selectExpr("*", "'stopped'").write.insertInto(table.table)
    assert table.read().count() == 2
    assert table.append(rows) == 1 and table.append(rows) == 0
    assert sorted(r["city_id"] for r in table.read().collect()) == [1, 1, 2]
    assert sorted(map(tuple, table.log().drop("delivery").collect())) == [("b1", 2, 2), ("b2", 1, 3)]
