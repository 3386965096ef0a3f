"""Consecutive numbering over several slices, with one dominant range and repeated runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhouse.functions.keys import assign_hashed_keys, number_in_order, slices_for


def test_small_tables_use_several_slices():
    assert slices_for(10) == 8
    assert slices_for(100_000_000) == 64


def test_order_over_slices(spark):
    df = spark.range(0, 5000, 1, 3).select((F.col("id") * F.col("id")).alias("v"))
    up = number_in_order(df, "v", "pos", slices=16).orderBy("v").collect()
    assert [r["pos"] for r in up] == list(range(1, 5001))
    down = number_in_order(df, "v", "pos", start_after=7, descending=True).orderBy(F.desc("v")).collect()
    assert [r["pos"] for r in down] == list(range(8, 5008))


def test_hashed_keys_are_consecutive(spark):
    keys = [r["k"] for r in assign_hashed_keys(spark.range(1000), ["id"], "k", 50, slices=16).collect()]
    assert sorted(keys) == list(range(51, 1051))
