"""Add new master rows (cities, categories, branches, products, employees) to the stored tables.

The rows come in one sheet: ``line_no``, the ``table_name`` a row belongs to, and the columns of all
five tables. Rows of one table are a batch. A batch is checked as a whole and added whole or not
at all. Added rows are kept beside the table they extend, in ``<out>/<table>``; a later run with
the same ``out`` sees them and continues their ids.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import number_in_order
from tallyhouse.functions.text import fold_key
from tallyhouse.operators import contracts
from tallyhouse.sources import store
from tallyhouse.sources.tables import OPERATIONAL_SCHEMAS, PRIMARY_KEYS, Source, conform

#: Parents before children.
SEEDED = ("cities", "categories", "branches", "products", "employees")


def stored_table(src: Source, out: str, table: str) -> DataFrame:
    """The rows of a master table and those that earlier runs added under ``out``."""
    spark = src.table(table).sparkSession
    return src.table(table).unionByName(store.read_or_empty(spark, f"{out}/{table}", OPERATIONAL_SCHEMAS[table]))


def _batch(sheet: DataFrame, table: str) -> DataFrame:
    """The rows of one table with its columns; those that the sheet lacks take their defaults."""
    key = PRIMARY_KEYS[table]
    given = [c for c in OPERATIONAL_SCHEMAS[table].fieldNames() if c in sheet.columns and c != key]
    rows = sheet.where(F.col("table_name") == table).select("line_no", F.lit(0).cast("bigint").alias(key), *given)
    return contracts.apply_defaults(rows, table)


def _with_failed_rules(batch: DataFrame, table: str, stored: Mapping[str, DataFrame]) -> DataFrame:
    problems = contracts.problem_list(table)
    has = lambda problem: F.exists(problems, lambda p: p["problem"] == problem)
    in_range = [rule for _, rule in contracts.range_rules().get(table, [])]
    out_of_range = reduce(Column.__or__, [F.coalesce(~rule, F.lit(False)) for rule in in_range], F.lit(False))
    failed = {"required": has("null"), "length": has("too_long"), "range": out_of_range}
    for column in [c for t, c in contracts.UNIQUE_TEXT_KEYS if t == table]:
        folded = fold_key(F.col(column)).alias("_folded")
        held = stored[table].select(folded).unionAll(batch.select(folded)).groupBy("_folded").agg(F.count(F.lit(1)).alias("_holders"))
        batch = batch.withColumn("_folded", fold_key(F.col(column))).join(held.where("_folded is not null"), "_folded", "left")
        failed["unique"] = F.coalesce(F.col("_holders") > 1, F.lit(False))
    for column, parent in [(c, p) for t, c, p in contracts.FOREIGN_KEYS if t == table]:
        ids = stored[parent].select(F.col(PRIMARY_KEYS[parent]).alias(column)).distinct().withColumn("_parent", F.lit(True))
        batch = batch.join(ids, column, "left")
        failed["parent"] = F.col(column).isNotNull() & F.col("_parent").isNull()
    return batch.withColumn("failed_rules", F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in failed.items()])))


def seed_master_data(sheet: DataFrame, src: Source, out: str) -> DataFrame:
    """Add each batch of ``sheet`` that breaks no rule to its table; tell of every row.

    Returns ``(table_name, line_no, failed_rules, new_id)``. Ids continue after the largest stored
    one in the order of the sheet. If any row of a batch fails, the whole batch has no ids.
    """
    told = []
    for table in SEEDED:
        stored = {t: stored_table(src, out, t) for t in SEEDED}
        # Written before the batch is added: the checks must not see the rows they are about.
        checked = store.materialize(_with_failed_rules(_batch(sheet, table), table, stored))
        if checked.where(F.size("failed_rules") > 0).isEmpty():
            largest = stored[table].agg(F.max(PRIMARY_KEYS[table])).first()[0] or 0
            checked = store.materialize(number_in_order(checked, "line_no", "new_id", largest))
            added = conform(checked.withColumn(PRIMARY_KEYS[table], F.col("new_id")), OPERATIONAL_SCHEMAS[table])
            added.write.mode("append").parquet(f"{out}/{table}")
        else:
            checked = checked.withColumn("new_id", F.lit(None).cast("bigint"))
        told.append(checked.select(F.lit(table).alias("table_name"), "line_no", "failed_rules", "new_id"))
    return reduce(DataFrame.unionByName, told)
