"""Physical layouts that replace the relational store's secondary indexes on large tables.

* Status and year folders let a status or date filter read only matching files.
* Bucketing headers and lines into the same number of buckets by ``order_id`` lets their join run
  without an exchange.
* Range-clustered, sorted copies per foreign key give each Parquet row group a narrow min/max
  range, so a lookup by that key skips unrelated row groups.
* One copy in the order of a curve through several keys gives each file a narrow range of every key, so
  lookups by any of them, or by several at once, skip files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.keys import number_in_order, part_ends, slices_for
from tallyhouse.operators.lines import unique_lines, unique_orders
from tallyhouse.sources import store
from tallyhouse.sources.tables import OPERATIONAL_SCHEMAS, PRIMARY_KEYS, Source

CLUSTERED_COPIES = (
    ("order_headers", "customer_id"),
    ("order_headers", "employee_id"),
    ("order_headers", "branch_id"),
    ("order_details", "product_id"),
    ("order_details", "order_id"),
)

STATUS_MARK = "is "
LOOKUP_COLUMNS = ("customer_id", "employee_id", "branch_id")
#: Rows of a block (a file), and the least number of blocks of a table.
BLOCK_ROWS = 1_000_000
LEAST_BLOCKS = 128
#: Bits of a key's rank that take turns in the order of the rows.
RANK_BITS = 8


def write_orders_partitioned(spark: SparkSession, src: Source, path: str) -> DataFrame:
    """Distinct headers plus ``order_year``, in status/year folders, date-sorted within files.

    Rows are dealt by ranges that end within a day, so the orders of one status and year, which may
    be a large share of all, are written by several tasks. A folder is named after its status with a
    mark in front, because an empty name would be read back as null. A filter on the returned
    ``order_status`` still reads only the matching folders.
    """
    orders = unique_orders(src).withColumns({"order_year": F.year("order_date"), "status": F.concat(F.lit(STATUS_MARK), "order_status")})
    (
        orders.drop("order_status")
        .repartitionByRange("status", "order_year", "order_date", "order_id")
        .sortWithinPartitions("status", "order_year", "order_date")
        .write.mode("overwrite")
        .partitionBy("status", "order_year")
        .parquet(path)
    )
    stored = spark.read.parquet(path).withColumn("order_status", F.substring("status", len(STATUS_MARK) + 1, 1 << 30))
    return stored.select(*OPERATIONAL_SCHEMAS["order_headers"].fieldNames(), "order_year")


def write_lines_bucketed_by_order(
    spark: SparkSession, src: Source, database: str, buckets: int | None, location: str | None = None
) -> DataFrame:
    """Distinct headers and lines as tables bucketed and sorted by ``order_id`` in ``database``
    (created at ``location`` when it does not exist yet); returns their join read back, which
    plans without an exchange. Without ``buckets``, their number follows that of the lines."""
    buckets = buckets or slices_for(src.order_details.count())
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for name, df in (("order_headers", unique_orders(src)), ("order_details", unique_lines(src))):
        (
            df.write.mode("overwrite")
            .bucketBy(buckets, "order_id")
            .sortBy("order_id")
            .format("parquet")
            .saveAsTable(f"{database}.{name}")
        )
    headers = spark.table(f"{database}.order_headers")
    lines = spark.table(f"{database}.order_details")
    # A merge join reads matching buckets side by side; a broadcast would add an exchange.
    return lines.join(headers.hint("merge"), "order_id").select(
        "order_detail_id", "order_id", "product_id", "quantity", "order_date", "order_status"
    )


def write_clustered_copies(spark: SparkSession, src: Source, root: str) -> DataFrame:
    """One range-clustered, sorted copy of the distinct headers or lines per foreign key; returns
    each copy's name and rows."""
    tables = {"order_headers": unique_orders(src), "order_details": unique_lines(src)}
    parts = []
    for table, column in CLUSTERED_COPIES:
        name = f"{table}__{column}"
        path = f"{root}/{name}"
        # The row id divides a key that holds a large share of the rows.
        tables[table].repartitionByRange(column, PRIMARY_KEYS[table]).sortWithinPartitions(column).write.mode("overwrite").parquet(path)
        parts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("total_rows")).select(F.lit(name).alias("copy_name"), "total_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def _rank(column: str, ends: list, first: int = 0) -> Column:
    """How many of the sorted ``ends`` lie below the column's value, found by halving; 0 for null."""
    if not ends:
        return F.lit(first)
    half = len(ends) // 2
    return F.when(F.col(column) > ends[half], _rank(column, ends[half + 1 :], first + half + 1)).otherwise(_rank(column, ends[:half], first))


def _interleaved(columns: Sequence[str], ends: Mapping[str, list]) -> Column:
    """One number from the bits of all columns' ranks, the highest first, so that rows close in it are close in each."""
    ranks = {c: _rank(c, ends[c]) for c in columns}
    bits = [F.shiftright(ranks[c], b).bitwiseAND(1).cast("long") for b in reversed(range(RANK_BITS)) for c in columns]
    return reduce(lambda number, bit: number * 2 + bit, bits)


def write_orders_for_combined_lookups(spark: SparkSession, src: Source, path: str) -> DataFrame:
    """The distinct headers in files that each cover a part of the customers, of the employees and of the
    branches; returns, per column, in how many files a value may lie on average.

    Keys are ranked by equal shares of the rows, so a customer with many orders does not widen the ranges of
    the others. Rows of one key are divided by their order id.
    """
    orders = store.materialize(unique_orders(src))
    ends = {c: [e for e in part_ends(orders, c, 1 << RANK_BITS) if e is not None] for c in LOOKUP_COLUMNS}
    curve = orders.withColumn("_place", _interleaved(LOOKUP_COLUMNS, ends))
    blocks = slices_for(orders.count(), BLOCK_ROWS)
    curve.repartitionByRange(max(blocks, LEAST_BLOCKS), "_place", "order_id").drop("_place").write.mode("overwrite").parquet(path)
    return lookup_costs(store.read_back(spark, path, orders.schema), LOOKUP_COLUMNS)


def lookup_costs(stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(lookup_column, total_rows, distinct_values, blocks, mean_blocks_read)`` of a table's files.

    A file may hold a value if that lies between its lowest and highest. Over all values, the files to read
    are as many as the values within each file's range, so ranks of the values are enough to count them.
    """
    ranges = [f(c).alias(f"{end}_{c}") for c in columns for end, f in (("low", F.min), ("high", F.max))]
    files = store.materialize(stored.groupBy(F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("n"), *ranges))
    size = files.agg(F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("blocks"))
    parts = []
    for c in columns:
        ranked = number_in_order(stored.select(c).where(F.col(c).isNotNull()).distinct(), c, "rank")
        ends = files.select(F.explode(F.array(*[F.struct(F.col(f"{e}_{c}").alias(c), F.lit(s).alias("sign")) for e, s in (("low", -1), ("high", 1))])).alias("e")).select("e.*")
        # Every file's range holds high - low + 1 values. Few files may share an end, so ends are counted first.
        covered = ranked.join(ends.groupBy(c).agg(F.sum("sign").alias("sign"), F.count_if(F.col("sign") > 0).alias("files")), c)
        within = covered.agg(F.coalesce(F.sum(F.col("rank") * F.col("sign") + F.col("files")), F.lit(0)).alias("within"))
        values = ranked.agg(F.coalesce(F.max("rank"), F.lit(0)).alias("distinct_values"))
        parts.append(
            size.join(within).join(values).select(
                F.lit(c).alias("lookup_column"), "total_rows", "distinct_values", "blocks", F.try_divide("within", "distinct_values").alias("mean_blocks_read")
            )
        )
    return reduce(DataFrame.unionByName, parts)
