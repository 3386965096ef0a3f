"""Consecutive numbering without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here rows are split into
slices, each slice is counted, the running offsets of the slices (one small row per slice, so a
bounded broadcast) are added to a row number computed inside each slice. The slice count follows
the row count (at most about ``ROWS_PER_SLICE`` rows per slice, a power of two, ``LEAST_SLICES`` for
small tables), so no slice outgrows one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources import store

ROWS_PER_SLICE = 2_000_000
LEAST_SLICES = 8


def slices_for(rows: int, rows_per_slice: int = ROWS_PER_SLICE) -> int:
    """Smallest power of two of slices, from ``LEAST_SLICES`` on, that keeps each at or below
    ``rows_per_slice`` rows."""
    needed = max(LEAST_SLICES, -(-rows // rows_per_slice))
    return 1 << (needed - 1).bit_length()


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _number_within_slices(
    sliced: DataFrame, order_by: Sequence[Column | str], name: str, start: int | Column
) -> DataFrame:
    counts = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice: a bounded, tiny table whatever the data size.
    offsets = counts.select("_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_slice").orderBy(*_cols(order_by))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        sliced.join(F.broadcast(offsets), "_slice")
        .withColumn(name, (start_col + F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_slice", "_offset")
    )


def hash_slice(natural_key: Sequence[str], slices: int) -> Column:
    """The slice of a row in :func:`assign_hashed_keys`; rows of lower slices have lower numbers."""
    return F.pmod(F.xxhash64(*natural_key), F.lit(slices)).cast("int")


def assign_hashed_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    name: str,
    start_after: int | Column = 0,
    slices: int | None = None,
) -> DataFrame:
    """Number rows ``start_after + 1 .. start_after + n``, one number per row.

    Rows must be unique in ``natural_key``. Which row gets which number depends only on the key
    values (and the row count): rows go to hash slices of the key and are numbered by key inside a
    slice. Hash slices stay balanced even when the key space is dense or clustered.
    """
    slices = slices or slices_for(df.count())
    sliced = df.withColumn("_slice", hash_slice(natural_key, slices))
    return _number_within_slices(sliced, list(natural_key), name, start_after)


def number_in_order(
    df: DataFrame,
    column: str,
    name: str,
    start_after: int = 0,
    descending: bool = False,
    slices: int | None = None,
) -> DataFrame:
    """Number rows consecutively by the numeric ``column`` (values must be unique and non-null).

    The rows are partitioned by ranges of the column and written once with the number of their
    range, so a row's slice is fixed before slices are counted. Slice ``i`` holds smaller values
    than slice ``i + 1``.
    """
    order = [F.col(column).desc() if descending else F.col(column).asc()]
    ranged = df.repartitionByRange(slices or slices_for(df.count()), *order)
    sliced = store.materialize(ranged.withColumn("_slice", F.spark_partition_id()))
    return _number_within_slices(sliced, order, name, start_after)


def part_ends(df: DataFrame, column: str, parts: int) -> list:
    """The highest value of each of ``parts`` equal parts of the sorted rows, but for the last part.

    Exact, whatever the number of rows: equal values are counted first, so none of them is hot, and
    the counts are summed up range by range.
    """
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counted.repartitionByRange(slices_for(counted.count()), column)
    sliced = store.materialize(ranged.withColumn("_slice", F.spark_partition_id()))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice: a bounded, tiny table whatever the data size.
    offsets = sliced.groupBy("_slice").agg(F.sum("_n").alias("_rows")).select("_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    total = sliced.agg(F.sum("_n")).first()[0] or 0
    up_to = F.col("_offset") + F.sum("_n").over(Window.partitionBy("_slice").orderBy(column))
    reached = sliced.join(F.broadcast(offsets), "_slice").withColumn("_up_to", up_to)
    ends = [F.min(F.when(F.col("_up_to") * parts >= k * total, F.col(column))) for k in range(1, parts)]
    return list(reached.agg(*ends).first())


def dense_rank_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name`` = 1 + the number of distinct ``value``s greater than the row's (no gaps).

    Only the distinct values are ranked; the ranks are joined back on the value.
    """
    values = df.select(value).where(F.col(value).isNotNull()).distinct()
    ranked = number_in_order(values, value, name, descending=True)
    return df.join(ranked, value, "left")
