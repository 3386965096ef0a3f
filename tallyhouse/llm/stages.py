"""Intermediate results that survive a lost executor, and rows handed to tasks by whole keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.sources import store

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    This cuts the lineage: a later failure repeats only what came after. Spark drops the shuffle
    files of the write as soon as it ends, so the disk holds one step of a job at a time.
    """
    spark = df.sparkSession
    path = store.new_run_dir(spark, label)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def run_starts(columns: Sequence[np.ndarray]) -> np.ndarray:
    """First index of each run of rows that are equal in all ``columns``."""
    n = len(columns[0])
    new = np.zeros(n, dtype=bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def whole_keys(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Regroup the batches of a task whose rows are sorted by ``keys`` so that no key is split.

    A table holds the rows of one key or of several. Memory follows the largest key.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if held:
            same = all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
            if not same:
                yield pa.Table.from_batches(held)
                held = []
        last = int(run_starts([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])[-1])
        if last > 0:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
