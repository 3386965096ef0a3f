"""Document lengths in flat token files that have no index.

A token file is nothing but token ids, with a separator id after each document. The files are cut
into blocks that tasks read side by side. Each task finds the separators of its block with one
array comparison. A document that runs over a block's end is completed by a prefix scan over the
blocks: a running maximum of the last separator and a running count of the separators.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.stages import write_stage

BLOCK_TOKENS = 4_000_000
_FOUND = "path string, block long, nth long, after long, ended_at long"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a URI such as those that Spark lists."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def _scan(separator: int, token_type: str, block_tokens: int):
    width = np.dtype(token_type).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist()):
                system, name = open_folder(path)
                with system.open_input_file(name) as file:
                    tokens = np.frombuffer(file.read_at(block_tokens * width, block * block_tokens * width), dtype=token_type)
                ends = np.flatnonzero(tokens == separator) + block * block_tokens
                n = len(ends)
                after = pa.array(np.concatenate([[0], ends[:-1] + 1])[:n], mask=np.arange(n) == 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * n, pa.string()), pa.array(np.full(n, block)), pa.array(np.arange(n)), after, pa.array(ends)],
                    names=["path", "block", "nth", "after", "ended_at"],
                )

    return run


def document_lengths(files: DataFrame, separator: int, token_type: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``(path, document, start, n_tokens, closed)`` for every document in ``files (path, length)``.

    ``length`` is a file's size in bytes and ``token_type`` the numpy type of its ids. Documents
    count from 0 in each file; ``n_tokens`` leaves out the separator. Two separators in a row hold
    an empty document. Tokens behind the last separator are a document that is not ``closed``.
    Empty files have no documents; rows with a null path or length are ignored.
    """
    width = np.dtype(token_type).itemsize
    files = files.where("path is not null and length > 0").select("path", F.floor(F.col("length") / width).alias("tokens")).distinct()
    last_block = F.floor((F.greatest(F.col("tokens"), F.lit(1)) - 1) / block_tokens)
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))
    found = write_stage(blocks.repartition("path", "block").mapInArrow(_scan(separator, token_type, block_tokens), _FOUND), "separators")

    # Few rows: one for each block that has a separator.
    ends = found.groupBy("path", "block").agg(F.count("*").alias("n"), F.max("ended_at").alias("last"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scan = ends.select("path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("carried"))
    start = F.coalesce("after", "carried")
    closed = found.join(scan, ["path", "block"]).select(
        "path", (F.col("before") + F.col("nth")).alias("document"), start.alias("start"), (F.col("ended_at") - start).alias("n_tokens"), F.lit(True).alias("closed")
    )
    totals = ends.groupBy("path").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    start = F.coalesce(F.col("last") + 1, F.lit(0))
    open_ = files.join(totals, "path", "left").where(F.col("tokens") > start)
    return closed.unionByName(
        open_.select("path", F.coalesce("n", F.lit(0)).alias("document"), start.alias("start"), (F.col("tokens") - start).alias("n_tokens"), F.lit(False).alias("closed"))
    )
