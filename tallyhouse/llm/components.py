"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.stages import write_stage

LINKS = "a long, b long"


def smallest_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links ``a[i]``-``b[i]``, each with the smallest node it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    low = np.arange(len(nodes))
    while True:
        best = np.minimum(low[x], low[y])
        new = low.copy()
        np.minimum.at(new, x, best)
        np.minimum.at(new, y, best)
        np.minimum.at(new, low[x], best)
        np.minimum.at(new, low[y], best)
        new = new[new]
        if np.array_equal(new, low):
            return nodes, nodes[low]
        low = new


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by as few that connect the same nodes."""
    for batch in batches:
        if batch.num_rows:
            nodes, roots = smallest_roots(batch.column("a").to_numpy(), batch.column("b").to_numpy())
            far = nodes != roots
            yield pa.RecordBatch.from_arrays([pa.array(nodes[far]), pa.array(roots[far])], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)`` that is linked to another node.

    ``component`` is the smallest node reachable, so the smallest nodes themselves have no row.
    Each round ties the neighbours of every node to its smallest neighbour (first the larger
    ones, then the smaller ones), until only stars around the smallest nodes are left. A node's
    links are reduced to a minimum before they are joined, so a hub does not gather in one task.
    Null ends and loops are ignored; an empty input gives an empty result.
    """
    links = links.select("a", "b").where("a <> b")
    links = write_stage(links.mapInArrow(_stars, LINKS), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        up = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = write_stage(down.where("a <> b").distinct(), "links")
        marks = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if marks == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = marks
