"""Fingerprints of texts that survive edits: what follows the most common words.

A spot is a common word together with the next content words behind it, common words skipped. Common
words are everywhere in prose and rare in menus and tables, so spots are taken from the running text. The
spots of a text, as a set of 32-bit hashes, are its fingerprint. Two fingerprints are compared by the
share of spots they have in common. Their sizes bound that share from above, so most unlike pairs are
told apart without looking at a single spot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.words import Block, blocks, mix

#: How many of the most common words open a spot, and how many content words follow each.
COMMON_WORDS = 32
CHAIN = 2
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 1 << 20


def common_words(docs: DataFrame, count: int = COMMON_WORDS) -> list[int]:
    """Hashes of the ``count`` most common words of all texts, whatever their case; ties by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n = none = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            counted = [(words, n), *(np.unique(b.hash, return_counts=True) for b in blocks(batch.column("text"), fold_case=True))]
            words, place = np.unique(np.concatenate([w for w, _ in counted]), return_inverse=True)
            n = np.zeros(len(words), dtype=np.int64)
            np.add.at(n, place, np.concatenate([c for _, c in counted]))
            if len(words) > COUNTED_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])
                words, n = none
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row["word"] for row in counts.orderBy(F.desc("n"), "word").limit(count).collect()]


def _spots(block: Block, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted spots of a block's texts without repeats, and where those of each text begin."""
    is_common = np.isin(block.hash, common)
    opens = is_common.copy()
    opens[block.first[:-1][np.diff(block.first) > 0]] = True
    at, content = np.flatnonzero(opens), np.flatnonzero(~is_common)
    row = np.searchsorted(block.first, at, side="right") - 1
    following = np.searchsorted(content, at, side="right")
    spots, end = block.hash[at], block.first[row + 1]
    places = np.append(content, len(block.hash))
    hashes = np.append(block.hash, np.uint64(0))
    for step in range(CHAIN):
        place = places[np.minimum(following + step, len(content))]
        spots = mix(spots + hashes[np.where(place < end, place, len(block.hash))])
    found = np.unique(row.astype(np.uint64) << np.uint64(32) | spots >> np.uint64(32))
    return (found & np.uint64(0xFFFFFFFF)).astype(np.int64), np.searchsorted(found >> np.uint64(32), np.arange(block.rows + 1))


def _fingerprints(texts: pa.Array, common: np.ndarray) -> pa.Array:
    values, ends = [np.zeros(0, dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
    for block in blocks(texts, fold_case=True):
        spots, first = _spots(block, common)
        values.append(spots)
        ends.append(first[1:] + ends[-1][-1])
    return pa.ListArray.from_arrays(np.concatenate(ends).astype(np.int32), np.concatenate(values))


def fingerprinter(common: list[int], columns: Mapping[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What :func:`add_fingerprints` does to the batches of a task, for jobs that make their texts there."""
    words = np.array(common, dtype=np.int64).view(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            made = [_fingerprints(c, words) if f in columns else c for f, c in zip(names, batch.columns)]
            yield pa.RecordBatch.from_arrays(made, names=[columns.get(f, f) for f in names])

    return run


def add_fingerprints(df: DataFrame, common: list[int], columns: Mapping[str, str]) -> DataFrame:
    """``df`` with the fingerprint of each text column in ``columns`` in its place, under the name given there.

    A fingerprint is a sorted array of numbers. Case is ignored for the letters A to Z. The first word of
    a text always opens a spot, so only texts without words, nulls included, have an empty fingerprint.
    Equal texts have equal fingerprints. Repeated rows stay, an empty table gives an empty one.
    """
    spots = T.ArrayType(T.LongType())
    fields = [T.StructField(columns[f.name], spots) if f.name in columns else f for f in df.schema.fields]
    return df.mapInArrow(fingerprinter(common, columns), T.StructType(fields))


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Share of the spots of two fingerprints that both hold, from 0 to 1; two empty ones are alike.

    If the share must be below ``at_least`` because one set is so much larger, it is given as 0.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    return F.when(large == 0, 1.0).when((small == 0) | (small < at_least * large), 0.0).otherwise(both / (F.size(a) + F.size(b) - both))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal numbers, separated by hyphens."""
    return F.array_join(F.transform(fingerprint, F.hex), "-")
