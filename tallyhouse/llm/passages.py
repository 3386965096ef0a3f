"""Removal of passages that an earlier document already contains.

Finding repeats is a question about suffixes: two documents share a passage of n words where the
suffix tree of all texts has a node at least n words deep with leaves in both. One tree over a
corpus fits nowhere, so its suffixes are split by a phrase near their beginning, and each group is
worked out alone, cut off at depth n:

1. Every window of n words is filed under one of the phrases in it, the one with the smallest
   hash. Equal windows are filed under equal phrases. Successive windows mostly share their
   phrase and travel as one row, about a fifth as many rows as there are words.
2. Rows of one phrase are sorted by the hash of the whole window. Each run of equal windows is a
   node of the tree, and its smallest document keeps the words.

Copies inside one block of input are settled before anything is shuffled, so a passage that many
documents share sends one row per block to its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import words
from tallyhouse.llm.stages import run_starts, whole_keys, write_stage

#: Most windows that one row stands for; they are flagged in the bits of a long.
_MOST_WINDOWS = 30
_SHORTEST_PHRASE = 4


def _file_windows(size: int):
    """Rows ``(phrase, doc_id, start, n, windows)``: ``n`` windows from word ``start`` on, with
    their hashes. Rows without ``windows`` repeat a smaller document for sure."""
    span = max(1, min(size - _SHORTEST_PHRASE, _MOST_WINDOWS))
    names = ["phrase", "doc_id", "start", "n", "windows"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in words.blocks(batch.column("text")):
                window, whole = block.grams(size)
                at = np.flatnonzero(whole)
                if not len(at):
                    continue
                phrase, _ = block.grams(size - span + 1)
                lowest = np.lib.stride_tricks.sliding_window_view(phrase, span)[at].argmin(axis=1) + at
                doc = np.repeat(np.arange(block.rows), np.diff(block.first))[at]
                first = run_starts([lowest, doc])
                n = np.diff(np.append(first, len(at)))
                last, owner = first + n - 1, ids[block.row + doc[first]]
                # First and last window overlap, so together they fix the words of the row.
                order = np.lexsort((owner, n, window[at[last]], window[at[first]]))
                same = run_starts([window[at[first[order]]], window[at[last[order]]], n[order]])
                smallest = np.repeat(owner[order[same]], np.diff(np.append(same, len(order))))
                known = np.empty(len(order), dtype=bool)
                known[order] = owner[order] > smallest
                key = phrase[lowest[first]].copy()
                start = at[first] - block.first[doc[first]]
                key[known] = words.mix(key[known] + owner[known].astype(np.uint64) * np.uint64(31) + start[known].astype(np.uint64))
                sent = np.repeat(~known, n)
                sizes = np.where(known, 0, n)
                offsets = pa.py_buffer((np.concatenate([[0], np.cumsum(sizes)]) * 8).astype(np.int32).tobytes())
                valid = pa.py_buffer(np.packbits(~known, bitorder="little").tobytes())
                hashes = pa.py_buffer(window[at][sent].astype("<u8").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key.view(np.int64)),
                        pa.array(owner),
                        pa.array(start.astype(np.int32)),
                        pa.array(n.astype(np.int32)),
                        pa.Array.from_buffers(pa.binary(), len(n), [valid, offsets, hashes]),
                    ],
                    names=names,
                )

    return run


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(doc_id, start, repeated)`` with a bit for each window that a smaller document has."""
    for table in whole_keys(batches, ["phrase"]):
        table = table.combine_chunks()
        phrase, ids, start, n = (table.column(c).to_numpy() for c in ("phrase", "doc_id", "start", "n"))
        windows = table.column("windows").chunk(0)
        known = windows.is_null().to_numpy(zero_copy_only=False)
        repeated = np.where(known, (np.int64(1) << n.astype(np.int64)) - 1, 0)
        open_ = np.flatnonzero(~known)
        hashes = np.frombuffer(b"".join(windows.drop_null().to_pylist()), dtype="<u8")
        row = np.repeat(open_, n[open_])
        order = np.lexsort((ids[row], hashes, phrase[row]))
        nodes = run_starts([phrase[row[order]], hashes[order]])
        smallest = np.repeat(ids[row[order[nodes]]], np.diff(np.append(nodes, len(order)))) if len(order) else ids[:0]
        again = order[ids[row[order]] > smallest]
        place = np.arange(len(row)) - np.repeat(np.cumsum(n[open_]) - n[open_], n[open_])
        np.bitwise_or.at(repeated, row[again], np.int64(1) << place[again])
        found = np.flatnonzero(repeated)
        yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(start[found]), pa.array(repeated[found])], names=["doc_id", "start", "repeated"])


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column("text"), batch.column("found")
            left, totals, gone = texts.to_pylist(), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            at, flat = found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), found.flatten()
            first = np.concatenate([[0], np.cumsum(at)])
            starts, bits = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for block in words.blocks(texts):
                totals[block.row : block.row + block.rows] = np.diff(block.first)
                for i in np.flatnonzero(at[block.row : block.row + block.rows]):
                    row, begin, end = block.row + i, block.first[i], block.first[i + 1]
                    own = slice(first[row], first[row + 1])
                    set_ = (bits[own, None] >> np.arange(_MOST_WINDOWS)) & 1 == 1
                    s = (starts[own, None] + np.arange(_MOST_WINDOWS))[set_]
                    change = np.zeros(end - begin + 1, dtype=np.int64)
                    np.add.at(change, s, 1)
                    np.add.at(change, s + size, -1)
                    drop = np.cumsum(change[:-1]) > 0
                    left[row] = _without(texts[row].as_py().encode(), block.start[begin:end] - block.offsets[i], drop)
                    gone[row] = drop.sum()
            rest = [c for c in batch.schema.names if c not in ("text", "found")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in rest], pa.array(left, pa.string()), pa.array(totals), pa.array(gone)], names=[*rest, "text", "n_words", "n_removed"]
            )

    return run


def _without(text: bytes, starts: np.ndarray, drop: np.ndarray) -> str:
    """The text without the dropped words and the white space after each."""
    edges = np.flatnonzero(np.diff(drop.astype(np.int8), prepend=0, append=0))
    bounds = np.append(starts, len(text))[edges]
    kept, last = [], 0
    for a, b in bounds.reshape(-1, 2).tolist():
        kept.append(text[last:a])
        last = b
    return b"".join([*kept, text[last:]]).decode()


def drop_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """``docs`` without the words of every window of ``size`` words that also starts in a document
    with a smaller ``doc_id``, and two more columns: ``n_words`` before and ``n_removed``.

    Words are runs of characters other than white space, compared exactly. Windows are judged on
    the texts as given, not on what is left. Kept words keep the white space between them. Repeats
    within one document stay. Texts shorter than a window, null and empty texts pass unchanged.
    Rows that share a ``doc_id`` count as one document; other columns pass unchanged.
    """
    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    filed = read.mapInArrow(_file_windows(size), "phrase long, doc_id long, start int, n int, windows binary")
    groups = filed.repartition("phrase").sortWithinPartitions("phrase")
    found = write_stage(groups.mapInArrow(_find_repeats, "doc_id long, start int, repeated long"), "repeats")
    by_doc = found.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("start", "repeated")).alias("found"))
    # A column of the input with one of the names used here is set aside under another.
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    plain = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)], F.col("text").cast("string"), F.col("doc_id").cast("long").alias("_doc"))
    joined = plain.join(by_doc, "_doc", "left").drop("_doc")
    schema = ", ".join([f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(others)] + ["text string, n_words long, n_removed long"])
    cut = joined.mapInArrow(_cut(size), schema)
    order = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return cut.select(*[F.col("text") if c == "text" else F.col(f"c{others.index(c)}").alias(c) for c in order], "n_words", "n_removed")
