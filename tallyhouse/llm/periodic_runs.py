"""Stretches of words that repeat with a fixed period, and texts that keep only the first period.

A run is a stretch whose words equal those one period later, at least twice the period long and not
extendable. Runs are sought at doubling scales. At each scale the words are cut into blocks, short
enough that every run with a period of that scale holds a whole block and its next copy. The sum of
squared differences between a block and each later place is a convolution, taken by a
number-theoretic transform, which is exact modulo a prime. Where the sum is zero the block occurs
again, and the distance is a possible period; comparing the words from there in both directions
confirms it and gives the run. Blocks with a word that does not recur in reach are left out first.

The words of many texts are searched together, with a unique mark between texts. Nothing is shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RUNS = "array<struct<start: long, length: long, period: long>>"
#: Words that are searched together; a longer text is searched alone.
BATCH_WORDS = 1 << 17
#: Numbers that one transform holds, unless a single block needs more.
TRANSFORM_SIZE = 1 << 19

PRIME = 15 * 2**27 + 1
PRIMITIVE_ROOT = 31
_P = np.uint64(PRIME)


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(PRIMITIVE_ROOT, (PRIME - 1) // (2 * half), PRIME)
    powers = np.ones(1, dtype=np.uint64)
    step = pow(root, -1, PRIME) if inverse else root
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), PRIME)) % _P])
    return powers


def _transform(a: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in place; the results are in bit-reversed order."""
    rows, n = a.shape
    half = n // 2
    while half:
        pairs = a.reshape(rows, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        difference = (low + (_P - high)) * _roots(half, False) % _P
        np.remainder(low + high, _P, out=low)
        high[:] = difference
        half //= 2
    return a


def _inverse(a: np.ndarray) -> np.ndarray:
    """The rows that :func:`_transform` made these from, in place."""
    rows, n = a.shape
    half = 1
    while half < n:
        pairs = a.reshape(rows, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        turned = high * _roots(half, True) % _P
        np.remainder(low + (_P - turned), _P, out=high)
        np.remainder(low + turned, _P, out=low)
        half *= 2
    return a * np.uint64(pow(n, -1, PRIME)) % _P


def occurrences(words: np.ndarray, starts: np.ndarray, size: int, near: int, far: int) -> tuple[np.ndarray, np.ndarray]:
    """Block starts and distances from ``near`` to ``far`` at which the ``size`` words of a block occur again.

    ``far - near`` is at most ``3 * size``. Two different stretches are reported only if their squared
    differences add up to a multiple of the prime.
    """
    lags = far - near + 1
    rows = max(1, TRANSFORM_SIZE // (4 * size))
    found_starts, found_distances = [], []
    for i in range(0, len(starts), rows):
        part = starts[i : i + rows, None]
        block = np.zeros((len(part), 4 * size), dtype=np.uint64)
        block[:, :size] = words[part + np.arange(size - 1, -1, -1)]
        later = np.zeros_like(block)
        places = part + np.arange(near, far + size)
        later[:, : lags + size - 1] = words[np.minimum(places, len(words) - 1)]
        own = (block * block % _P).sum(axis=1, keepdims=True)
        sums = np.zeros((len(part), lags + size), dtype=np.uint64)
        np.cumsum(later[:, : lags + size - 1] ** 2 % _P, axis=1, out=sums[:, 1:])
        others = sums[:, size:] - sums[:, :-size]
        products = _inverse(_transform(block) * _transform(later) % _P)[:, size - 1 : size - 1 + lags]
        row, lag = np.nonzero((own + others + np.uint64(2) * (_P - products)) % _P == 0)
        found_starts.append(part[row, 0])
        found_distances.append(lag + near)
    return np.concatenate(found_starts or [starts]), np.concatenate(found_distances or [starts])


def _agreement(words: np.ndarray, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, going by ``step``."""
    agreed = np.zeros(len(a), dtype=np.int64)
    live, width = np.arange(len(a)), 16
    while len(live):
        ahead = step * (agreed[live, None] + np.arange(width))
        x, y = (np.clip(p[live, None] + ahead, 0, len(words) - 1) for p in (a, b))
        same = words[x] == words[y]
        more = np.where(same.all(axis=1), width, same.argmin(axis=1))
        agreed[live] += more
        live = live[more == width]
        width = min(2 * width, max(16, TRANSFORM_SIZE // max(1, len(live))))
    return agreed


def find_runs(words: np.ndarray, longest: int, least: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs of at least ``least`` words, by start and period.

    ``words`` are numbers below the prime, the first and the last of which occur once. No run is
    longer than ``longest`` words.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    gap = np.full(n, n, dtype=np.int64)
    gap[order[:-1][again]] = np.diff(order)[again]
    numbers = words.astype(np.uint64)
    # For each word, the end and the period of a run that holds it: multiples of that period are no news.
    run_end, run_period = np.zeros(n, dtype=np.int64), np.ones(n, dtype=np.int64)
    runs = [np.zeros((0, 3), dtype=np.int64)]
    size, near, far = 2, 1, 6
    while 2 * near <= longest:
        blocks = np.flatnonzero(gap[: n // size * size].reshape(-1, size).max(axis=1) <= far)
        start, period = occurrences(numbers, blocks * size, size, near, far)
        known = (start + period + size <= run_end[start]) & (period % run_period[start] == 0)
        start, period = start[~known], period[~known]
        by = np.lexsort((start, period))
        start, period = start[by], period[by]
        first = np.ones(len(start), dtype=bool)
        first[1:] = (np.diff(start) != size) | (np.diff(period) != 0)
        start, period = start[first], period[first]
        before = _agreement(words, start - 1, start - 1 + period, -1)
        length = before + _agreement(words, start, start + period, 1) + period
        long = length >= np.maximum(least, 2 * period)
        rows = np.stack([start - before, length, period], axis=1)[long]
        for begin, count, distance in rows[np.lexsort((-rows[:, 2], rows[:, 1]))].tolist():
            run_end[begin : begin + count], run_period[begin : begin + count] = begin + count, distance
        runs.append(rows)
        size *= 2
        near, far = far + 1, 4 * size - 2
    found = np.concatenate(runs)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    smallest = np.ones(len(found), dtype=bool)
    smallest[1:] = (np.diff(found[:, :2], axis=0) != 0).any(axis=1)
    found = found[smallest]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _search(texts: list[list[bytes]], least: int) -> Iterator[np.ndarray]:
    """The runs of each text, with starts counted from its first word."""
    new = itertools.count(1)
    numbers: dict[bytes, int] = {}
    parts = [np.array([0])]
    for text in texts:
        parts.append(np.fromiter(map(numbers.setdefault, text, new), dtype=np.int64, count=len(text)))
        parts.append(np.array([next(new)]))
    first = np.cumsum([len(p) for p in parts])[:-1:2]
    runs = find_runs(np.concatenate(parts), max(map(len, texts)), least)
    bounds = np.searchsorted(runs[:, 0], [*first, np.iinfo(np.int64).max])
    for i, begin in enumerate(first):
        yield runs[bounds[i] : bounds[i + 1]] - [begin, 0, 0]


def _without_repeats(text: list[bytes], runs: np.ndarray) -> bytes:
    if not len(runs):
        return b" ".join(text)
    change = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(itertools.compress(text, np.cumsum(change[:-1]) == 0))


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``(doc_id, n_words, runs, text)``: the runs of ``least`` words or more in each text, and its words
    without those that a run repeats, joined by one space.

    ``runs`` is sorted by start (counted in words from 0) and period. Words are separated by the
    space and the control characters 9 to 13. A word is left out if any run contains it after that
    run's first period. A null or empty text has no words, no runs and an empty text. Repeated rows
    are treated one by one, an empty table gives an empty one, and other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def batch_of(ids: list, texts: list[list[bytes]], id_arrow: pa.DataType) -> pa.RecordBatch:
        runs = list(_search(texts, least))
        every = np.concatenate(runs)
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
        fields = pa.StructArray.from_arrays([pa.array(every[:, i]) for i in range(3)], fields=list(run_type.value_type))
        shorter = pa.array(map(_without_repeats, texts, runs), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, id_arrow), pa.array([len(t) for t in texts], pa.int64()), pa.ListArray.from_arrays(offsets, fields), shorter],
            names=["doc_id", "n_words", "runs", "text"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary())):
                words = (text.as_py() or b"").split()
                if texts and held + len(words) > BATCH_WORDS:
                    yield batch_of(ids, texts, doc_id.type)
                    ids, texts, held = [], [], 0
                ids.append(doc_id.as_py())
                texts.append(words)
                held += len(words)
            if texts:
                yield batch_of(ids, texts, batch.column("doc_id").type)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_words long, runs {RUNS}, text string")
