"""Hashes of the words and word windows of many texts at once.

A word is a run of characters other than the space and the control characters 9 to 13. Those are
single bytes in UTF-8, so words are found and hashed on the bytes of a whole Arrow column with
array operations; no text is split into Python strings. Hashes have 64 bits and depend only on
the words, never on the batch they came in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed together; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers whose every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_FOLD_AZ = np.arange(256, dtype=np.uint8)
_FOLD_AZ[65:91] += 32


class _Powers:
    """Powers of the hash base and of its inverse, kept for the longest block so far."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n + 1:
            cls.up, cls.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)])) for b in (_BASE, _INVERSE)
            )
        return cls.up, cls.down


@dataclass
class Block:
    """Words of consecutive texts. ``first[i]:first[i + 1]`` are the words of text ``i``, which begins
    at byte ``offsets[i]`` of the block; ``start`` are the words' first bytes in the block."""

    row: int
    offsets: np.ndarray
    start: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.first) - 1

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words from each word on, and whether they all lie in one text."""
        total = len(self.hash)
        out = np.zeros(total, dtype=np.uint64)
        if total >= n:
            acc = out[: total - n + 1]
            for j, factor in enumerate(gram_factors(0, n)):
                acc += self.hash[j : total - n + 1 + j] * factor
            acc[:] = mix(acc)
        last = np.repeat(self.first[1:], np.diff(self.first))
        return out, np.arange(total) + n <= last


def gram_factors(start: int, n: int) -> np.ndarray:
    """Odd factors that give each word of a window a weight of its place."""
    return mix(np.arange(start + 1, start + n + 1, dtype=np.uint64) * _BASE) | np.uint64(1)


def blocks(texts: pa.Array, fold_case: bool = False) -> Iterator[Block]:
    """Word hashes of a string column, a block of rows at a time; a null has no words.

    ``fold_case`` lower-cases the letters A to Z, and only those.
    """
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        stop = min(stop, len(texts))
        yield _hash_block(row, raw[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], fold_case)
        row = stop


def _hash_block(row: int, data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> Block:
    inside = ~_SEPARATOR[data]
    before = np.empty(len(data), dtype=bool)
    before[:1] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False  # a text starts a new word
    after = np.empty(len(data), dtype=bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = offsets[1:] - 1
    after[ends[ends >= 0]] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = _Powers.of(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[_FOLD_AZ[data] if fold_case else data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Block(row, offsets, start, hashes, np.searchsorted(start, offsets))
