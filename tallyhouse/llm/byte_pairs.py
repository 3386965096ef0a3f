"""Byte-pair encoding and decoding of whole texts, with the merges done by DuckDB inside each task.

A text is cut by the split pattern, and each distinct piece of a task is encoded once. The pieces
become rows of (piece, position, token). A recursive query joins neighbouring tokens with the
merge table and contracts, in every piece, the leftmost pair of the lowest rank, until no pair
merges. Decoding joins the ids with the vocabulary and concatenates in order.

Text without breaks gives pieces of any length. They are first cut between bytes that no token of the
vocabulary joins. What is long even then contracts all places of its lowest pair in one step: while a
pair has the lowest rank, merging it at one place never makes a pair of a lower rank, since the bytes
of each token merge to that token by lower ranks alone.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the vocabulary: contractions, words, numbers, symbols, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_TEXTS_AT_ONCE = 512
_MOST_PIECES = 500_000
_ROWS_AT_ONCE = 250_000
#: Bytes from which a piece contracts all places of a pair at once. Both ways give the same ids.
_LONG_PIECE = 64

# ``pos`` is a byte offset, so a token's neighbour stands ``skip`` (its length) further on. ``best``
# packs rank, position and length of the pair to contract: the token at the position becomes the
# merged one and its neighbour's row goes. A piece without a pair comes out as done.
_CONTRACT = """
WITH RECURSIVE step(piece, pos, token, done) AS (
    SELECT piece, pos, token, false FROM start
    UNION ALL
    SELECT s.piece, s.pos, CASE WHEN s.pos = (b.best >> 10) & 4294967295 THEN (b.best >> 42)::INT ELSE s.token END, b.best IS NULL
    FROM (SELECT * FROM step WHERE NOT done) s
    LEFT JOIN (
        SELECT piece, min((merged::BIGINT << 42) | (pos << 10) | skip) AS best
        FROM (
            SELECT piece, pos, token, lead(token) OVER (PARTITION BY piece ORDER BY pos) AS next_token
            FROM step WHERE NOT done
        ) JOIN merges ON pair = (token::BIGINT << 32) | next_token
        GROUP BY piece
    ) b USING (piece)
    WHERE b.best IS NULL OR s.pos <> ((b.best >> 10) & 4294967295) + (b.best & 1023)
)
SELECT piece, token FROM step WHERE done ORDER BY piece, pos
"""

# As above, but at every place of the piece's lowest rank. Where such pairs overlap, as in a run of one
# letter, every second one counts, from the left.
_CONTRACT_EVERYWHERE = """
WITH RECURSIVE step(piece, pos, token, done) AS (
    SELECT piece, pos, token, false FROM start
    UNION ALL
    SELECT piece, pos, CASE WHEN taken THEN merged ELSE token END, low IS NULL
    FROM (
        SELECT *, lag(taken, 1, false) OVER (PARTITION BY piece ORDER BY pos) AS gone
        FROM (
            SELECT *, (place - coalesce(max(CASE WHEN merged = low THEN NULL ELSE place END) OVER (PARTITION BY piece ORDER BY pos), 0)) % 2 = 1 AS taken
            FROM (
                SELECT piece, pos, token, merged, min(merged) OVER (PARTITION BY piece) AS low, row_number() OVER (PARTITION BY piece ORDER BY pos) AS place
                FROM (
                    SELECT piece, pos, token, lead(token) OVER (PARTITION BY piece ORDER BY pos) AS next_token
                    FROM step WHERE NOT done
                ) LEFT JOIN merges ON pair = (token::BIGINT << 32) | next_token
            )
        )
    ) WHERE NOT gone
)
SELECT piece, token FROM step WHERE done ORDER BY piece, pos
"""

_DECODE = """
SELECT text, string_agg(characters, '' ORDER BY pos) AS decoded
FROM ids JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file; a token's rank is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """An in-memory DuckDB database with the vocabulary and merge table of one rank file."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self._split = regex.compile(PATTERN).findall
        self._database = duckdb.connect(config={"threads": 1, "memory_limit": "512MB", "temp_directory": ""})
        parts = [
            (self.ranks[t[:i]], self.ranks[t[i:]], r, i) for t, r in self.ranks.items() for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks
        ]
        left, right, merged, skip = np.array(parts, dtype=np.int64).reshape(-1, 4).T
        merges = pa.table({"pair": (left << 32) | right, "merged": merged.astype(np.int32), "skip": skip})
        # A token's bytes as characters 0 to 255, since DuckDB concatenates text only.
        vocabulary = pa.table({"token": pa.array(list(self.ranks.values()), pa.int32()), "characters": [t.decode("latin-1") for t in self.ranks]})
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self._database.register("given", table)
            self._database.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self._bytes = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        self._pairs, self._triples = np.zeros(1 << 16, dtype=bool), np.zeros(1 << 24, dtype=bool)
        self._pairs[[int.from_bytes(t) for t in self.ranks if len(t) == 2]] = True
        raw = np.frombuffer(b"".join(self.ranks), dtype=np.uint8).astype(np.int32)
        token = np.repeat(np.arange(len(self.ranks)), [len(t) for t in self.ranks])
        triples = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]
        self._triples[triples[token[:-2] == token[2:]]] = True
        self._chunks: dict[str, int] = {}
        self._pieces: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        """Start the caches of encoded chunks and pieces anew; they must not grow with the task."""
        self._chunks.clear()
        self._pieces.clear()
        self._piece_start = np.zeros(1, dtype=np.int64)
        self._piece_ids = np.zeros(0, dtype=np.uint32)
        self._start = np.zeros(1, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        if len(self._chunks) > _MOST_PIECES:
            self._forget()
        chunks = [_chunks(text) for text in texts]
        new = list(set(chain.from_iterable(chunks)).difference(self._chunks))
        if new:
            self._learn(new)
        counts = np.array([len(c) for c in chunks], dtype=np.int64)
        at = np.fromiter(map(self._chunks.__getitem__, chain.from_iterable(chunks)), dtype=np.int64, count=int(counts.sum()))
        return _copy_runs(self._ids, self._start, at, counts)

    def _learn(self, chunks: list[str]) -> None:
        pieces = list(map(self._split, chunks))
        new = list(set(chain.from_iterable(pieces)).difference(self._pieces))
        self._pieces.update(zip(new, range(len(self._pieces), len(self._pieces) + len(new))))
        ids, start = self.encode_pieces(list(map(str.encode, new)))
        self._piece_start = np.concatenate([self._piece_start, self._piece_start[-1] + start[1:]])
        self._piece_ids = np.concatenate([self._piece_ids, ids])
        counts = np.array([len(p) for p in pieces], dtype=np.int64)
        at = np.fromiter(map(self._pieces.__getitem__, chain.from_iterable(pieces)), dtype=np.int64, count=int(counts.sum()))
        found, lengths = _copy_runs(self._piece_ids, self._piece_start, at, counts)
        known = len(self._chunks)
        self._chunks.update(zip(chunks, range(known, known + len(chunks))))
        self._start = np.concatenate([self._start, self._start[-1] + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, found])

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and where each piece starts (with the end as last entry).
        A piece that is itself a token needs no merging."""
        lengths = np.fromiter(map(self.ranks.__contains__, pieces), dtype=np.int64, count=len(pieces))
        single = np.array([self.ranks[p] for p, n in zip(pieces, lengths) if n], dtype=np.uint32)
        open_ = np.flatnonzero(lengths == 0)
        sizes = np.array([len(pieces[i]) for i in open_], dtype=np.int64)
        merged, first = [], 0
        while first < len(open_):
            stop = max(first + 1, int(np.searchsorted(np.cumsum(sizes[first:]), _ROWS_AT_ONCE)) + first)
            part, size = open_[first:stop], sizes[first:stop]
            tokens, counts = self._contract(np.frombuffer(b"".join(pieces[i] for i in part), dtype=np.uint8), size)
            lengths[part] = counts
            merged.append(tokens)
            first = stop
        start = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.empty(start[-1], dtype=np.uint32)
        is_open = np.zeros(len(pieces), dtype=bool)
        is_open[open_] = True
        from_query = np.repeat(is_open, lengths)
        ids[~from_query] = single
        ids[from_query] = np.concatenate(merged) if merged else single[:0]
        return ids, start

    def _contract(self, raw: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces whose bytes are ``raw``, and the number of ids of each."""
        starts = np.zeros(len(raw), dtype=bool)
        starts[np.cumsum(sizes) - sizes] = True
        # A token that joins two bytes is that pair or holds it with the byte before or after.
        b = np.concatenate([[0], raw, [0]]).astype(np.int32)
        triple = self._triples[(b[:-2] << 16) | (b[1:-1] << 8) | b[2:]]
        starts[1:] |= ~(self._pairs[(b[1:-2] << 8) | b[2:-1]] | triple[:-1] | triple[1:])
        first = np.flatnonzero(starts)
        part_sizes = np.diff(np.append(first, len(raw)))
        part = np.repeat(np.arange(len(first), dtype=np.int32), part_sizes)
        pos = np.arange(len(raw)) - np.repeat(first, part_sizes)
        long = np.repeat(part_sizes >= _LONG_PIECE, part_sizes)
        found = []
        for chosen, query in ((~long, _CONTRACT), (long, _CONTRACT_EVERYWHERE)):
            if chosen.any():
                self._database.register("start", pa.table({"piece": part[chosen], "pos": pos[chosen], "token": self._bytes[raw[chosen]]}))
                found.append(self._database.execute(query).fetchnumpy())
        parts, tokens = (np.concatenate([np.asarray(f[c]) for f in found]) for c in ("piece", "token"))
        if len(found) > 1:
            order = np.argsort(parts, kind="stable")
            parts, tokens = parts[order], tokens[order]
        piece = np.repeat(np.arange(len(sizes)), sizes)[first]
        return tokens.astype(np.uint32), np.bincount(piece[parts], minlength=len(sizes))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Bytes of each text, given the ids of all texts in a row and the number of each."""
        text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        self._database.register("ids", pa.table({"text": text, "pos": np.arange(len(ids)), "token": ids.astype(np.int32)}))
        found = self._database.sql(_DECODE).to_arrow_table()
        out = [b""] * len(counts)
        for i, decoded in zip(found.column("text").to_pylist(), found.column("decoded").to_pylist()):
            out[i] = decoded.encode("latin-1")
        return out


def _copy_runs(ids: np.ndarray, start: np.ndarray, at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``at`` of ``ids``; ``counts`` runs make up each output, whose length is told."""
    lengths = start[at + 1] - start[at]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    out = ids[np.repeat(start[at] - ends[:-1], lengths) + np.arange(ends[-1])]
    return out, np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])


_BEFORE_SPACE = regex.compile(r"(?= \S)")
_SPACE_AFTER_SPACE = re.compile(r" (?:\s|$)")


def _chunks(text: str) -> list[str]:
    """Cut a text before each space that something other than white space follows. The pattern
    always cuts there, so chunks can be split one by one."""
    if not text:
        return []
    if _SPACE_AFTER_SPACE.search(text) is None:
        first, *others = text.split(" ")
        return [first, *[" " + p for p in others]] if first else [" " + p for p in others]
    return [p for p in _BEFORE_SPACE.split(text) if p]


@lru_cache(maxsize=1)
def _worker_pairs(path: str) -> BytePairs:
    """One database for all tasks of a Python worker; later tasks find the pieces of earlier ones."""
    return BytePairs(path)


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _worker_pairs(path)
        for whole in batches:
            for i in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(i, _TEXTS_AT_ONCE)
                ids, counts = pairs.encode(batch.column("text").fill_null("").to_pylist())
                offsets = (np.concatenate([[0], np.cumsum(counts)]) * 4).astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), data], names=["doc_id", "ids"])

    return run


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _worker_pairs(path)
        for whole in batches:
            for i in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(i, _TEXTS_AT_ONCE)
                parts = [np.frombuffer(x or b"", dtype="<u4") for x in batch.column("ids").to_pylist()]
                decoded = pairs.decode(np.concatenate(parts), np.array([len(p) for p in parts]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    return run


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs (doc_id, text, ...)``, where ``ids`` holds
    little-endian 32-bit token ids under the ``.tiktoken`` file ``ranks``.

    A null or empty text has no ids. Strings of special tokens are ordinary text. Other columns
    are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_encode(ranks), "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the bytes that the ids of each row stand for; null ids give none."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(ranks), "doc_id long, ids binary, decoded binary")
