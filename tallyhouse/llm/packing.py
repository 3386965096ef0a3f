"""Training sequences without padding and without mixing documents.

A document's token count is a sum of powers of two. The document is cut into pieces of those
lengths, the longest first, and each piece is a sequence of its own. Sequences of one length form
a bucket, from which batches are drawn; no sequence is padded and none crosses a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.word_tokens import WordTokenizer

LONGEST = 2048
END_OF_DOCUMENT = 1
#: Texts encoded together, so that a task holds the words of few texts.
_TEXTS_AT_ONCE = 256


def binary_pieces(tokens: np.ndarray, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray]:
    """For documents of so many tokens: the document of each piece and the piece's length."""
    powers = longest >> np.arange(longest.bit_length())
    counts = np.concatenate([tokens[:, None] // longest, (tokens[:, None] & powers[1:]) > 0], axis=1).astype(np.int64)
    flat = counts.ravel()
    return np.repeat(np.repeat(np.arange(len(tokens)), len(powers)), flat), np.repeat(np.tile(powers, len(tokens)), flat)


def _cut(vocabulary: str, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(vocabulary)
        for whole in batches:
            for i in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(i, _TEXTS_AT_ONCE)
                texts = batch.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
                ids, counts = tokenizer.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), END_OF_DOCUMENT).astype("<u4")
                tokens = counts + 1
                doc, length = binary_pieces(tokens, longest)
                ends = np.cumsum(length)
                offsets = pa.py_buffer((np.concatenate([[0], ends]) * 4).astype(np.int32).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(doc)),
                        pa.array(ends - length - (np.cumsum(tokens) - tokens)[doc]),
                        pa.array(length),
                        pa.Array.from_buffers(pa.binary(), len(length), [None, offsets, pa.py_buffer(ids.tobytes())]),
                        pa.array(tokens[doc]),
                    ],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    return run


def pack(docs: DataFrame, vocabulary: str, longest: int = LONGEST) -> DataFrame:
    """Sequences of ``docs (doc_id, text, ...)``: ``(doc_id, start, length, ids, doc_tokens,
    sequence_id, offset)``.

    Each text is encoded with the ``tokenizers`` file ``vocabulary`` and closed by the
    end-of-document id; a null or empty text is that id alone. ``ids`` holds the piece's tokens as
    little-endian 32-bit numbers, ``start`` the number of tokens before it in its document and
    ``length`` its token count, a power of two up to ``longest``. A piece is the whole sequence, so
    ``offset`` is 0. ``sequence_id`` is unique, but another run may number otherwise. Repeated rows
    are packed as often as they occur; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = docs.mapInArrow(_cut(vocabulary, longest), "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, from which a loader draws batches of one shape."""
    sequences.write.partitionBy("length").parquet(path)
