"""Token ids against the tokenizer libraries, exact round trips, and separators across blocks."""

from __future__ import annotations

import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tallyhouse.llm import byte_pairs, packing
from tallyhouse.llm.token_files import document_lengths
from tests.llm.rows import DOCS, odd_documents

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = ["it's x.'s ", "  a  b \n c\n\n d \t", "İstanbul ΟΔΟΣ क़ 힣각", "<|endoftext|> x<|startoftext|>", "foo.,bar. baz.\n,.", "a\x1cb \xa0 c\x85d",
       "ΑΣ.b ΑΣ. Σ", "x'y''s $'s 's$re 'rex$'ve", "é.É,×a÷.b é́. ≠a", "1.a2$3 a1,", " ", "..", "a."]


def documents(spark):
    return spark.createDataFrame([*odd_documents(), *[(1000 + i, t, None, None, 0) for i, t in enumerate(ODD)]], DOCS)


def test_packing_keeps_every_token(spark):
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    docs = documents(spark)
    pieces = packing.pack(docs, WORDS).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    for doc in docs.collect():
        want = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        own = sorted((p for p in pieces if p["doc_id"] == doc["doc_id"]), key=lambda p: p["start"])
        assert [p["start"] for p in own] == np.cumsum([0, *[p["length"] for p in own]])[:-1].tolist()
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == want
        assert all(p["length"] in {1 << k for k in range(12)} and p["doc_tokens"] == len(want) for p in own)


def test_byte_pairs_round_trip(spark):
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={})
    docs = documents(spark)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in byte_pairs.decode(byte_pairs.encode(docs, RANKS), RANKS).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == encoding.encode_ordinary(texts[r["doc_id"]])
        assert r["decoded"] == texts[r["doc_id"]].encode()


def test_byte_pairs_of_text_without_breaks():
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={})
    rng = random.Random(5)
    words = [t.decode().strip() for t in byte_pairs.read_ranks(RANKS) if t.isascii() and t.strip().isalpha()]
    texts = ["a" * n for n in (63, 64, 65, 1001, 300_000)] + ["ha" * 5001, "aab" * 999 + "a", " " * 3001 + "x", "=" * 70_001, "ไทยภาษา" * 300]
    texts += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)), "".join(rng.choices("aehinorst", k=5_000)), "".join(rng.choices("ab", k=3_000))]
    texts += ["".join(rng.choices(words, k=3_000)), "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(3_000))]
    ids, counts = byte_pairs.BytePairs(RANKS).encode(texts)
    for text, got in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert got.tolist() == encoding.encode_ordinary(text)


def test_lengths_across_blocks(spark, tmp_path):
    files = {"a": [5, 5, 9, 9, 5, 5, 5, 5, 5, 5, 5, 9, 5], "b": [9], "c": [5, 5, 5, 5, 5], "d": []}
    rows = []
    for name, tokens in files.items():
        np.array(tokens, "<u2").tofile(tmp_path / name)
        rows.append((f"file:{tmp_path / name}", 2 * len(tokens)))
    got = document_lengths(spark.createDataFrame([*rows, (None, 4)], "path string, length long"), separator=9, block_tokens=3).collect()
    found = sorted((r["path"][-1], r["document"], r["start"], r["n_tokens"], r["closed"]) for r in got)
    assert found == [("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 7, True), ("a", 3, 12, 1, False), ("b", 0, 0, 0, True), ("c", 0, 0, 5, False)]
