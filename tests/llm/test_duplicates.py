"""Near duplicates of texts and of embeddings, and repeated passages, against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import near_duplicates as near
from tallyhouse.llm import similar_embeddings as similar_embeddings_module
from tallyhouse.llm.components import components
from tallyhouse.llm.passages import drop_repeated_passages
from tallyhouse.llm.similar_embeddings import similar_embeddings
from tests.llm.rows import DOCS, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reachable(ids, linked):
    low = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if a != b and linked(a, b):
                    low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.mark.parametrize("block", [near.BLOCK_SHINGLES, 400])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block)  # small blocks split the one large family
    rows = odd_documents()
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    want = smallest_reachable(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = near.near_duplicates(spark.createDataFrame(rows, DOCS).withColumn("family", F.lit(1)), 4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_pairs_in_large_families(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 100)  # each pair is a family of two blocks
    texts = [prose(i, 100) for i in range(500)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(1000 + i, " ".join(t[:90] + prose(1000 + i, 10))) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r["component_id"] for r in near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()}
    assert all(got[1000 + i] == i for i in range(500))


def test_unlike_texts_of_one_template_are_not_compared(spark):
    template = prose(0, 50)
    rows = [(i, " ".join(template + prose(i, 60))) for i in range(1, 1001)]  # each two have about 30% in common
    schema = "doc_id long, n_shingles long, set_high long, set_low long, orders binary"
    described = spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(near._describe(4), schema)
    assert near._neighbour_links(described).count() == 0


def test_different_passages_around_one_phrase(spark):
    # The hash of these five words is small, so nearly all windows are filed under them.
    docs = spark.range(300_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("a b c d w3 x"), "id").alias("text"))
    assert drop_repeated_passages(docs, 6).where("n_removed > 0").count() == 0


@pytest.mark.parametrize("size", [2, 13, 50])
def test_repeated_passages(spark, size):
    rows = odd_documents()
    words = {i: (t or "").encode().split() for i, t, *_ in rows}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][s : s + size]), i)
    got = drop_repeated_passages(spark.createDataFrame(rows, DOCS).withColumn("found", F.lit("x")), size).collect()
    assert len(got) == len(rows)
    for r in got:
        own = words[r["doc_id"]]
        gone = {s + k for s in range(len(own) - size + 1) if first[tuple(own[s : s + size])] < r["doc_id"] for k in range(size)}
        assert (r["text"] or "").encode().split() == [w for j, w in enumerate(own) if j not in gone]
        assert (r["n_words"], r["n_removed"], r["found"]) == (len(own), len(gone), "x")


def test_components_of_chain_and_hub(spark):
    chain = [(i + 1, i) for i in range(10, 300)]
    hub = [(1000, i) for i in range(1001, 1400)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame([*chain, *hub, (5, 5), (None, 3)], "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(11, 301)}, **{i: 1000 for i in range(1001, 1400)}}


def test_similar_embeddings(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((60, 16))
    vectors = np.concatenate([base, base[:30] + 0.15 * rng.standard_normal((30, 16)), base[:5]]).tolist()
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *odd])]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = unit @ unit.T
    n = len(vectors)
    want = smallest_reachable(range(n), lambda a, b: cosine[a, b] >= 0.95)
    got = {r["vec_id"]: r for r in similar_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, weight string")).collect()}
    assert len(got) == len(rows)
    assert sum(got[i]["n_links"] for i in range(n)) >= 0.9 * ((cosine >= 0.95).sum() - n)
    assert [got[i]["component_id"] for i in range(n)] == [want[i] for i in range(n)]
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(n, len(rows)))


@pytest.mark.parametrize("block", [4096, 20])
def test_embeddings_of_several_lengths(spark, monkeypatch, block):
    monkeypatch.setattr(similar_embeddings_module, "BLOCK_VECTORS", block)  # with small blocks, both lengths are searched by codes
    rng = np.random.default_rng(3)
    long, short = rng.standard_normal((40, 16)), rng.standard_normal((15, 8))
    vectors = [*np.concatenate([long, long[:5] * 2]).tolist(), *np.concatenate([short, short * 3]).tolist(), [1.0], [2.0], [-1.0], [1.0, 0.0]]
    got = similar_embeddings(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    want = {40 + i: i for i in range(5)} | {60 + i: 45 + i for i in range(15)} | {76: 75}
    assert {r["vec_id"]: r["component_id"] for r in got if not r["kept"]} == want
    assert sum(r["n_links"] for r in got) == 2 * len(want)


def test_embeddings_with_a_common_direction(spark):
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    base = unit(0.7**0.5 * np.eye(64)[0] + 0.3**0.5 * unit(rng.standard_normal((3000, 64))))
    side = rng.standard_normal((600, 64))
    side = unit(side - (side * base[:600]).sum(axis=1, keepdims=True) * base[:600])
    rows = list(enumerate(np.concatenate([base, 0.955 * base[:600] + (1 - 0.955**2) ** 0.5 * side]).tolist()))
    got = {r["vec_id"]: r["component_id"] for r in similar_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert sum(got[3000 + i] == got[i] for i in range(600)) >= 0.98 * 600


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near.near_duplicates(docs).count() == 0
    assert drop_repeated_passages(docs).count() == 0
    assert similar_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
