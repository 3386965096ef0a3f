"""Periodic runs, repaired conversations and spot fingerprints against brute force on rows made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import conversation_repair as repair
from tallyhouse.llm import periodic_runs, spot_signatures
from tests.llm.rows import DOCS, odd_documents, prose

MESSAGES = "conv_id long, turn long, role string, text string"


def _runs(words, least):
    """Every run by comparing each word with that one period later."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])]
        for equal, stretch in itertools.groupby(range(len(same)), key=same.__getitem__):
            stretch = list(stretch)
            length = len(stretch) + period
            if equal and length >= max(least, 2 * period):
                found.setdefault((stretch[0], length), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        texts = []
        for _ in range(3):
            words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 20])) for _ in range(rng.choice([0, 1, 12, 40, 90]))]
            start = rng.randrange(len(words) + 1)
            cycle = words[start : start + rng.randint(1, 9)]
            texts.append(words[:start] + (cycle * 90)[: len(words) - start])
        for words, got in zip(texts, periodic_runs._search(texts, 12)):
            assert sorted(map(tuple, got.tolist())) == _runs(words, 12)


def test_runs_at_large_scales():
    words = [b"%d" % (i % 3000) for i in range(9000)] + [b"end"] + [b"x"] * 5000
    (got,) = periodic_runs._search([words], 12)
    assert got.tolist() == [[0, 9000, 3000], [9001, 5000, 1]]


def test_collapsed_texts(spark):
    song = [(900, " ".join(["so"] + ["la", "li", "lo"] * 5 + ["end"]), "en", "s", 0)]
    docs = spark.createDataFrame([*odd_documents(), *song, *song], DOCS).withColumn("runs", F.lit("other"))
    rows = periodic_runs.collapse_runs(docs).collect()
    assert len(rows) == len(odd_documents()) + 2
    assert [(r["text"], [tuple(x) for x in r["runs"]]) for r in rows if r["doc_id"] == 900] == [("so la li lo end", [(1, 15, 3)])] * 2
    for doc_id, text, *_ in odd_documents():
        (row,) = [r for r in rows if r["doc_id"] == doc_id]
        words = (text or "").encode().split()
        assert row["n_words"] == len(words)
        assert row["text"] == ("ha" if text and text.startswith("ha ") else b" ".join(words).decode())
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0


def _cheapest(symbols):
    """The least (cost, letters) of all edits, with at most three insertions in a row."""
    best = None

    def go(i, role, cost, letters, inserted):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(symbols) and role in (repair.NONE, repair.ASSISTANT):
            best = min(best or (cost, letters), (cost, letters))
        if inserted < 3:
            go(i, repair.NEXT[role], cost + 5, letters + "I", inserted + 1)
        if i < len(symbols):
            for letter, price, after in repair._edits(symbols[i], role):
                go(i + 1, after, cost + price, letters + letter, 0)

    go(0, repair.NONE, 0, "", 0)
    return best


def test_cheapest_edits_equal_brute_force():
    rng = random.Random(2)
    kinds = [(role, fault) for role in range(4) for fault in ("sound", "truncated")] + [repair.DELETED]
    for _ in range(400):
        symbols = [s for _ in range(rng.randint(0, 4)) for s in [rng.choice(kinds)] * rng.randint(1, 3)][:7]
        runs = tuple((s, len(list(g))) for s, g in itertools.groupby(symbols))
        assert repair._solve(runs) == _cheapest(symbols)


def test_long_runs_equal_single_steps():
    sound = (repair.USER, "sound")
    cost, letters = repair._solve(((sound, 2001), ((repair.NONE, "truncated"), 700)))
    assert len(letters.replace("I", "")) == 2701
    step = repair.AT_END
    for symbol, count in (((repair.NONE, "truncated"), 700), (sound, 2001)):
        for _ in range(count):
            step = repair._ahead(symbol, 1, step)
    assert cost == step[repair.NONE]


@pytest.fixture(scope="module")
def talks(spark):
    # Made-up conversations: a sound one, one with every fault, one of nulls, and one row many times.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
            (2, 0, "user", "First."), (2, 0, "user", "First."), (2, 2, "assistant", " \n"), (2, 3, "tool", "Cut off"), (2, 7, "assistant", "Done."),
            (3, None, None, None), (3, None, "user", None), *[(4, 5, "user", "Again.")] * 500]
    return spark.createDataFrame(rows, MESSAGES).withColumn("fault", F.lit("other")).repartition(5)


def test_repair_log(talks):
    log = {r["conv_id"]: r for r in repair.repair_log(talks).collect()}
    assert log[1][1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert log[1]["repaired_sha256"] == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hello!").hexdigest()
    assert log[2][1:8] == (4, 1, 1, 1, 3, 6, "KDDDK")
    assert log[3][1:8] == (0, 2, 0, 0, 1, 4, "DD")
    assert log[4][1:8] == (0, 0, 499, 0, 499, 1000, "D" * 500)
    assert repair.repair_log(talks.where("false")).count() == 0


def test_repaired_messages(talks, spark):
    rows = [tuple(r) for r in repair.repaired_messages(talks).orderBy("conv_id", "place").collect()]
    assert rows[3:] == [(2, 1, "K", 0, "user", "First."), (2, 2, "K", 7, "assistant", "Done.")]
    # Made up: the last question has no answer, so it goes.
    turns = [(1, 0, "system", "S."), (1, 1, "user", "1."), (1, 2, "assistant", "2."), (1, 3, "user", "3.")]
    assert [r["edit"] for r in repair.repaired_messages(spark.createDataFrame(turns, MESSAGES)).orderBy("place").collect()] == ["K", "K", "K"]


def test_fingerprints(spark):
    common = ["the", "of", "and"]
    texts = [" ".join(w if i % 4 else common[i % 3] for i, w in enumerate(prose(s, 400))) for s in range(30)]
    rows = [(i, t, t[: len(t) * 2 // 3] + texts[i - 1][: len(t) // 3]) for i, t in enumerate(texts)] + [(100, None, ""), (101, "word", "WORD"), (102, " \n", "x")]
    pairs = spark.createDataFrame(rows, "id long, text string, other string")
    words = spot_signatures.common_words(pairs.select("text"), 3)
    marks = spot_signatures.add_fingerprints(pairs, words, {"text": "a", "other": "b"})
    like = {r["id"]: r for r in marks.select("id", "a", "b", spot_signatures.likeness(F.col("a"), F.col("b")).alias("n"), spot_signatures.as_text(F.col("a")).alias("t")).collect()}
    for i in range(30):
        a, b = set(like[i]["a"]), set(like[i]["b"])
        assert len(a) > 80 and like[i]["n"] == pytest.approx(len(a & b) / len(a | b)) and 0.35 < like[i]["n"] < 0.65
    assert [like[i]["n"] for i in (100, 101, 102)] == [1.0, 1.0, 0.0] and like[100]["t"] == ""
    assert len({r["t"] for r in like.values()}) == 32
    assert marks.where("false").count() == 0 and spot_signatures.common_words(pairs.where("false").select("text"), 3) == []
