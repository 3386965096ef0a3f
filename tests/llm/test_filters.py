"""Toxicity, quality, boilerplate lines and quotations on rows made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyhouse.llm import boilerplate, outliers, toxicity
from tallyhouse.llm.quotations import rebuild_conversations
from tests.llm.rows import DOCS, odd_documents, prose


def test_lexicon_finds_misspellings_and_quotations():
    scorer = toxicity.Scorer(("grumble", "oaf"), frozenset({"crumble"}))
    assert scorer.hits("You Grumble, grumbel grumle! grumblle") == (3, 0)  # two swapped letters are two errors
    assert scorer.hits("crumble oof loaf oaf.") == (1, 0)
    assert scorer.hits('She said "what a grumble that is" to him') == (0, 1)
    assert scorer.hits("") == (0, 0)


def test_toxicity_on_held_out_rows(spark):
    texts = [(i, " ".join([*prose(i, 30), "blorped" if i % 5 == 0 else "fine", *prose(i + 1000, 30)])) for i in range(200)]
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0), None) for i in range(150)] + [(900, None, None)], "doc_id long, toxic int, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(150, 200)) and scores[900] == scores[901] < 0.7
    unlabelled = toxicity.fit(docs, labels.where("false"))
    assert toxicity.score(docs, unlabelled).where("score >= 0.7").count() == 0


def test_quality_keeps_prose_and_rejects_junk(spark):
    good = [(i, " ".join(prose(i, 100 + i)), "en", "s", 0) for i in range(120)]
    junk = [(500, " ".join(f"{w}$$$" for w in prose(7, 200)), "en", "s", 0), (501, "a b c " * 50, "en", "s", 0)]
    rows = {r["doc_id"]: r for r in outliers.judge(spark.createDataFrame([*good, *junk, *[(r[0] + 1000, *r[1:]) for r in odd_documents()]], DOCS)).collect()}
    assert all(rows[i]["kept"] for i in range(120))
    assert not rows[500]["kept"] and not rows[500]["base_failed"] and rows[500]["n_symbols"] == 600
    assert rows[501]["base_failed"] and rows[501]["n_repeat_words"] == 150
    assert len(rows) == 122 + len(odd_documents())


def test_quality_rejects_many_symbols_alone(spark):
    good = [(i, " ".join(prose(i, 100 + i)), "en", "s", 0) for i in range(120)]
    littered = [(500, " ".join(w + "#" * (i < 90) for i, w in enumerate(prose(7, 200))), "en", "s", 0)]
    kept = {r["doc_id"]: r["kept"] for r in outliers.judge(spark.createDataFrame([*good, *littered], DOCS)).collect()}
    assert not kept.pop(500) and all(kept.values())


def test_quality_judges_groups_of_every_size(spark):
    # Groups of 1 to 64 texts, each of its own source; the first text of each is full of symbols.
    sizes = [1, 2, 4, 8, 16, 32, 64]
    rows = [(n * 100 + i, " ".join(w + "#" * 3 * (i == 0) for w in prose(n * 100 + i, 150)), None, f"s{n}", 0) for n in sizes for i in range(n + 1)]
    kept = {r["doc_id"]: r["kept"] for r in outliers.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {i: i % 100 != 0 for i in kept} and len(kept) == len(rows)
    assert outliers.judge(spark.createDataFrame([], DOCS)).count() == 0


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, "big" if i < 90 else "small", f"text {i}\n menu \n\nnews {i % 15}") for i in range(100)] + [(200, None, None), (201, "big", "")]
    got = {r["id"]: r for r in boilerplate.drop_boilerplate(spark.createDataFrame(rows, "id long, site string, text string"), "site", ratio=0.1).collect()}
    assert got[3]["text"] == "text 3\n\nnews 3" and (got[3]["n_lines"], got[3]["n_dropped"]) == (3, 1)
    assert got[95]["text"] == "text 95\n\nnews 5"
    assert got[200]["text"] is None and got[201]["text"] == "" and len(got) == 102
    assert spark.range(1).select(boilerplate.host_of(F.lit("https://me@A.example.org:80/x"))).first()[0] == "a.example.org"


def test_boilerplate_equals_brute_force_at_every_size(spark):
    rng = random.Random(4)
    rows = [(i, f"s{site}", "\n".join(rng.choice(["menu", " menu", "legal", "", *(f"line {k}" for k in range(40))]) for _ in range(rng.randint(0, 6))))
            for i, site in enumerate(s for s in range(12) for _ in range(1 + s * 3))]
    got = {r["id"]: r["text"] for r in boilerplate.drop_boilerplate(spark.createDataFrame(rows, "id long, site string, text string"), "site", ratio=0.2).collect()}
    for i, site, text in rows:
        pages = {frozenset(x.strip(" ") for x in t.split("\n")) - {""} for _, s, t in rows if s == site}
        holding = lambda line: sum(line.strip(" ") in p for p in pages)
        assert got[i] == "\n".join(x for x in text.split("\n") if holding(x) <= max(1, 0.2 * len(pages)))


def test_copies_of_a_page_are_no_boilerplate(spark):
    rows = [(i, "s", f"text {i}\nmenu") for i in range(60)] + [(i, "s", "a story\nits end\nmenu") for i in range(100, 140)]
    got = {r["id"]: r["text"] for r in boilerplate.drop_boilerplate(spark.createDataFrame(rows, "id long, site string, text string"), "site").collect()}
    assert got[3] == "text 3" and all(got[i] == "a story\nits end" for i in range(100, 140))


def test_replies_follow_what_they_quote(spark):
    # A made-up exchange: turn 3 answers turn 0 and turn 2 answers turn 1.
    rows = [(1, 0, "user", "Which way?\nNorth or south?"), (1, 1, "user", "And when?"), (1, 2, "assistant", "> and   WHEN?\nAt noon."),
            (1, 3, "assistant", "> > earlier\n> North or south?\nSouth."), (2, 0, "user", None), (2, None, "user", "lost")]
    got = {(r["conv_id"], r["turn"]): r for r in rebuild_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [got[1, t]["reply_to"] for t in range(4)] == [None, 0, 1, 0]
    assert [got[1, t]["place"] for t in range(4)] == [1, 2, 3, 4]
    assert got[1, 3]["text"] == "South." and got[1, 3]["depth"] == 2
    assert got[2, 0]["text"] == "" and got[2, None]["place"] == 0
