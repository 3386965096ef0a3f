"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds the words that mark toxic documents in a labelled sample. It is stored as a trie,
and a Levenshtein automaton runs over it: a text's word is a hit if it differs from a term by at
most one inserted, dropped or changed letter. Words known from clean documents are not taken for
misspellings. The words around a hit decide whether it is abuse or a quotation, which counts less.
The evidence of a document is turned into a probability by a logistic curve fitted on the sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.stages import write_stage

#: Labelled documents from which the lexicon and the curve are learned, chosen by a hash of the id.
SAMPLE_ROWS = 40_000
#: A term occurs at least so often in toxic documents, and as a share of their number.
LEAST_COUNT = 5
LEAST_SHARE = 0.005
#: At least this share of a term's occurrences is in toxic documents.
LEAST_PRECISION = 0.8
#: Terms this long may have one wrong letter.
FUZZY_LETTERS = 5
#: Words on each side of a hit that are searched for signs of a quotation.
WINDOW = 8
QUOTED_WEIGHT = 0.25
#: Words that introduce what someone else said, in the languages of the corpus.
REPORTING = frozenset(
    "said says wrote writes called quote quoted quoting reported claimed "
    "sagte sagt schrieb nannte zitiert zitat "
    "dit disait écrit appelé cite citation "
    "dijo dice escribió llamó cita citó".split()
)
_QUOTES = "\"“”„«»"
_LETTERS = re.compile(r"[^\W\d_]+")
_MOST_WORDS = 400_000
_CONTEXTS = 62


class FuzzyLexicon:
    """A trie of terms read together with a Levenshtein automaton of one error.

    A state is a set of (trie node, errors so far). States and their transitions are made when a
    word first needs them; most words reach the empty state after a few letters.
    """

    def __init__(self, terms: list[str]):
        self._children: list[dict[str, int]] = [{}]
        self._allowed: dict[int, int] = {}
        for term in terms:
            node = 0
            for letter in term:
                node = self._children[node].setdefault(letter, len(self._children))
                if node == len(self._children):
                    self._children.append({})
            self._allowed[node] = int(len(term) >= FUZZY_LETTERS)
        self._states: dict[frozenset, int] = {frozenset(): 0}
        self._nodes: list[frozenset] = [frozenset()]
        self._steps: list[dict[str, int]] = [{}]
        self._errors: list[int | None] = [None]
        self._start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        # A letter of the term may be missing in the word: step to the children without reading.
        full = reached | {(child, 1) for node, errors in reached if errors == 0 for child in self._children[node].values()}
        key = frozenset((n, e) for n, e in full if e == 0 or (n, 0) not in full)
        if key not in self._states:
            self._states[key] = len(self._nodes)
            self._nodes.append(key)
            self._steps.append({})
            ends = [e for n, e in key if n in self._allowed and e <= self._allowed[n]]
            self._errors.append(min(ends) if ends else None)
        return self._states[key]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, errors in self._nodes[state]:
            children = self._children[node]
            if letter in children:
                reached.add((children[letter], errors))
            if errors == 0:
                reached.add((node, 1))
                reached.update((child, 1) for child in children.values())
        self._steps[state][letter] = found = self._state(reached)
        return found

    def errors(self, word: str) -> int | None:
        """Fewest errors at which ``word`` is one of the terms; ``None`` if it is none of them."""
        state = self._start
        for letter in word:
            following = self._steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state == 0:
                return None
        return self._errors[state]


@dataclass(frozen=True)
class Model:
    terms: tuple[str, ...]
    #: Words within one error of a term that clean documents use.
    innocent: frozenset[str]
    intercept: float
    slope: float


class Scorer:
    """Weighs the hits of a text. Remembers the words it has met, up to a bound."""

    def __init__(self, terms: tuple[str, ...], innocent: frozenset[str]):
        self._lexicon = FuzzyLexicon(list(terms))
        self._innocent = innocent
        self._known: dict[str, bool] = {}

    def _is_hit(self, piece: str) -> bool:
        return any(w not in self._innocent and self._lexicon.errors(w) is not None for w in _LETTERS.findall(piece.lower()))

    def hits(self, text: str) -> tuple[int, int]:
        """Number of hits in abuse and in quotations."""
        pieces = text.split()
        known = self._known
        if len(known) > _MOST_WORDS:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = self._is_hit(piece)
        at = [i for i, hit in enumerate(map(known.__getitem__, pieces)) if hit]
        quoted = sum(self._is_quoted(pieces, i) for i in at)
        return len(at) - quoted, quoted

    @staticmethod
    def _is_quoted(pieces: list[str], i: int) -> bool:
        before, after = pieces[max(0, i - WINDOW) : i], pieces[i + 1 : i + 1 + WINDOW]
        opened = sum(p.count(q) for p in before for q in _QUOTES) + sum(pieces[i][:1] == q for q in _QUOTES)
        closed = any(q in p for p in [pieces[i][1:], *after] for q in _QUOTES)
        reported = any(w in REPORTING for p in [*before, *after] for w in _LETTERS.findall(p.lower()))
        return (opened % 2 == 1 and closed) or (reported and (opened > 0 or closed))


def _evidence(terms: tuple[str, ...], innocent: frozenset[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(terms, innocent)
        for batch in batches:
            found = [scorer.hits(text or "") for text in map(pa.StringScalar.as_py, batch.column("text"))]
            direct, quoted = (pa.array(x, pa.int32()) for x in (zip(*found) if found else ([], [])))
            rest = [batch.column(i) for i, n in enumerate(batch.schema.names) if n != "text"]
            yield pa.RecordBatch.from_arrays([*rest, direct, quoted], names=[n for n in batch.schema.names if n != "text"] + ["n_direct", "n_quoted"])

    return run


def _near_terms(terms: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(list(terms))
        for batch in batches:
            yield batch.filter(pa.array([bool(lexicon.errors(w)) for w in batch.column("word").to_pylist()], pa.bool_()))

    return run


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    Only a bounded sample of the labelled rows is read (``SAMPLE_ROWS`` in expectation). Null
    labels are ignored. Without toxic rows the lexicon is empty and every score is low.
    """
    labels = labels.where("toxic is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    share = int(min(1.0, SAMPLE_ROWS / max(1, labels.count())) * 1_000_000)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).dropDuplicates(["doc_id"])
    sample = write_stage(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(chosen, "doc_id"), "toxicity-sample")
    toxic = sample.where("toxic = 1").count()

    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    pairs = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))
    seen = sample.dropDuplicates(["text"]).select("toxic", F.inline(pairs)).where("word is not null")
    # Copies of one document repeat a word in one context, a term stands in many. A bit for each
    # hash of the word before tells them apart without counting contexts exactly.
    context = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64("before"), F.lit(_CONTEXTS)).cast("int"))
    counts = seen.groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"), F.bit_count(F.bit_or(context)).alias("contexts"))
    counts = write_stage(counts, "toxicity-words")
    marks = F.col("toxic") >= LEAST_PRECISION * F.col("n")
    varied = F.col("contexts") >= 0.5 * _CONTEXTS * (1 - F.exp(-F.col("n") / _CONTEXTS))
    frequent = F.col("toxic") >= max(LEAST_COUNT, LEAST_SHARE * toxic)
    terms = tuple(sorted(r["word"] for r in counts.where(marks & varied & frequent).select("word").collect()))
    near = counts.where(~marks).select("word").mapInArrow(_near_terms(terms), "word string")
    innocent = frozenset(r["word"] for r in near.collect())

    found = sample.select("text", "toxic").mapInArrow(_evidence(terms, innocent), "toxic int, n_direct int, n_quoted int")
    groups = found.groupBy("toxic", "n_direct", "n_quoted").count().collect()
    x = np.log1p([r["n_direct"] + QUOTED_WEIGHT * r["n_quoted"] for r in groups])
    intercept, slope = _fit_curve(x, np.array([r["toxic"] for r in groups], float), np.array([r["count"] for r in groups], float))
    return Model(terms, innocent, intercept, slope)


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic regression by Newton's method, with a small penalty that keeps it finite."""
    rows = np.stack([np.ones(len(x)), x]) if len(x) else np.zeros((2, 0))
    beta = np.array([-2.0, 1.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(beta @ rows, -30, 30)))
        slope = rows @ (weight * (y - p)) - 0.01 * beta
        curve = (rows * (weight * p * (1 - p))) @ rows.T + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(max(beta[1], 0.0))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score, n_direct, n_quoted)`` for every row of ``docs (doc_id, text, ...)``.

    ``score`` is the probability of the toxic label; the other columns count the lexicon hits in
    abuse and in quotations. A null or empty text has no hits. Other columns are ignored.
    """
    hits = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _evidence(model.terms, model.innocent), "doc_id long, n_direct int, n_quoted int"
    )
    x = F.log1p(F.col("n_direct") + QUOTED_WEIGHT * F.col("n_quoted"))
    return hits.select("doc_id", (1 / (1 + F.exp(-(model.intercept + model.slope * x)))).alias("score"), "n_direct", "n_quoted")
