"""Repair conversations by the cheapest edits: at most one system message, then users and assistants in turn.

Messages are kept, given another role, deleted or inserted. What an edit costs depends only on a
message's symbol (its role and its fault) and on the role before it. So the cost of a stretch is a
small matrix, and matrices are combined by sums and minima. Equal consecutive symbols are collapsed to
runs, a run is passed by the binary powers of its matrix, and the choices are read off from the front.

A conversation is read by one task, twice: first its symbols, then its messages. Only the runs and the
letters of its edits are held in memory, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Role before the next message: none, system, user, assistant; and the role that an edit gives next.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FAULTS = ("sound", "truncated", "blank", "duplicate")
#: What is still to pay behind the last message, by the role before: a conversation ends with an assistant.
AT_END = (0, 2 * INSERT, INSERT, 0)
#: Messages of a run whose costs are held at once.
STEPS = 256
#: Longest list of runs whose result is remembered.
REMEMBERED_RUNS = 64
#: Characters of a text by which messages of one turn are ordered.
TIE_CHARACTERS = 64

SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
MESSAGES = "place long, edit string, turn long, role string, text string"

#: A symbol: the role's number, and whether the message is truncated or must be deleted.
Symbol = tuple[int, str]
DELETED: Symbol = (NONE, "deleted")


def _edits(symbol: Symbol, before: int) -> Iterator[tuple[str, int, int]]:
    """``(letter, cost, role after it)`` of each edit that a message allows, in the order of letters."""
    role, fault = symbol
    yield "D", DELETE, before
    if symbol != DELETED:
        extra = TRUNCATED if fault == "truncated" else 0
        if role == NEXT[before] or (role == SYSTEM and before == NONE):
            yield "K", extra, role
        yield "R", REROLE + extra, NEXT[before]


def _combine(a: tuple, b: tuple) -> tuple:
    return tuple(tuple(min(row[k] + b[k][j] for k in range(4)) for j in range(4)) for row in a)


@cache
def _power(symbol: Symbol, exponent: int) -> tuple:
    """Least costs from each role before to each role after ``2 ** exponent`` messages of a symbol."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _combine(half, half)
    costs = [[float("inf")] * 4 for _ in range(4)]
    for before in range(4):
        role = before
        for inserted in range(4):
            for _, cost, after in _edits(symbol, role):
                costs[before][after] = min(costs[before][after], INSERT * inserted + cost)
            role = NEXT[role]
    return tuple(map(tuple, costs))


def _ahead(symbol: Symbol, count: int, rest: tuple) -> tuple:
    """What is to pay before ``count`` messages of a symbol, given what is to pay behind them."""
    exponent = 0
    while count:
        if count & 1:
            rest = tuple(min(c + r for c, r in zip(row, rest)) for row in _power(symbol, exponent))
        count >>= 1
        exponent += 1
    return rest


def _behind_each(symbol: Symbol, count: int, rest: tuple) -> Iterator[tuple]:
    """What is to pay behind each of ``count`` messages of a symbol, given what is to pay behind the last."""
    while count:
        part = min(count, STEPS)
        steps = [_ahead(symbol, count - part, rest)]
        while len(steps) < part:
            steps.append(_ahead(symbol, 1, steps[-1]))
        yield from reversed(steps)
        count -= part


def _solve(runs: tuple[tuple[Symbol, int], ...]) -> tuple[int, str]:
    """The least cost of a conversation and the letters of its edits, the first in the alphabet among equals."""
    behind = [AT_END]
    for symbol, count in reversed(runs):
        behind.append(_ahead(symbol, count, behind[-1]))
    total = behind.pop()[NONE]
    role, letters = NONE, []
    for symbol, count in runs:
        rest = behind.pop()
        if symbol == DELETED:
            letters.append("D" * count)
            continue
        now = _ahead(symbol, count, rest)
        for then in _behind_each(symbol, count, rest):
            while True:
                fitting = {letter: after for letter, cost, after in _edits(symbol, role) if cost + then[after] == now[role]}
                if "D" not in fitting and INSERT + now[NEXT[role]] == now[role]:
                    letters.append("I")
                    role = NEXT[role]
                    continue
                letter = min(fitting)
                letters.append(letter)
                role = fitting[letter]
                break
            now = then
    letters.append("I" * (AT_END[role] // INSERT))
    return total, "".join(letters)


_solve_short = lru_cache(maxsize=1 << 14)(_solve)


class _Conversation:
    """Counts and runs of a conversation while its symbols pass, then its edits while its messages pass."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.counts = dict.fromkeys(FAULTS, 0)
        self.first = self.last = None
        self.turns = self.illegal = 0
        self.before = self.key = None
        self.runs: list[list] = []
        self.letters = None

    def count(self, turn: int | None, role: str, fault: str, first_seen: bool, key: str) -> None:
        initial = role[:1]
        if fault != "blank" and (not first_seen or self.key == (turn, key)):
            fault = "duplicate"
        self.counts[fault] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.before, self.key = initial, (turn, key)
        symbol = DELETED if fault in ("blank", "duplicate") else (INITIALS.get(initial, NONE), fault)
        if self.runs and self.runs[-1][0] == symbol:
            self.runs[-1][1] += 1
        else:
            self.runs.append([symbol, 1])

    def solve(self) -> None:
        runs = tuple(map(tuple, self.runs))
        self.cost, self.audit = (_solve_short if len(runs) <= REMEMBERED_RUNS else _solve)(runs)
        self.letters, self.role, self.digest, self.place = iter(self.audit), NONE, hashlib.sha256(), 0

    def repair(self, turn=None, role: str | None = None, text: str | None = None) -> Iterator[tuple]:
        """The repaired messages up to the given one; without one, those inserted at the end."""
        for letter in self.letters:
            if letter != "D":
                self.role = INITIALS[role[0]] if letter == "K" else NEXT[self.role]
                message = (turn, role if letter == "K" else NAMES[self.role], text) if letter != "I" else (None, NAMES[self.role], "")
                self.digest.update(f"{chr(10) if self.place else ''}{message[1]}:{message[2]}".encode())
                self.place += 1
                yield (self.conv_id, self.place, letter, *message)
            if letter != "I":
                return

    def summary(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        counts = [self.counts[f] for f in ("blank", "duplicate", "truncated")]
        return (self.conv_id, gaps, *counts, self.illegal, self.cost, self.audit, self.digest.hexdigest())


def _end(conversation: _Conversation, messages: bool) -> list[tuple]:
    inserted = list(conversation.repair())
    return inserted if messages else [conversation.summary()]


def _conversations(batches: Iterator[pa.RecordBatch], messages: bool) -> Iterator[tuple]:
    current = None
    for batch in batches:
        for conv_id, is_message, turn, role, _, key, text, fault, first_seen in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or (not is_message and current.letters is not None):
                if current is not None:
                    yield from _end(current, messages)
                current = _Conversation(conv_id)
            if not is_message:
                current.count(turn, role, fault, first_seen, key)
                continue
            if current.letters is None:
                current.solve()
            for row in current.repair(turn, role, text):
                if messages:
                    yield row
    if current is not None:
        yield from _end(current, messages)


def _run(rows: DataFrame, columns: str, messages: bool) -> DataFrame:
    prepared = _with_symbols_first(rows)
    schema = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL(columns).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, held = to_arrow_schema(schema), []
        for row in _conversations(batches, messages):
            held.append(row)
            if len(held) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

    return prepared.mapInArrow(run, schema)


def _with_symbols_first(rows: DataFrame) -> DataFrame:
    """Every message twice, whole conversations to one task: all symbols first, then all texts."""
    conv = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("-"))
    given = rows.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).withColumns({"conv": conv, "key": F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))})
    place = F.struct(F.col("turn").isNotNull().alias("given"), "turn")
    # One row per text of a conversation, reduced before it moves, so a text that returns often is not hot.
    first = given.groupBy("conv", "key").agg(F.min(place).alias("first"))
    space = r"[\x20\x09-\x0D]"
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(~F.col("text").rlike(rf"[.!?]{space}*\z"), "truncated").otherwise("sound")
    told = given.join(first, ["conv", "key"]).withColumns({"fault": fault, "first_seen": place == F.col("first")})
    both = told.withColumn("copy", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "conv_id", F.col("copy").alias("is_message"), "turn", "role", F.left("text", F.lit(TIE_CHARACTERS)).alias("beginning"), "key",
        F.when(F.col("copy"), F.col("text")).alias("text"), "fault", "first_seen",
    )
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "is_message", F.asc_nulls_first("turn"), "role", "beginning", "key")


def repair_log(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows (conv_id, turn, role, text)``: its faults and its cheapest repair.

    The messages of a conversation are taken by turn, nulls first; those of one turn by role, the first
    64 characters and a checksum of the text. A null role or text counts as one space; messages with a null ``conv_id`` form one
    conversation. Of its faults a message counts with the first: blank, duplicate (an earlier message has
    the same role and text) or truncated (it does not end with ``.``, ``!`` or ``?``). ``gaps`` counts missing
    turns, ``illegal`` neighbours whose roles do not follow one another. ``audit`` has one letter per edit
    (Delete, Insert, Keep, Rerole), the first in the alphabet among repairs of equal ``cost``.
    ``repaired_sha256`` is the checksum of the lines ``role:text``. Repeated rows are duplicates, an
    empty table gives an empty one, and other columns are ignored.
    """
    return _run(rows, SUMMARY, messages=False)


def repaired_messages(rows: DataFrame) -> DataFrame:
    """The messages of the repaired conversations, with their place from 1 and the edit that led to each.

    See :func:`repair_log`. Inserted messages have an empty text and no turn.
    """
    return _run(rows, MESSAGES, messages=True)
