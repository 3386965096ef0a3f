"""Chat conversations rebuilt from messages that quote one another.

Mail and forum replies repeat earlier messages behind ``>`` marks. The marks give each line a quote
level. A quoted passage is normalised and hashed, and the hash leads to the message that contains
the same passage as its own words. That message is what the reply answers. Conversations are then
put in the order of their replies, without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.stages import write_stage

_MARKS = r"^((?:\s*>)*)\s?(.*)$"


def _normalised(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "")


def _parsed(text: Column) -> Column:
    """Lines as (level, body): the number of quote marks and the text behind them."""
    marks = lambda line: F.regexp_extract(line, _MARKS, 1)
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\r?\n"),
        lambda line: F.struct(F.length(F.regexp_replace(marks(line), r"\s", "")).alias("level"), F.regexp_extract(line, _MARKS, 2).alias("body")),
    )


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, reply_to, depth, place)`` for every row of ``messages
    (conv_id, turn, role, text, ...)``.

    ``text`` is the message without quoted lines. ``reply_to`` is the turn it answers: the latest
    earlier turn of the conversation whose own words hold the passage quoted at the first level;
    without a quotation that leads anywhere, the turn before; null for the first. ``depth`` is the
    deepest quote level. ``place`` numbers the turns from 1 in reply order: an answer comes after
    what it answers. Null texts are empty. Rows without a turn come first, in no thread. Repeated
    rows of one turn are kept and answer the same turn. Other columns are dropped.
    """
    rows = messages.select("conv_id", F.col("turn").cast("long"), "role", F.col("text").cast("string"), _parsed(F.col("text")).alias("lines"))
    own = F.filter("lines", lambda x: x["level"] == 0)
    rows = write_stage(
        rows.select(
            "conv_id", "turn", "role",
            F.btrim(F.array_join(F.transform(own, lambda x: x["body"]), "\n"), F.lit("\n ")).alias("text"),
            F.array_max(F.transform("lines", lambda x: x["level"])).alias("depth"),
            _keys(own).alias("own"),
            _keys(F.filter("lines", lambda x: x["level"] == 1)).alias("quoted"),
        ),
        "messages",
    )
    # Lines are matched by hash within a conversation, so the join never gathers a common phrase.
    said = rows.select("conv_id", F.col("turn").alias("source"), F.explode("own").alias("key")).distinct()
    quotes = rows.where("turn is not null").select("conv_id", "turn", F.explode("quoted").alias("key")).distinct()
    answers = (
        quotes.join(said, ["conv_id", "key"]).where("source < turn").groupBy("conv_id", "turn", "source").agg(F.count("*").alias("lines"))
        .groupBy("conv_id", "turn").agg(F.max(F.struct("lines", "source"))["source"].alias("answered"))
    )
    turns = rows.where("turn is not null").select("conv_id", "turn").distinct().join(answers, ["conv_id", "turn"], "left")
    # One row per conversation and turn: a fold walks the turns in order and knows each one's path.
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "answered"))).alias("turns"))
    ordered = listed.select("conv_id", F.explode(_reply_order(F.col("turns"))).alias("t")).select("conv_id", "t.turn", "t.reply_to", "t.place")
    return rows.join(ordered, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", "text", "reply_to", "depth", F.coalesce("place", F.lit(0)).alias("place")
    )


def _keys(lines: Column) -> Column:
    passages = F.filter(F.transform(lines, lambda x: _normalised(x["body"])), lambda x: x != "")
    return F.array_distinct(F.transform(passages, lambda x: F.xxhash64(x)))


def _reply_order(turns: Column) -> Column:
    """Turns with what they answer and their place when each answer follows its message."""
    kind = "array<struct<turn:bigint,reply_to:bigint,path:array<bigint>>>"

    def add(done: Column, t: Column) -> Column:
        to = F.coalesce(t["answered"], F.get(done, F.size(done) - 1)["turn"])
        above = F.get(F.filter(done, lambda d: d["turn"] == to), F.lit(0))["path"]
        path = F.concat(F.coalesce(above, F.array().cast("array<bigint>")), F.array(t["turn"]))
        return F.concat(done, F.array(F.struct(t["turn"].alias("turn"), to.alias("reply_to"), path.alias("path"))))

    threads = F.aggregate(turns, F.array().cast(kind), add)
    by_path = F.sort_array(F.transform(threads, lambda d: F.struct(d["path"].alias("path"), d["turn"].alias("turn"), d["reply_to"].alias("reply_to"))))
    return F.transform(by_path, lambda d, i: F.struct(d["turn"].alias("turn"), d["reply_to"].alias("reply_to"), (i + 1).alias("place")))
