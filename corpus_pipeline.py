"""From raw documents to training sequences, one stage after another.

A stage is a function of ``(spark, docs, folder)``. ``docs`` holds what the stage before kept, with
the columns of the table ``documents``; the last stage returns the packed sequences. Each result
is written as Parquet and read again, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import boilerplate, packing, passages, toxicity
from tallyhouse.llm.jobs import TOXIC_FROM, is_held_out, tokenizer_file
from tallyhouse.llm.near_duplicates import near_duplicates
from tallyhouse.llm.stages import write_stage

#: Words from which a passage that an earlier document contains is removed.
PASSAGE_WORDS = 50


def _with_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the character count of the changed text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    toxic = toxicity.score(docs, toxicity.fit(docs, labels)).where(F.col("score") >= TOXIC_FROM)
    return docs.join(toxic.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that are common in their source."""
    return _with_text(boilerplate.drop_boilerplate(docs, site="source"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    others = near_duplicates(docs, shingle_words=5, percent=80).where(~F.col("kept"))
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without long passages that an earlier one contains."""
    return _with_text(passages.drop_repeated_passages(docs, size=PASSAGE_WORDS), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences with their token ids."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("passage_dedup", drop_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
