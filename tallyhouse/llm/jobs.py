"""The corpus operators as jobs over a folder of tables: ``(spark, folder) -> DataFrame``.

Tokenizer files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import boilerplate, byte_pairs, outliers, packing, passages, toxicity
from tallyhouse.llm.near_duplicates import near_duplicates
from tallyhouse.llm.similar_embeddings import similar_embeddings

#: Probability from which a document counts as toxic.
TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, chosen by id, whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4, percent=80)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one contains."""
    left = passages.drop_repeated_passages(_table(spark, folder, "documents"), size=13)
    space = r"[\x20\x09-\x0D]+"
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), space, " "), F.lit(" "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether it is an outlier among its peers."""
    return outliers.judge(_table(spark, folder, "documents"))


def drop_site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every web page without the lines that are common on its host."""
    pages = _table(spark, folder, "pages")
    texts = pages.select("page_id", boilerplate.host_of(F.col("url")).alias("host"), boilerplate.html_text(F.col("html")).alias("text"))
    return boilerplate.drop_boilerplate(texts, site="host")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by a lexicon learned from two thirds of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scores = toxicity.score(docs, toxicity.fit(docs, labels.where(~is_held_out(F.col("doc_id")))))
    return scores.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "n_direct", "n_quoted"
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of up to 2,048 tokens without padding, with a checksum of their ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair ids of each document, with checksums of the ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode(byte_pairs.encode(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and the number of links of each."""
    return similar_embeddings(_table(spark, folder, "embeddings"), cosine=0.95)
