"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns what the next one
works on: documents that pass the quality rules, one of each group of near
duplicates, their text without passages that an earlier document has, those
free of benchmark questions, and finally the pieces of training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinerank.llm import decontaminate, near_duplicates, packing, passages, quality_rules, tokens
from cinerank.llm.components import stored
from cinerank.llm.jobs import table, word_tokenizer


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.keep_good(docs, quality_rules.fit(docs, table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    dropped = near_duplicates.find_groups(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    shorter = passages.remove_passages(docs, passages.find_passages(docs))
    return shorter.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else shorter


def drop_leaked_questions(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    leaked = decontaminate.find_leaks(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(tokens.tokenize(docs, word_tokenizer()).withColumn("n_loss", F.lit(None)))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark questions", drop_leaked_questions),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
