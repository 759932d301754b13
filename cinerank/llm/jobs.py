"""Corpus jobs over a folder of tables: documents, labels, pages, benchmark.

Each takes (spark, folder), covers its whole table and returns one row for each
document, page or piece, with digests in place of long contents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinerank.llm import (
    archives, decontaminate, divergence, main_text, near_duplicates, packing, passages,
    quality_classifier, quality_rules, repeated_bytes, token_files, tokens, vector_search,
)
from cinerank.sources.workspace import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and verdict of the quality rules for every document."""
    docs = table(spark, folder, "documents")
    return quality_rules.judge(docs, quality_rules.fit(docs, table(spark, folder, "labels")))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt without a fixed fifth of the ids
    so that its accuracy can be measured on them (held_out)."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = quality_classifier.fit(docs, table(spark, folder, "labels").filter(~held_out), "quality")
    return quality_classifier.score(docs, weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, read back: each document's place in the
    corpus, number of ids and checksum."""
    home = fresh_dir(spark, "token-files")
    tokens.tokenize(table(spark, folder, "documents"), word_tokenizer()).write.option("compression", "zstd").parquet(f"{home}/ids")
    token_files.write(spark.read.parquet(f"{home}/ids"), f"{home}/files")
    return token_files.read(spark, f"{home}/files").select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of 4096 tokens."""
    ids = tokens.tokenize(table(spark, folder, "documents"), word_tokenizer())
    return packing.pack(ids.withColumn("n_loss", F.lit(None))).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return main_text.extract(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates by word pairs, and whether it stays."""
    return near_duplicates.find_groups(table(spark, folder, "documents"), words=2)


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur
    more than once in the corpus."""
    lengths = F.zip_with("starts", "ends", lambda start, end: (end - start).cast("long"))
    return repeated_bytes.remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.array_size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def find_leaked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def find_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents have in common."""
    return passages.find_passages(table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, indexed, and read back."""
    home = fresh_dir(spark, "archive")
    archives.write_archive(table(spark, folder, "pages"), home)
    archives.build_index(spark, home)
    return archives.read_captures(spark, home).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return vector_search.search(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source are from those of the others of its language,
    and the terms that set it apart."""
    return divergence.audit(table(spark, folder, "documents"))
