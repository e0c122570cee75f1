"""Corpus jobs over a folder of tables: each applies one operator to all ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm.decontamination import find_benchmark_items
from propflow.llm.exact_duplicates import exact_duplicates
from propflow.llm.grammar import read_token_file, write_token_file
from propflow.llm.language import identify_languages
from propflow.llm.near_duplicates import near_duplicates
from propflow.llm.packing import pack_documents
from propflow.llm.quality import score_quality
from propflow.llm.sharding import shard_documents
from propflow.llm.substrings import remove_repeated_passages
from propflow.session import work_path
from propflow.sources.tables import read_table

SHARDS = 40


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's cross-validation fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; one fold in three is held out from the fit."""
    labels = read_table(spark, folder, "labels").filter(_fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(spark, read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 40 shards of nearly equal bytes and list them as read back."""
    placed = shard_documents(spark, read_table(spark, folder, "documents"), work_path(spark, "shards"), SHARDS)
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return placed.select("doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document after passages that occur earlier are removed."""
    kept = remove_repeated_passages(spark, read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def label_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold in four is held out from the fit."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(spark, docs, docs.filter(_fold(4) != 2).select("doc_id", F.col("lang").alias("label")))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def write_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a compressed token file and list what it holds."""
    path = work_path(spark, "tokens")
    write_token_file(read_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"))
    tokens = read_token_file(spark, path)
    return tokens.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are identical but for white space, and the one that stays."""
    return exact_duplicates(spark, read_table(spark, folder, "documents"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 85 percent of their shingles."""
    return near_duplicates(spark, read_table(spark, folder, "documents"), percent=85)


def find_leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return find_benchmark_items(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of at most 1,024 tokens from all documents, with a digest of their ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
