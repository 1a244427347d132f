"""The operators applied to a folder of Parquet tables.

Each function takes a session and the folder that holds ``documents.parquet``
and its companions, and returns a report with one row for each document.
Tokenizer files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordermarts.llm import byte_bpe, decontaminate, host_rules, line_dedup, piece_bpe, shards, token_files, toxicity
from ordermarts.llm import repeated_passages as passages
from ordermarts.llm.collocations import collocations
from ordermarts.llm.near_duplicates import near_duplicates as near_duplicate_groups
from ordermarts.llm.storage import new_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    return decontaminate.passage_report(
        decontaminate.found_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark")))


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep by their own quality and that of their host."""
    return host_rules.judged_documents(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because many others have them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.line_digests(line_dedup.without_shared_lines(docs))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the shuffled shards."""
    return shards.shard_report(table(spark, folder, "documents").select("doc_id", "text"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each text's byte-level BPE ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(table(spark, folder, "documents"), tokenizer("byte_bpe_multi_50k.tiktoken"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids in the written token files."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), path)
    return token_files.token_file_digests(token_files.read_token_files(spark, path))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same words, and which document of each stays."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from part of the labels."""
    return toxicity.toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats at least 100 bytes of earlier text."""
    return passages.passage_digests(passages.without_repeated_passages(table(spark, folder, "documents")))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than chance."""
    return collocations(table(spark, folder, "documents"))


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each text's SentencePiece ids and of the text decoded from them."""
    return piece_bpe.round_trip_digests(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))
