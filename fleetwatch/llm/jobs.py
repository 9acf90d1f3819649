"""The text operators applied to whole tables in one folder.

Each job takes a session and the folder that holds the tables as ``<name>.parquet``.
The tokenizer's file defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare_session, work_dir
from ..sources.tables import read_table
from . import (benchmark_leaks, conversations, line_blocks, near_duplicates, packing, page_text,
               quality_model, quality_rules, repeated_strings, target_sampling, token_files)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(prepare_session(spark), base_dir, name)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    pieces = packing.pack(table(spark, base_dir, "documents"), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A learned quality score of every document."""
    docs = table(spark, base_dir, "documents")
    model = quality_model.train(docs, table(spark, base_dir, "labels"))
    return quality_model.score_documents(docs, model)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every document's text and whether it passes the quality rules."""
    return quality_rules.judge(table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def line_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds line by line."""
    return line_blocks.remove_repeated_blocks(table(spark, base_dir, "documents"))


def token_file_index(spark: SparkSession, base_dir: str, folder: str | None = None,
                     tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and list their documents as read back."""
    folder = folder or work_dir(spark, "token_files")
    files = token_files.write_token_files(
        table(spark, base_dir, "documents"), tokenizer or default_tokenizer(), folder)
    return token_files.read_token_files(files, folder)


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return benchmark_leaks.find_leaks(table(spark, base_dir, "documents"),
                                      table(spark, base_dir, "benchmark"))


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged conversations as chat training text, each told once."""
    return conversations.format_conversations(table(spark, base_dir, "conversations"))


def strings_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps when byte strings that occurred earlier are removed."""
    cut = repeated_strings.remove_repeats(table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed",
                      F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = near_duplicates.near_duplicate_groups(table(spark, base_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = page_text.extract_text(table(spark, base_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def target_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and the rank of those drawn by it."""
    return target_sampling.resample(table(spark, base_dir, "documents"),
                                    table(spark, base_dir, "benchmark"))
