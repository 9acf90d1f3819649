"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before has kept and the folder
with the other tables (``labels``, ``benchmark``).  All but the last return documents with
their columns unchanged; ``run`` writes each stage's result and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import (benchmark_leaks, line_blocks, near_duplicates, packing, quality_model,
                            tables)
from fleetwatch.llm.jobs import default_tokenizer, table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return quality_model.keep_good(docs, quality_model.train(docs, table(spark, sf_dir, "labels")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds line by line; ``n_chars`` follows the text."""
    cut = line_blocks.without_repeated_blocks(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return benchmark_leaks.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), f"pipeline {name}".replace(" ", "_"))
    return docs
