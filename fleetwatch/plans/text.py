"""Word counting over text lines (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_tokens
from ..session import prepare_session, work_dir
from ..sinks.files import write_word_counts
from ..sources.tables import read_table


WORD_SKETCH_LG_K = 16

WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(line, '\r\n|[ \r\n]')) AS word FROM text_lines)
GROUP BY word
"""


def _lines(spark, base_dir) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, "text_lines")


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token with its 1-based position in the line."""
    return lines.select("doc_id", "line_no",
                        F.posexplode(split_tokens("line")).alias("pos", "token")).select(
        "doc_id", "line_no", (F.col("pos") + 1).cast("int").alias("position"), "token")


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token of every line, empty ones included, characters kept exactly."""
    return tokens(_lines(spark, base_dir))


def word_count(lines: DataFrame) -> DataFrame:
    """Count of every distinct token; partial counts are combined before the shuffle."""
    words = lines.select(F.explode(split_tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every token and write ``('word', n)`` text part files."""
    counts = word_count(_lines(spark, base_dir))
    write_word_counts(counts, out_dir or work_dir(spark, "word_count"))
    return counts


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct tokens per document and over all text, with exact token counts.

    Sketches are built per document in one pass; the all-text row merges the
    document sketches instead of re-reading the tokens.
    """
    words = _lines(spark, base_dir).select("doc_id", F.explode(split_tokens("line")).alias("token"))
    per_doc = words.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("tokens"),
        # The sketch skips empty strings, so every token gets a character in front.
        F.hll_sketch_agg(F.concat(F.lit("="), "token"), WORD_SKETCH_LG_K).alias("_sketch"))
    docs = per_doc.select("doc_id", "tokens",
                          F.hll_sketch_estimate("_sketch").cast("bigint").alias("distinct_tokens"))
    overall = per_doc.agg(
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("bigint").alias("distinct_tokens"),
    ).select(F.lit(None).cast("bigint").alias("doc_id"), "tokens", "distinct_tokens")
    return docs.unionByName(overall)
