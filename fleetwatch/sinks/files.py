"""File sinks: registry snapshots, reading logs, word counts and typed tables.

Every writer produces a new folder (or appends with an idempotent key), so a
retried job never leaves half of an old snapshot mixed with a new one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.payloads import format_event_time, number_text
from ..functions.text import word_count_line
from ..operators.registry import HEADER, registry_text


def write_registry(registry: DataFrame, path: str) -> None:
    """One file per gateway under ``path/gateway_id=<id>/``: header, then pins in order.

    Rows are clustered by gateway and sorted by pin inside each task, so each
    gateway's file is written by exactly one task, in pin order.
    """
    body = registry_text(registry).withColumn("_k", F.col("pin"))
    header = (registry.select("gateway_id").distinct()
              .select("gateway_id", F.lit(0).alias("pin"), F.lit(HEADER).alias("line"),
                      F.lit(0).alias("_k")))
    (body.unionByName(header)
     .repartition("gateway_id").sortWithinPartitions("gateway_id", "_k")
     .select("gateway_id", "line")
     .write.mode("errorifexists").partitionBy("gateway_id").text(path))


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Text part files of ``('word', n)`` lines."""
    counts.select(word_count_line("word", "count").alias("value")).write.mode(
        "errorifexists").text(path)


def reading_log_lines(readings: DataFrame, time_col: str = "probe_time",
                      value_col: str = "temperature") -> DataFrame:
    """``yyyy-MM-dd, HH:mm:ss|temperature`` lines with their gateway and log kind."""
    return readings.select(
        "gateway_id", "gated",
        F.concat(format_event_time(time_col), F.lit("|"), number_text(value_col))
        .alias("line"))


def fleet_log_lines(readings: DataFrame) -> DataFrame:
    """(gated, line) of readings; a trailing field names the gateway, as one log serves a fleet."""
    return reading_log_lines(readings).select(
        "gated", F.concat("line", F.lit("|"), F.col("gateway_id").cast("string")).alias("line"))


def write_reading_log(readings: DataFrame, path: str) -> None:
    """Write one batch's released readings under ``path/gated=<bool>/``; a replay replaces them."""
    fleet_log_lines(readings).write.mode("overwrite").partitionBy("gated").text(path)


def append_reading_log(readings: DataFrame, path: str) -> None:
    """Append released readings to the log under ``path/gated=<bool>/day=<date>/``.

    Lines that the log already holds are left out, so a job may run again.  When a day's
    lines are all in, ``path/_finished`` notes their number and digest.  A day that comes
    with the same lines again is then skipped, and of the log only the other days are read.
    """
    spark = readings.sparkSession
    lines = fleet_log_lines(readings).withColumn(
        "day", F.coalesce(F.substring("line", 1, 10), F.lit("none")))
    days = lines.groupBy("gated", "day").agg(
        F.count("line").alias("lines"), F.sum(F.xxhash64("line").cast("decimal(20)")).alias("digest"))
    finished = read_if_there(spark, "parquet", f"{path}/_finished/days", days.schema)
    todo = days.join(finished, days.columns, "left_anti").collect()  # a row a day
    if not todo:
        return
    todo_days = F.col("day").isin(sorted({r["day"] for r in todo}))
    known = read_if_there(spark, "text", path, "line string, gated boolean, day string")
    (lines.where(todo_days).join(known.where(todo_days), ["gated", "day", "line"], "left_anti")
     .write.mode("append").partitionBy("gated", "day").text(path))
    spark.createDataFrame(todo, days.schema).coalesce(1).write.mode("append").parquet(
        f"{path}/_finished/days")


def read_if_there(spark: SparkSession, kind: str, path: str, schema: StructType | str) -> DataFrame:
    """The files under ``path``, or no rows where there is no such folder."""
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "errorifexists") -> None:
    """Write a typed table as Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
