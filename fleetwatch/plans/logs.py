"""Reports over the gateways' reading logs (``reading_logs``).

A valid log line is exactly ``yyyy-MM-dd, HH:mm:ss|number`` once surrounding
white space (CR included) is trimmed; anything else is quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payloads import EDGE_TIME_FORMAT
from ..operators import sequences as seq
from ..session import prepare_session, work_dir
from ..sinks.files import write_table
from ..sources.tables import read_table

LINE = r"^(\d{4}-\d{2}-\d{2}, \d{2}:\d{2}:\d{2})\|([+-]?\d+(\.\d+)?)$"
FAILED = 999.0
LOG_KEYS = ["gateway_id", "gated"]

# Valid log lines in SQL.
VALID_LOG_LINES_CTE = r"""
trimmed AS (
    SELECT gateway_id, gated, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
    FROM reading_logs),
valid AS (
    SELECT gateway_id, gated, line_no,
           try_strptime(regexp_extract(t, '^(\d{4}-\d{2}-\d{2}, \d{2}:\d{2}:\d{2})\|', 1),
                        '%Y-%m-%d, %H:%M:%S') AS event_time,
           TRY_CAST(regexp_extract(t, '\|([+-]?\d+(\.\d+)?)$', 1) AS DOUBLE) AS temperature
    FROM trimmed
    WHERE regexp_full_match(t, '\d{4}-\d{2}-\d{2}, \d{2}:\d{2}:\d{2}\|[+-]?\d+(\.\d+)?'))
"""

READING_LOG_SUMMARY_SQL = "WITH " + VALID_LOG_LINES_CTE + """
SELECT gateway_id, gated, count(*) AS lines, count(*) FILTER (WHERE temperature = 999) AS failed,
       avg(temperature) AS mean_all, avg(temperature) FILTER (WHERE temperature <> 999) AS mean_valid,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM valid WHERE event_time IS NOT NULL
GROUP BY gateway_id, gated
"""

LOG_OUT_OF_ORDER_SQL = "WITH " + VALID_LOG_LINES_CTE + """,
ordered AS (
    SELECT *, max(event_time) OVER (PARTITION BY gateway_id, gated ORDER BY line_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM valid WHERE event_time IS NOT NULL)
SELECT gateway_id, gated, count(*) AS lines,
       count(*) FILTER (WHERE event_time < before) AS out_of_order,
       CAST(coalesce(max(CASE WHEN event_time < before
                              THEN date_diff('second', event_time, before) END), 0) AS BIGINT)
           AS max_regression_s
FROM ordered GROUP BY gateway_id, gated
"""


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``event_time``, ``temperature`` and ``valid``."""
    text = F.regexp_replace("line", r"^\s+|\s+$", "")
    time_text = F.regexp_extract(text, LINE, 1)
    number = F.regexp_extract(text, LINE, 2)
    matches = text.rlike(LINE)
    event_time = F.when(matches, F.try_to_timestamp(time_text, F.lit(EDGE_TIME_FORMAT)))
    temperature = F.when(matches, number.try_cast("double"))
    return (lines.select("gateway_id", "gated", "line_no", "line",
                         event_time.alias("event_time"), temperature.alias("temperature"))
            .withColumn("valid", F.col("event_time").isNotNull() & F.col("temperature").isNotNull()))


def _parsed(spark, base_dir) -> DataFrame:
    prepare_session(spark)
    return parse_log_lines(read_table(spark, base_dir, "reading_logs"))


def valid_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return (_parsed(spark, base_dir).where("valid")
            .select("gateway_id", "gated", "line_no", "event_time", "temperature"))


def log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blank, truncated and malformed log lines, with their position and raw text."""
    return _parsed(spark, base_dir).where(~F.col("valid")).select("gateway_id", "gated", "line_no", "line")


def reading_log_ingest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse log lines into a typed table partitioned by log kind; quarantine the rest."""
    out = out_dir or work_dir(spark, "reading_log_ingest")
    write_table(log_quarantine(spark, base_dir), f"{out}/quarantine")
    write_table(valid_log_lines(spark, base_dir), f"{out}/readings", partition_by=["gated"])
    return (spark.read.parquet(f"{out}/readings")
            .select("gateway_id", F.col("gated").cast("boolean").alias("gated"), "line_no",
                    "event_time", "temperature"))


def reading_log_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gateway and log kind: valid lines, failed share, means with and without 999."""
    df = valid_log_lines(spark, base_dir)
    failed = F.col("temperature") == FAILED
    return df.groupBy(*LOG_KEYS).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(failed, True)).alias("failed"),
        F.avg("temperature").alias("mean_all"),
        F.avg(F.when(~failed, F.col("temperature"))).alias("mean_valid"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))


def log_out_of_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines written earlier in time than a line before them, and how far back they go."""
    df = valid_log_lines(spark, base_dir).withColumn(
        "_t", F.unix_seconds(F.col("event_time")))
    numbered = seq.number_rows(df, LOG_KEYS, ["line_no"], F.floor(F.col("line_no") / F.lit(1 << 16)))
    prior = seq.running_max_before(numbered, LOG_KEYS, "_t", "_max_before")
    regression = F.when(F.col("_t") < F.col("_max_before"), F.col("_max_before") - F.col("_t"))
    return (prior.withColumn("_reg", regression).groupBy(*LOG_KEYS)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("_reg").alias("out_of_order"),
                 F.coalesce(F.max("_reg"), F.lit(0)).cast("bigint").alias("max_regression_s")))
