"""Reports over the records landed from the message bus (``topic_records``).

Each function takes a session and the folder holding the landed tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payloads import FAILED_READ, encode_reading
from ..operators import sequences as seq
from ..operators import sketches
from ..operators.daily_curve import CURVE, learn_curve, predict
from ..operators.topics import (POSITION, decoded_records, edge_readings, smoke_readings,
                                temperature_readings, time_texts, unique_records)
from ..operators.windows import (WINDOW, even_series, flatten_window, order_report,
                                 windowed_average)
from ..session import prepare_session, work_dir
from ..sinks.files import read_if_there, write_table
from ..sources.tables import read_table

RECORD = ["kafka_partition", "kafka_offset"]
LATE_AFTER_S = 1200.0

DEDUPE_REDELIVERED_RECORDS_SQL = """
SELECT topic, CAST(broker_time AS DATE) AS day,
       count(DISTINCT (kafka_partition, kafka_offset)) AS records, count(*) AS landed,
       count(*) - count(DISTINCT (kafka_partition, kafka_offset)) AS redelivered
FROM topic_records GROUP BY ALL
"""


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, "topic_records")


def _valid_temperatures(spark, base_dir) -> DataFrame:
    """Temperature readings with a device and a time."""
    return (temperature_readings(_records(spark, base_dir))
            .where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull()))


def _day(ts: str = "event_time"):
    return F.to_date(F.col(ts)).alias("day")


def _seconds(ts) -> F.Column:
    """Seconds since the epoch of a timestamp, with fractions."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c.cast("timestamp")) / F.lit(1_000_000.0)


# ------------------------------------------------------------------ parsing

def decode_topic_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record once, as (position, UTF-8 text payload), bus metadata dropped."""
    decoded = decoded_records(_records(spark, base_dir))
    return unique_records(decoded).select(*POSITION, "payload")


def parse_typed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature payloads as typed readings, unparseable ones with null fields."""
    df = temperature_readings(_records(spark, base_dir))
    return df.select(*RECORD, "device_id", "event_time", "temperature", "humidity")


def parse_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading-time text of temperature and edge records, read in either layout."""
    return time_texts(_records(spark, base_dir))


def parse_edge_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge payloads (all values text) as typed readings with a failed-read flag."""
    df = edge_readings(_records(spark, base_dir))
    return df.select(*RECORD, "sensor_uuid", "event_time", "temperature", "humidity",
                     F.coalesce(F.col("failed"), F.lit(False)).alias("failed"))


def parse_smoke_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoke-sensor payloads with acceleration axes as typed rows."""
    df = smoke_readings(_records(spark, base_dir))
    return df.select(*RECORD, "device_id", "event_time", "temperature", "x", "y", "z")


def quarantine_reason():
    return (F.when(~F.col("is_object"), F.lit("unparsed"))
            .when(F.col("device_id").isNull(), F.lit("device_id"))
            .when(F.col("event_time").isNull(), F.lit("event_time"))
            .when(F.col("temperature").isNull(), F.lit("temperature")))


def payload_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature records that cannot feed the average, with the first reason."""
    df = temperature_readings(_records(spark, base_dir), keep_payload=True)
    return (df.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
            .select(*RECORD, "reason", "payload"))


def dedupe_redelivered_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows against distinct bus positions, per topic and day of broker time."""
    rows = _records(spark, base_dir).select(*POSITION, F.to_date("broker_time").alias("day"))
    per_position = rows.groupBy(*POSITION, "day").agg(F.count(F.lit(1)).alias("n"))
    return (per_position.groupBy("topic", "day")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("n").alias("landed"))
            .withColumn("redelivered", F.col("landed") - F.col("records")))


def encode_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed readings re-encoded as standard JSON with numeric fields."""
    df = _valid_temperatures(spark, base_dir)
    return df.select(*RECORD, encode_reading("device_id", "event_time", "temperature",
                                             "humidity").alias("value"))


# ---------------------------------------------------------------- averages

def batch_window_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average temperature per device and 20-minute window over all landed records."""
    df = temperature_readings(_records(spark, base_dir))
    return order_report(windowed_average(df, "temperature"))


def measured_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average temperature per device and 20-minute window, failed reads left out."""
    return windowed_average(_valid_temperatures(spark, base_dir).where(F.col("temperature") != FAILED_READ))


def predict_window_average(spark: SparkSession, base_dir: str, model: str | None = None,
                           learn_until: str = "2026-03-24 00:00:00") -> DataFrame:
    """Predict each device's 20-minute averages from ``learn_until`` on, each from the ones before.

    The daily curve is learned from earlier windows and stored under ``model``; a later run
    that finds it there does not learn again.
    """
    averages = measured_averages(spark, base_dir)
    later = F.col("window_start") >= F.lit(learn_until).cast("timestamp")
    model = model or work_dir(spark, "daily_curve")
    if read_if_there(spark, "parquet", model, CURVE).isEmpty():
        write_table(learn_curve(averages.where(~later)), model, mode="append")
    curve = spark.read.schema(CURVE).parquet(model)
    return predict(averages, curve).where(later).select(
        "device_id", "window_start", "avg_temperature", "predicted_temperature")


def even_temperature_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's 20-minute averages without failed reads, gaps of up to a day filled in."""
    return even_series(measured_averages(spark, base_dir)).withColumnRenamed("avg_temperature", "temperature")


def humidity_window_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average humidity per device and 20-minute window."""
    df = temperature_readings(_records(spark, base_dir))
    return order_report(windowed_average(df, "humidity", out="avg_humidity"))


def edge_window_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average edge temperature per sensor uuid and 20-minute window, with row counts."""
    df = edge_readings(_records(spark, base_dir))
    out = windowed_average(df, "temperature", key="sensor_uuid", count_as="readings")
    return order_report(out, "sensor_uuid")


# ------------------------------------------------------------ daily reports

def failed_read_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of failed reads (999) per device and day."""
    df = _valid_temperatures(spark, base_dir).where(F.col("temperature").isNotNull())
    return (df.groupBy("device_id", _day())
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("temperature") == FAILED_READ, True)).alias("failed"))
            .withColumn("failed_share", F.col("failed") / F.col("readings")))


def late_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late records reach the bus after their reading time, per device and day."""
    df = _valid_temperatures(spark, base_dir)
    lateness = _seconds("broker_time") - _seconds("event_time")
    return (df.withColumn("lateness", lateness).groupBy("device_id", _day())
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("lateness") > LATE_AFTER_S, True)).alias("late"),
                 F.max("lateness").alias("max_lateness_s")))


def device_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily reading statistics per device; failed reads counted, not measured."""
    df = _valid_temperatures(spark, base_dir)
    failed = F.coalesce(F.col("temperature") == FAILED_READ, F.lit(False))
    good_t = F.when(~failed, F.col("temperature"))
    good_h = F.when(~failed & (F.col("humidity") != FAILED_READ), F.col("humidity"))
    return (df.groupBy("device_id", _day())
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(failed, True)).alias("failed"),
                 F.min(good_t).alias("min_temperature"), F.max(good_t).alias("max_temperature"),
                 F.avg(good_t).alias("avg_temperature"), F.avg(good_h).alias("avg_humidity")))


# -------------------------------------------------------------- sketches

def approx_devices_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct devices per hour (HyperLogLog, exact for small hours)."""
    df = _valid_temperatures(spark, base_dir).select(
        F.date_trunc("hour", "event_time").alias("hour_start"), "device_id")
    return sketches.distinct_estimate(df, ["hour_start"], "device_id", "devices")


def approx_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of valid temperatures per device and day."""
    df = (_valid_temperatures(spark, base_dir)
          .where(F.col("temperature").isNotNull() & (F.col("temperature") != FAILED_READ)))
    q = F.percentile_approx("temperature", [0.5, 0.95], sketches.QUANTILE_ACCURACY)
    return (df.groupBy("device_id", _day())
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("device_id", "day", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95")))


def approx_top_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices sending at least 1% of temperature records: hot keys."""
    df = temperature_readings(_records(spark, base_dir)).where(F.col("device_id").isNotNull())
    return sketches.heavy_hitters(df, "device_id", 0.01)


# ----------------------------------------------------------- sequences

def resend_bursts(spark: SparkSession, base_dir: str, chunk_rows: int = seq.DEFAULT_CHUNK_ROWS
                  ) -> DataFrame:
    """Runs of two or more consecutive records with identical payload bytes, per
    topic partition in offset order."""
    rec = unique_records(_records(spark, base_dir).select(
        *POSITION, F.sha2("value", 256).alias("digest"),
        F.length("value").alias("size"), F.col("value").isNull().alias("missing")))
    keys = ["topic", "kafka_partition"]
    numbered = seq.number_rows(rec, keys, ["kafka_offset"],
                               F.floor(F.col("kafka_offset") / F.lit(1 << 16)))

    def starts(prev, has_prev):
        same = (F.col("digest").eqNullSafe(prev("digest"))
                & F.col("size").eqNullSafe(prev("size"))
                & (F.col("missing") == prev("missing")))
        return ~has_prev | ~same

    runs = seq.run_starts(numbered, keys, starts, track=["digest", "size", "missing"],
                          size=chunk_rows)
    return (runs.groupBy(*keys, "run_start")
            .agg(F.min("kafka_offset").alias("first_offset"),
                 F.max("kafka_offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).drop("run_start"))


def late_window_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report windows that got records after the watermark delay, and how these moved the average."""
    df = temperature_readings(_records(spark, base_dir)).where(F.col("event_time").isNotNull())
    late = _seconds("broker_time") - _seconds(F.window("event_time", WINDOW).end) > LATE_AFTER_S
    changes = (df.withColumn("late", late)
               .groupBy("device_id", F.window("event_time", WINDOW).alias("window"))
               .agg(F.count_if("late").alias("late_records"),
                    F.avg(F.when(~F.col("late"), F.col("temperature"))).alias("average_on_time"),
                    F.avg("temperature").alias("average_final"))
               .where("late_records > 0"))
    return flatten_window(changes, "device_id", ["late_records", "average_on_time", "average_final"])
