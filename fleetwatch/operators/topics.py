"""Records landed from the message bus, turned into typed readings.

A landed row is one bus record; a record landed twice keeps its position
``(topic, kafka_partition, kafka_offset)``, so positions identify records.
Parsing happens before de-duplication so that only narrow, typed columns are
shuffled, never the raw payload bytes (some payloads are several KB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import (EDGE_SCHEMA, SMOKE_SCHEMA, TEMPERATURE_SCHEMA,
                                  decimal_value, decode_payload,
                                  parse_event_time, parse_object)

TEMPERATURE_TOPIC = "sensors.temperature"
SMOKE_TOPIC = "sensors.smoke"
EDGE_TOPIC = "edge.readings"

POSITION = ["topic", "kafka_partition", "kafka_offset"]


def strip_spaces(c) -> Column:
    """Remove surrounding white space (spaces, tabs, CR, LF)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def trim_spaces(c) -> Column:
    """Remove surrounding space characters only."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, "^ +| +$", "")


def unique_records(records: DataFrame) -> DataFrame:
    """One row per bus position; copies of a redelivered record collapse."""
    return records.dropDuplicates(POSITION)


def decoded_records(records: DataFrame, topics=None) -> DataFrame:
    """Records of ``topics`` (all when None) with the payload as text."""
    if topics is not None:
        records = records.where(F.col("topic").isin(list(topics)))
    return records.select(*POSITION, "broker_time",
                          decode_payload("value").alias("payload"))


def _typed(records: DataFrame, topic: str, schema: str, fields) -> DataFrame:
    decoded = decoded_records(records, [topic])
    parsed = decoded.select(*POSITION, "broker_time", "payload",
                            parse_object("payload", schema).alias("_m"))
    cols = [F.col(f"_m.{f}").alias(f) for f in fields]
    return parsed.select(*POSITION, "broker_time", "payload",
                         F.col("_m").isNotNull().alias("is_object"),
                         *cols,
                         F.col("_m.timestamp").alias("time_text"),
                         parse_event_time(F.col("_m.timestamp")).alias("event_time"))


def typed_temperatures(records: DataFrame) -> DataFrame:
    """Typed temperature readings, one row per landed row (copies of a record stay)."""
    return _typed(records, TEMPERATURE_TOPIC, TEMPERATURE_SCHEMA,
                  ["device_id", "temperature", "humidity"])


def temperature_readings(records: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Typed temperature readings, one row per record (unparseable ones too).

    Columns: topic, kafka_partition, kafka_offset, broker_time, [payload,
    is_object,] device_id, temperature, humidity, time_text, event_time.
    """
    df = typed_temperatures(records)
    if not keep_payload:
        df = df.drop("payload", "is_object")
    return unique_records(df)


def smoke_readings(records: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Typed smoke readings with acceleration axes, one row per record."""
    df = _typed(records, SMOKE_TOPIC, SMOKE_SCHEMA,
                ["device_id", "temperature", "x", "y", "z"])
    if not keep_payload:
        df = df.drop("payload", "is_object")
    return unique_records(df)


def edge_readings(records: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Edge readings: every payload value is text; numbers are read as decimals."""
    decoded = decoded_records(records, [EDGE_TOPIC])
    parsed = decoded.select(*POSITION, "broker_time", "payload",
                            parse_object("payload", EDGE_SCHEMA).alias("_m"))
    df = parsed.select(
        *POSITION, "broker_time", "payload",
        F.col("_m").isNotNull().alias("is_object"),
        trim_spaces(F.col("_m.device_id")).alias("sensor_uuid"),
        F.col("_m.timestamp").alias("time_text"),
        parse_event_time(F.col("_m.timestamp")).alias("event_time"),
        decimal_value(F.col("_m.temperature")).alias("temperature"),
        decimal_value(F.col("_m.humidity")).alias("humidity"),
    ).withColumn("failed", F.col("temperature") == F.lit(999.0))
    if not keep_payload:
        df = df.drop("payload", "is_object")
    return unique_records(df)


def time_texts(records: DataFrame) -> DataFrame:
    """The reading-time text of temperature and edge records, parsed."""
    decoded = decoded_records(records, [TEMPERATURE_TOPIC, EDGE_TOPIC])
    text = parse_object("payload", "timestamp string").getField("timestamp")
    df = decoded.select(*POSITION, text.alias("time_text"))
    return unique_records(df).select(*POSITION, "time_text",
                                     parse_event_time("time_text").alias("event_time"))
