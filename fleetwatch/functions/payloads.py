"""Column functions for message payloads: decode, parse, encode.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen on the executors and serve batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts of a reading time: the bus producers' and the edge gateways'.
STANDARD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EDGE_TIME_FORMAT = "yyyy-MM-dd, HH:mm:ss"
TIME_FORMATS = (STANDARD_TIME_FORMAT, EDGE_TIME_FORMAT)

# Marker a sensor writes for a failed read.
FAILED_READ = 999.0

# Payload layouts.  Numbers are typed, so quoted numbers and non-integral ids
# come back null; extra fields are ignored.
TEMPERATURE_SCHEMA = "device_id bigint, timestamp string, temperature double, humidity double"
SMOKE_SCHEMA = ("device_id bigint, timestamp string, temperature double, "
                "x double, y double, z double")
EDGE_SCHEMA = "device_id string, timestamp string, temperature string, humidity string"

JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false",
                "mode": "PERMISSIVE"}
END_MARK = "end_of_payload"
# Decimal text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value="value") -> Column:
    """Message bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_object(text, schema: str) -> Column:
    """Parse text into a struct; anything but exactly one JSON object gives null.

    The text is read as one field of an object whose last field marks the end.  A second
    value or any text after the first one keeps the parser from reaching the mark.
    """
    t = _col(text)
    whole = F.from_json(F.concat(F.lit('{"object":'), t, F.lit(f',"{END_MARK}":true}}')),
                        f"object struct<{schema}>, {END_MARK} boolean", JSON_OPTIONS)
    only = F.transform(F.array(whole), lambda x: F.when(x[END_MARK], x["object"]))
    return F.when(t.rlike(r"^\s*\{"), F.get(only, F.lit(0)))


def parse_event_time(text, formats=TIME_FORMATS) -> Column:
    """Reading time from text in any of ``formats``, else null.

    Strict: fractional seconds, impossible dates and stray spaces give null.
    The result is a wall-clock timestamp read in the session zone (UTC).
    """
    t = _col(text)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(fmt)) for fmt in formats])


def decimal_value(text) -> Column:
    """Decimal text as a double; anything else (``nan`` included) gives null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def format_event_time(ts, fmt: str = EDGE_TIME_FORMAT) -> Column:
    """Timestamp as text in the edge layout, fractions dropped."""
    return F.date_format(_col(ts), fmt)


def number_text(x) -> Column:
    """A double as decimal text that reads back to the same value; NaN and null as 'nan'."""
    c = _col(x)
    return F.when(c.isNull() | F.isnan(c), F.lit("nan")).otherwise(c.cast("string"))


def encode_reading(device_id, event_time, temperature, humidity) -> Column:
    """Standard JSON message with a numeric id and numeric measurements."""
    return F.to_json(F.struct(
        _col(device_id).cast("bigint").alias("device_id"),
        F.date_format(_col(event_time), STANDARD_TIME_FORMAT).alias("timestamp"),
        _col(temperature).cast("double").alias("temperature"),
        _col(humidity).cast("double").alias("humidity"),
    ), {"ignoreNullFields": "false"})


def encode_edge_reading(sensor_uuid, event_time, read_ok, temperature, humidity) -> Column:
    """Edge message where every value is a string; a failed read is '999' for both."""
    ok = _col(read_ok)
    fail = F.lit("999")
    return F.to_json(F.struct(
        F.coalesce(F.trim(_col(sensor_uuid)), F.lit("")).alias("device_id"),
        format_event_time(event_time).alias("timestamp"),
        F.when(ok, number_text(temperature)).otherwise(fail).alias("temperature"),
        F.when(ok, number_text(humidity)).otherwise(fail).alias("humidity"),
    ))
