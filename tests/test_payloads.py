"""Parsing of bus payloads, checked against hand-worked expectations."""

import datetime as dt

from pyspark.sql import functions as F

from fleetwatch.functions.payloads import decimal_value, parse_event_time
from fleetwatch.operators.topics import edge_readings, temperature_readings

RECORD_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, "
                 "broker_time timestamp_ntz, msg_key binary, value binary")
T0 = dt.datetime(2026, 3, 1, 0, 0, 5)


def records(spark, values, topic="sensors.temperature"):
    rows = [(topic, 0, i, T0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def by_offset(df):
    return {r.kafka_offset: r for r in df.collect()}


def test_temperature_payload_variants(spark):
    values = [
        b'{"device_id": 11, "timestamp": "2026-03-01 10:33:00", "temperature": 24.5, "humidity": 55}',
        b"{'device_id': 12, 'timestamp': '2026-03-01, 10:33:00', 'temperature': 20.0}",
        b'{"device_id": 13, "timestamp": "2026-03-01 10:33:00", "temperature": "24.6"}',
        b'{"device_id": "dev-14", "timestamp": "2026-03-01 10:33:00", "temperature": 21.0}',
        b'{"device_id": 15, "timestamp": "2026-03-01 10:33:00.123", "temperature": 21.0}',
        b'{"device_id": 16, "timestamp": "2026-02-30 10:33:00", "temperature": 21.0}',
        b'{\n  "device_id": 17,\n  "timestamp": "2026-03-01 10:33:00",\n  "temperature": 999\n}',
        b'{"device_id": 18, "note": "caf\xc3\xa9", "temperature": null}',
        b'temperature=24.1;humidity=40', b'', b'[]', b'null',
        b'\xff\xfe{"device_id": 19}', b'{"device_id": 20} trailing',
        b'{"device_id": 21}] x', b'{"device_id": 22}],[', b'{"device_id": 23}], [{"device_id": 24}',
    ]
    out = by_offset(temperature_readings(records(spark, values)))
    assert out[0].device_id == 11 and out[0].temperature == 24.5 and out[0].humidity == 55.0
    assert out[0].event_time == dt.datetime(2026, 3, 1, 10, 33)
    assert out[1].device_id == 12 and out[1].event_time == dt.datetime(2026, 3, 1, 10, 33)
    assert out[1].humidity is None
    assert out[2].temperature is None and out[2].device_id == 13
    assert out[3].device_id is None and out[3].temperature == 21.0
    assert out[4].event_time is None
    assert out[5].event_time is None
    assert out[6].device_id == 17 and out[6].temperature == 999.0
    assert out[7].device_id == 18 and out[7].temperature is None
    for junk in range(8, 17):
        assert out[junk].device_id is None and out[junk].temperature is None
        assert out[junk].event_time is None


def test_copies_count_once(spark):
    v = b'{"device_id": 1, "timestamp": "2026-03-01 00:00:00", "temperature": 20.0}'
    rows = [("sensors.temperature", 0, 7, T0, None, v)] * 3 + [("sensors.temperature", 0, 8, T0, None, v)]
    df = temperature_readings(spark.createDataFrame(rows, RECORD_SCHEMA))
    assert df.count() == 2


def test_edge_payloads(spark):
    values = [
        b'{"device_id": " 62b2-uuid  ", "timestamp": "2026-03-01, 00:08:59", '
        b'"temperature": "19.2", "humidity": "94.0"}',
        b'{"device_id": "", "timestamp": "2026-03-01 00:08:59", "temperature": "999", "humidity": "999"}',
        b'{"timestamp": "2026-03-01, 00:08:59", "temperature": "nan", "humidity": "x"}',
    ]
    out = by_offset(edge_readings(records(spark, values, "edge.readings")))
    assert out[0].sensor_uuid == "62b2-uuid" and out[0].temperature == 19.2
    assert out[0].event_time == dt.datetime(2026, 3, 1, 0, 8, 59)
    assert out[1].sensor_uuid == "" and out[1].failed is True
    assert out[2].sensor_uuid is None and out[2].temperature is None and out[2].humidity is None


def test_time_and_decimal_text(spark):
    df = spark.createDataFrame([("2026-03-01 01:02:03", "24.5"), ("2026-03-01, 01:02:03", "-3"),
                                ("2026-13-01 01:02:03", "1e3"), ("", " 2")], "t string, n string")
    got = df.select(parse_event_time("t").alias("ts"), decimal_value(F.col("n")).alias("x")).collect()
    assert got[0].ts == got[1].ts == dt.datetime(2026, 3, 1, 1, 2, 3)
    assert got[2].ts is None and got[3].ts is None
    assert [r.x for r in got] == [24.5, -3.0, None, None]
