"""Values that are easy to lose: NaN readings, empty tokens, late records, trailing text.

All rows are made up for the tests.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fleetwatch.functions.payloads import TEMPERATURE_SCHEMA, parse_object
from fleetwatch.operators.folds import gate_fold
from fleetwatch.plans import registry, text
from fleetwatch.session import work_dir
from fleetwatch.sinks.files import reading_log_lines

NOON = datetime(2026, 3, 1, 12)
RECORDS = ("topic string, kafka_partition int, kafka_offset bigint, broker_time timestamp_ntz, "
           "msg_key binary, value binary")


def test_only_one_json_object_is_a_payload(spark):
    good = {'{"device_id": 1}': (1, None), "{'device_id': 2, 'temperature': 3.5}": (2, 3.5),
            '{"device_id": 3, "temperature": "NaN"}': (3, None),
            '{"device_id": 4, "temperature": "Infinity"}': (4, None)}
    bad = ['{"device_id": 1}{"device_id": 2}', '{"device_id": 1} x', '{"device_id": 1},',
           '{"device_id": 1}, {"device_id": 2}', '[{"device_id": 1}]', "5", "", '{"device_id": 1']
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string").select(
        "t", parse_object("t", TEMPERATURE_SCHEMA).alias("p")).collect()
    assert {r.t: (r.p.device_id, r.p.temperature) for r in rows if r.p} == good


def test_gate_tells_nan_from_null(spark):
    values = [None, *[25.0] * 9, 25.0, 25.0, 25.0]
    readings = spark.createDataFrame(
        [(1, k, 3, NOON + timedelta(minutes=k), t) for k, t in enumerate(values)],
        "gateway_id bigint, cycle_no bigint, pin int, probe_time timestamp_ntz, temperature double")
    got = gate_fold(readings, readings.select("gateway_id", F.lit(False).alias("gate_enabled"))
                    .distinct()).orderBy("cycle_no").collect()
    assert math.isnan(got[0].temperature)
    assert all(r.forecast is None for r in got[:10])  # cold
    assert math.isnan(got[10].forecast) and got[10].verdict == "BACKUP"
    assert got[11].forecast == 25.0 and got[11].verdict == "OKAY"
    lines = reading_log_lines(spark.createDataFrame(
        [(1, True, NOON, math.nan)],
        "gateway_id bigint, gated boolean, probe_time timestamp_ntz, temperature double"))
    assert lines.first().line == "2026-03-01, 12:00:00|nan"


def test_empty_tokens_count_as_a_word(spark):
    folder = work_dir(spark, "lines_test")
    spark.createDataFrame([(1, 1, "a  b"), (1, 2, ""), (2, 1, "b")],
                          "doc_id bigint, line_no bigint, line string").write.parquet(
        f"{folder}/text_lines.parquet")
    got = {r.doc_id: (r.tokens, r.distinct_tokens) for r in text.approx_distinct_words(
        spark, folder).collect()}
    assert got == {1: (4, 3), 2: (1, 1), None: (5, 3)}


def record(offset, at, temperature):
    payload = f'{{"device_id": 1, "timestamp": "{at}", "temperature": {temperature}}}'
    return ("sensors.temperature", 0, offset, at, None, bytearray(payload.encode()))


def test_rejected_registry_lines_are_set_aside(spark):
    folder, aside = work_dir(spark, "registry_test"), work_dir(spark, "registry_test")
    lines = ["#PIN_NUMBER|DETECTION|STATUS|UUID", "1|DETECTED|ACTIVE|u1", "41|||", "junk", ""]
    spark.createDataFrame([(1, k + 1, x) for k, x in enumerate(lines)],
                          "gateway_id bigint, line_no int, line string").write.parquet(
        f"{folder}/registry_lines.parquet")
    assert registry.registry_anomalies(spark, folder, aside).first().bad_lines == 2
    assert sorted(r.line_no for r in spark.read.parquet(aside).collect()) == [3, 4]


def test_blank_sensor_ids_have_no_gateway(spark, data_dir):
    got = registry.edge_readings_by_gateway(spark, f"{data_dir}/sf0.001")
    assert got.columns == ["kafka_partition", "kafka_offset", "sensor_uuid", "gateway_id"]
    assert got.where("sensor_uuid = '' AND gateway_id IS NOT NULL").count() == 0
    assert got.where("sensor_uuid != '' AND gateway_id IS NOT NULL").count() > 0
