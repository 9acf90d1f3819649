"""Registry lookups, encodings, snapshots and report order on a few made-up rows."""

import json
from datetime import datetime

import pytest

from fleetwatch.functions.payloads import encode_edge_reading, encode_reading, format_event_time
from fleetwatch.operators.registry import HEADER, parse_registry
from fleetwatch.plans import registry
from fleetwatch.session import work_dir
from fleetwatch.sinks.files import write_registry
from fleetwatch.streaming.edge import PROBE_SCHEMA

NOON = datetime(2026, 3, 1, 12, 0, 5, 900_000)
LINES = [(1, 1, HEADER), (1, 2, "3|DETECTED|ACTIVE| ab \r"), (1, 3, "5|NOT-DETECTED||"),
         (1, 4, "3|DETECTED|PASSIVE|cd"), (1, 5, "41|DETECTED|ACTIVE|x"), (2, 1, "7||passive|  ")]


@pytest.fixture(scope="module")
def folder(spark):
    path = work_dir(spark, "hand_made_test")
    spark.createDataFrame(LINES, "gateway_id bigint, line_no int, line string").write.parquet(
        f"{path}/registry_lines.parquet")
    probes = [(1, 1, 8, 3, True), (2, 1, 9, 3, False), (3, 1, 9, 3, True), (4, 1, 9, 5, False),
              (4, 1, 9, 5, False), (5, 2, 1, 7, True), (6, 3, 1, 2, True), (7, 1, 9, 9, False)]
    spark.createDataFrame([(p, g, c, pin, NOON, NOON, ok, ok, 20.5, 50.0) for p, g, c, pin, ok in probes],
                          PROBE_SCHEMA).write.parquet(f"{path}/pin_probes.parquet")
    return path


def test_latest_scan_of_each_gateway(spark, folder):
    got = sorted(tuple(r) for r in registry.detection_status(spark, folder).select(
        "gateway_id", "pin", "cycle_no", "detection").collect())
    assert got == [(1, 3, 9, "DETECTED"), (1, 5, 9, "NOT-DETECTED"), (1, 9, 9, "NOT-DETECTED"),
                   (2, 7, 1, "DETECTED"), (3, 2, 1, "DETECTED")]


def test_status_and_identity_of_probed_pins(spark, folder):
    status = {(r.gateway_id, r.pin): r.status for r in registry.sensor_status(spark, folder).collect()}
    assert status == {(1, 3): "PASSIVE", (1, 5): "", (1, 9): None, (2, 7): "passive", (3, 2): None}
    ids = {r.probe_id: r.device_id for r in registry.attach_device_id(spark, folder).collect()}
    assert ids == {1: "cd", 2: "cd", 3: "cd", 4: "", 5: "", 6: None, 7: None}


def test_encoded_messages_read_back(spark):
    rows = spark.createDataFrame(
        [(11, " ab ", NOON, True, 20.5, None), (12, None, NOON, False, 1.0, 2.0)],
        "id bigint, uuid string, at timestamp_ntz, ok boolean, t double, h double")
    first, second = rows.select(
        format_event_time("at"), encode_reading("id", "at", "t", "h"),
        encode_edge_reading("uuid", "at", "ok", "t", "h")).collect()
    assert first[0] == "2026-03-01, 12:00:05"
    assert json.loads(first[1]) == {"device_id": 11, "timestamp": "2026-03-01 12:00:05",
                                    "temperature": 20.5, "humidity": None}
    assert json.loads(first[2]) == {"device_id": "ab", "timestamp": "2026-03-01, 12:00:05",
                                    "temperature": "20.5", "humidity": "nan"}
    assert json.loads(second[2]) == {"device_id": "", "timestamp": "2026-03-01, 12:00:05",
                                     "temperature": "999", "humidity": "999"}


def test_registry_snapshot_reads_back(spark, folder):
    parsed = parse_registry(spark.read.parquet(f"{folder}/registry_lines.parquet"))
    path = work_dir(spark, "snapshot_test")
    write_registry(parsed, path)
    lines = [r.value for r in spark.read.text(f"{path}/gateway_id=1").collect()]
    assert lines == [HEADER, "3|DETECTED|PASSIVE|cd", "5|NOT-DETECTED||"]
    assert [r.value for r in spark.read.text(f"{path}/gateway_id=2").collect()][0] == HEADER
