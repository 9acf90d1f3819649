"""File readers, the latest-reading table and the report of late windows.

All files and records are made up for the tests.
"""

import os
from datetime import datetime, timedelta

from fleetwatch.plans import bus, gate
from fleetwatch.session import work_dir

NOON = datetime(2026, 3, 1, 12)
RECORDS = ("topic string, kafka_partition int, kafka_offset bigint, broker_time timestamp_ntz, "
           "msg_key binary, value binary")


def record(offset, device, at, temperature, landed=None):
    payload = f'{{"device_id": {device}, "timestamp": "{at}", "temperature": {temperature}}}'
    return ("sensors.temperature", 0, offset, landed or at, None, bytearray(payload.encode()))


def write_file(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(content)


def test_late_windows_show_both_averages(spark):
    folder = work_dir(spark, "late_windows")
    hour = timedelta(hours=1)
    spark.createDataFrame([
        record(0, 1, NOON, 20.0), record(1, 1, NOON, 30.0, NOON + hour),
        record(1, 1, NOON, 30.0, NOON + hour), record(2, 1, NOON + hour, 1.0),
        record(3, 2, NOON, 999, NOON + timedelta(minutes=40)),
        record(4, 3, NOON, 7.0, NOON + timedelta(minutes=40, seconds=1))],
        RECORDS).write.parquet(f"{folder}/topic_records.parquet")
    got = {r.device_id: (r.late_records, r.average_on_time, r.average_final)
           for r in bus.late_window_changes(spark, folder).collect()}
    assert got == {1: (1, 20.0, 25.0), 3: (1, None, 7.0)}


def test_gate_effect_counts_what_the_gate_judges(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    effect = gate.gate_effect_report(spark, folder).collect()
    assert sum(r.readings for r in effect) == gate.readings(spark, folder).count()
    assert all(r.accepted <= r.readings for r in effect)
    assert all((r.gated_average is None) == (r.accepted == 0) for r in effect)


def test_backtest_equals_forecasts_one_by_one(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    good = gate.readings(spark, folder).where(
        "read_ok AND raw_temperature IS NOT NULL AND NOT isnan(raw_temperature)").collect()
    series = {}
    for r in sorted(good, key=lambda r: (r.probe_time, r.cycle_no)):
        series.setdefault(r.gateway_id, []).append(r.temperature)
    expected = {}
    for gateway, t in series.items():
        misses = [(abs((25 + sum(t[i - 10:i])) / 11 - t[i]), abs(t[i - 1] - t[i]))
                  for i in range(10, len(t))]
        if misses:
            expected[gateway] = (len(misses), *(round(sum(m) / len(misses), 6) for m in zip(*misses)))
    got = {r.gateway_id: (r.forecasts, round(r.mean_error, 6), round(r.naive_error, 6))
           for r in gate.forecast_backtest(spark, folder).collect()}
    assert got == expected
