"""One gateway's history replayed by several tasks equals a single pass; all rows are made up."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators import folds, segments
from fleetwatch.operators.folds import FailoverReplay, Registry, failover_fold, gate_fold
from fleetwatch.operators.forecast import auto_arima, auto_arima_forecast
from fleetwatch.operators.gate import GateFold

START = dt.datetime(2026, 3, 1)
READING = "gateway_id bigint, cycle_no bigint, pin int, probe_time timestamp_ntz, temperature double"


def noisy(rnd, n, level=25.0):
    return [999.0 if rnd.random() < .1 else level + rnd.choice((0, 0, .5, 1, 4)) for _ in range(n)]


def histories():
    """Steady ones, one that shifts for good, one that comes back, one without readings."""
    rnd = random.Random(8)
    return {1: noisy(rnd, 900), 2: noisy(rnd, 150) + noisy(rnd, 500, 40.0),
            3: noisy(rnd, 200) + noisy(rnd, 150, 40.0) + noisy(rnd, 300), 4: noisy(rnd, 30),
            5: [float("nan")] * 300 + noisy(rnd, 100)}


def test_gate_in_segments_equals_one_pass(spark):
    values = histories()
    rows = [(g, k, 4, START + dt.timedelta(minutes=7 * k), t)
            for g, temps in values.items() for k, t in enumerate(temps)]
    random.Random(9).shuffle(rows)
    got = gate_fold(spark.createDataFrame(rows, READING), segment_rows=60, warm_up=25).collect()
    found = {(r.gateway_id, r.cycle_no): (str(r.forecast), r.verdict, r.accepted) for r in got}
    assert len(got) == len(rows) == len(found)
    for gateway, temps in values.items():
        fold = GateFold()
        for k, t in enumerate(temps):
            p, verdict, accepted = fold.step(t)
            assert found[gateway, k] == (str(p), verdict, accepted)


def test_forecasts_made_together_equal_single_ones(monkeypatch):
    monkeypatch.setattr(folds, "AHEAD", 100)
    calls = []

    def counted(rows):
        calls.append(len(rows))
        return auto_arima(rows)

    for gateway, temps in histories().items():
        gates = [gateway != 3 or k % 7 > 0 for k in range(len(temps))]
        ahead, fold = folds.GateAhead(counted), GateFold(auto_arima_forecast)
        found = [x for k in range(0, len(temps), 170) for x in ahead.judged(temps[k:k + 170], gates[k:k + 170])]
        assert list(map(str, found)) == [str(fold.step(*x)) for x in zip(temps, gates)]
        assert ahead.snapshot() == json.dumps(fold.snapshot())
    assert len(calls) < sum(calls) / 8


def test_arima_gate_shares_gateways_out_over_tasks(spark):
    rows = [(g, k, 4, START + dt.timedelta(minutes=k), 25.0 + k % 3) for g in range(12) for k in range(15)]
    judged = gate_fold(spark.createDataFrame(rows, READING), model="auto_arima")
    used = judged.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in used) == len(rows) and len(used) > 1


def test_long_histories_are_shared_out_and_mostly_settled_at_once(spark, monkeypatch):
    runs = []
    original = segments.run_segments

    def counted(rows, starts, *others):
        runs.append({(r[0], r[1]) for r in rows.where("NOT _halo").select(
            "gateway_id", "_chunk").distinct().collect()})
        return original(rows, starts, *others)

    monkeypatch.setattr(segments, "run_segments", counted)
    rows = [(1, k, 4, START + dt.timedelta(minutes=k), t)
            for k, t in enumerate(noisy(random.Random(10), 1000))]
    assert gate_fold(spark.createDataFrame(rows, READING), segment_rows=100, warm_up=60).count() == 1000
    assert len(runs[0]) == 10 and len(runs) <= 2


@pytest.mark.parametrize("segment_rows", [40, 1000])
def test_failover_in_segments_equals_one_pass(spark, segment_rows):
    rnd = random.Random(11)
    pins = [(3, "DETECTED", "ACTIVE", "a"), (5, "DETECTED", "PASSIVE", "b"), (7, "NOT-DETECTED", "", None)]
    registry = [dict(zip(("pin", "detection", "status", "uuid"), p)) for p in pins]
    cycles = [(g, k, START + dt.timedelta(minutes=k), [
        (pin, rnd.random() > .02, rnd.random() > .05, 25 + rnd.random(), 100 * k + pin) for pin in (3, 5, 7)])
        for g in (1, 2) for k in range(400)]
    probe = "struct<pin: int, scan_ok: boolean, read_ok: boolean, temperature: double, probe_id: bigint>"
    got = failover_fold(
        spark.createDataFrame(cycles, "gateway_id bigint, cycle_no bigint, probe_time timestamp_ntz, "
                                      f"probes array<{probe}>"),
        spark.createDataFrame([(g, *p) for g in (1, 2) for p in pins], "gateway_id bigint, pin int, "
                              "detection string, status string, uuid string"),
        spark.createDataFrame([(1, True)], "gateway_id bigint, gate_enabled boolean"),
        segment_rows=segment_rows, warm_up=15).collect()
    assert len(got) == len(cycles)
    found = {(r.gateway_id, r.cycle_no): r.asDict() for r in got}
    loops = {g: FailoverReplay(g).loop for g in (1, 2)}
    for g, k, at, probes in cycles:
        if not k:
            loops[g].registry = Registry(registry)
        names = ("pin", "scan_ok", "read_ok", "temperature", "probe_id")
        happened = loops[g].step(k, [dict(zip(names, p)) for p in probes], True)
        assert found[g, k] == {"gateway_id": g, "cycle_no": k, "probe_time": at, **happened}
