"""The quality gate: verdict rules, gate-off windows and the gated fold."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetwatch.operators import gate
from fleetwatch.operators.folds import gate_fold
from fleetwatch.operators.forecast import auto_arima, auto_arima_forecast, forecast_series

CASES = [  # forecast (None: cold), reading, verdict
    (None, 999.0, "BACKUP"), (None, 80.0, "OKAY"), (25.0, 22.5, "OKAY"), (25.0, 27.5, "OKAY"),
    (25.0, 22.4, "RECOVERY"), (25.0, 27.6, "RECOVERY"), (25.0, 999.0, "BACKUP"),
    (25.0, float("nan"), "BACKUP"), (1000.0, 999.0, "OKAY"), (0.0, 0.0, "BACKUP"),
    (-10.0, -10.0, "RECOVERY"), (float("nan"), 20.0, "BACKUP"),
]


@pytest.mark.parametrize("p,t,expected", CASES)
def test_python_rules(p, t, expected):
    assert gate.classify(t, p) == expected


def test_spark_rules_match(spark):
    df = spark.createDataFrame([(p, t) for p, t, _ in CASES], "p double, t double")
    got = [r[0] for r in df.select(gate.verdict(F.col("t"), F.col("p"))).collect()]
    assert got == [v for _, _, v in CASES]


def readings_df(spark, gateway, values, start=dt.datetime(2026, 3, 1)):
    rows = [(gateway, i + 1, 4, start + dt.timedelta(seconds=4 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "gateway_id long, cycle_no long, pin int, "
                                       "probe_time timestamp_ntz, temperature double")


def fold(spark, values, enabled=True, gateway=1):
    flags = spark.createDataFrame([(gateway, enabled)], "gateway_id long, gate_enabled boolean")
    out = gate_fold(readings_df(spark, gateway, values), flags).orderBy("cycle_no").collect()
    return [r.verdict for r in out], [r.accepted for r in out]


def test_level_shift_is_rejected_for_good(spark):
    verdicts, _ = fold(spark, [25.0] * 10 + [30.0] * 20)
    assert verdicts[:10] == ["OKAY"] * 10 and verdicts[10:] == ["RECOVERY"] * 20


def test_release_after_ten_accepted(spark):
    from fleetwatch.plans.gate import released
    flags = spark.createDataFrame([(1, True)], "gateway_id long, gate_enabled boolean")
    verdicts = gate_fold(readings_df(spark, 1, [25.0] * 12), flags)
    assert sorted(r.cycle_no for r in released(verdicts).collect()) == [1, 2]
    off = spark.createDataFrame([(1, False)], "gateway_id long, gate_enabled boolean")
    verdicts = gate_fold(readings_df(spark, 1, [999.0] + [25.0] * 10), off)
    assert [r.cycle_no for r in released(verdicts).collect()] == [1]


def brute_gate_off(values, n=10):
    out = []
    for i, t in enumerate(values):
        if i < n:
            out.append((None, gate.classify(t, None)))
        else:
            p = gate.mean_of([25.0] + values[i - n:i])
            out.append((p, gate.classify(t, p)))
    return out


def test_gate_off_window_matches_brute_force(spark):
    rnd = random.Random(3)
    values = [rnd.choice([999.0, float("nan")]) if rnd.random() < 0.1 else round(rnd.uniform(18, 32), 1)
              for _ in range(120)]
    df = readings_df(spark, 9, values)
    got = gate.gate_off(df, chunk_rows=16).orderBy("cycle_no").collect()
    expected = brute_gate_off(values)
    for row, (p, v) in zip(got, expected):
        if p is None:
            assert row.forecast is None
        elif math.isnan(p):
            assert math.isnan(row.forecast)
        else:
            assert row.forecast == p
        assert row.verdict == v


def test_gate_on_equals_python_fold(spark):
    rnd = random.Random(5)
    values = [999.0 if rnd.random() < 0.15 else round(rnd.uniform(22, 28), 1) for _ in range(200)]
    verdicts, accepted = fold(spark, values)
    ref = gate.GateFold()
    for t, v, a in zip(values, verdicts, accepted):
        _, rv, ra = ref.step(t)
        assert (v, a) == (rv, ra)


def test_mean_forecast_spark_equals_python(spark):
    rnd = random.Random(11)
    hists = [[25.0] + [round(rnd.uniform(10, 40), 1) for _ in range(10)] for _ in range(200)]
    df = spark.createDataFrame([(h,) for h in hists], "h array<double>")
    got = [r[0] for r in df.select(gate.mean_forecast(F.col("h"))).collect()]
    assert got == [gate.mean_of(h) for h in hists]


def test_ar1_and_naive(spark):
    h = [25.0, 20.0, 21.0, 22.0, 21.0, 20.0, 22.0, 23.0, 21.0, 22.0, 21.5]
    df = spark.createDataFrame([(h,), ([25.0] * 10 + [30.0],)], "h array<double>")
    rows = df.select(gate.ar1_forecast(F.col("h")), gate.naive_forecast(F.col("h")),
                     gate.mean_forecast(F.col("h"))).collect()
    x, y = h[:-1], h[1:]
    mx, my = sum(x) / 10, sum(y) / 10
    b = sum((a - mx) * (c - my) for a, c in zip(x, y)) / sum((a - mx) ** 2 for a in x)
    assert rows[0][0] == pytest.approx(my - b * mx + b * h[-1], rel=1e-12)
    assert rows[0][1] == 21.5
    assert rows[1][0] == rows[1][2]


def test_auto_arima_known_series():
    assert auto_arima_forecast([25.0] * 11) == 25.0
    trend = [float(i) for i in range(11)]
    assert auto_arima_forecast(trend) == pytest.approx(11.0, abs=0.5)
    assert math.isnan(auto_arima_forecast([25.0, float("nan")] + [1.0] * 9))


def test_arima_of_a_batch_equals_single_series():
    rnd = random.Random(13)
    series = [[25.0] + [round(rnd.gauss(24, 1), 1) for _ in range(10)] for _ in range(60)]
    series += [[25.0] + [20.0 + k * rnd.random() for k in range(10)] for _ in range(20)]
    series += [None, [25.0, float("nan")] + [1.0] * 9, [3.0] * 11, [1.0, 2.0], []]
    for given, got in zip(series, forecast_series(pd.Series(series))):
        alone = float("nan") if given is None else auto_arima_forecast(given)
        assert got == pytest.approx(alone, rel=1e-6, nan_ok=True)


def test_arima_takes_higher_orders_where_they_fit_better():
    wave = np.array([[math.sin(k * 0.9) + 0.5 * math.sin(k * 2.2) for k in range(60)]])
    true = math.sin(54) + 0.5 * math.sin(132)
    misses = [abs(auto_arima(wave, max_order=order)[0] - true) for order in (2, 4)]
    assert misses[1] < 0.01 < misses[0]
