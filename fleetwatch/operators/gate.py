"""The quality gate: reject failed reads and readings far off a short forecast.

Readings of a gateway are its active pin's probes, one per poll cycle, taken
in ``(probe_time, cycle_no)`` order; ``t`` is the temperature of a good read
and the marker 999 of a failed one (a missing value counts as NaN).

The forecast input is the constant 25 followed by the ten latest *accepted*
readings.  With fewer than ten the history is *cold*.  Verdicts:

* cold: BACKUP for a failed read, OKAY for anything else;
* warm and more than 10% off the forecast: BACKUP for a failed read, else RECOVERY;
* warm otherwise: BACKUP if reading or forecast is NaN or both are 0, else OKAY.

With the gate switched off every reading is accepted, so the history is just
the ten previous readings and the whole computation is a window; with the gate
on, acceptance feeds back into the history and the verdicts form a recurrence
that is folded per gateway in sequence order.

The mean forecast is the sum of the eleven values taken as exact decimals,
converted to double once and divided by 11, in Spark and in Python alike, so
both paths agree to the last bit at the band edges.
"""

from __future__ import annotations

import math
from collections import deque
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import sequences as seq
from .registry import active_pins, unique_probes

OKAY = "OKAY"
BACKUP = "BACKUP"
RECOVERY = "RECOVERY"
ROOM_TEMPERATURE = 25.0
HISTORY = 10
FAILED = 999.0
LOW, HIGH = 0.9, 1.1

READING_KEYS = ["gateway_id"]
READING_ORDER = ["probe_time", "cycle_no"]


def reading_bucket() -> Column:
    """Coarse, order-preserving bucket of a reading: its hour."""
    return F.date_trunc("hour", F.col("probe_time"))


def reading_value(read_ok="read_ok", temperature="temperature") -> Column:
    """t: the temperature of a good read (NaN when missing), else 999."""
    return F.when(F.col(read_ok), F.coalesce(F.col(temperature), F.lit(float("nan")))
                  ).otherwise(F.lit(FAILED))


def active_readings(probes: DataFrame, registry: DataFrame) -> DataFrame:
    """One reading per gateway cycle: the active pin's probe (lowest probe_id).

    The active pin is the registry's highest pin with status exactly ACTIVE;
    a gateway without one has no readings.
    """
    ap = active_pins(registry).where(F.col("active_pin") > 0).select("gateway_id", "active_pin")
    on_pin = probes.join(ap, "gateway_id").where(F.col("pin") == F.col("active_pin"))
    first = F.min_by(F.struct("pin", "probe_time", "read_ok", "temperature", "humidity",
                              "probe_id"), "probe_id")
    return (on_pin.groupBy("gateway_id", "cycle_no").agg(first.alias("_p"))
            .select("gateway_id", "cycle_no", "_p.pin", "_p.probe_time", "_p.read_ok",
                    F.col("_p.temperature").alias("raw_temperature"), "_p.humidity",
                    "_p.probe_id")
            .withColumn("temperature", reading_value(temperature="raw_temperature")))


def numbered_readings(readings: DataFrame) -> DataFrame:
    """Readings with ``_ord``, their 1-based position within the gateway."""
    return seq.number_rows(readings, READING_KEYS, READING_ORDER, reading_bucket())


# ---------------------------------------------------------------- forecasts

def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def mean_forecast(history: Column) -> Column:
    """Mean of the forecast input: exact decimal sum, one conversion, divided by the count."""
    dec = "decimal(20,10)"
    exact = F.aggregate(history, F.lit(0).cast(dec),
                        lambda acc, x: F.when(_finite(x), (acc + x.try_cast(dec)).try_cast(dec)))
    plain = F.aggregate(history, F.lit(0.0), lambda acc, x: acc + x)
    total = F.coalesce(exact.cast("double"), plain)
    return total / F.size(history)


def naive_forecast(history: Column) -> Column:
    return F.element_at(history, -1)


def ar1_forecast(history: Column) -> Column:
    """c + b*x_n where (c, b) is the least-squares fit of x(i+1) = c + b*x(i).

    When x_1..x_(n-1) are all equal the slope is undefined and the mean is used.
    """
    n = F.size(history)
    x = F.slice(history, 1, n - 1)
    y = F.slice(history, 2, n - 1)
    m = (n - 1).cast("double")
    xbar = F.aggregate(x, F.lit(0.0), lambda a, v: a + v) / m
    ybar = F.aggregate(y, F.lit(0.0), lambda a, v: a + v) / m
    sxy = F.aggregate(F.zip_with(x, y, lambda a, b: (a - xbar) * (b - ybar)),
                      F.lit(0.0), lambda a, v: a + v)
    sxx = F.aggregate(F.transform(x, lambda a: (a - xbar) * (a - xbar)),
                      F.lit(0.0), lambda a, v: a + v)
    b = sxy / sxx
    flat = F.forall(x, lambda v: v == F.element_at(x, 1))
    return F.when(flat, mean_forecast(history)).otherwise(
        (ybar - b * xbar) + b * F.element_at(history, -1))


def forecast_input(previous: Column, n: int = HISTORY) -> Column:
    """[25, x1..xn] when n previous values exist, else null."""
    return F.when(F.size(previous) == n,
                  F.concat(F.array(F.lit(ROOM_TEMPERATURE)), previous))


# ----------------------------------------------------------------- verdicts

def out_of_band(t: Column, p: Column) -> Column:
    """t < 0.9p or t > 1.1p, false when either is NaN; null when p is null."""
    both = ~F.isnan(t) & ~F.isnan(p)
    return F.when(p.isNotNull(), both & ((t < F.lit(LOW) * p) | (t > F.lit(HIGH) * p)))


def verdict(t: Column, p: Column) -> Column:
    """Gate verdict of reading ``t`` against forecast ``p`` (null p: cold history)."""
    failed = F.when(t == F.lit(FAILED), F.lit(BACKUP))
    no_signal = F.isnan(t) | F.isnan(p) | ((t == 0) & (p == 0))
    return (F.when(p.isNull(), F.coalesce(failed, F.lit(OKAY)))
            .when(out_of_band(t, p), F.coalesce(failed, F.lit(RECOVERY)))
            .otherwise(F.when(no_signal, F.lit(BACKUP)).otherwise(F.lit(OKAY))))


def gate_off(readings: DataFrame, n: int = HISTORY,
             chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Readings with ``history`` ([25, ten previous t] or null), ``forecast`` and
    ``verdict``, computed with the gate switched off (every reading accepted)."""
    numbered = numbered_readings(readings)
    with_prev = seq.previous_values(numbered, READING_KEYS, "temperature", n, "_prev",
                                    size=chunk_rows)
    hist = forecast_input(F.col("_prev"), n)
    return (with_prev.withColumn("history", hist).drop("_prev")
            .withColumn("forecast", mean_forecast(F.col("history")))
            .withColumn("verdict", verdict(F.col("temperature"), F.col("forecast"))))


# --------------------------------------------------- the recurrence, in Python

def _exact(v: float) -> Decimal:
    return Decimal(repr(float(v))).quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP)


def mean_of(values) -> float:
    """Python twin of :func:`mean_forecast`."""
    vals = [float(v) for v in values]
    if all(math.isfinite(v) for v in vals):
        try:
            return float(sum((_exact(v) for v in vals), Decimal(0))) / len(vals)
        except InvalidOperation:
            pass
    total = 0.0
    for v in vals:
        total += v
    return total / len(vals)


def classify(t: float, p) -> str:
    """Python twin of :func:`verdict` (p None: cold)."""
    off_band = p is not None and (t < LOW * p or t > HIGH * p)
    if t == FAILED and (p is None or off_band):
        return BACKUP
    if off_band:
        return RECOVERY
    no_signal = p is not None and (math.isnan(t) or math.isnan(p) or t == p == 0)
    return BACKUP if no_signal else OKAY


class GateFold:
    """Per-gateway gate state: the latest accepted readings, and their forecast once made.

    ``forecaster`` maps the forecast input ``[25, h1..h10]`` to a number.
    """

    def __init__(self, forecaster=mean_of, n: int = HISTORY):
        self.forecaster = forecaster
        self.n = n
        self.accepted = deque(maxlen=n)
        self.forecast = None

    def step(self, t: float, gate_enabled: bool = True):
        """Judge one reading and update the history; returns (forecast, verdict, accepted)."""
        t = float("nan") if t is None else float(t)
        p = self.forecast
        if p is None and len(self.accepted) >= self.n:
            p = self.forecast = float(self.forecaster([ROOM_TEMPERATURE, *self.accepted]))
        v = classify(t, p)
        ok = v == OKAY or not gate_enabled
        if ok:
            self.accepted.append(t)
            self.forecast = None
        return p, v, ok

    def snapshot(self) -> list:
        return list(self.accepted)

    def restore(self, values) -> None:
        self.accepted = deque((float(v) for v in values), maxlen=self.n)
        self.forecast = None
