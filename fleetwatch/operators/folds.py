"""Per-gateway recurrences: the gated quality check and the failover loop.

With the gate on, whether a reading enters the history depends on the verdict,
which depends on the history: a sequential fold per gateway.  ``segments`` runs
such folds, several tasks sharing a gateway with a long history.  Memory stays
bounded by one batch, as only the fold's state (ten values, or a 40-pin registry)
is carried on.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import sensor_uuid_text
from .forecast import auto_arima, auto_arima_forecast
from .gate import (BACKUP, FAILED, HISTORY, OKAY, RECOVERY, ROOM_TEMPERATURE, GateFold, classify, mean_of,
                   reading_bucket)
from .registry import ACTIVE, DETECTED, NOT_DETECTED, PASSIVE
from .segments import SEGMENT_ROWS, WARM_UP, outputs, replay

FORECASTERS = {"mean": mean_of, "auto_arima": auto_arima_forecast}
#: The same forecasts for many histories at once, where that is much faster.
BATCH_FORECASTERS = {"auto_arima": auto_arima}
AHEAD = 1024

GATE_SCHEMA = ("gateway_id bigint, cycle_no bigint, pin int, probe_time timestamp_ntz, "
               "temperature double, forecast double, verdict string, accepted boolean, "
               "gated boolean")


class GateReplay:
    """The gate over a gateway's readings, a batch at a time."""

    def __init__(self, forecaster=mean_of):
        self.fold = GateFold(forecaster)

    def judged(self, temps: list[float | None], gates: list[bool]) -> Iterable[tuple]:
        """(forecast, verdict, accepted) of every reading."""
        return map(self.fold.step, temps, gates)

    def run(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        temps, gates = (rows.column(c).to_pylist() for c in ("temperature", "gate_enabled"))
        forecast, verdict, accepted = zip(*self.judged(temps, gates))
        # Arrow keeps NaN apart from null, which a pandas column would not.
        return pa.record_batch({
            **{c: rows.column(c) for c in ("gateway_id", "cycle_no", "pin", "probe_time")},
            "temperature": pa.array([math.nan if t is None else t for t in temps], pa.float64()),
            "forecast": pa.array(forecast, pa.float64()), "verdict": pa.array(verdict, pa.string()),
            "accepted": pa.array(accepted, pa.bool_()), "gated": rows.column("gate_enabled")})

    def snapshot(self) -> str:
        return json.dumps(self.fold.snapshot())

    def restore(self, state: str) -> None:
        self.fold.restore(json.loads(state))


class GateAhead(GateReplay):
    """The same gate for a forecaster that is fast only on many histories at once.

    Each forecast needs the verdicts before it, so these are guessed for the next ``AHEAD``
    readings and all forecasts made together.  Up to the first reading whose verdict was
    guessed wrongly everything is then final, and the rest is guessed again.
    """

    def __init__(self, forecaster):
        super().__init__()
        self.forecast_all = forecaster
        self.known: dict[bytes, float] = {}

    def forecasts(self, t: np.ndarray, taken: np.ndarray) -> list[float | None]:
        """The forecast before each reading if those marked as ``taken`` are accepted."""
        values = np.concatenate([np.array(self.fold.accepted, float), t[taken]])
        before = len(self.fold.accepted) + np.cumsum(taken) - taken
        ends = np.unique(before[before >= HISTORY])
        rows = np.full((len(ends), HISTORY + 1), ROOM_TEMPERATURE)
        rows[:, 1:] = values[ends[:, None] + np.arange(-HISTORY, 0)]
        keys = [row.tobytes() for row in rows]
        new = {key: k for k, key in enumerate(keys) if key not in self.known}
        if new:
            self.known.update(zip(new, self.forecast_all(rows[list(new.values())]).tolist()))
        at = dict(zip(ends.tolist(), map(self.known.__getitem__, keys)))
        return [at.get(n) for n in before.tolist()]

    def judged(self, temps: list[float | None], gates: list[bool]) -> list[tuple]:
        temps = [math.nan if t is None else float(t) for t in temps]
        done, last, hints = [], None, []
        while len(done) < len(temps):
            t, gated = (x[len(done):len(done) + AHEAD] for x in (temps, gates))
            # Guess from the verdicts after the last wrong guess, every other time and beyond
            # them as if the last forecast held on: it does while readings are rejected.
            guess = hints + [classify(x, last) == OKAY or not g
                             for x, g in zip(t[len(hints):], gated[len(hints):])]
            found = []
            for x, g, p in zip(t, gated, self.forecasts(np.array(t), np.array(guess))):
                verdict = classify(x, p)
                found.append((p, verdict, verdict == OKAY or not g))
            wrong = next((k for k, row in enumerate(found) if row[2] != guess[k]), len(t))
            final = found[:wrong + 1]  # the wrongly guessed reading itself had its true forecast
            self.fold.accepted.extend(x for x, row in zip(t, final) if row[2])
            done += final
            last = final[-1][0]
            hints = [] if hints else [row[2] for row in found[wrong + 1:]]
            if len(self.known) > 8 * AHEAD:
                self.known.clear()
        return done


def gate_fold(readings: DataFrame, gate_flags: DataFrame | None = None, model: str = "mean",
              sizes: DataFrame | None = None, segment_rows: int = SEGMENT_ROWS,
              warm_up: int = WARM_UP) -> DataFrame:
    """Run the gate over readings (gateway_id, cycle_no, pin, probe_time, temperature).

    ``gate_flags`` has (gateway_id, gate_enabled); a missing flag means on.  ``sizes``
    (gateway_id, n) may tell how many readings a gateway has at most.
    """
    together = BATCH_FORECASTERS.get(model)
    df = readings.select("gateway_id", "cycle_no", "pin", "probe_time", "temperature")
    if gate_flags is not None:
        df = df.join(gate_flags.select("gateway_id", "gate_enabled"), "gateway_id", "left")
    else:
        df = df.withColumn("gate_enabled", F.lit(True))
    df = df.withColumn("gate_enabled", F.coalesce("gate_enabled", F.lit(True)))

    def loop(gateway: int) -> GateReplay:
        return GateAhead(together) if together else GateReplay(FORECASTERS[model])

    return outputs(replay(df, loop, GATE_SCHEMA, reading_bucket(), sizes, segment_rows=segment_rows,
                          warm_up=warm_up))


# ------------------------------------------------------------------ failover

TIMELINE_SCHEMA = (
    "gateway_id bigint, cycle_no bigint, probe_time timestamp_ntz, read_pin int, "
    "sensor_uuid string, temperature double, forecast double, verdict string, "
    "accepted boolean, action string, next_pin int, poll_delay_s int")

TIMELINE_ARROW = pa.schema([
    ("gateway_id", pa.int64()), ("cycle_no", pa.int64()), ("probe_time", pa.timestamp("us")),
    ("read_pin", pa.int32()), ("sensor_uuid", pa.string()), ("temperature", pa.float64()),
    ("forecast", pa.float64()), ("verdict", pa.string()), ("accepted", pa.bool_()),
    ("action", pa.string()), ("next_pin", pa.int32()), ("poll_delay_s", pa.int32())])

POLL_NORMAL, POLL_AFTER_SWAP, POLL_RECOVERY = 4, 2, 3


class Registry:
    """One gateway's registry in memory: pin -> [detection, status, uuid]."""

    def __init__(self, rows):
        self.pins = {int(r["pin"]): [r["detection"], r["status"], r["uuid"]] for r in rows}

    def active_pin(self) -> int:
        act = [p for p, v in self.pins.items() if v[1] == ACTIVE]
        return max(act) if act else 0

    def backup_pin(self) -> int:
        ok = [p for p, v in self.pins.items() if v[0] == DETECTED and v[1] == PASSIVE]
        return min(ok) if ok else 0

    def reconcile(self, scan: dict, new_id) -> None:
        for pin, v in self.pins.items():
            seen = scan.get(pin)
            if seen is not None and seen != v[0]:
                v[0] = seen
                v[2] = new_id(pin) if seen == DETECTED else ""
            if v[0] == NOT_DETECTED:
                v[1] = PASSIVE

    def activate(self, pin: int) -> bool:
        v = self.pins.get(pin)
        if v is None or v[1] not in (PASSIVE, ""):
            return False
        v[1] = ACTIVE if v[0] == DETECTED else PASSIVE
        return v[1] == ACTIVE

    def deactivate(self, pin: int) -> None:
        v = self.pins.get(pin)
        if v is not None and v[1] == ACTIVE:
            v[1] = PASSIVE

    def activate_first(self) -> bool:
        for pin in sorted(self.pins):
            if self.activate(pin):
                return True
        return False


def value_read(probe) -> float:
    """t of a probe: its temperature, NaN if it has none, or the marker of a failed read."""
    if probe is None or not probe["read_ok"]:
        return FAILED
    return math.nan if probe["temperature"] is None else float(probe["temperature"])


class GateLoop:
    """One gateway's gate, a cycle at a time; of several probes in a cycle the first counts."""

    def __init__(self, gateway: int, forecaster=mean_of):
        self.fold = GateFold(forecaster)

    def step(self, cycle: int, probes: list, gated: bool) -> dict:
        t = value_read(min(probes, key=lambda p: p["probe_id"]))
        forecast, verdict, accepted = self.fold.step(t, gated)
        return {"temperature": t, "forecast": forecast, "verdict": verdict, "accepted": accepted}

    def snapshot(self) -> dict:
        return {"history": self.fold.snapshot()}

    def restore(self, saved: dict) -> None:
        self.fold.restore(saved["history"])


class FailoverLoop:
    """One gateway's loop: read the active pin, judge the reading, swap to the standby."""

    def __init__(self, gateway: int, forecaster=mean_of, registry: Registry | None = None):
        self.gateway, self.fold = gateway, GateFold(forecaster)
        self.registry = registry or Registry([])
        self.started, self.read_pin = False, 0

    def snapshot(self) -> dict:
        return {"history": self.fold.snapshot(), "started": self.started, "read_pin": self.read_pin,
                "pins": list(self.registry.pins.items())}

    def restore(self, saved: dict) -> None:
        self.fold.restore(saved["history"])
        self.started, self.read_pin = saved["started"], saved["read_pin"]
        self.registry.pins = dict(saved["pins"])

    def step(self, cycle: int, probes: list, gated: bool) -> dict | None:
        """What happened in one cycle; None while the gateway has no pin to read."""
        scan: dict = {}
        reads: dict = {}
        for p in sorted(probes, key=lambda p: p["probe_id"]):
            if scan.get(p["pin"]) != DETECTED:
                scan[p["pin"]] = DETECTED if p["scan_ok"] else NOT_DETECTED
            reads.setdefault(p["pin"], p)

        def new_id(pin: int) -> str:
            return sensor_uuid_text(self.gateway, pin, cycle)

        registry = self.registry
        if not self.started:
            registry.reconcile(scan, new_id)
            registry.activate_first()
            self.started = True
        pin = self.read_pin = registry.active_pin() or self.read_pin
        if not pin:
            self.started = False
            return None
        t = value_read(reads.get(pin))
        uuid = (registry.pins[pin][2] or "").strip() if pin in registry.pins else ""
        forecast, verdict, accepted = self.fold.step(t, gated)
        action, delay = "none", POLL_NORMAL
        if gated and verdict == BACKUP:
            registry.reconcile(scan, new_id)
            standby = registry.backup_pin()
            if standby:
                registry.deactivate(pin)
                registry.activate(standby)
                action, delay = "swap", POLL_AFTER_SWAP
            else:
                action, delay = "no_standby", POLL_RECOVERY
        elif gated and verdict == RECOVERY:
            action, delay = "recovery", POLL_RECOVERY
        return {"read_pin": pin, "sensor_uuid": uuid, "temperature": t, "forecast": forecast,
                "verdict": verdict, "accepted": accepted, "action": action,
                "next_pin": registry.active_pin() or pin, "poll_delay_s": delay}


class FailoverReplay:
    """The failover loop over a gateway's cycles, a batch at a time."""

    def __init__(self, gateway: int, forecaster=mean_of):
        self.loop = FailoverLoop(gateway, forecaster)

    def run(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for row in rows.to_pylist():
            happened = self.loop.step(row["cycle_no"], row["probes"], row["gate_enabled"] is not False)
            if happened:
                out.append({**{c: row[c] for c in ("gateway_id", "cycle_no", "probe_time")}, **happened})
        return pa.RecordBatch.from_pylist(out, TIMELINE_ARROW)

    def snapshot(self) -> str:
        return json.dumps(self.loop.snapshot())

    def restore(self, state: str) -> None:
        """Take up a snapshot, or start from a registry alone, given as a list of its pins."""
        saved = json.loads(state)
        if isinstance(saved, list):
            self.loop.registry = Registry(saved)
        else:
            self.loop.restore(saved)


def probe_cycles(probes: DataFrame) -> DataFrame:
    """(gateway_id, cycle_no, probe_time, probes): the probes of each cycle."""
    probe = F.struct("pin", "scan_ok", "read_ok", "temperature", "probe_id")
    return probes.groupBy("gateway_id", "cycle_no").agg(
        F.min("probe_time").alias("probe_time"), F.collect_list(probe).alias("probes"))


def registry_states(registry: DataFrame) -> DataFrame:
    """(gateway_id, state): how a failover loop starts, from (gateway_id, pin, ...) rows."""
    pins = F.collect_list(F.struct("pin", "detection", "status", "uuid"))
    return registry.groupBy("gateway_id").agg(
        F.to_json(pins, {"ignoreNullFields": "false"}).alias("state"))


def failover_fold(cycles: DataFrame, registry: DataFrame, gate_flags: DataFrame,
                  model: str = "mean", sizes: DataFrame | None = None,
                  segment_rows: int = SEGMENT_ROWS, warm_up: int = WARM_UP) -> DataFrame:
    """Replay the read-gate-failover loop of every gateway over ``probe_cycles``.

    ``sizes`` (gateway_id, n) may tell how many cycles a gateway has at most.
    """
    forecaster = FORECASTERS[model]
    rows = cycles.join(gate_flags.select("gateway_id", "gate_enabled"), "gateway_id", "left")
    return outputs(replay(rows, lambda gateway: FailoverReplay(gateway, forecaster), TIMELINE_SCHEMA,
                          reading_bucket(), sizes, registry_states(registry), segment_rows, warm_up))
