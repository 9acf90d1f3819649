"""The quality gate and the failover loop on a stream of probes, in any arrival order.

Probes arrive out of order (landing lags reach hours), but a gateway's loop must see them
in order.  Each micro-batch stores its probes in a table, cut by hour.  A cycle runs once
the watermark has passed it: the latest probe time so far, less a delay.  The ready cycles
are replayed just as in a batch job, several tasks sharing a gateway with many of them, from
the state in which its loop stopped.  So a state holds ten values, and for failover a
registry, however long a gateway's history is or however many of its cycles wait.

A probe that comes after the watermark has passed its time can no longer be put in order.
It is listed in a table of late probes; copies of a probe that was in time are not.

The newest cycles wait as long as more input may come.  When the input has ended, ``finish``
runs them and leaves the saved states as they are.  All tables are written by batch id from
what earlier batches left, so a batch that runs again gives the same rows.

A reading that is accepted releases the tenth accepted one before it for the reading log:
its row carries that one's time and value.
"""

from __future__ import annotations

import json
from collections import deque
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.folds import (GATE_SCHEMA, TIMELINE_SCHEMA, FailoverReplay, GateReplay, probe_cycles,
                               registry_states)
from ..operators.gate import HISTORY, active_readings, reading_bucket
from ..operators.registry import unique_probes
from ..operators.segments import Loop, last_states, outputs, replay
from ..operators.sequences import computed_once
from ..sinks.files import write_reading_log
from .sinks import versions

#: How much later than a newer one a probe may arrive.
DELAY = timedelta(days=1)
RELEASED = "released_time timestamp_ntz, released_temperature double"
EPOCH = datetime(1970, 1, 1)


def at(time: datetime) -> Column:
    return F.lit(time).cast("timestamp_ntz")


def hour_of(time: datetime) -> int:
    return (time - EPOCH) // timedelta(hours=1)


class Releasing:
    """A loop that also tells which accepted reading each new one releases."""

    def __init__(self, loop: Loop):
        self.loop, self.accepted = loop, deque(maxlen=HISTORY)

    def run(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        out = self.loop.run(rows)
        released = []
        for time, t, accepted in zip(*(out.column(c).to_pylist() for c in (
                "probe_time", "temperature", "accepted"))):
            full = len(self.accepted) == HISTORY
            released.append(self.accepted[0] if accepted and full else (None, None))
            if accepted:
                self.accepted.append((time, t))
        times, values = zip(*released) if released else ((), ())
        return out.append_column("released_time", pa.array(times, pa.timestamp("us"))).append_column(
            "released_temperature", pa.array(values, pa.float64()))

    def snapshot(self) -> str:
        return json.dumps({"loop": self.loop.snapshot(),
                           "accepted": [(time.isoformat(), t) for time, t in self.accepted]})

    def restore(self, state: str) -> None:
        saved = json.loads(state)
        self.loop.restore(saved["loop"])
        self.accepted.extend((datetime.fromisoformat(time), t) for time, t in saved["accepted"])


class GatewayLoops:
    """A foreachBatch sink that runs every gateway's loop as far as probes have arrived.

    ``table`` gets the rows of all cycles that ran, ``log`` the released readings and
    ``late`` the late probes, each under ``batch_id=<id>``.  ``state`` is its own folder.
    """

    def __init__(self, kind: str, registry: DataFrame, gateways: DataFrame, table: str, log: str,
                 late: str, state: str, delay: timedelta = DELAY):
        self.kind, self.registry, self.delay = kind, registry, delay
        self.flags = gateways.select("gateway_id", F.coalesce("gate_enabled", F.lit(True)).alias("gate_enabled"))
        self.table, self.log, self.late, self.state = table, log, late, state

    def latest(self, spark: SparkSession, name: str, batch_id: int | None = None) -> DataFrame | None:
        """What the last batch, or the last one before ``batch_id``, left in a state table."""
        path = f"{self.state}/{name}"
        known = [v for v in versions(spark, path) if batch_id is None or v < batch_id]
        return spark.read.parquet(f"{path}/version={known[-1]}") if known else None

    def run(self, probes: DataFrame, states: DataFrame | None) -> DataFrame:
        """Replay cycles from the gateways' states; the rows and the new states."""
        starts = states
        if self.kind == "gate":
            rows = active_readings(probes, self.registry).select(
                "gateway_id", "cycle_no", "pin", "probe_time", "temperature")
            make, schema = (lambda gateway: Releasing(GateReplay())), GATE_SCHEMA
        else:
            rows, make, schema = probe_cycles(probes), (lambda g: Releasing(FailoverReplay(g))), TIMELINE_SCHEMA
            starts = registry_states(self.registry).select("gateway_id", F.to_json(F.struct(
                F.col("state").alias("loop"), F.array().alias("accepted"))).alias("state"))
            if states is not None:
                starts = states.unionByName(starts.join(states, "gateway_id", "left_anti"))
        rows = computed_once(rows.join(self.flags, "gateway_id", "left"))
        if starts is not None:  # only gateways with cycles to run
            starts = starts.join(rows.select("gateway_id").distinct(), "gateway_id", "left_semi")
        return computed_once(replay(rows, make, f"{schema}, {RELEASED}", reading_bucket(), starts=starts))

    def deliver(self, done: DataFrame, batch_id: int) -> None:
        rows = outputs(done)
        rows.write.mode("overwrite").parquet(f"{self.table}/batch_id={batch_id}")
        released = rows.where("released_time IS NOT NULL").join(self.flags, "gateway_id", "left").select(
            "gateway_id", F.coalesce("gate_enabled", F.lit(True)).alias("gated"),
            F.col("released_time").alias("probe_time"), F.col("released_temperature").alias("temperature"))
        write_reading_log(released, f"{self.log}/batch_id={batch_id}")

    def held(self, spark: SparkSession, after: datetime | None, until: datetime | None,
             batch_id: int | None = None) -> DataFrame:
        """The stored probes with times after one and up to another."""
        probes = spark.read.parquet(f"{self.state}/probes")
        if batch_id is not None:
            probes = probes.where(F.col("batch_id") <= batch_id)
        if after is not None:
            probes = probes.where((F.col("hour") >= hour_of(after)) & (F.col("probe_time") > at(after)))
        if until is not None:
            probes = probes.where((F.col("hour") <= hour_of(until)) & (F.col("probe_time") <= at(until)))
        return unique_probes(probes.drop("hour", "batch_id"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mark, states = (self.latest(spark, x, batch_id) for x in ("marks", "loops"))
        newest = mark.first()["newest"] if mark is not None else None
        passed = newest and newest - self.delay
        in_time = F.lit(True) if passed is None else F.col("probe_time") > at(passed)
        hour = F.floor(F.unix_timestamp(F.col("probe_time").cast("timestamp")) / 3600)
        arrived = batch.withColumn("hour", hour)
        arrived.where(in_time).write.mode("overwrite").partitionBy("hour").parquet(
            f"{self.state}/probes/batch_id={batch_id}")
        if passed is not None:
            late = unique_probes(arrived.where(~in_time))
            known = spark.read.parquet(f"{self.state}/probes").where(F.col("batch_id") < batch_id)
            late.join(known.select("hour", "probe_id"), ["hour", "probe_id"], "left_anti").drop("hour").withColumn(
                "watermark", at(passed)).write.mode("overwrite").parquet(
                f"{self.late}/batch_id={batch_id}")
        newest = max(filter(None, (newest, batch.agg(F.max("probe_time")).first()[0])), default=None)
        if newest is None:
            return
        done = self.run(self.held(spark, passed, newest - self.delay, batch_id), states)
        self.deliver(done, batch_id)
        now = last_states(done)
        if states is not None:
            now = now.unionByName(states.join(now, "gateway_id", "left_anti"))
        now.write.mode("overwrite").parquet(f"{self.state}/loops/version={batch_id}")
        spark.range(1).select(at(newest).alias("newest")).write.mode(
            "overwrite").parquet(f"{self.state}/marks/version={batch_id}")

    def finish(self, spark: SparkSession) -> None:
        """Run the cycles that still wait, as batch -1; a later call replaces it."""
        mark = self.latest(spark, "marks")
        if mark is not None:
            passed = mark.first()["newest"] - self.delay
            self.deliver(self.run(self.held(spark, passed, None), self.latest(spark, "loops")), -1)
