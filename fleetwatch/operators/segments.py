"""Replay a loop over each gateway's rows with several tasks on one long history.

A loop carries its state from row to row, so a gateway's rows would all have to pass
through one task.  A long history is therefore cut into segments that run at the same
time, each from a guess of the state at its start: the state that the loop reaches over
the rows just before the segment.  A gate remembers ten values only, so such a warm-up
mostly ends in the true state, whatever it began with.

The guesses are then checked.  A gateway is settled as far as each segment starts in the
state in which the one before it ended.  From the first segment that does not, the rest
runs again, now warmed up from the last true state; that also settles the long stretches
over which a loop's state stands still.  What is open after some rounds runs in one task
from the last true state.  Results always equal those of a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import sequences as seq

SEGMENT_ROWS = 1 << 16
WARM_UP = 256
ROUNDS = 3
ORDER = ["probe_time", "cycle_no"]


class Loop(Protocol):
    """A gateway's loop; equal states must have equal snapshots."""

    def run(self, rows: pa.RecordBatch) -> pa.RecordBatch: ...
    def snapshot(self) -> str: ...
    def restore(self, state: str) -> None: ...


def pieces(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Parts of a batch with one gateway, segment and kind of row, each with these values."""
    names = ("gateway_id", seq.CHUNK, seq.HALO, "has_state")
    new = np.zeros(batch.num_rows, bool)
    for name in names:
        values = batch.column(name).to_numpy(zero_copy_only=False)
        new[1:] |= values[1:] != values[:-1]
    cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            part = batch.slice(start, end - start)
            yield tuple(part.column(name)[0].as_py() for name in names), part


def run_segments(rows: DataFrame, starts: DataFrame, make_loop: Callable[[int], Loop],
                 schema: str) -> DataFrame:
    """The loop's output of every segment, and a row with its first and last state.

    ``starts`` has a state for segments that do not start anew; where it is marked as halo,
    the loop first runs over the rows before the segment.
    """
    both = rows.withColumn("has_state", F.lit(False)).unionByName(
        starts.withColumn("has_state", F.lit(True)), allowMissingColumns=True)
    # With a fixed number, as few bytes can mean much work and would else meet in one task.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = both.repartition(tasks, "gateway_id", seq.CHUNK).sortWithinPartitions(
        "gateway_id", seq.CHUNK, F.desc("has_state"), F.desc(seq.HALO), *ORDER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loop, segment, first, warm_up = None, None, None, True

        def states() -> pa.RecordBatch:
            return pa.record_batch({
                "gateway_id": pa.array([segment[0]], pa.int64()), seq.CHUNK: pa.array([segment[1]], pa.int64()),
                "first_state": [first], "last_state": [loop.snapshot()]})

        def full(part: pa.RecordBatch) -> pa.RecordBatch:
            columns = {name: part.column(name) for name in part.schema.names}
            return pa.record_batch([columns.get(f.name, pa.nulls(part.num_rows, f.type))
                                    for f in target], schema=target)

        for batch in batches:
            for (gateway, chunk, halo, has_state), part in pieces(batch):
                if (gateway, chunk) != segment:
                    if first is not None:
                        yield full(states())
                    loop, segment, first, warm_up = make_loop(gateway), (gateway, chunk), None, True
                if has_state:
                    loop.restore(part.column("state")[0].as_py())
                    warm_up = halo
                elif halo:
                    if warm_up:
                        loop.run(part)
                else:
                    first = loop.snapshot() if first is None else first
                    out = loop.run(part)
                    yield full(out.append_column(seq.CHUNK, pa.array([chunk] * out.num_rows, pa.int64())))
        if first is not None:
            yield full(states())

    whole = f"{schema}, {seq.CHUNK} bigint, first_state string, last_state string"
    target = pa.schema([(f.name, ARROW_TYPES[f.dataType.simpleString()])
                        for f in StructType.fromDDL(whole)])
    return sorted_rows.mapInArrow(run, whole)


ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
               "boolean": pa.bool_(), "timestamp_ntz": pa.timestamp("us")}


def first_break(done: DataFrame) -> DataFrame:
    """(gateway_id, broken, state): the first segment that started wrongly, and its true start."""
    before = Window.partitionBy("gateway_id").orderBy(seq.CHUNK)
    checked = done.where("last_state IS NOT NULL").withColumn("state", F.lag("last_state").over(before))
    return checked.where("state != first_state").groupBy("gateway_id").agg(
        F.min(seq.CHUNK).alias("broken"), F.min_by("state", seq.CHUNK).alias("state"))


def replay(rows: DataFrame, make_loop: Callable[[int], Loop], schema: str, bucket: Column,
           sizes: DataFrame | None = None, starts: DataFrame | None = None,
           segment_rows: int = SEGMENT_ROWS, warm_up: int = WARM_UP) -> DataFrame:
    """Run every gateway's loop over its rows, in the order of time and cycle.

    ``sizes`` (gateway_id, n) may tell how many rows a gateway has at most.  ``starts``
    (gateway_id, state) gives the states that loops begin with.  ``bucket`` is a coarse
    part of the order, such as the hour.

    The result also tells in which states the loops stopped: ``outputs`` gives the rows
    alone, ``last_states`` the states.
    """
    own = {seq.CHUNK: F.lit(0).cast("bigint"), seq.HALO: F.lit(False)}
    if starts is None:
        starts = rows.sparkSession.range(0).select(
            F.col("id").alias("gateway_id"), F.lit(None).cast("string").alias("state"))
    if sizes is None:
        rows = seq.computed_once(rows)
        sizes = rows.groupBy("gateway_id").agg(F.count(F.lit(1)).alias("n"))
    long = sizes.where(F.col("n") > segment_rows).select("gateway_id")
    if long.isEmpty():
        return run_segments(rows.withColumns(own), starts.withColumns(own), make_loop, schema)

    long = seq.computed_once(long)
    numbered = seq.number_rows(rows.join(long, "gateway_id", "left_semi"), ["gateway_id"], ORDER, bucket)
    cut = seq.chunk_rows(numbered, warm_up, segment_rows).drop(seq.ORD)
    cut = cut.unionByName(rows.join(long, "gateway_id", "left_anti").withColumns(own))
    segments = seq.computed_once(cut.where(~F.col(seq.HALO)).select("gateway_id", seq.CHUNK).distinct())
    begin = segments.join(starts, "gateway_id").withColumn(seq.HALO, F.col(seq.CHUNK) > 0)
    done = seq.computed_once(run_segments(cut, begin, make_loop, schema))
    for left in reversed(range(ROUNDS)):
        broken = seq.computed_once(first_break(done))
        if broken.isEmpty():
            break
        after = F.col(seq.CHUNK) >= F.col("broken")
        rest = cut.join(broken.drop("state"), "gateway_id").where(after)
        if not left:  # in one go, as a single segment
            rest = rest.where(~F.col(seq.HALO)).withColumn(seq.CHUNK, F.col("broken"))
        begin = segments.join(broken, "gateway_id").where(after if left else F.col(seq.CHUNK) == F.col("broken"))
        begin = begin.withColumn(seq.HALO, F.col(seq.CHUNK) > F.col("broken")).drop("broken")
        again = seq.computed_once(run_segments(rest.drop("broken"), begin, make_loop, schema))
        settled = done.join(broken.drop("state"), "gateway_id", "left").where(
            F.col("broken").isNull() | ~after).drop("broken")
        done = settled.unionByName(again)
    return done


def outputs(replayed: DataFrame) -> DataFrame:
    """The rows that the loops gave."""
    return replayed.where("last_state IS NULL").drop(seq.CHUNK, "first_state", "last_state")


def last_states(replayed: DataFrame) -> DataFrame:
    """(gateway_id, state) in which each loop stopped."""
    return replayed.where("last_state IS NOT NULL").groupBy("gateway_id").agg(
        F.max_by("last_state", seq.CHUNK).alias("state"))
