"""List the probes that reach a stream after its watermark has passed them.

The watermark that a probe meets is the latest probe time among all probes received before
it, less a delay.  Files need not be in the order of receipt, so a batch may bring probes
that others should have met.  Each batch therefore stores its probes by the hour of receipt
and judges the hours from its earliest probe on again.  More probes can only raise a
watermark, so a probe once late stays late, and a batch that runs again changes nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.registry import unique_probes

DELAY = timedelta(minutes=20)


def micros(time: str):
    return F.unix_micros(F.col(time).cast("timestamp"))


def with_newest_before(probes: DataFrame, newest_hours: DataFrame) -> DataFrame:
    """Add ``newest``: the latest probe_time received before each probe.

    Probes are compared within a second, seconds within an hour and hours among themselves,
    so no task sees more than that.  ``newest_hours`` has (hour, newest) of all hours.
    """
    second = F.floor(micros("received_time") / 1_000_000)
    earlier = Window.partitionBy("hour", "second").orderBy("moment").rangeBetween(
        Window.unboundedPreceding, -1)
    rows = probes.withColumns({"second": second, "moment": micros("received_time")})
    before = (Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1),
              Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    seconds = rows.groupBy("hour", "second").agg(F.max("probe_time").alias("newest")).select(
        "hour", "second", F.max("newest").over(before[0]).alias("by_second"))
    hours = newest_hours.groupBy("hour").agg(F.max("newest").alias("newest")).select(
        "hour", F.max("newest").over(before[1]).alias("by_hour"))
    met = rows.withColumn("by_moment", F.max("probe_time").over(earlier)).join(
        seconds, ["hour", "second"]).join(hours, "hour")
    return met.withColumn("newest", F.greatest("by_moment", "by_second", "by_hour")).drop(
        "second", "moment", "by_moment", "by_second", "by_hour")


class LateProbes:
    """A foreachBatch sink that keeps ``table`` up to date; ``state`` is its own folder."""

    def __init__(self, table: str, state: str, delay: timedelta = DELAY):
        self.table, self.state, self.delay = table, state, delay

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.withColumn("hour", F.floor(micros("received_time") / 3_600_000_000))
        arrived.write.mode("overwrite").partitionBy("hour").parquet(f"{self.state}/probes/batch_id={batch_id}")
        arrived.groupBy("hour").agg(F.max("probe_time").alias("newest")).coalesce(1).write.mode(
            "overwrite").parquet(f"{self.state}/hours/batch_id={batch_id}")
        first = arrived.agg(F.min("hour")).first()[0]
        if first is None:
            return
        known = F.col("batch_id") <= batch_id
        probes = unique_probes(spark.read.parquet(f"{self.state}/probes").where(
            known & (F.col("hour") >= first)).drop("batch_id"))
        met = with_newest_before(probes, spark.read.parquet(f"{self.state}/hours").where(known))
        late = met.withColumn("watermark", F.col("newest") - F.lit(self.delay)).where("probe_time < watermark")
        late.drop("newest").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "hour").parquet(self.table)
