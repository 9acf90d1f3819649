"""A forecast of each device's next average from the daily curve that the fleet shares.

The curve says how far a time of day lies above or below a device's own mean.  A device's
level is what its latest averages leave once the curve is taken off, so a forecast is that
level plus the curve at the time asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_S = 24 * 3600
LATEST = 20
USUAL = 25.0  # degrees, where nothing at all has been learned
CURVE = "slot bigint, shift double, level double"


def slot(time: str = "window_start") -> F.Column:
    """Second of the day at which a window starts."""
    return F.pmod(F.unix_timestamp(time), F.lit(DAY_S))


def learn_curve(averages: DataFrame) -> DataFrame:
    """(slot, shift, level): the curve, a row per window of a day, and the devices' mean level."""
    means = averages.groupBy("device_id").agg(F.avg("avg_temperature").alias("mean"))
    return (averages.join(means, "device_id").groupBy(slot().alias("slot"))
            .agg(F.avg(F.col("avg_temperature") - F.col("mean")).alias("shift"))
            .crossJoin(means.agg(F.avg("mean").alias("level")))  # one row
            .select("slot", "shift", "level"))


def predict(averages: DataFrame, curve: DataFrame) -> DataFrame:
    """Add ``predicted_temperature`` to every window, made from the device's windows before it.

    A device's first window gets the level of the devices that the curve was learned from.
    """
    before = Window.partitionBy("device_id").orderBy("window_start").rowsBetween(-LATEST, -1)
    usual = curve.agg(F.coalesce(F.avg("level"), F.lit(USUAL)).alias("usual"))  # one row
    shifted = (averages.withColumn("slot", slot()).join(curve.select("slot", "shift"), "slot", "left")
               .withColumn("shift", F.coalesce("shift", F.lit(0.0))))
    level = F.avg(F.col("avg_temperature") - F.col("shift")).over(before)
    return (shifted.withColumn("own", level).crossJoin(F.broadcast(usual))
            .withColumn("predicted_temperature", F.coalesce("own", "usual") + F.col("shift"))
            .drop("slot", "shift", "own", "usual"))
