"""Gateways that stop polling their sensors, found while probes arrive in any order.

A session window joins a gateway's probes that lie close together.  State holds one row per
session, so it grows with the outages and not with the probes, and a late probe that falls
between two sessions joins them, which takes back the outage reported before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SILENCE = "20 minutes"
LOCAL_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def polling_periods(probes: DataFrame, silence: str = SILENCE) -> DataFrame:
    """(gateway_id, first_probe, last_probe) of periods without a longer silence.

    Merges within the scan's tasks first, so that a busy gateway sends few rows to one task.
    """
    probes.sparkSession.conf.set(LOCAL_MERGE, "true")
    return (probes.where("probe_time IS NOT NULL")
            .groupBy("gateway_id", F.session_window("probe_time", silence).alias("period"))
            .agg(F.min("probe_time").alias("first_probe"), F.max("probe_time").alias("last_probe"))
            .drop("period"))


def outages(periods: DataFrame, silence: str = SILENCE) -> DataFrame:
    """(gateway_id, down_since, back_at): the gaps between periods; null while still down."""
    following = F.lead("first_probe").over(Window.partitionBy("gateway_id").orderBy("first_probe"))
    latest = periods.agg(F.max("last_probe").alias("latest"))  # one row
    return (periods.withColumn("back_at", following).crossJoin(F.broadcast(latest))
            .where(F.col("back_at").isNotNull() | (
                F.col("last_probe") + F.expr(f"INTERVAL {silence}") < F.col("latest")))
            .select("gateway_id", F.col("last_probe").alias("down_since"), "back_at"))
