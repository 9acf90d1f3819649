"""Quality-gate reports over the active pin's readings of every gateway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..operators import gate
from ..operators import sequences as seq
from ..operators.folds import failover_fold, gate_fold, probe_cycles
from ..operators.forecast import forecast_series
from ..operators.registry import parse_registry, unique_probes
from ..operators.windows import WINDOW, flatten_window
from .registry import PARSED_REGISTRY_CTE
from ..session import prepare_session, shared_dir, work_dir
from ..sinks.files import append_reading_log
from ..sources.tables import read_table

CHUNK_ROWS = seq.DEFAULT_CHUNK_ROWS

# Active-pin readings in SQL: one per gateway cycle, numbered in time order.
ACTIVE_READINGS_CTE = PARSED_REGISTRY_CTE + r""",
active AS (
    SELECT gateway_id, max(pin) AS pin FROM registry WHERE status = 'ACTIVE' GROUP BY gateway_id),
probes AS (
    SELECT * FROM pin_probes QUALIFY row_number() OVER (PARTITION BY probe_id) = 1),
readings AS (
    SELECT p.gateway_id, p.cycle_no, p.probe_time, p.read_ok,
           CASE WHEN p.read_ok THEN coalesce(p.temperature, 'NaN'::DOUBLE) ELSE 999 END
               AS temperature
    FROM probes p JOIN active a ON p.gateway_id = a.gateway_id AND p.pin = a.pin
    QUALIFY row_number() OVER (PARTITION BY p.gateway_id, p.cycle_no ORDER BY p.probe_id) = 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY gateway_id ORDER BY probe_time, cycle_no) AS k,
           count(*) OVER (PARTITION BY gateway_id) AS n
    FROM readings)
"""

DELAYED_RELEASE_SQL = "WITH " + ACTIVE_READINGS_CTE + """
SELECT gateway_id, cycle_no, probe_time, temperature FROM numbered WHERE k <= n - 10
"""

FAILED_READ_RUNS_SQL = "WITH " + ACTIVE_READINGS_CTE + """,
failed AS (
    SELECT *, k - row_number() OVER (PARTITION BY gateway_id ORDER BY k) AS grp
    FROM numbered WHERE NOT read_ok)
SELECT gateway_id, arg_min(cycle_no, k) AS first_cycle, arg_max(cycle_no, k) AS last_cycle,
       arg_min(probe_time, k) AS start_time, arg_max(probe_time, k) AS end_time,
       count(*) AS length
FROM failed GROUP BY gateway_id, grp
"""


def _inputs(spark: SparkSession, base_dir: str):
    prepare_session(spark)
    probes = unique_probes(read_table(spark, base_dir, "pin_probes"))
    registry = parse_registry(read_table(spark, base_dir, "registry_lines"))
    return probes, registry


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each gateway's active-pin readings, one per cycle."""
    probes, registry = _inputs(spark, base_dir)
    return gate.active_readings(probes, registry)


def probe_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(gateway_id, n): at least as many as the gateway's cycles."""
    return read_table(spark, base_dir, "pin_probes").groupBy("gateway_id").agg(
        F.count(F.lit(1)).alias("n"))


def gate_off_readings(spark: SparkSession, base_dir: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Readings with history, mean forecast and verdict, every reading accepted."""
    return gate.gate_off(readings(spark, base_dir), chunk_rows=chunk_rows)


def trailing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading's forecast input: 25, then the ten previous readings, oldest first."""
    return gate_off_readings(spark, base_dir).select("gateway_id", "cycle_no", "temperature",
                                                     "history")


def flag_out_of_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings more than 10% off the mean of the previous ten (and 25)."""
    df = gate_off_readings(spark, base_dir)
    return df.select("gateway_id", "cycle_no", "temperature", "forecast",
                     gate.out_of_band(F.col("temperature"), F.col("forecast")).alias("out_of_band"))


def classify_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of every reading with the gate switched off."""
    return gate_off_readings(spark, base_dir).select("gateway_id", "cycle_no", "temperature",
                                                     "forecast", "verdict")


def forecast_next_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, naive and AR(1) one-step forecasts of every warm gate-off history."""
    df = gate_off_readings(spark, base_dir).where(F.col("history").isNotNull())
    h = F.col("history")
    return df.select("gateway_id", "cycle_no", gate.mean_forecast(h).alias("mean_forecast"),
                     gate.naive_forecast(h).alias("naive_forecast"),
                     gate.ar1_forecast(h).alias("ar1_forecast"))


def delayed_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings released to the log: those followed by at least ten more (gate off)."""
    numbered = gate.numbered_readings(readings(spark, base_dir))
    totals = numbered.groupBy("gateway_id").agg(F.count(F.lit(1)).alias("_n"))
    return (numbered.join(totals, "gateway_id")
            .where(F.col(seq.ORD) <= F.col("_n") - gate.HISTORY)
            .select("gateway_id", "cycle_no", "probe_time", "temperature"))


def _runs(df: DataFrame, member: F.Column, extra_aggs=()) -> DataFrame:
    """Maximal runs of consecutive ``member`` rows per gateway (df carries _ord)."""
    df = df.withColumn("_m", member)

    def starts(prev, has_prev):
        return F.col("_m") & (~has_prev | ~prev("_m"))

    runs = seq.run_starts(df, gate.READING_KEYS, starts, track=["_m"], size=CHUNK_ROWS)
    return (runs.where("_m").groupBy("gateway_id", "run_start")
            .agg(F.min_by("cycle_no", seq.ORD).alias("first_cycle"),
                 F.max_by("cycle_no", seq.ORD).alias("last_cycle"),
                 F.count(F.lit(1)).alias("length"), *extra_aggs))


def recovery_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximal runs of RECOVERY verdicts, gate switched off."""
    df = gate_off_readings(spark, base_dir)
    return _runs(df, F.col("verdict") == gate.RECOVERY).select(
        "gateway_id", "first_cycle", "last_cycle", "length")


def failed_read_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximal runs of failed reads on each gateway's active sensor."""
    df = gate.numbered_readings(readings(spark, base_dir))
    out = _runs(df, ~F.col("read_ok"),
                [F.min_by("probe_time", seq.ORD).alias("start_time"),
                 F.max_by("probe_time", seq.ORD).alias("end_time")])
    return out.select("gateway_id", "first_cycle", "last_cycle", "start_time", "end_time",
                      "length")


# ------------------------------------------------------------ gate switched on

def gated(spark: SparkSession, base_dir: str, model: str = "mean") -> DataFrame:
    """Verdicts with each gateway's gate switch honoured.

    With the gate on they are a recurrence per gateway, replayed in segments.  With it off every reading is
    accepted, so the mean forecast is a window and a long history is shared out over tasks.
    """
    flags = read_table(spark, base_dir, "gateways").select("gateway_id", "gate_enabled")
    if model != "mean":
        return gate_fold(readings(spark, base_dir), flags, model, probe_counts(spark, base_dir))
    rows = seq.computed_once(readings(spark, base_dir).join(flags, "gateway_id", "left"))
    gate_on = F.coalesce("gate_enabled", F.lit(True))
    judged = gate_fold(rows.where(gate_on).drop("gate_enabled"), sizes=probe_counts(spark, base_dir))
    open_gate = gate.gate_off(rows.where(~gate_on), chunk_rows=CHUNK_ROWS).withColumns(
        {"accepted": F.lit(True), "gated": F.lit(False)})
    return judged.unionByName(open_gate.select(judged.columns))


def released(verdicts: DataFrame) -> DataFrame:
    """Accepted readings followed by at least ten later accepted ones of their gateway."""
    acc = verdicts.where("accepted")
    numbered = seq.number_rows(acc, gate.READING_KEYS, gate.READING_ORDER, gate.reading_bucket())
    totals = acc.groupBy("gateway_id").agg(F.count(F.lit(1)).alias("_n"))
    return (numbered.join(totals, "gateway_id")
            .where(F.col(seq.ORD) <= F.col("_n") - gate.HISTORY).drop(seq.ORD, "_n"))


def gate_readings_job(spark: SparkSession, base_dir: str, log_dir: str | None = None,
                      model: str = "mean") -> DataFrame:
    """Gate every reading, then append the released ones to the gated or raw log."""
    shared_dir(spark)
    # The verdicts feed both the log and the result: cut the lineage once, in
    # the shared checkpoint folder, so the fold is not replayed.
    checkpointed = gated(spark, base_dir, model).checkpoint(eager=True)
    out = log_dir or work_dir(spark, "reading_log")
    append_reading_log(released(checkpointed), out)
    return checkpointed.select("gateway_id", "cycle_no", "pin", "probe_time", "temperature",
                               "forecast", "verdict", "accepted")


def arima_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gate with automatic-ARIMA forecasts instead of the mean."""
    return gated(spark, base_dir, "auto_arima").select(
        "gateway_id", "cycle_no", "probe_time", "temperature", "forecast", "verdict", "accepted")


@F.pandas_udf(DoubleType())
def arima_forecast_udf(histories):
    return forecast_series(histories, "auto_arima")


def forecast_next_arima(spark: SparkSession, base_dir: str) -> DataFrame:
    """Automatic-ARIMA one-step forecast of every warm gate-off history."""
    df = gate_off_readings(spark, base_dir).where(F.col("history").isNotNull())
    return df.select("gateway_id", "cycle_no", "temperature", "history",
                     arima_forecast_udf("history").alias("arima_forecast"),
                     F.col("forecast").alias("mean_forecast"))


def gate_effect_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """20-minute averages over all readings and over those a gate on every gateway accepts."""
    judged = gate_fold(readings(spark, base_dir), sizes=probe_counts(spark, base_dir))
    t = F.col("temperature")
    effect = judged.groupBy("gateway_id", F.window("probe_time", WINDOW).alias("window")).agg(
        F.count(t).alias("readings"), F.count_if("accepted").alias("accepted"),
        F.avg(t).alias("raw_average"), F.avg(F.when(F.col("accepted"), t)).alias("gated_average"))
    return flatten_window(effect, "gateway_id",
                          ["readings", "accepted", "raw_average", "gated_average"])


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each forecast model misses the next valid reading on average, per gateway."""
    valid = readings(spark, base_dir).where(
        F.col("read_ok") & F.col("raw_temperature").isNotNull() & ~F.isnan("raw_temperature"))
    warm = gate.gate_off(valid, chunk_rows=CHUNK_ROWS).where(F.col("history").isNotNull())
    h = F.col("history")
    models = {"mean": F.col("forecast"), "naive": gate.naive_forecast(h), "ar1": gate.ar1_forecast(h),
              "arima": arima_forecast_udf(h)}
    misses = warm.select("gateway_id", *[F.abs(p - F.col("temperature")).alias(name)
                                         for name, p in models.items()])
    return misses.groupBy("gateway_id").agg(F.count(F.lit(1)).alias("forecasts"), *[
        F.avg(name).alias(f"{name}_error") for name in models])


# ---------------------------------------------------------------- failover

def failover_timeline(spark: SparkSession, base_dir: str, model: str = "mean") -> DataFrame:
    """Replay each gateway's read-gate-failover loop over its recorded probes."""
    probes, registry = _inputs(spark, base_dir)
    flags = read_table(spark, base_dir, "gateways")
    return failover_fold(probe_cycles(probes), registry, flags, model, probe_counts(spark, base_dir))


def failover_timeline_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pin each gateway reads every cycle, its verdict, and swaps to standbys."""
    return failover_timeline(spark, base_dir)


def failover_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Swaps to a standby and BACKUPs without one, per gateway and day."""
    t = failover_timeline(spark, base_dir)
    return (t.groupBy("gateway_id", F.to_date("probe_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("cycles"),
                 F.count(F.when(F.col("action") == "swap", True)).alias("swaps"),
                 F.count(F.when(F.col("action") == "no_standby", True)).alias("no_standby"),
                 F.count(F.when(F.col("action") == "recovery", True)).alias("recoveries")))


def poll_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds each gateway waits after every cycle: 4, 2 after a swap, 3 in recovery."""
    return failover_timeline(spark, base_dir).select(
        "gateway_id", "cycle_no", "action", "poll_delay_s")
