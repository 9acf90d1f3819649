"""Registry jobs: parse, inspect and update every gateway's sensor registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import registry as reg
from ..operators.topics import edge_readings, trim_spaces
from ..session import prepare_session, work_dir
from ..sinks.files import write_registry, write_table
from ..sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, "registry_lines")


def _registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.parse_registry(_lines(spark, base_dir))


def _probes(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.unique_probes(read_table(spark, base_dir, "pin_probes"))


def parse_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per gateway and pin from the landed registry files; the last line wins."""
    return _registry(spark, base_dir)


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gateway that has a registry file, valid pin lines or not."""
    return _lines(spark, base_dir).select("gateway_id").distinct()


def active_pin(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pin each gateway reads: its highest ACTIVE pin (0 if none), and the ACTIVE count."""
    pins = reg.active_pins(_registry(spark, base_dir))
    return _files(spark, base_dir).join(pins, "gateway_id", "left").select(
        "gateway_id", F.coalesce("active_pin", F.lit(0)).alias("active_pin"),
        F.coalesce("active_count", F.lit(0).cast("bigint")).alias("active_count"))


def next_backup_pin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each gateway's standby: the lowest DETECTED pin that is exactly PASSIVE (0 if none)."""
    pins = reg.backup_pins(_registry(spark, base_dir))
    return _files(spark, base_dir).join(pins, "gateway_id", "left").select(
        "gateway_id", F.coalesce("backup_pin", F.lit(0)).alias("backup_pin"),
        F.coalesce("has_backup", F.lit(False)).alias("has_backup"))


# Parsed registry in SQL: the last valid line per gateway and pin.
PARSED_REGISTRY_CTE = r"""
reg_fields AS (
    SELECT gateway_id, line_no, regexp_replace(line, '
$', '') AS text,
           string_split(regexp_replace(line, '
$', ''), '|') AS f
    FROM registry_lines),
registry AS (
    SELECT gateway_id, TRY_CAST(f[1] AS INTEGER) AS pin, f[2] AS detection, f[3] AS status,
           f[4] AS uuid
    FROM reg_fields
    WHERE NOT starts_with(text, '#') AND len(f) >= 4 AND regexp_full_match(f[1], '[0-9]{1,9}')
      AND TRY_CAST(f[1] AS BIGINT) BETWEEN 1 AND 40
    QUALIFY row_number() OVER (PARTITION BY gateway_id, TRY_CAST(f[1] AS INTEGER)
                               ORDER BY line_no DESC) = 1)
"""

PARSE_REGISTRY_SQL = "WITH " + PARSED_REGISTRY_CTE + """
SELECT gateway_id, pin, detection, status, uuid FROM registry
"""

ACTIVE_PIN_SQL = "WITH " + PARSED_REGISTRY_CTE + """
SELECT g.gateway_id,
       CAST(coalesce(max(CASE WHEN r.status = 'ACTIVE' THEN r.pin END), 0) AS INTEGER) AS active_pin,
       count(CASE WHEN r.status = 'ACTIVE' THEN 1 END) AS active_count
FROM (SELECT DISTINCT gateway_id FROM registry_lines) g
LEFT JOIN registry r ON r.gateway_id = g.gateway_id
GROUP BY g.gateway_id
"""

NEXT_BACKUP_PIN_SQL = "WITH " + PARSED_REGISTRY_CTE + """
SELECT g.gateway_id,
       CAST(coalesce(min(CASE WHEN r.detection = 'DETECTED' AND r.status = 'PASSIVE'
                              THEN r.pin END), 0) AS INTEGER) AS backup_pin,
       coalesce(min(CASE WHEN r.detection = 'DETECTED' AND r.status = 'PASSIVE'
                         THEN r.pin END), 0) > 0 AS has_backup
FROM (SELECT DISTINCT gateway_id FROM registry_lines) g
LEFT JOIN registry r ON r.gateway_id = g.gateway_id
GROUP BY g.gateway_id
"""


def sensor_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry status of every (gateway, pin) the probes mention; null when unknown."""
    requests = _probes(spark, base_dir).select("gateway_id", "pin").distinct()
    return requests.join(_registry(spark, base_dir).select("gateway_id", "pin", "status"),
                         ["gateway_id", "pin"], "left")


def attach_device_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every probe stamped with its pin's sensor uuid (trimmed; '' when blank; null if unknown)."""
    registry = _registry(spark, base_dir).select(
        "gateway_id", "pin", F.regexp_replace("uuid", r"^\s+|\s+$", "").alias("device_id"))
    return (_probes(spark, base_dir).select("probe_id", "gateway_id", "pin")
            .join(registry, ["gateway_id", "pin"], "left")
            .select("probe_id", "gateway_id", "pin", "device_id"))


def _latest_requests(spark, base_dir) -> DataFrame:
    return reg.scan_at(_probes(spark, base_dir), "latest").select("gateway_id", "pin")


def activate_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activate the pins probed in each gateway's latest cycle."""
    return reg.activate(_registry(spark, base_dir), _latest_requests(spark, base_dir))


def deactivate_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deactivate each gateway's active pin (its highest ACTIVE pin)."""
    registry = _registry(spark, base_dir)
    requests = (reg.active_pins(registry).where(F.col("active_pin") > 0)
                .select("gateway_id", F.col("active_pin").alias("pin")))
    return reg.deactivate(registry, requests)


def activate_first_detected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start-up activation of the first detected PASSIVE or blank pin, from pin 1 upward."""
    return reg.activate_first_detected(_registry(spark, base_dir))


def detection_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each gateway's latest scan: DETECTED or NOT-DETECTED per probed pin."""
    return reg.scan_at(_probes(spark, base_dir), "latest").select(
        "gateway_id", "pin", "cycle_no", "detection")


def _failed_gateways(registry: DataFrame, probes: DataFrame) -> DataFrame:
    """Gateways whose latest probe on the active pin failed to read, with that pin."""
    ap = (reg.active_pins(registry).where(F.col("active_pin") > 0)
          .select("gateway_id", F.col("active_pin").alias("old_pin")))
    on_pin = probes.join(ap, "gateway_id").where(F.col("pin") == F.col("old_pin"))
    latest = F.max_by(F.struct("read_ok"), F.struct("cycle_no", -F.col("probe_id")))
    return (on_pin.groupBy("gateway_id", "old_pin").agg(latest.alias("_l"))
            .where(~F.col("_l.read_ok")).select("gateway_id", "old_pin"))


def fail_over_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """One failover step for gateways whose last read on the active pin failed."""
    registry = _registry(spark, base_dir)
    probes = _probes(spark, base_dir)
    failed = _failed_gateways(registry, probes)
    return reg.fail_over(registry, reg.scan_at(probes, "latest"), failed)


def registry_line_checks(lines: DataFrame) -> DataFrame:
    """Landed lines with their verdict: header, blank, pin record, or rejected."""
    return reg.split_registry_lines(lines).withColumn(
        "is_blank", F.col("text").rlike(r"^\s*$")).withColumn(
        "rejected", ~F.col("valid") & ~F.col("is_comment") & ~F.col("is_blank"))


def registry_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry lines that are neither header, blank, nor a valid pin record."""
    return (registry_line_checks(_lines(spark, base_dir)).where("rejected")
            .select("gateway_id", "line_no", "line"))


def registry_anomalies(spark: SparkSession, base_dir: str,
                       quarantine_dir: str | None = None) -> DataFrame:
    """What is wrong with each gateway's registry file, counted; rejected lines are set aside."""
    write_table(registry_line_quarantine(spark, base_dir),
                quarantine_dir or work_dir(spark, "registry_quarantine"))
    checks = registry_line_checks(_lines(spark, base_dir))
    per_file = checks.groupBy("gateway_id").agg(
        F.bool_or("is_comment").alias("has_header"),
        F.count(F.when(F.col("rejected"), True)).alias("bad_lines"))
    per_pin = (checks.where("valid").groupBy("gateway_id", "pin")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.max_by(F.struct("detection", "status"), "line_no").alias("_r")))
    odd = (~F.col("_r.detection").isin("", reg.DETECTED, reg.NOT_DETECTED)
           | ~F.col("_r.status").isin("", reg.ACTIVE, reg.PASSIVE))
    pins = per_pin.groupBy("gateway_id").agg(
        F.count(F.when(F.col("n") > 1, True)).alias("repeated_pins"),
        (F.lit(reg.PINS) - F.count(F.lit(1))).alias("missing_pins"),
        F.count(F.when(F.col("_r.status") == reg.ACTIVE, True)).alias("active_pins"),
        F.count(F.when(odd, True)).alias("odd_values"))
    zero = F.lit(0).cast("bigint")
    return (per_file.join(pins, "gateway_id", "left")
            .select("gateway_id", "has_header", "bad_lines",
                    F.coalesce("repeated_pins", zero).alias("repeated_pins"),
                    F.coalesce("missing_pins", F.lit(reg.PINS).cast("bigint")).alias("missing_pins"),
                    F.coalesce("active_pins", zero).alias("active_pins"),
                    F.coalesce("odd_values", zero).alias("odd_values")))


def _registry_uuid_owners(registry: DataFrame) -> DataFrame:
    """Trimmed, non-blank registry uuids and the lowest gateway holding each."""
    return (registry.select("gateway_id", trim_spaces("uuid").alias("sensor_uuid"))
            .where(F.col("sensor_uuid") != "")
            .groupBy("sensor_uuid").agg(F.min("gateway_id").alias("gateway_id")))


def with_gateway(spark: SparkSession, base_dir: str, edge: DataFrame) -> DataFrame:
    """Edge readings with the gateway whose registry holds their sensor uuid, or null.

    Many readings have a blank uuid, which no registry holds.  They get a key of their
    own in the join, so that they spread over all tasks.
    """
    owners = _registry_uuid_owners(_registry(spark, base_dir)).withColumnRenamed("sensor_uuid", "owned")
    scattered = F.concat(F.lit("\n"), F.xxhash64("kafka_partition", "kafka_offset").cast("string"))
    key = F.when(F.coalesce("sensor_uuid", F.lit("")) == "", scattered).otherwise(F.col("sensor_uuid"))
    return edge.withColumn("uuid_key", key).join(
        owners, F.col("uuid_key") == F.col("owned"), "left").drop("uuid_key", "owned")


def edge_readings_by_gateway(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge readings attributed to the gateway whose registry holds their sensor uuid."""
    prepare_session(spark)
    edge = edge_readings(read_table(spark, base_dir, "topic_records"))
    return with_gateway(spark, base_dir, edge.select("kafka_partition", "kafka_offset", "sensor_uuid"))


def fleet_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One status row per gateway: host, gate switch, active and standby pins, probe volume."""
    prepare_session(spark)
    gateways = read_table(spark, base_dir, "gateways")
    registry = _registry(spark, base_dir)
    probes = _probes(spark, base_dir)
    seen = F.col("scan_ok")
    stats = probes.groupBy("gateway_id").agg(
        F.count(F.lit(1)).alias("probes"),
        F.count(F.when(seen & ~F.col("read_ok"), True)).alias("_fail"),
        F.count(F.when(seen, True)).alias("_seen"),
        F.max("probe_time").alias("last_probe"))
    return (gateways.select("gateway_id", F.lower(F.trim("hostname")).alias("host"),
                            "gate_enabled")
            .join(reg.active_pins(registry).select("gateway_id", "active_pin"), "gateway_id", "left")
            .join(reg.backup_pins(registry).select("gateway_id", "backup_pin"), "gateway_id", "left")
            .join(stats, "gateway_id", "left")
            .select("gateway_id", "host", "gate_enabled",
                    F.coalesce("active_pin", F.lit(0)).alias("active_pin"),
                    F.coalesce("backup_pin", F.lit(0)).alias("backup_pin"),
                    F.coalesce("probes", F.lit(0).cast("bigint")).alias("probes"),
                    F.when(F.col("_seen") > 0, F.col("_fail") / F.col("_seen")).alias("failed_share"),
                    "last_probe"))


def refreshed_registry(registry: DataFrame, probes: DataFrame) -> DataFrame:
    """The registry merged with each gateway's latest detection scan."""
    return reg.reconcile(registry, reg.scan_at(probes, "latest"))


def registry_refresh_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse, merge the latest scan, and write each gateway's refreshed snapshot file."""
    refreshed = refreshed_registry(_registry(spark, base_dir), _probes(spark, base_dir))
    out = out_dir or work_dir(spark, "registry_refresh")
    write_registry(refreshed, out)
    return refreshed


def startup_registry(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Start-up: merge each gateway's first scan, then activate the first usable pin."""
    merged = reg.reconcile(_registry(spark, base_dir),
                           reg.scan_at(_probes(spark, base_dir), "first"))
    started = reg.activate_first_detected(merged)
    out = out_dir or work_dir(spark, "startup_registry")
    write_registry(started, out)
    return started
