"""The sensor registry of each gateway, as rows keyed by ``(gateway_id, pin)``.

A gateway keeps a pipe-delimited file with one line per GPIO pin:
``pin|detection|status|uuid`` under the header ``#PIN_NUMBER|DETECTION|STATUS|UUID``.
Here the file arrives as landed lines; every operation below is a DataFrame
transformation, so a whole fleet's registries are updated in one job.
Comparisons are exact: ``'active'`` is not ``'ACTIVE'`` and a blank status is
neither.  A registry holds at most 40 pins per gateway, so windows partitioned
by gateway over registry rows stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import sensor_uuid

DETECTED = "DETECTED"
NOT_DETECTED = "NOT-DETECTED"
ACTIVE = "ACTIVE"
PASSIVE = "PASSIVE"
HEADER = "#PIN_NUMBER|DETECTION|STATUS|UUID"
PINS = 40

REGISTRY_COLUMNS = ["gateway_id", "pin", "detection", "status", "uuid"]


def split_registry_lines(lines: DataFrame) -> DataFrame:
    """Each landed line with its fields and a verdict on whether it is a pin record.

    Adds ``text`` (line without a trailing CR), ``is_comment``, ``is_blank``,
    ``pin`` (null unless valid), ``detection``, ``status``, ``uuid`` and ``valid``.
    """
    text = F.regexp_replace("line", "\r$", "")
    fields = F.split(text, r"\|", -1)
    pin_text = fields.getItem(0)
    pin_ok = pin_text.rlike("^[0-9]{1,9}$")
    pin_num = F.when(pin_ok, pin_text.cast("int"))
    is_comment = text.startswith("#")
    is_blank = F.trim(text) == ""
    valid = (~is_comment & (F.size(fields) >= 4) & pin_num.between(1, PINS))
    return lines.select(
        "gateway_id", "line_no", "line",
        text.alias("text"), is_comment.alias("is_comment"), is_blank.alias("is_blank"),
        F.when(valid, pin_num).alias("pin"),
        F.when(valid, fields.getItem(1)).alias("detection"),
        F.when(valid, fields.getItem(2)).alias("status"),
        F.when(valid, fields.getItem(3)).alias("uuid"),
        F.coalesce(valid, F.lit(False)).alias("valid"))


def parse_registry(lines: DataFrame) -> DataFrame:
    """One row per gateway and pin: the last valid line for that pin wins.

    Fields are kept exactly as written (blank stays '', spaces are kept).
    """
    split = split_registry_lines(lines).where("valid")
    latest = F.max_by(F.struct("detection", "status", "uuid"), "line_no")
    return (split.groupBy("gateway_id", "pin").agg(latest.alias("_r"))
            .select("gateway_id", "pin", "_r.detection", "_r.status", "_r.uuid"))


def active_pins(registry: DataFrame) -> DataFrame:
    """Per gateway: the highest pin with status exactly ACTIVE (0 if none) and their count."""
    is_active = F.col("status") == ACTIVE
    return registry.groupBy("gateway_id").agg(
        F.coalesce(F.max(F.when(is_active, F.col("pin"))), F.lit(0)).cast("int").alias("active_pin"),
        F.count(F.when(is_active, True)).alias("active_count"))


def standby(registry: DataFrame) -> Column:
    return (F.col("detection") == DETECTED) & (F.col("status") == PASSIVE)


def backup_pins(registry: DataFrame) -> DataFrame:
    """Per gateway: the lowest pin DETECTED and exactly PASSIVE (0 if none)."""
    pin = F.coalesce(F.min(F.when(standby(registry), F.col("pin"))), F.lit(0)).cast("int")
    return (registry.groupBy("gateway_id").agg(pin.alias("backup_pin"))
            .withColumn("has_backup", F.col("backup_pin") > 0))


def detection_label(scan_ok) -> Column:
    c = F.col(scan_ok) if isinstance(scan_ok, str) else scan_ok
    return F.when(c, F.lit(DETECTED)).otherwise(F.lit(NOT_DETECTED))


def unique_probes(probes: DataFrame) -> DataFrame:
    """One row per probe_id; a probe landed twice is the same probe."""
    return probes.dropDuplicates(["probe_id"])


def scan_at(probes: DataFrame, which: str = "latest") -> DataFrame:
    """Each gateway's detection scan at its highest (or lowest) cycle_no.

    One row per gateway and probed pin; a pin probed twice in the cycle is
    DETECTED if either probe saw a sensor.
    """
    pick = F.max("cycle_no") if which == "latest" else F.min("cycle_no")
    cycles = probes.groupBy("gateway_id").agg(pick.alias("cycle_no"))
    at = probes.select("gateway_id", "cycle_no", "pin", "scan_ok").join(
        cycles, ["gateway_id", "cycle_no"], "left_semi")
    return (at.groupBy("gateway_id", "pin", "cycle_no")
            .agg(F.bool_or("scan_ok").alias("scan_ok"))
            .withColumn("detection", detection_label("scan_ok")))


def reconcile(registry: DataFrame, scan: DataFrame) -> DataFrame:
    """Merge one scan (gateway_id, pin, cycle_no, detection) into the registry.

    * scan silent or unchanged: keep all, but NOT-DETECTED forces PASSIVE;
    * newly DETECTED: DETECTED, status kept (even blank), a fresh uuid;
    * newly NOT-DETECTED: NOT-DETECTED, PASSIVE, blank uuid.
    Scanned pins missing from the registry are not added.
    """
    s = scan.select("gateway_id", "pin", F.col("cycle_no").alias("_scan_cycle"),
                    F.col("detection").alias("_scan"))
    j = registry.join(s, ["gateway_id", "pin"], "left")
    changed = F.col("_scan").isNotNull() & (F.col("_scan") != F.col("detection"))
    new_det = F.when(changed, F.col("_scan")).otherwise(F.col("detection"))
    new_uuid = (F.when(changed & (F.col("_scan") == DETECTED),
                       sensor_uuid("gateway_id", "pin", "_scan_cycle"))
                .when(changed, F.lit("")).otherwise(F.col("uuid")))
    new_status = F.when(new_det == NOT_DETECTED, F.lit(PASSIVE)).otherwise(F.col("status"))
    return j.select("gateway_id", "pin", new_det.alias("detection"),
                    new_status.alias("status"), new_uuid.alias("uuid"))


def _can_activate() -> Column:
    return (F.col("status") == PASSIVE) | (F.col("status") == "")


def activate(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """Activate requested pins: a PASSIVE or blank pin becomes ACTIVE if DETECTED, else PASSIVE.

    ``requests`` has (gateway_id, pin); adds ``activated``.
    """
    req = requests.select("gateway_id", "pin").distinct().withColumn("_req", F.lit(True))
    j = registry.join(req, ["gateway_id", "pin"], "left")
    tried = F.coalesce(F.col("_req"), F.lit(False)) & _can_activate()
    becomes_active = tried & (F.col("detection") == DETECTED)
    status = (F.when(becomes_active, F.lit(ACTIVE)).when(tried, F.lit(PASSIVE))
              .otherwise(F.col("status")))
    return j.select(*REGISTRY_COLUMNS[:3], status.alias("status"), "uuid",
                    becomes_active.alias("activated"))


def deactivate(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """Requested pins whose status is exactly ACTIVE become PASSIVE; nothing else changes."""
    req = requests.select("gateway_id", "pin").distinct().withColumn("_req", F.lit(True))
    j = registry.join(req, ["gateway_id", "pin"], "left")
    status = F.when(F.col("_req") & (F.col("status") == ACTIVE), F.lit(PASSIVE)).otherwise(
        F.col("status"))
    return j.select("gateway_id", "pin", "detection", status.alias("status"), "uuid")


def activate_first_detected(registry: DataFrame) -> DataFrame:
    """Start-up: try pins from 1 upward; the first DETECTED pin that is PASSIVE or blank
    becomes ACTIVE and trying stops.  Tried PASSIVE/blank pins before it become PASSIVE;
    other statuses (ACTIVE included) are passed over, so two pins may end ACTIVE.
    """
    g = Window.partitionBy("gateway_id")
    first = F.min(F.when(_can_activate() & (F.col("detection") == DETECTED), F.col("pin"))).over(g)
    tried = _can_activate() & (first.isNull() | (F.col("pin") <= first))
    status = (F.when(tried & (F.col("pin") == first), F.lit(ACTIVE))
              .when(tried, F.lit(PASSIVE)).otherwise(F.col("status")))
    return registry.select("gateway_id", "pin", "detection", status.alias("status"), "uuid")


def fail_over(registry: DataFrame, scan: DataFrame, failed: DataFrame) -> DataFrame:
    """One failover step for the gateways in ``failed`` (gateway_id, old_pin).

    Rescan (merge ``scan``), then if a standby exists, the old active pin (if
    still exactly ACTIVE) becomes PASSIVE and the standby becomes ACTIVE.
    Only gateways in ``failed`` are returned.
    """
    reg = registry.join(failed.select("gateway_id"), "gateway_id", "left_semi")
    merged = reconcile(reg, scan.join(failed.select("gateway_id"), "gateway_id", "left_semi"))
    g = Window.partitionBy("gateway_id")
    backup = F.min(F.when(standby(merged), F.col("pin"))).over(g)
    j = merged.join(failed.select("gateway_id", "old_pin"), "gateway_id").withColumn("_b", backup)
    status = (F.when(F.col("_b").isNull(), F.col("status"))
              .when(F.col("pin") == F.col("_b"), F.lit(ACTIVE))
              .when((F.col("pin") == F.col("old_pin")) & (F.col("status") == ACTIVE), F.lit(PASSIVE))
              .otherwise(F.col("status")))
    return j.select("gateway_id", "pin", "detection", status.alias("status"), "uuid")


def registry_text(registry: DataFrame) -> DataFrame:
    """Registry rows as file lines ``pin|detection|status|uuid``, blanks unquoted."""
    return registry.select(
        "gateway_id", "pin",
        F.concat_ws("|", F.col("pin").cast("string"), F.coalesce("detection", F.lit("")),
                    F.coalesce("status", F.lit("")), F.coalesce("uuid", F.lit(""))).alias("line"))
