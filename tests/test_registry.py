"""Registry parsing, activation, reconciliation and failover."""

from pyspark.sql import functions as F

from fleetwatch.operators import registry as reg

REG = "gateway_id long, pin int, detection string, status string, uuid string"
SCAN = "gateway_id long, pin int, cycle_no long, detection string"


def as_dict(df, cols=("detection", "status", "uuid")):
    return {(r.gateway_id, r.pin): tuple(r[c] for c in cols) for r in df.collect()}


def test_parse_dirty_lines(spark):
    lines = [
        (1, 1, "#PIN_NUMBER|DETECTION|STATUS|UUID"), (1, 2, "1|NOT-DETECTED|PASSIVE|\r"),
        (1, 3, "2|DETECTED|ACTIVE|abc  "), (1, 4, "2|DETECTED|PASSIVE|abc"),
        (1, 5, "41|DETECTED|ACTIVE|x"), (1, 6, ""), (1, 7, "hello"), (1, 8, "3|||"),
        (1, 9, "4|DETECTED|active|u4|extra"),
        (2, 1, "1|DETECTED||u1"),
    ]
    df = spark.createDataFrame(lines, "gateway_id long, line_no int, line string")
    got = as_dict(reg.parse_registry(df))
    assert got == {(1, 1): ("NOT-DETECTED", "PASSIVE", ""), (1, 2): ("DETECTED", "PASSIVE", "abc"),
                   (1, 3): ("", "", ""), (1, 4): ("DETECTED", "active", "u4"),
                   (2, 1): ("DETECTED", "", "u1")}


def standby_and_active(spark, gateway=7):
    rows = [(gateway, p, "NOT-DETECTED", "PASSIVE", "") for p in range(1, 41)]
    rows[13] = (gateway, 14, "DETECTED", "PASSIVE", "id-14")
    rows[14] = (gateway, 15, "DETECTED", "ACTIVE", "id-15")
    return spark.createDataFrame(rows, REG)


def test_active_and_backup_pins(spark):
    r = standby_and_active(spark)
    assert reg.active_pins(r).first().active_pin == 15
    assert reg.backup_pins(r).first().backup_pin == 14
    started = reg.activate_first_detected(r)
    got = as_dict(started, ("status",))
    assert got[(7, 14)] == ("ACTIVE",) and got[(7, 15)] == ("ACTIVE",)
    assert reg.active_pins(started).first().active_pin == 15
    assert reg.backup_pins(started).first().backup_pin == 0


def test_blank_registry_first_scan(spark):
    blank = spark.createDataFrame([(3, p, "", "", "") for p in range(1, 41)], REG)
    scan = spark.createDataFrame([(3, 4, 1, "DETECTED"), (3, 14, 1, "DETECTED"), (3, 15, 1, "NOT-DETECTED")],
                                 SCAN)
    merged = reg.reconcile(blank, scan)
    got = as_dict(merged)
    assert got[(3, 4)][0] == "DETECTED" and got[(3, 4)][1] == "" and len(got[(3, 4)][2]) == 36
    assert got[(3, 15)] == ("NOT-DETECTED", "PASSIVE", "")
    assert got[(3, 20)] == ("", "", "")
    started = as_dict(reg.activate_first_detected(merged), ("status",))
    assert started[(3, 4)] == ("ACTIVE",) and started[(3, 14)] == ("",)
    assert started[(3, 1)] == ("PASSIVE",)
    assert reg.backup_pins(reg.activate_first_detected(merged)).first().backup_pin == 0


def failed(spark, gateway, pin):
    return spark.createDataFrame([(gateway, pin)], "gateway_id long, old_pin int")


def test_fail_over_swaps_to_standby(spark):
    r = standby_and_active(spark)
    scan = spark.createDataFrame([(7, 14, 9, "DETECTED"), (7, 15, 9, "DETECTED")], SCAN)
    got = as_dict(reg.fail_over(r, scan, failed(spark, 7, 15)))
    assert got[(7, 14)] == ("DETECTED", "ACTIVE", "id-14")
    assert got[(7, 15)] == ("DETECTED", "PASSIVE", "id-15")


def test_fail_over_when_active_sensor_vanishes(spark):
    r = standby_and_active(spark)
    scan = spark.createDataFrame([(7, 14, 9, "DETECTED"), (7, 15, 9, "NOT-DETECTED")], SCAN)
    got = as_dict(reg.fail_over(r, scan, failed(spark, 7, 15)))
    assert got[(7, 14)] == ("DETECTED", "ACTIVE", "id-14")
    assert got[(7, 15)] == ("NOT-DETECTED", "PASSIVE", "")


def test_fail_over_without_standby_then_sensor_returns(spark):
    rows = [(5, p, "NOT-DETECTED", "PASSIVE", "") for p in range(1, 41)]
    rows[14] = (5, 15, "DETECTED", "ACTIVE", "id-15")
    r = spark.createDataFrame(rows, REG)
    nothing = spark.createDataFrame([(5, 15, 2, "NOT-DETECTED")], SCAN)
    step1 = reg.fail_over(r, nothing, failed(spark, 5, 15))
    assert reg.active_pins(step1).first().active_pin == 0
    back = spark.createDataFrame([(5, 15, 3, "DETECTED")], SCAN)
    step2 = as_dict(reg.fail_over(step1, back, failed(spark, 5, 15)))
    assert step2[(5, 15)][0:2] == ("DETECTED", "ACTIVE") and step2[(5, 15)][2] not in ("", "id-15")


def test_reconcile_is_idempotent(spark):
    r = standby_and_active(spark)
    scan = spark.createDataFrame([(7, 1, 4, "DETECTED"), (7, 15, 4, "NOT-DETECTED")], SCAN)
    once = reg.reconcile(r, scan)
    twice = reg.reconcile(once, scan)
    assert as_dict(once) == as_dict(twice)


def test_activate_and_deactivate_requests(spark):
    r = standby_and_active(spark)
    req = spark.createDataFrame([(7, 14), (7, 1), (7, 99)], "gateway_id long, pin int")
    act = {(x.gateway_id, x.pin): (x.status, x.activated) for x in reg.activate(r, req).collect()}
    assert act[(7, 14)] == ("ACTIVE", True) and act[(7, 1)] == ("PASSIVE", False)
    assert act[(7, 15)] == ("ACTIVE", False)
    off = as_dict(reg.deactivate(r, spark.createDataFrame([(7, 15)], "gateway_id long, pin int")))
    assert off[(7, 15)] == ("DETECTED", "PASSIVE", "id-15")
    assert off[(7, 14)] == ("DETECTED", "PASSIVE", "id-14")


def test_sensor_ids_are_stable_and_distinct(spark):
    from fleetwatch.functions.ids import sensor_uuid, sensor_uuid_text
    df = spark.createDataFrame([(1, 2, 3), (1, 2, 4), (2, 2, 3)], "g long, p int, c long")
    ids = [r[0] for r in df.select(sensor_uuid("g", "p", "c")).collect()]
    assert len(set(ids)) == 3 and all(len(i) == 36 and i.count("-") == 4 for i in ids)
    assert ids[0] == sensor_uuid_text(1, 2, 3)
    assert df.select(F.col("g")).count() == 3
