"""The gate and the failover loop as streams, and the failover loop on rows made for the test."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators.folds import FailoverLoop, Registry, gate_fold
from fleetwatch.plans import gate
from fleetwatch.session import work_dir
from fleetwatch.sources.tables import read_table


def texts(df):
    """Rows as sorted text, so that NaN equals NaN."""
    return sorted(map(str, df.collect()))


def test_failover_swaps_to_the_standby_and_waits_without_one():
    pins = [(3, "DETECTED", "ACTIVE", "a"), (5, "DETECTED", "PASSIVE", "b"), (7, "NOT-DETECTED", "", "")]
    loop = FailoverLoop(1, registry=Registry(
        [dict(zip(("pin", "detection", "status", "uuid"), p)) for p in pins]))
    loop.started = True

    def cycle(no, ok, t=20.0):
        return loop.step(no, [{"probe_id": 10 * no + pin, "pin": pin, "scan_ok": ok[pin],
                               "read_ok": ok[pin], "temperature": t} for pin in ok], True)

    first = cycle(1, {3: True, 5: True})
    assert (first["read_pin"], first["sensor_uuid"], first["action"], first["poll_delay_s"]) == (
        3, "a", "none", 4)
    swap = cycle(2, {3: False, 5: True})
    assert (swap["temperature"], swap["verdict"], swap["action"], swap["next_pin"],
            swap["poll_delay_s"]) == (999.0, "BACKUP", "swap", 5, 2)
    saved = loop.snapshot()
    loop = FailoverLoop(1)
    loop.restore(saved)
    alone = cycle(3, {3: False, 5: False})
    assert (alone["read_pin"], alone["sensor_uuid"], alone["action"], alone["poll_delay_s"]) == (
        5, "b", "no_standby", 3)


@pytest.mark.parametrize("switch", [True, False, None])
def test_open_gates_equal_the_fold(spark, data_dir, switch):
    source, folder = f"{data_dir}/sf0.001", work_dir(spark, "switch_test")
    for name in ("registry_lines", "pin_probes"):
        read_table(spark, source, name).write.parquet(f"{folder}/{name}.parquet")
    flags = read_table(spark, source, "gateways").withColumn(
        "gate_enabled", F.lit(switch).cast("boolean"))
    flags.write.parquet(f"{folder}/gateways.parquet")
    got = gate.gated(spark, folder)
    assert texts(got) == texts(gate_fold(gate.readings(spark, folder), flags)) != []
