"""Released readings appended to a log by runs that may repeat."""

import datetime as dt
import glob

from fleetwatch.session import work_dir
from fleetwatch.sinks.files import append_reading_log

READINGS = "gateway_id bigint, gated boolean, probe_time timestamp_ntz, temperature double"


def day(n, hours):
    return [(1, n % 2 == 0, dt.datetime(2026, 3, n, h), 20.0 + h) for h in hours]


def test_runs_add_each_line_once(spark):
    log = work_dir(spark, "reading_log_test")

    def append(rows):
        append_reading_log(spark.createDataFrame(rows, READINGS), log)
        return (sorted((r.gated, r.value) for r in spark.read.text(log).collect()),
                set(glob.glob(f"{log}/**/*.txt", recursive=True)))

    first, files = append(day(1, range(5)) + day(2, range(5)))
    assert len(first) == 10 and first[0] == ("false", "2026-03-01, 00:00:00|20.0|1")
    assert append(day(1, range(5)) + day(2, range(5))) == (first, files)
    assert append(day(2, range(2, 4)))[0] == first
    # A longer day and a new one; the day that is finished gets no file.
    grown, more = append(day(1, range(5)) + day(2, range(8)) + day(3, range(2)))
    assert len(grown) == 15 and len(set(grown)) == 15
    assert not any("day=2026-03-01" in f for f in more - files)
    assert append([])[0] == grown


def test_lines_of_an_unfinished_run_are_not_added_again(spark):
    log = work_dir(spark, "reading_log_test")
    rows = spark.createDataFrame(day(1, range(6)), READINGS)
    # As if a run had stopped after some lines, before it noted the day as finished.
    part = spark.createDataFrame([("2026-03-01, 02:00:00|22.0|1", False, "2026-03-01")],
                                 "value string, gated boolean, day string")
    part.write.partitionBy("gated", "day").text(log)
    append_reading_log(rows, log)
    assert spark.read.text(log).count() == 6
