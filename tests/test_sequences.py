"""Skew-safe sequence helpers against a brute-force walk, with tiny chunks."""

import random

from pyspark.sql import functions as F

from fleetwatch.operators import sequences as seq


def make_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    # key 1 is hot: many rows spread over many buckets; key 3 has one row
    for key, n in ((1, 300), (2, 37), (3, 1)):
        for i in range(n):
            rows.append((key, i * 3 + rnd.randint(0, 2), rnd.random() < 0.4, rnd.randint(0, 5)))
    rnd.shuffle(rows)
    return rows


def test_numbering_previous_values_and_runs(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "k long, t long, flag boolean, v int")
    numbered = seq.number_rows(df, ["k"], ["t"], F.floor(F.col("t") / 50))
    prev = seq.previous_values(numbered, ["k"], "v", 3, "prev", size=16)

    def starts(p, has_prev):
        return F.col("flag") & (~has_prev | ~p("flag"))

    runs = seq.run_starts(numbered, ["k"], starts, track=["flag"], size=16)
    mx = seq.running_max_before(numbered, ["k"], "v", "mx", size=16)
    last = seq.last_non_null(numbered.withColumn("w", F.when(F.col("flag"), F.col("v"))), ["k"], "w",
                             "lw", size=16)

    got_prev = {(r.k, r.t): (r[seq.ORD], r.prev) for r in prev.collect()}
    got_runs = {(r.k, r.t): r.run_start for r in runs.collect()}
    got_max = {(r.k, r.t): r.mx for r in mx.collect()}
    got_last = {(r.k, r.t): r.lw for r in last.collect()}
    for key in (1, 2, 3):
        series = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        start = None
        for i, (_, t, flag, v) in enumerate(series):
            assert got_prev[(key, t)] == (i + 1, [s[3] for s in series[max(0, i - 3):i]])
            if flag and (i == 0 or not series[i - 1][2]):
                start = i + 1
            if flag:
                assert got_runs[(key, t)] == start
            expected_max = max((s[3] for s in series[:i]), default=None)
            assert got_max[(key, t)] == expected_max
            flagged = [s[3] for s in series[:i + 1] if s[2]]
            assert got_last[(key, t)] == (flagged[-1] if flagged else None)
