"""Level jumps, evened series and outages against plain Python versions."""

import datetime as dt
import random
from statistics import median
from fleetwatch.plans.bus import measured_averages, predict_window_average
from fleetwatch.session import work_dir

START = dt.datetime(2026, 3, 1)


def jumps_by_hand(values):
    found, run = [], None
    for i in range(10, len(values) - 9):
        b, a = median(values[i - 10:i]), median(values[i:i + 10])
        if not (a < 0.9 * b or a > 1.1 * b):
            run = None
        elif run is None:
            run = [i, i, b, a]
            found.append(run)
        else:
            run[1], run[3] = i, a
    return [tuple(r) for r in found]


def test_predictions_beat_the_latest_average(spark, data_dir):
    folder, model = f"{data_dir}/sf0.01", work_dir(spark, "curve_test")
    got = predict_window_average(spark, folder, model).toPandas()
    again = predict_window_average(spark, folder, model).toPandas()
    keys = ["device_id", "window_start"]
    assert got.sort_values(keys).reset_index(drop=True).equals(again.sort_values(keys).reset_index(drop=True))
    known = measured_averages(spark, folder).toPandas().sort_values(keys)
    known["naive"] = known.groupby("device_id").avg_temperature.shift(1)
    both = got.merge(known[[*keys, "naive"]], on=keys)
    assert len(both) == len(got) == (known.window_start >= "2026-03-24").sum() > 0
    assert got.predicted_temperature.notna().all()
    both = both[both.naive.notna()]
    miss = (both.predicted_temperature - both.avg_temperature).abs().mean()
    assert miss <= 0.75 * (both.naive - both.avg_temperature).abs().mean()
    # Nothing to learn from: every window still gets a prediction.
    first = predict_window_average(spark, folder, learn_until="2000-01-01 00:00:00").toPandas()
    assert len(first) == len(known) and first.predicted_temperature.notna().all()
