"""Jitter percentiles against exact ranks, and sensor drift against SQL and planted shifts."""

import os
import random
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from skytrace.operators.drift import level_shifts
from skytrace.operators.percentiles import METRICS, fleet_percentiles
from skytrace.operators.windows import feature_windows
from skytrace.plans import history
from skytrace.plans.layout import SAMPLES, load
from tests.compare import assert_same_rows, duck
from tests.helpers import T0, sample, samples_df, ts


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_percentiles_within_the_stated_error(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = history.jitter_percentiles(spark, folder).collect()
    windows = feature_windows(load(spark, folder, SAMPLES)).select(F.to_date("window_start").alias("day"), *METRICS).toPandas()
    days = set(windows["day"])
    assert {(r.day, r.metric) for r in got} == {(d, m) for d in days for m in METRICS if windows[windows["day"] == d][m].notna().any()}
    for r in got:
        values = windows.loc[windows["day"] == r.day, r.metric].dropna()
        assert r.windows == len(values) and r.max_jitter == values.max()
        assert r.p50 <= r.p90 <= r.p99 <= r.max_jitter
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (values < v - 1e-12).mean() <= p + 0.005 and (values <= v + 1e-12).mean() >= p - 0.005


def test_new_days_join_the_history(spark):
    day = 86_400_000
    rows = [sample(T0 + d * day + 10 * i, i, flight="AB"[i % 2], roll=float(i % (7 + d))) for d in range(3) for i in range(200)]
    path = f"{tempfile.mkdtemp()}/history"
    history.add_days(samples_df(spark, rows), path, [date(2026, 3, 2), date(2026, 3, 3)])
    assert spark.read.load(path).select("day").distinct().count() == 2
    # the first days' samples are not needed any more
    history.add_days(samples_df(spark, rows[400:]), path, [date(2026, 3, 4)])
    whole = f"{tempfile.mkdtemp()}/history"
    history.add_days(samples_df(spark, rows), whole)
    report = lambda p: sorted(map(tuple, fleet_percentiles(spark.read.load(p)).collect()))
    assert report(path) == report(whole) and len(report(path)) == 18


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_matches_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert assert_same_rows(history.sensor_drift(spark, folder), duck(folder), history.LEVEL_SHIFTS_SQL, rel=1e-6) > 0


def test_planted_shift_is_found_in_any_order(spark):
    rng = random.Random(2)
    rows = [sample(T0 + 5 * i, i, ax=(0.0 if i < 4000 else 1.5) + rng.gauss(0, 0.1), ay=2.0, az=None, gx=float("nan")) for i in range(6000)]
    rows += [sample(None, 1, ax=99.0), sample(T0, 1, flight=None, ax=1.0), sample(T0, 2, flight=None, ax=3.0)]
    rng.shuffle(rows)
    got = {(r.flight_id, r.channel): r for r in level_shifts(samples_df(spark, rows)).collect()}
    shift = got["F1", "ax"]
    assert shift.shift_at == ts(T0 + 20_000) and shift.readings == 6000 and shift.strength > 0.9
    assert shift.mean_before == pytest.approx(0, abs=0.01) and shift.mean_after == pytest.approx(1.5, abs=0.02)
    for key in (("F1", "ay"), (None, "ax")):  # all equal; one time only
        assert tuple(got[key])[3:] == (None,) * 4
    assert ("F1", "az") not in got and ("F1", "gx") not in got
    assert level_shifts(samples_df(spark, [])).count() == 0
