"""Flights on an even grid: interpolation, gaps, turns and odd rows (all samples are made up)."""

import pytest

from skytrace.operators.timeline import flight_timeline
from tests.helpers import T0, sample, samples_df, ts


def timeline(spark, rows):
    return {(r.flight_id, r.elapsed_ms): r for r in flight_timeline(samples_df(spark, rows)).collect()}


def test_values_between_readings(spark):
    rows = [
        sample(T0 + 950, 1, roll=0.0, yaw=359.0, pitch=None),
        sample(T0 + 1150, 2, roll=20.0, yaw=3.0, pitch=float("nan")),
        sample(T0 + 1250, 3, roll=None, yaw=350.0, pitch=5.0),
        sample(T0 + 2150, 4, roll=120.0, yaw=350.0, pitch=14.0),  # 1 s after the last roll
        sample(T0 + 3151, 5, roll=0.0),  # more than 1 s later
        sample(T0 + 1150, 2, roll=19.0, yaw=3.0, pitch=None), sample(T0 + 1150, None, roll=99.0, yaw=3.0, pitch=None),
        sample(None, 9, roll=1.0),
    ]
    got = timeline(spark, rows)
    assert sorted(e for _, e in got) == list(range(0, 1201, 100))
    roll = {e: r.roll for (_, e), r in got.items()}
    assert (roll[0], roll[100], roll[200]) == (0, pytest.approx(10), 20)
    assert roll[700] == pytest.approx(70) and roll[1200] == 120
    yaw = {e: r.yaw for (_, e), r in got.items()}
    assert yaw[100] == pytest.approx(1) and yaw[200] == 3 and yaw[300] == 350
    assert got["F1", 200].pitch is None and got["F1", 300].pitch == 5 and got["F1", 400].pitch == pytest.approx(6)
    assert got["F1", 100].ts == ts(T0 + 1050)


def test_flights_without_id_or_readings(spark):
    nothing = dict.fromkeys(("roll", "pitch", "yaw", "cmd_ail", "cmd_elev", "cmd_rud", "rssi", "emi_noise"))
    rows = [sample(-1250, 1, flight=None, roll=1.0), sample(-1050, 2, flight=None, roll=3.0), sample(T0, 1, flight="F2", **nothing)]
    got = timeline(spark, rows)
    assert {k: r.roll for k, r in got.items()} == {(None, 0): 1, (None, 100): pytest.approx(2), (None, 200): 3}
    assert timeline(spark, []) == {}
