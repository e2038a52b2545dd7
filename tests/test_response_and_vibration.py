"""Response curves around interference, and vibration at planted frequencies (all samples are made up)."""

import math

import pytest

from skytrace.operators.episodes import emi_episodes, response_curve
from skytrace.operators.vibration import vibration_spectrum
from skytrace.operators.windows import feature_windows
from tests.helpers import T0, sample, samples_df


def test_planted_vibration_is_found(spark):
    def swing(ms, hz, size):
        return size * math.sin(2 * math.pi * hz * ms / 1000)

    rows = [sample(T0 + 5 * i, i, gx=7 + swing(5 * i, 12, 3.0 if i < 200 else 5.0), gy=4.0, gz=None) for i in range(400)]
    rows += [sample(T0 + 9000 + 11 * i, i) for i in range(90)]  # too few readings in a second
    rows += [sample(-1000 + 10 * i, i, flight=None, gx=swing(10 * i, 49, 2.0), gy=float("nan"), gz=float("inf")) for i in range(100)]
    rows += [sample(None, 1, gx=1e9)]
    got = {(r.flight_id, r.axis, r.frequency_hz): r for r in vibration_spectrum(samples_df(spark, rows)).collect()}
    assert {k[:2] for k in got} == {("F1", "gx"), ("F1", "gy"), (None, "gx")} and len(got) == 3 * 49
    for (flight, axis, hz), r in got.items():
        mean, peak, segments = {("F1", "gx", 12): (4, 5, 2), (None, "gx", 49): (2, 2, 1)}.get((flight, axis, hz), (0, 0, 2 if flight else 1))
        assert r.segments == segments
        assert (r.amplitude, r.peak_amplitude) == (pytest.approx(mean, abs=1e-9), pytest.approx(peak, abs=1e-9))
    assert vibration_spectrum(samples_df(spark, [])).count() == 0


def test_copies_do_not_change_the_spectrum(spark):
    rows = [sample(T0 + 8 * i, i, gx=float(i * i % 17)) for i in range(125)]
    spectrum = lambda r: {(x.axis, x.frequency_hz): x.amplitude for x in vibration_spectrum(samples_df(spark, r)).collect()}
    once, often = spectrum(rows), spectrum(rows * 30)
    assert once.keys() == often.keys() and all(often[k] == pytest.approx(once[k], abs=1e-9) for k in once)


def test_response_around_two_close_episodes(spark):
    # spikes at 2.0 s and 3.5 s; the rudder starts to shake with the first; no samples from 2.5 s to 2.6 s
    rows = [
        sample(T0 + ms, ms, flight=flight, emi_noise=0.9 if ms // 100 in (20, 35) else 0.1, cmd_rud=float(ms // 50 % 2 if ms >= 2000 else 0))
        for flight in ("F1", None) for ms in range(0, 5000, 50) if ms // 100 != 25
    ]
    windows = feature_windows(samples_df(spark, rows))
    got = {(r.flight_id, r.offset_ms): r for r in response_curve(windows, emi_episodes(windows)).collect()}
    for flight in ("F1", None):
        curve = {offset: r for (f, offset), r in got.items() if f == flight}
        assert sorted(curve) == list(range(-1000, 1001, 100))
        episodes = {o: r.episodes for o, r in curve.items()}
        assert episodes[0] == episodes[1000] == 2
        assert episodes[500] == episodes[-1000] == 1  # 2.5 s has no window
        assert curve[0].emi_avg == pytest.approx(0.9) and curve[-100].emi_avg == pytest.approx(0.1)
        assert curve[-100].rud_jitter == pytest.approx(0.25) and curve[0].rud_jitter == pytest.approx(0.5)
    none = windows.limit(0)
    assert response_curve(none, emi_episodes(none)).count() == 0
