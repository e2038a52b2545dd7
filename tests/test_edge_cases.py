"""Hand-worked boundary cases of the quality and feature rules."""

import math

from skytrace.operators.rollups import emi_correlation
from skytrace.operators.windows import feature_windows, quality_windows, rule_windows
from tests.helpers import T0, sample, samples_df


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_healthy_window_scores_100(spark):
    df = samples_df(spark, [sample(T0 + i, i) for i in range(10)])
    q = one(quality_windows(df))
    assert (q["count"], q.qc_score) == (10, 100)
    r = one(rule_windows(df))
    assert r.ok_min_samples and r.ok_no_nulls and r.ok_noise and r.ok_emi


def test_short_window_scores_60(spark):
    assert one(quality_windows(samples_df(spark, [sample(T0 + i, i) for i in range(9)]))).qc_score == 60


def test_single_sample_sigma_zero(spark):
    q = one(quality_windows(samples_df(spark, [sample(T0, 1)])))
    assert q.ax_std == 0.0 and q.gx_std == 0.0 and q.qc_score == 60


def test_noise_boundary_fails_at_80(spark):
    q = one(quality_windows(samples_df(spark, [sample(T0, 1, gx=-80.0), sample(T0 + 1, 2, gx=80.0)])))
    assert q.gx_std == 80.0 and q.qc_score == 30


def test_emi_boundary_not_a_spike(spark):
    rows = [sample(T0 + i, i, emi_noise=0.8 if i == 0 else 0.1) for i in range(10)]
    df = samples_df(spark, rows)
    assert one(quality_windows(df)).qc_score == 70
    assert one(feature_windows(df)).emi_spike is False


def test_dead_sensors_pass_score_but_fail_rules(spark):
    rows = [sample(T0 + i, i, gx=None, emi_noise=None) for i in range(10)]
    df = samples_df(spark, rows)
    assert one(quality_windows(df)).qc_score == 100
    r = one(rule_windows(df))
    assert r.gyro_nulls == 10 and r.ok_no_nulls is False and r.ok_noise is None and r.ok_emi is None
    assert one(feature_windows(df)).emi_spike is None


def test_nulls_count_rows_not_cells(spark):
    r = one(rule_windows(samples_df(spark, [sample(T0, 1, ax=None, ay=None)])))
    assert r.imu_nulls == 1


def test_nan_emi_fails_and_spikes(spark):
    rows = [sample(T0 + i, i, emi_noise=float("nan") if i == 3 else 0.1) for i in range(10)]
    df = samples_df(spark, rows)
    assert one(quality_windows(df)).qc_score == 70
    assert one(feature_windows(df)).emi_spike is True


def test_jitter_boundary_is_not_anomaly(spark):
    f = one(feature_windows(samples_df(spark, [sample(T0, 1, roll=-2.5), sample(T0 + 1, 2, roll=2.5)])))
    assert f.roll_jitter == 2.5 and f.perf_anomaly is False


def test_unknown_anomaly_is_null_unless_another_axis_is_true(spark):
    f = one(feature_windows(samples_df(spark, [sample(T0, 1, roll=None), sample(T0 + 1, 2, roll=None)])))
    assert f.perf_anomaly is None
    f = one(feature_windows(samples_df(spark, [sample(T0, 1, roll=None, pitch=-3.0), sample(T0 + 1, 2, roll=None, pitch=3.0)])))
    assert f.perf_anomaly is True


def test_window_edges(spark):
    df = samples_df(spark, [sample(T0, 1), sample(T0 + 99, 2), sample(T0 + 100, 3)])
    counts = sorted(r["count"] for r in quality_windows(df).collect())
    assert counts == [1, 2]


def test_null_timestamp_joins_no_window(spark):
    df = samples_df(spark, [sample(None, 1), sample(T0, 2)])
    assert one(quality_windows(df))["count"] == 1


def test_null_flight_is_its_own_group(spark):
    df = samples_df(spark, [sample(T0, 1, flight=None), sample(T0 + 1, 2, flight="F1"), sample(T0 + 2, 3, flight="F1 ")])
    assert {r.flight_id for r in quality_windows(df).collect()} == {None, "F1", "F1 "}


def test_joint_and_conditional_rates(spark):
    # four windows, one per (spike, anomaly) pair
    rows = []
    for w, (spike, anomaly) in enumerate([(True, True), (True, False), (False, True), (False, False)]):
        t = T0 + w * 100
        emi = 0.9 if spike else 0.1
        rows += [sample(t, 1, roll=-3.0 if anomaly else 0.0, emi_noise=emi),
                 sample(t + 1, 2, roll=3.0 if anomaly else 0.0, emi_noise=emi)]
    r = one(emi_correlation(feature_windows(samples_df(spark, rows))))
    assert r.p_anomaly_and_emi == 0.25 and r.p_anomaly_given_emi == 0.5


def test_flat_emi_correlation_is_null_not_error(spark):
    rows = [sample(T0 + w * 100 + i, i, roll=float(w * i), emi_noise=0.2) for w in range(4) for i in range(3)]
    r = one(emi_correlation(feature_windows(samples_df(spark, rows))))
    assert r.corr_emi_roll is None and r.corr_emi_pitch is None


def test_correlation_matches_numpy(spark):
    import numpy as np

    rows = []
    for w in range(6):
        for i in range(4):
            rows.append(sample(T0 + w * 100 + i, w * 4 + i, roll=float((w + 1) * (i - 1.5)), emi_noise=0.1 * w + 0.01 * i))
    feats = feature_windows(samples_df(spark, rows))
    r = one(emi_correlation(feats))
    pairs = [(f.emi_avg, f.roll_jitter) for f in feats.collect()]
    expect = np.corrcoef(np.array(pairs).T)[0, 1]
    assert math.isclose(r.corr_emi_roll, expect, rel_tol=1e-9)
