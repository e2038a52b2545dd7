"""Properties that hold for any input: order and partitioning do not matter, window counts
add up to the rows with an event time, the joint rate never exceeds the spike rate."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytrace.operators.rollups import emi_correlation
from skytrace.operators.windows import feature_windows, quality_windows
from tests.helpers import T0, sample, samples_df

readings = st.one_of(st.none(), st.floats(-200, 200, allow_nan=False), st.just(float("nan")))
rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 3000)),
        st.sampled_from(["A", "B", "b ", None]),
        readings,
        readings,
        st.one_of(st.none(), st.floats(0, 2, allow_nan=False)),
    ),
    min_size=1,
    max_size=60,
)


def _build(spark, rows, reverse=False):
    data = [
        sample(None if off is None else T0 + off, i, flight=fid, gx=gx, roll=roll, emi_noise=emi)
        for i, (off, fid, gx, roll, emi) in enumerate(rows)
    ]
    if reverse:
        data = data[::-1]
    return samples_df(spark, data)


def _canon(df):
    out = []
    for r in df.collect():
        out.append(tuple("nan" if isinstance(v, float) and math.isnan(v) else
                         (round(v, 9) if isinstance(v, float) else v) for v in r))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_windows_ignore_order_and_partitioning(spark, rows):
    a = quality_windows(_build(spark, rows))
    b = quality_windows(_build(spark, rows, reverse=True).repartition(3))
    assert _canon(a) == _canon(b)
    total = a.agg(F.sum("count")).first()[0] or 0
    assert total == sum(1 for r in rows if r[0] is not None)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_joint_rate_never_exceeds_spike_rate(spark, rows):
    feats = feature_windows(_build(spark, rows))
    spike_rate = feats.groupBy("flight_id").agg(
        F.avg(F.when(F.col("emi_spike"), 1.0).otherwise(0.0)).alias("spike_rate")
    )
    joined = emi_correlation(feats).join(spike_rate, "flight_id")
    for r in joined.collect():
        assert r.p_anomaly_and_emi <= r.spike_rate + 1e-12
        if r.p_anomaly_given_emi is not None:
            assert 0.0 <= r.p_anomaly_given_emi <= 1.0
