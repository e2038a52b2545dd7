"""Corrupt field values become NULLs instead of failing a job (values made up for the test)."""

from skytrace.operators.sequence import sequence_gaps
from skytrace.sources.payloads import to_bronze
from tests.helpers import T0, sample, samples_df

HUGE = 9_223_372_036_854_775_807


def test_out_of_range_event_time_is_null(spark):
    raw = spark.createDataFrame([(f'{{"timestamp": {HUGE}, "seq": 1, "flight_id": "X"}}',)], "raw string")
    r = to_bronze(raw).collect()[0]
    assert r.timestamp == HUGE and r.event_ts is None


def test_sequence_gaps_survive_extreme_values(spark):
    rows = [sample(HUGE - 5, -HUGE, arrived_ms=T0), sample(HUGE - 1, HUGE, arrived_ms=T0), sample(5, 1, arrived_ms=T0),
            sample(6, 3, arrived_ms=T0)]
    got = sorted(
        (r.timestamp, r.seq_gap) for r in sequence_gaps(samples_df(spark, rows).drop("arrived_at"), chunk_ms=1000)
        .select("timestamp", "seq_gap").collect()
    )
    # the first of the two rows at the top of the range follows (6, seq 3): -HUGE - 3
    # overflows a long and becomes NULL; the next step overflows as well
    assert got == [(5, None), (6, 2), (HUGE - 5, None), (HUGE - 1, None)]


def test_arrival_reports_survive_extreme_event_times(spark):
    from skytrace.operators.arrival import arrival_delay, late_windows

    rows = [sample(HUGE - 5, 1, arrived_ms=T0), sample(T0, 2, arrived_ms=T0 + 100), sample(T0 + 5000, 3, arrived_ms=T0 + 200)]
    df = samples_df(spark, rows)
    d = {r.samples: r for r in arrival_delay(df).collect()}
    assert d[3].max_delay_ms is not None
    # both ordinary samples arrive after the one with the huge event time, so both are late
    late = late_windows(df).collect()
    assert sorted((r.late_rows, r.total_rows) for r in late) == [(1, 1), (1, 1)]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    from skytrace.sources.payloads import broker_to_raw

    # made-up payloads: one with a stray 0xFF byte inside, one NULL
    msgs = spark.createDataFrame([(bytearray(b'{"seq": 1, "note": "a\xffb"}'),), (None,)], "value binary")
    raws = sorted((r.raw for r in broker_to_raw(msgs).collect()), key=lambda v: v is None)
    assert raws[0] == '{"seq": 1, "note": "a�b"}' and raws[1] is None
    parsed = to_bronze(broker_to_raw(msgs)).collect()
    assert sorted(r.seq for r in parsed if r.seq is not None) == [1]
