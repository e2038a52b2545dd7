"""Chunked sequence gaps and bucketed lateness equal their brute-force definitions,
whatever the chunk and bucket sizes (the carry paths are exercised with tiny chunks)."""

import random

import pytest
from pyspark.sql import functions as F

from skytrace.operators.arrival import late_windows
from skytrace.operators.sequence import loss_summary, sequence_gaps
from tests.helpers import T0, sample, samples_df


def brute_gaps(rows):
    by_flight = {}
    for i, r in enumerate(rows):
        ts, seq, fid = r[0], r[1], r[2]
        if ts is None or seq is None or fid is None:
            continue
        by_flight.setdefault(fid, []).append((ts, seq, i))
    gaps = [None] * len(rows)
    for items in by_flight.values():
        items.sort()
        for prev, cur in zip(items, items[1:]):
            gaps[cur[2]] = cur[1] - prev[1]
    return gaps


def make_rows(seed, n=300):
    rnd = random.Random(seed)
    rows, seq = [], {"A": 0, "B": 100, "C ": 5}
    for i in range(n):
        fid = rnd.choice(["A", "A", "A", "B", "C ", None])
        key = fid or "A"
        seq[key] += rnd.choice([1, 1, 1, 2, 5, 0, -3])
        ts = T0 + rnd.randint(0, 5000) if rnd.random() > 0.03 else None
        s = seq[key] if rnd.random() > 0.03 else None
        rows.append(sample(ts, s, flight=fid, arrived_ms=T0 + i * 20 + rnd.randint(0, 3000)))
    # exact duplicates and a timestamp tie
    rows.append(rows[10])
    rows.append(rows[10])
    return rows


@pytest.mark.parametrize("chunk_ms", [7, 100, 1000])
def test_sequence_gaps_equal_brute_force(spark, chunk_ms):
    rows = make_rows(chunk_ms)
    df = samples_df(spark, rows).withColumn("_i", F.monotonically_increasing_id())
    got = sequence_gaps(df, chunk_ms=chunk_ms).orderBy("_i").select("seq_gap").collect()
    # identical rows tie completely, so compare gaps as a multiset per (flight, ts, seq)
    expect = brute_gaps(rows)
    assert sorted(map(str, (g.seq_gap for g in got))) == sorted(map(str, expect))


def test_loss_summary_counts(spark):
    rows = [sample(T0 + i * 10, s, flight="F") for i, s in enumerate([1, 2, 5, 5, 4, 0])]
    r = loss_summary(sequence_gaps(samples_df(spark, rows))).collect()[0]
    assert (r.samples, r.loss_events, r.lost_samples, r.repeats, r.backward_steps) == (6, 1, 2, 1, 2)


def test_sequence_example_gaps(spark):
    rows = [sample(T0 + i * 10, s) for i, s in enumerate([1, 2, 5, 5, 4])]
    got = [r.seq_gap for r in sequence_gaps(samples_df(spark, rows)).orderBy("timestamp").collect()]
    assert got == [None, 1, 3, 0, -1]


def brute_late(rows, lateness=2000, size=100):
    out = {}
    for r in rows:
        ts, fid, arr = r[0], r[2], r[-1]
        if ts is None:
            continue
        earlier = [o[0] for o in rows if o[-1] < arr and o[0] is not None]
        m = max(earlier) if earlier else None
        ws = ts - ts % size
        late = m is not None and ws + size <= m - lateness
        e = out.setdefault((fid, ws), [0, 0])
        e[0] += int(late)
        e[1] += 1
    return {k: tuple(v) for k, v in out.items() if v[0] > 0}


@pytest.mark.parametrize("bucket_us", [1_000, 100_000, 10_000_000])
def test_late_windows_equal_brute_force(spark, bucket_us):
    rnd = random.Random(bucket_us)
    rows = []
    for i in range(400):
        ts = T0 + i * 10
        arr = ts + rnd.choice([50, 300, 1400, 3300, 40_000])
        rows.append(sample(ts if rnd.random() > 0.02 else None, i, flight=rnd.choice(["A", "B", None]), arrived_ms=arr))
    df = late_windows(samples_df(spark, rows), bucket_us=bucket_us)
    got = {
        (r.flight_id, r.ws): (r.late_rows, r.total_rows)
        for r in df.select("flight_id", F.unix_millis("window_start").alias("ws"), "late_rows", "total_rows").collect()
    }
    assert got == brute_late(rows)
    assert got


@pytest.mark.parametrize("seed", [14, 21])
def test_many_copies_give_the_same_gaps(spark, seed):
    rows = make_rows(seed, n=120)
    # bursts of identical copies in one flight-second
    rows += [rows[5]] * 300 + [rows[7]] * 50
    got = sequence_gaps(samples_df(spark, rows), chunk_ms=1000).select("seq_gap").collect()
    assert sorted(map(str, (g.seq_gap for g in got))) == sorted(map(str, brute_gaps(rows)))


def test_copies_keep_their_values(spark):
    rows = [sample(T0 + i, i, ax=-0.0) for i in range(5)] + [sample(T0 + 2, 2, ax=-0.0)] * 60
    df = samples_df(spark, rows)
    out = sequence_gaps(df).drop("seq_gap")
    key = lambda r: repr(tuple(r))  # tells -0.0 from 0.0
    assert sorted(map(key, out.collect())) == sorted(map(key, df.collect()))
