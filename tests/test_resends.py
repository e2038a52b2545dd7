"""Re-sent samples matched with direct deliveries: made-up arrivals against a plain count, and a stopped stream."""

import random
import tempfile

from pyspark.sql import functions as F

from skytrace.schema import gateway_sample_schema
from skytrace.streaming.resends import resend_report, sample_deliveries, start_resend_match
from skytrace.streaming.sinks import drain
from tests.helpers import T0, sample, samples_df

WAIT = 900_000


def arrivals(spark, rows):
    """(flight, counter, arrival in ms after the start, re-sent) as sample rows."""
    made = [list(sample(T0, seq, flight, T0 + at)) for flight, seq, at, _ in rows]
    for row, (*_, resent) in zip(made, rows):
        row[-2] = "a_retx.csv" if resent else "a.csv"
    return samples_df(spark, [tuple(r) for r in made])


def plain(rows):
    out = {}
    for flight, seq, at, resent in rows:
        if flight is None or seq is None:
            continue
        key = flight.strip(" ").upper()
        total = out.setdefault(key, [0, 0, 0, 0, 0, 0.0])
        total[int(resent)] += 1
        if resent:
            near = [a for f, s, a, r in rows if not r and f and f.strip(" ").upper() == key and s == seq and abs(a - at) <= WAIT]
            total[2 if near else 3] += 1
            total[4] += bool(near) and at < min(near)
            total[5] += (at - min(near)) / 1000 if near else 0
    return {k: (*v[:5], round(v[5] / v[2], 6) if v[2] else None) for k, v in out.items()}


def report(sums):
    return {r[0]: (*r[1:6], None if r[6] is None else round(r[6], 6)) for r in resend_report(sums).collect()}


def test_matches_equal_plain_count(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["A", "a ", "B", None]), rng.choice([1, 2, 3, 4, None]), rng.randint(0, 9) * WAIT // 2, rng.random() < 0.4)
            for _ in range(60)]
    rows += [("C", 1, 0, False), ("C", 1, WAIT, True), ("D", 1, 0, False), ("D", 1, WAIT + 1, True), ("E", 1, 0, True)]
    assert report(sample_deliveries(arrivals(spark, rows))) == plain(rows)
    assert report(sample_deliveries(arrivals(spark, rows).limit(0))) == {}


def test_stream_stopped_between_deliveries(spark):
    folder = tempfile.mkdtemp()
    parts = [[("A", 1, 0, False), ("A", 2, 10, True)], [("A", 1, WAIT, True), ("A", 2, WAIT + 5, False)], [(None, None, 9 * WAIT, False)], []]
    for part in parts:
        arrivals(spark, part).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(gateway_sample_schema()).parquet(f"{folder}/in")
        drain(start_resend_match(stream, f"{folder}/out", f"{folder}/state", {"availableNow": True}))
    assert report(spark.read.load(f"{folder}/out")) == plain(sum(parts, [])) == {"A": (2, 2, 2, 0, 1, 0.0025)}
    assert spark.read.load(f"{folder}/out").agg(F.sum("direct")).first()[0] == 2
