"""Broken uploads, messages and readings: each has a defined result and stops no job."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from skytrace.functions.columns import pearson
from skytrace.operators.windows import quality_windows
from skytrace.plans import tables
from skytrace.schema import SAMPLE_FIELDS
from skytrace.sources.landing import csv_rows, file_audit
from skytrace.sources.payloads import gateway_load, parse_sample
from skytrace.streaming.jobs import AVAILABLE_NOW, start_silver
from skytrace.streaming.sinks import drain
from tests.helpers import sample, samples_df
from tests.test_streaming import _feed, _stream

T0 = 1_704_067_200_000
HEADER = ",".join(SAMPLE_FIELDS)


def csv(spark, text):
    return spark.createDataFrame([("a.csv", text.encode())], "path string, content binary")


def test_empty_csv_file(spark):
    r = file_audit(csv(spark, "")).first()
    assert (r.data_rows, r.missing_key_rows, r.header_ok) == (0, 0, False)
    assert csv_rows(csv(spark, "")).count() == 0


def test_csv_cells_keep_their_column(spark):
    # made-up lines: leading empty cell, very long cell, unclosed quote
    text = f'{HEADER}\n,7,F,"1.5"\n5,8,"{"x" * 100_000}",1\n5,9,"abc,1'
    rows = csv_rows(csv(spark, text)).orderBy("seq").select("timestamp", "seq", "flight_id", "ax").collect()
    assert [tuple(r) for r in rows] == [(None, 7, "F", 1.5), (5, 8, "x" * 100_000, 1.0), (5, 9, '"abc', 1.0)]


@pytest.mark.parametrize("cell,value", [("1.5d", None), ("0x1p3", None), ("Infinity", None), ("2e3", 2000.0)])
def test_csv_numbers(spark, cell, value):
    assert csv_rows(csv(spark, f"{HEADER}\n1,2,F,{cell}")).first().ax == value


@pytest.mark.parametrize("raw,expected", [
    ('{"flight_id": "A", "seq": 1}', ("A", 1)),
    ('{"flight_id": 123, "seq": 1}', (None, 1)),
    ('{"flight_id": true, "seq": 1}', (None, 1)),
    ('{"seq": 1} x', (None, None)),
    ('{"seq": 1}{"seq": 2}', (None, None)),
    ('{"seq": 1}, {"seq": 2}', (None, None)),
    ("{'seq': 1}", (None, None)),
])
def test_json_is_read_strictly(spark, raw, expected):
    r = spark.createDataFrame([(raw,)], "raw string").select(parse_sample("raw").alias("s")).select("s.*").first()
    assert (r.flight_id, r.seq) == expected


def test_json_takes_nan_but_no_infinity(spark):
    df = spark.createDataFrame([('{"ax": NaN, "ay": "NaN", "az": "Infinity"}',)], "raw string")
    r = df.select(parse_sample("raw").alias("s")).select("s.*").first()
    assert math.isnan(r.ax) and math.isnan(r.ay) and r.az is None


def test_correlation_with_a_constant_is_null(spark):
    # equal means that differ by rounding only
    rows = [(sum([0.2] * n) / n, float(n)) for n in range(1, 40)]
    df = spark.createDataFrame(rows, "x double, y double")
    assert df.agg(pearson("y", "x")).first()[0] is None
    assert df.agg(pearson("y", F.col("x") + F.col("y"))).first()[0] == pytest.approx(1.0)


def test_far_future_sample_passes_the_silver_stream(spark):
    work = tempfile.mkdtemp()
    far = 17_703_360_000_000  # in the year 2531
    _feed(spark, f"{work}/in", 0, [sample(T0, 1), sample(far, 2)])
    drain(start_silver(_stream(spark, f"{work}/in"), f"{work}/silver", f"{work}/chk", "kafka", AVAILABLE_NOW))
    rows = spark.read.parquet(f"{work}/silver").orderBy("timestamp").select("timestamp", "seq_gap").collect()
    assert [tuple(r) for r in rows] == [(T0, None), (far, 1)]


def test_backfill_empties_dates_without_samples(spark):
    work = tempfile.mkdtemp()
    day = 86_400_000
    gold = {"qc_windowed": f"{work}/qc", "features": f"{work}/features"}
    old = samples_df(spark, [sample(T0 + k * day, k) for k in range(3)])
    tables.write_gold(quality_windows(old), gold["qc_windowed"])
    silver = samples_df(spark, [sample(T0, 0), sample(T0 + 2 * day, 2)])
    assert tables.backfill(spark, silver, gold, tables._iso(T0 + day), tables._iso(T0 + 2 * day)).count() == 0
    left = spark.read.parquet(gold["qc_windowed"]).select(F.unix_millis("window_start").alias("t")).collect()
    assert sorted(r.t for r in left) == [T0, T0 + 2 * day]


def test_gateway_minutes(spark):
    at = lambda ms: f"timestamp_millis({T0 + ms})"
    rows = [  # made-up messages: on time, late by one microsecond beyond the budget, unreadable, empty
        (at(500), f'{{"timestamp": {T0}}}'), (f"timestamp_micros({(T0 + 2000) * 1000 + 1})", f'{{"timestamp": {T0}}}'),
        (at(2000), f'{{"timestamp": {T0}}}'), (at(3000), "{"), (at(60_000), None),
    ]
    values = ", ".join(f"('gw', {t}, {'NULL' if v is None else repr(v)})" for t, v in rows)
    df = spark.sql(f"SELECT topic, timestamp, CAST(value AS BINARY) AS value FROM VALUES {values} AS t(topic, timestamp, value)")
    got = [tuple(r)[2:] for r in gateway_load(df).orderBy("minute").collect()]
    size = len(rows[0][1])
    assert got == [(4, 3 * size + 1, 3, pytest.approx(1 / 3)), (1, 0, 0, None)]
