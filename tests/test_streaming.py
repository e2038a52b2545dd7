"""Streaming hops on small hand-built micro-batches: watermark, late rows, restarts, state."""

import os
import random
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from skytrace.operators.sequence import sequence_gaps
from skytrace.operators.windows import quality_windows
from skytrace.schema import gateway_sample_schema
from skytrace.sources.readers import stream_files
from skytrace.streaming import silver
from skytrace.streaming.commits import commit_path, commits, drain_commits
from skytrace.streaming.jobs import AVAILABLE_NOW, start_quality, start_silver
from skytrace.streaming.silver import read_silver
from skytrace.streaming.sinks import drain
from tests.helpers import sample, samples_df

BASE_MS = 1_704_067_200_000


def _feed(spark, folder, k, rows):
    """Write one micro-batch file; modification times follow the batch number."""
    path = os.path.join(folder, f"batch={k:03d}")
    samples_df(spark, rows).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        t = 1_600_000_000 + k
        os.utime(os.path.join(path, f), (t, t))


def _stream(spark, folder):
    cols = [f.name for f in gateway_sample_schema().fields]
    return stream_files(spark, folder, gateway_sample_schema(), max_files_per_trigger=1).select(*cols)


def test_watermark_late_row_and_restart(spark):
    work = tempfile.mkdtemp()
    inp, out, chk = f"{work}/in", f"{work}/gold", f"{work}/chk"
    # offsets in ms; one file per micro-batch, as in the documented lateness scenario
    batches = [[0, 50], [5000], [10], [20, 4000]]
    for k, offs in enumerate(batches):
        _feed(spark, inp, k, [sample(BASE_MS + o, i) for i, o in enumerate(offs)])
    drain(start_quality(_stream(spark, inp), out, chk, AVAILABLE_NOW))
    got = {(r.ws, r["count"]) for r in spark.read.parquet(out).select(F.unix_millis("window_start").alias("ws"), "count").collect()}
    assert got == {(BASE_MS, 3)}
    # restart with no new input emits nothing
    drain(start_quality(_stream(spark, inp), out, chk, AVAILABLE_NOW))
    assert spark.read.parquet(out).count() == 1
    # a far-future sample closes the remaining windows; window 0 is not emitted again
    _feed(spark, inp, 4, [sample(BASE_MS + 10_000_000, 99)])
    drain(start_quality(_stream(spark, inp), out, chk, AVAILABLE_NOW))
    got = sorted(
        (r.ws - BASE_MS, r["count"])
        for r in spark.read.parquet(out).select(F.unix_millis("window_start").alias("ws"), "count").collect()
    )
    assert got == [(0, 3), (4000, 1), (5000, 1)]


def test_stream_sequence_gap_carries_state(spark):
    work = tempfile.mkdtemp()
    inp, out, chk = f"{work}/in", f"{work}/silver", f"{work}/chk"
    # batch 1: seq 1, 2; batch 2: seq 5 then a stale seq 1.5-equivalent row (older time)
    _feed(spark, inp, 0, [sample(BASE_MS, 1), sample(BASE_MS + 10, 2, emi_noise=float("nan"))])
    _feed(spark, inp, 1, [sample(BASE_MS + 40, 5), sample(BASE_MS + 5, 7), sample(None, 3)])
    _feed(spark, inp, 2, [sample(BASE_MS + 40, 5), sample(BASE_MS + 50, 4, flight="G")])
    drain(start_silver(_stream(spark, inp), out, chk, "kafka", AVAILABLE_NOW))
    rows = spark.read.parquet(out).select("timestamp", "seq", "flight_id", "seq_gap", "source", "emi_noise").collect()
    got = [((r.timestamp - BASE_MS if r.timestamp else None), r.seq, r.flight_id, r.seq_gap) for r in rows]
    expect = [
        (0, 1, "F1", None), (10, 2, "F1", 1), (40, 5, "F1", 3), (5, 7, "F1", None), (None, 3, "F1", None),
        (40, 5, "F1", 0), (50, 4, "G", None),
    ]
    assert sorted(got, key=str) == sorted(expect, key=str)
    assert {r.source for r in rows} == {"kafka"}
    # a NaN reading survives the stateful step as NaN, not NULL
    nan_rows = [r for r in rows if r.seq == 2]
    assert nan_rows[0].emi_noise != nan_rows[0].emi_noise


def test_quality_stream_can_write_date_folders(spark):
    work = tempfile.mkdtemp()
    inp, out, chk = f"{work}/in", f"{work}/gold", f"{work}/chk"
    _feed(spark, inp, 0, [sample(BASE_MS + i, i) for i in range(3)] + [sample(BASE_MS + 10_000, 9)])
    drain(start_quality(_stream(spark, inp), out, chk, AVAILABLE_NOW, partition_by_date=True))
    assert any(d.startswith("window_date=") for d in os.listdir(out))
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and str(rows[0].window_date) == "2024-01-01"


@pytest.mark.parametrize("by_date", [False, True])
def test_whole_flow_from_landing_folder(spark, by_date):
    from skytrace.sources.readers import IngestSources, landing_stream
    from skytrace.streaming.jobs import start_flow

    # made-up landing file: one flight, 12 samples in one window, then two single samples
    # 30 and 60 minutes later that move both watermarks past the first 10-minute bucket
    fields = "timestamp,seq,flight_id,ax,ay,az,gx,gy,gz,mx,my,mz,roll,pitch,yaw,cmd_ail,cmd_elev,cmd_rud,rssi,emi_noise"
    land, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    lines = [f"{BASE_MS + i},{i},F,1,2,3,4,5,6,7,8,9,10,11,12,0.1,0.2,0.3,-50,0.2" for i in range(12)]
    for k, minutes in enumerate((30, 60)):
        lines.append(f"{BASE_MS + minutes * 60_000},{100 + k},F,1,2,3,4,5,6,7,8,9,10,11,12,0.1,0.2,0.3,-50,0.2")
    with open(f"{land}/a.csv", "w") as f:
        f.write(fields + "\n" + "\n".join(lines) + "\n")

    def unused():
        raise AssertionError("only the landing folder is read")

    sources = IngestSources(eventhubs=unused, kafka=unused, landing=landing_stream(spark, land))
    qs = start_flow(spark, "autoloader", sources, f"{work}/lake", f"{work}/chk", AVAILABLE_NOW,
                    shuffle_partitions=2, drain_each=True, summary_table=None, partition_by_date=by_date)
    assert set(qs) == {"bronze", "silver", "qc_windowed", "features", "qc_flight_summary"}
    refined = spark.read.parquet(f"{work}/lake/silver")
    assert refined.count() == 14 and {r.source for r in refined.select("source").collect()} == {"autoloader"}
    qc = spark.read.parquet(f"{work}/lake/gold/qc_windowed").collect()
    assert sorted((r["count"], r.qc_score) for r in qc) == [(1, 60), (12, 100)]
    summary = spark.read.parquet(f"{work}/lake/gold/qc_flight_summary").collect()
    assert [(r.windows, r.qc_avg) for r in summary] == [(1, 100.0)]


def _forget_commit(checkpoint, number):
    """Leave the checkpoint as it is when a job ends before it notes a finished micro-batch."""
    for name in (str(number), f".{number}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")


def _windows(df):
    return sorted(
        ((r.flight_id or "", r.ms, r["count"]) for r in df.select("flight_id", F.unix_millis("window_start").alias("ms"), "count").collect())
    )


def test_gaps_of_a_flight_with_a_third_of_all_rows(spark):
    work = tempfile.mkdtemp()
    inp, out, chk = f"{work}/in", f"{work}/silver", f"{work}/chk"
    rng = random.Random(1)
    rows = [sample(BASE_MS + 7 * i, i * rng.choice([1, 1, 2]), flight=["BIG", "A", "B", "BIG", None, "C"][i % 6]) for i in range(1500)]
    rows[40] = rows[36]  # a copy in the same micro-batch
    for k in range(5):
        _feed(spark, inp, k, rng.sample(rows[300 * k : 300 * k + 300], 300))
    drain(start_silver(_stream(spark, inp), out, chk, "kafka", AVAILABLE_NOW))
    assert commits(spark, out) == list(range(5))
    key = ["flight_id", "timestamp", "seq", "seq_gap"]
    got = sorted(map(tuple, read_silver(spark, out).select(*key).collect()), key=repr)
    assert got == sorted(map(tuple, sequence_gaps(samples_df(spark, rows)).select(*key).collect()), key=repr)


def test_a_repeated_micro_batch_writes_nothing_twice(spark, monkeypatch):
    monkeypatch.setattr(silver, "WHOLE_EVERY", 2)  # also over tables that hold all flights
    work = tempfile.mkdtemp()
    inp, out, chk = f"{work}/in", f"{work}/silver", f"{work}/chk"
    for k in range(6):
        _feed(spark, inp, k, [sample(BASE_MS + 100 * k + i, 10 * k + i, flight="AB"[k % 2]) for i in range(0, 9, 2)])
        if k == 4:
            drain(start_silver(_stream(spark, inp), out, chk, "kafka", AVAILABLE_NOW))
            # as if the job had ended after writing, before its checkpoint took note; then also without the rows
            _forget_commit(chk, 4)
            before = read_silver(spark, out).count()
            drain(start_silver(_stream(spark, inp), out, chk, "kafka", AVAILABLE_NOW))
            assert read_silver(spark, out).count() == before
            _forget_commit(chk, 4)
            os.remove(f"{commit_path(out, 4)}/_SUCCESS")
    drain(start_silver(_stream(spark, inp), out, chk, "kafka", AVAILABLE_NOW))
    got = read_silver(spark, out).orderBy("timestamp").collect()
    assert [r.seq_gap for r in got] == [None, 2, 2, 2, 2] * 2 + [12, 2, 2, 2, 2] * 4


def test_backlog_of_ten_commits(spark):
    work = tempfile.mkdtemp()
    inp, out = f"{work}/in", f"{work}/silver"
    # every commit spans 20 s, so a part of one would move the watermark past the rest
    rows = [[sample(BASE_MS + 20_000 * k + 50 * i, 400 * k + i, flight=f"F{i % 3}") for i in range(400)] for k in range(10)]
    for k, own in enumerate(rows):
        _feed(spark, inp, k, own)
    drain(start_silver(_stream(spark, inp), out, f"{work}/chk", "kafka", AVAILABLE_NOW))
    assert len(commits(spark, out)) == 10
    read = []

    def start(part):
        query = start_quality(part, f"{work}/gold", f"{work}/chk-gold", AVAILABLE_NOW, shuffle_partitions=2)
        read.append(query)
        return query

    schema = read_silver(spark, out).schema
    assert drain_commits(spark, out, schema, f"{work}/chk-gold", start, commits_per_batch=3) == 10
    assert [max(p["numInputRows"] for p in q.recentProgress) for q in read] == [1200, 1200, 1200, 400]
    final = F.unix_millis("window_end") <= BASE_MS + 200_000 - 50 - 2000
    assert _windows(spark.read.parquet(f"{work}/gold")) == _windows(quality_windows(samples_df(spark, sum(rows, []))).where(final))
    assert drain_commits(spark, out, schema, f"{work}/chk-gold", start) == 0


def test_stops_in_mid_batch_lose_and_repeat_nothing(spark):
    work = tempfile.mkdtemp()
    inp, out, chk = f"{work}/in", f"{work}/gold", f"{work}/chk"
    rows = [[sample(BASE_MS + 1000 * k + 10 * i, 100 * k + i) for i in range(100)] for k in range(12)]
    for k, own in enumerate(rows):
        _feed(spark, inp, k, own)
    stopped = 0
    for pause in (0.0, 0.1, 0.3):
        query = start_quality(_stream(spark, inp), out, chk, {"processingTime": "0 seconds"}, shuffle_partitions=2)
        while query.isActive and not query.status["isTriggerActive"]:
            time.sleep(0.01)
        time.sleep(pause)
        stopped += query.status["isTriggerActive"]
        query.stop()
    assert stopped
    drain(start_quality(_stream(spark, inp), out, chk, AVAILABLE_NOW, shuffle_partitions=2))
    final = F.unix_millis("window_end") <= BASE_MS + 12_000 - 10 - 2000
    expected = _windows(quality_windows(samples_df(spark, sum(rows, []))).where(final))
    assert _windows(spark.read.parquet(out)) == expected
    # as if the job had ended after the sink wrote, before the checkpoint took note
    last = max(int(n) for n in os.listdir(f"{chk}/commits") if n.isdigit())
    _forget_commit(chk, last)
    drain(start_quality(_stream(spark, inp), out, chk, AVAILABLE_NOW, shuffle_partitions=2))
    assert _windows(spark.read.parquet(out)) == expected
