"""Ingest jobs: validation split, the source switch, and bronze stamps."""

import tempfile

import pytest
from pyspark.sql import functions as F

from skytrace.plans.ingest import write_validated
from skytrace.plans.layout import BROKER, HUB, LANDING, SAMPLES, SCHEMAS, load, table_glob
from skytrace.sources.readers import IngestSources, bronze_stream, landing_table_stream, stream_files
from skytrace.sources.payloads import to_bronze
from tests.compare import spark_rows


def _boom():
    raise AssertionError("a source that was not chosen was opened")


def test_validation_splits_rows_without_loss(spark, odd):
    work = tempfile.mkdtemp()
    bronze = load(spark, odd, SAMPLES)
    write_validated(bronze, f"{work}/silver", f"{work}/quarantine", source="kafka")
    silver = spark.read.parquet(f"{work}/silver")
    quarantine = spark.read.parquet(f"{work}/quarantine")
    assert silver.count() + quarantine.count() == bronze.count()
    assert silver.filter(F.col("timestamp").isNull() | F.col("seq").isNull() | F.col("flight_id").isNull()).count() == 0
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"missing_timestamp", "missing_seq", "missing_flight_id"}
    back = silver.drop("ts", "seq_gap", "source").unionByName(quarantine.drop("reason"))
    assert sorted(map(repr, spark_rows(back)[1])) == sorted(map(repr, spark_rows(bronze)[1]))


@pytest.mark.parametrize("source,expect_table", [("kafka", BROKER), ("eventhubs", HUB), ("autoloader", LANDING),
                                                 ("Kafka", LANDING), ("", LANDING)])
def test_source_switch_reads_only_the_chosen_source(spark, sf001, source, expect_table):
    chosen = {
        BROKER: lambda: stream_files(spark, table_glob(sf001, BROKER), SCHEMAS[BROKER]),
        HUB: lambda: stream_files(spark, table_glob(sf001, HUB), SCHEMAS[HUB]),
        LANDING: landing_table_stream(spark, table_glob(sf001, LANDING)),
    }
    sources = IngestSources(
        eventhubs=chosen[HUB] if expect_table == HUB else _boom,
        kafka=chosen[BROKER] if expect_table == BROKER else _boom,
        landing=chosen[LANDING] if expect_table == LANDING else _boom,
    )
    df = bronze_stream(source, sources)
    assert df.isStreaming
    assert df.columns[:4] == ["raw", "timestamp", "seq", "flight_id"]


def test_bronze_event_time_is_exact_and_ingest_stamp_injectable(spark):
    # made-up payloads for the test
    raw = spark.createDataFrame([('{"timestamp": 2208988800001, "seq": 1, "flight_id": "X"}',), ("not json",)], "raw string")
    out = to_bronze(raw, ingest_ts=F.lit("2026-03-02 00:00:00").cast("timestamp")).collect()
    good = [r for r in out if r.timestamp is not None][0]
    assert good.event_ts.microsecond == 1000
    assert all(r.ingest_ts.year == 2026 for r in out)
    bad = [r for r in out if r.raw == "not json"][0]
    assert bad.timestamp is None and bad.event_ts is None


def test_landing_folder_stream_picks_each_file_once(spark):
    from skytrace.sources.readers import landing_stream
    from skytrace.streaming.jobs import AVAILABLE_NOW, start_bronze
    from skytrace.streaming.sinks import drain

    # made-up landing files: BOM, CRLF, a legacy key header, quoted numbers, a cut-off line
    fields = "timestamp,seq,flight_id,ax,ay,az,gx,gy,gz,mx,my,mz,roll,pitch,yaw,cmd_ail,cmd_elev,cmd_rud,rssi,emi_noise"
    land = tempfile.mkdtemp()
    with open(f"{land}/a.csv", "wb") as f:
        f.write(("\ufeff" + fields + "\r\n1,1,F,1,2,3,4,5,6,7,8,9,10,11,12,0.1,0.2,0.3,-50,NaN\r\n\r\n"
                 '2,2,F,"1.5",,3,4,5,6,7,8,9,10,11,12,0.1,0.2,0.3,-50,0.2\r\n3,3,F,1,2').encode("utf-8"))
    with open(f"{land}/b.csv", "w") as f:
        f.write(fields.replace("flight_id", "drone_id") + "\n4,4,G,1,2,3,4,5,6,7,8,9,10,11,12,0.1,0.2,0.3,-50,0.2\n")
    with open(f"{land}/c.json", "w") as f:
        f.write('{"timestamp": 5, "seq": 5, "flight_id": "H"}\n{"timestamp": 6, "se\n')
    work = tempfile.mkdtemp()

    def run(fmt):
        sources = IngestSources(eventhubs=_boom, kafka=_boom, landing=landing_stream(spark, land), landing_format=fmt)
        drain(start_bronze("autoloader", sources, f"{work}/{fmt}", f"{work}/chk_{fmt}", AVAILABLE_NOW))
        return spark.read.parquet(f"{work}/{fmt}")

    csv = run("csv").collect()
    by_seq = {r.seq: r for r in csv}
    assert sorted(by_seq) == [1, 2, 3, 4]
    assert by_seq[1].flight_id == "F" and by_seq[1].emi_noise != by_seq[1].emi_noise  # NaN
    assert by_seq[2].ax == 1.5 and by_seq[2].ay is None
    assert by_seq[3].ay == 2.0 and by_seq[3].az is None
    assert by_seq[4].flight_id is None
    assert by_seq[1].event_ts is not None and by_seq[1].raw.startswith("{")
    js = run("json").collect()
    assert sorted((r.seq, r.flight_id) for r in js if r.seq is not None) == [(5, "H")]
    assert len(js) == 2
    # a new file is picked up once; files already read are not read again
    with open(f"{land}/d.csv", "w") as f:
        f.write(fields + "\n7,7,F,1,2,3,4,5,6,7,8,9,10,11,12,0.1,0.2,0.3,-50,0.2\n")
    assert sorted(r.seq for r in run("csv").collect()) == [1, 2, 3, 4, 7]


@pytest.mark.parametrize("job,table,decode", [
    ("kafka_to_bronze", BROKER, "broker"),
    ("hub_to_bronze", HUB, "hub"),
    ("csv_landing_to_bronze", LANDING, "csv"),
    ("json_landing_to_bronze", LANDING, "json"),
])
def test_bronze_streams_equal_batch_decoding(spark, odd, job, table, decode):
    from skytrace.plans import streams
    from skytrace.sources.landing import csv_to_bronze, json_to_bronze
    from skytrace.sources.payloads import broker_to_raw, hub_to_raw

    streamed = getattr(streams, job)(spark, odd).drop("ingest_ts")
    src = load(spark, odd, table)
    batch = {
        "broker": lambda: to_bronze(broker_to_raw(src)),
        "hub": lambda: to_bronze(hub_to_raw(src)),
        "csv": lambda: csv_to_bronze(src),
        "json": lambda: json_to_bronze(src),
    }[decode]().drop("ingest_ts")
    assert streamed.columns == batch.columns
    assert sorted(map(repr, spark_rows(streamed)[1])) == sorted(map(repr, spark_rows(batch)[1]))
    assert streamed.count() > 0
