"""Silver rebuilt from all sources, and the fleet board. The messages are made up for the tests."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from skytrace.plans.layout import BROKER, HUB, LANDING, SAMPLES, SCHEMAS, load
from skytrace.plans.rebuild import rebuild_silver, rebuild_silver_from_raw, received_samples
from skytrace.schema import SAMPLE_FIELDS
from skytrace.streaming.board import flight_status
from tests.compare import assert_same_rows, duck
from tests.helpers import T0, sample, samples_df

BOARD_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY "timestamp" DESC, seq DESC, arrived_at DESC) AS place,
         max(arrived_at) OVER (PARTITION BY flight_id) AS last_arrival, count(*) OVER (PARTITION BY flight_id) AS samples
  FROM telemetry_samples WHERE "timestamp" IS NOT NULL AND seq IS NOT NULL AND flight_id IS NOT NULL
)
SELECT flight_id, epoch_ms("timestamp") AS last_seen, seq, roll, pitch, yaw, rssi, emi_noise,
       CAST(last_arrival AS TIMESTAMP) AS last_arrival, samples
FROM ranked WHERE place = 1
"""


def at(second):
    return datetime(2026, 3, 2, 12, 0, second)


def message(seq, **values):
    return json.dumps({"timestamp": T0 + seq * 10, "seq": seq, "flight_id": "F1"} | values).encode()


def test_each_sample_is_kept_once_with_its_first_source(spark, tmp_path):
    broker = [(None, message(1, ax=0.0), "t", 0, 1, at(5), 0), (None, message(4), "t", 0, 2, at(5), 0),
              (None, message(4, ax=2.0), "t", 0, 3, at(6), 0), (None, b"{", "t", 0, 4, at(7), 0)]
    hub = [(bytearray(message(1, ax=-0.0)), "0", "0", 1, at(5), None, None)]
    header = ",".join(SAMPLE_FIELDS)
    csv = f"{header}\n{T0 + 40},4,F1{',' * 17}\n,9,F1{',' * 17}\n".encode()
    files = [("a.csv", at(1), len(csv), csv), ("b.json", at(9), 9, message(1, ax=0) + b"\n")]
    silver, quarantine = rebuild_silver(received_samples(*(
        spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ((BROKER, broker), (HUB, hub), (LANDING, files))
    )), str(tmp_path))
    rows = spark.read.parquet(silver).orderBy("seq", "ax").collect()
    assert [(r.seq, r.ax, r.deliveries, r.source, r.first_arrival, r.seq_gap) for r in rows] == [
        (1, 0.0, 3, "eventhubs", at(5), None), (4, None, 2, "autoloader", at(1), 3), (4, 2.0, 1, "kafka", at(6), 3),
    ]
    left = {(r.source, r.reason) for r in spark.read.parquet(quarantine).collect()}
    assert left == {("kafka", "missing_timestamp"), ("autoloader", "missing_timestamp")}


def test_rebuild_accounts_for_every_delivery_and_repeats_exactly(spark, odd):
    received = received_samples(*(load(spark, odd, t) for t in (BROKER, HUB, LANDING))).count()
    digest = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    first = digest(rebuild_silver_from_raw(spark, odd))
    silver = rebuild_silver_from_raw(spark, odd)
    assert digest(silver) == first
    assert silver.agg(F.sum("deliveries")).first()[0] + spark.table("flight.quarantine").count() == received


def test_board_matches_sql(spark, sf0001):
    assert assert_same_rows(flight_status(load(spark, sf0001, SAMPLES)), duck(sf0001), BOARD_SQL) > 0


def test_board_keeps_missing_readings_of_the_latest_sample(spark):
    rows = [sample(T0 + 10, 2, roll=None), sample(T0, 1, arrived_ms=T0 + 90_000), sample(T0, None)]
    [row] = flight_status(samples_df(spark, rows)).collect()
    assert (row.seq, row.roll, row.samples) == (2, None, 2)
    assert row.last_arrival > row.last_seen
