"""Builders of small sample tables for edge-case tests (values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from skytrace.schema import SENSOR_CHANNELS, gateway_sample_schema

T0 = 1_772_409_600_000  # 2026-03-02 00:00:00 UTC in epoch ms
BASE = {c: 1.0 for c in SENSOR_CHANNELS}
BASE["emi_noise"] = 0.1


def sample(ts_ms, seq=None, flight="F1", arrived_ms=None, **values):
    row = dict(BASE)
    row.update(values)
    arrived = datetime.fromtimestamp(((arrived_ms if arrived_ms is not None else (ts_ms or T0) + 500)) / 1000,
                                     tz=timezone.utc)
    return (ts_ms, seq, flight, *[row[c] for c in SENSOR_CHANNELS], "test.csv", arrived)


def samples_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, gateway_sample_schema())


def ts(ms: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms)
