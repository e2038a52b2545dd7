"""Rebuild silver from everything received: broker, hub and landing deliveries together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.functions.columns import epoch_ms_to_timestamp
from skytrace.operators.sequence import sequence_gaps, split_invalid
from skytrace.plans.layout import BROKER, HUB, LANDING, load, new_run_dir
from skytrace.plans.tables import DATABASE, register_table
from skytrace.schema import SAMPLE_FIELDS
from skytrace.sources.landing import csv_lines, json_rows, typed_sample
from skytrace.sources.payloads import decode_text, parse_sample

#: Names of the sources in alphabetical order, which decides between equal arrival times.
SOURCES = ("autoloader", "eventhubs", "kafka")


def received_samples(broker: DataFrame, hub: DataFrame, files: DataFrame) -> DataFrame:
    """Every delivered sample: its 20 fields, ``source`` and ``arrived_at``."""

    def parsed(rows: DataFrame, raw: Column, arrival: str, source: str) -> DataFrame:
        read = rows.select(parse_sample(raw).alias("_sample"), F.col(arrival).alias("arrived_at"))
        return read.select(
            *[F.col(f"_sample.{f}").alias(f) for f in SAMPLE_FIELDS], F.lit(source).alias("source"), "arrived_at"
        )

    lines = csv_lines(files)
    csv = lines.select(*typed_sample(lines), F.lit("autoloader").alias("source"), F.col("modification_time").alias("arrived_at"))
    return (
        parsed(broker, decode_text("value"), "timestamp", "kafka")
        .unionByName(parsed(hub, decode_text("body"), "enqueued_time", "eventhubs"))
        .unionByName(csv)
        .unionByName(parsed(json_rows(files), F.col("raw"), "modification_time", "autoloader"))
    )


def distinct_samples(deliveries: DataFrame) -> DataFrame:
    """One row per sample: its fields, ``deliveries``, ``first_arrival``, and the ``source`` that had it first."""
    first = [F.min(F.when(F.col("source") == s, F.col("arrived_at"))).alias(f"_{s}") for s in SOURCES]
    arrival = F.least(*[f"_{s}" for s in SOURCES])
    source = F.coalesce(*[F.when(F.col(f"_{s}") == arrival, F.lit(s)) for s in SOURCES])
    return (
        deliveries.groupBy(*SAMPLE_FIELDS)
        .agg(F.count("*").alias("deliveries"), *first)
        .select(*SAMPLE_FIELDS, "deliveries", arrival.alias("first_arrival"), source.alias("source"))
    )


def rebuild_silver(deliveries: DataFrame, folder: str, cfg: PipelineConfig = DEFAULT) -> tuple[str, str]:
    """Write the silver and quarantine tables of all deliveries to new folders below ``folder``.

    Silver holds each sample once. Samples that agree in event time and counter but not in their
    readings all stay, with the same sequence gap. Quarantine holds the deliveries without event time,
    counter or flight id, with source and reason. Returns both paths.
    """
    spark = deliveries.sparkSession
    silver, quarantine = f"{folder}/silver", f"{folder}/quarantine"
    # written once, so that messages are parsed and sorted out only once
    deliveries.write.parquet(f"{folder}/received")
    received = spark.read.schema(deliveries.schema).parquet(f"{folder}/received")
    valid, rejected = split_invalid(received, cfg)
    rejected.write.save(quarantine)

    merged = distinct_samples(valid)
    merged.write.parquet(f"{folder}/merged")
    merged = spark.read.schema(merged.schema).parquet(f"{folder}/merged")
    place = [cfg.key, cfg.time_ms, cfg.seq]
    gaps = sequence_gaps(merged.select(*place).distinct(), cfg)
    merged.join(gaps, place).select(
        *SAMPLE_FIELDS, epoch_ms_to_timestamp(cfg.time_ms).alias("ts"),
        "deliveries", "first_arrival", "source", "seq_gap",
    ).write.save(silver)
    return silver, quarantine


def rebuild_silver_from_raw(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild ``flight.silver`` and ``flight.quarantine`` from all sources; returns the silver table.

    The tables are pointed at new folders once these are complete, so readers never see half a table and
    a repeated run leaves the same rows.
    """
    deliveries = received_samples(*(load(spark, base, t) for t in (BROKER, HUB, LANDING)))
    silver, quarantine = rebuild_silver(deliveries, new_run_dir(spark, "rebuild_silver"))
    register_table(spark, "silver", silver)
    register_table(spark, "quarantine", quarantine)
    return spark.table(f"{DATABASE}.silver")
