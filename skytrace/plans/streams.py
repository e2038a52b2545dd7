"""Bronze ingest jobs: broker, event hub, landing CSV / JSON files, and the source switch.

Each job runs the bronze stream over the messages available now (a table laid out like the
source: broker messages, hub messages, or binary landing files), appends them to a bronze
table under the shared work folder, and returns that table. On a cluster with the broker
connector the same transforms run on ``skytrace.sources.readers.kafka_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrace.plans.layout import BROKER, HUB, LANDING, SCHEMAS, new_run_dir, table_glob
from skytrace.sources.readers import IngestSources, landing_table_stream, stream_files
from skytrace.streaming.jobs import AVAILABLE_NOW, start_bronze
from skytrace.streaming.sinks import drain


def table_sources(spark: SparkSession, base: str, landing_format: str = "csv") -> IngestSources:
    """The three ingest sources over tables laid out like each source's messages."""
    return IngestSources(
        eventhubs=lambda: stream_files(spark, table_glob(base, HUB), SCHEMAS[HUB], "parquet"),
        kafka=lambda: stream_files(spark, table_glob(base, BROKER), SCHEMAS[BROKER], "parquet"),
        landing=landing_table_stream(spark, table_glob(base, LANDING)),
        landing_format=landing_format,
    )


def ingest_to_bronze(spark: SparkSession, sources: IngestSources, source: str, job: str) -> DataFrame:
    """Drain the chosen source into a fresh bronze table and return the table."""
    run = new_run_dir(spark, job)
    path, checkpoint = f"{run}/bronze", f"{run}/_checkpoints/bronze"
    drain(start_bronze(source, sources, path, checkpoint, AVAILABLE_NOW))
    return spark.read.load(path)


def kafka_to_bronze(spark: SparkSession, base: str) -> DataFrame:
    return ingest_to_bronze(spark, table_sources(spark, base), "kafka", "kafka_to_bronze")


def hub_to_bronze(spark: SparkSession, base: str) -> DataFrame:
    return ingest_to_bronze(spark, table_sources(spark, base), "eventhubs", "hub_to_bronze")


def csv_landing_to_bronze(spark: SparkSession, base: str) -> DataFrame:
    return ingest_to_bronze(spark, table_sources(spark, base, "csv"), "autoloader", "csv_landing_to_bronze")


def json_landing_to_bronze(spark: SparkSession, base: str) -> DataFrame:
    return ingest_to_bronze(spark, table_sources(spark, base, "json"), "autoloader", "json_landing_to_bronze")


def ingest_source_switch(spark: SparkSession, base: str, source: str = "autoloader") -> DataFrame:
    """Bronze from the source named by ``source`` (the ingest entry point's one parameter)."""
    return ingest_to_bronze(spark, table_sources(spark, base), source, "ingest_source_switch")
