"""Readers for the ingest sources and the layer tables.

Each ingest source is given as a zero-argument callable returning a streaming DataFrame in
that source's native layout (broker message, hub message, or binary landing file). Only
the callable for the chosen source is ever invoked, so choosing one source never opens a
connection to another. Connector-specific readers (Kafka, event hub) are provided for
clusters that have the connector installed; file-based readers work anywhere.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.plans.layout import table_format
from skytrace.schema import landing_file_schema
from skytrace.sources.landing import csv_to_bronze, json_to_bronze
from skytrace.sources.payloads import broker_to_raw, hub_to_raw, to_bronze

StreamFactory = Callable[[], DataFrame]


def read_table(spark: SparkSession, path: str, fmt: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Batch snapshot of a table stored at ``path``."""
    r = spark.read.format(fmt or table_format(spark))
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Tail the files under ``path`` (a folder or a glob) as a stream with a fixed schema.

    New files are picked up oldest first and each exactly once; the set of files already
    read is kept in the query's checkpoint. ``max_files_per_trigger`` bounds a micro-batch.
    """
    r = spark.readStream.format(fmt or table_format(spark)).schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.load(path)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> StreamFactory:
    """Factory for a broker subscription (needs the Kafka connector on the cluster)."""

    def make() -> DataFrame:
        r = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
        )
        for k, v in options.items():
            r = r.option(k, v)
        return r.load()

    return make


def eventhubs_stream(spark: SparkSession, options: dict[str, str]) -> StreamFactory:
    """Factory for an event-hub stream through its Kafka-protocol endpoint or connector."""

    def make() -> DataFrame:
        fmt = options.get("format", "kafka")
        r = spark.readStream.format(fmt)
        for k, v in options.items():
            if k != "format":
                r = r.option(k, v)
        df = r.load()
        # the Kafka-protocol endpoint names the payload ``value``; the native connector ``body``
        return df.withColumnRenamed("value", "body") if "value" in df.columns else df

    return make


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> StreamFactory:
    """Factory for new files in a landing folder, one row per file (binary-file layout)."""

    listing = T.StructType(
        [
            T.StructField("path", T.StringType(), False),
            T.StructField("modificationTime", T.TimestampType(), False),
            T.StructField("length", T.LongType(), False),
            T.StructField("content", T.BinaryType(), True),
        ]
    )

    def make() -> DataFrame:
        r = spark.readStream.format("binaryFile").schema(listing)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = r.load(folder)
        return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")

    return make


def landing_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> StreamFactory:
    """Factory for a stored binary-file listing (path, modification_time, length, content)."""
    return lambda: stream_files(spark, path, landing_file_schema(), "parquet", max_files_per_trigger)


@dataclass(frozen=True)
class IngestSources:
    """The three alternative inputs of the bronze stream."""

    eventhubs: StreamFactory
    kafka: StreamFactory
    landing: StreamFactory
    landing_format: str = "csv"


def bronze_stream(source: str, sources: IngestSources) -> DataFrame:
    """The bronze stream of the chosen source: ``'eventhubs'``, ``'kafka'``, or - for any
    other value, compared exactly - the landing folder. Only that source is read."""
    if source == "eventhubs":
        return to_bronze(hub_to_raw(sources.eventhubs()))
    if source == "kafka":
        return to_bronze(broker_to_raw(sources.kafka()))
    files = sources.landing()
    if sources.landing_format == "json":
        return json_to_bronze(files)
    return csv_to_bronze(files)
