"""The streaming hops of the pipeline, each a checkpointed query appending to its table:

source -> bronze -> silver -> gold quality windows / gold features -> 10-minute summary.

Every hop reads the previous hop's table as a stream, so hops restart independently.
The window hops emit each window once, after the watermark passes its end, and drop rows
arriving for a window that is already final; ``backfill`` in ``skytrace.plans.tables``
recomputes a closed range exactly from all rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.functions.columns import utc_date
from skytrace.operators.rollups import quality_summary
from skytrace.operators.windows import feature_windows, quality_windows
from skytrace.plans.layout import files, make_folder
from skytrace.schema import BRONZE_COLUMNS
from skytrace.sources.readers import IngestSources, bronze_stream, read_table, stream_files
from skytrace.streaming.commits import COMMIT, drain_commits
from skytrace.streaming.silver import refine_batch, silver_columns
from skytrace.streaming.sinks import append_stream, drain

AVAILABLE_NOW = {"availableNow": True}


def start_bronze(
    source: str,
    sources: IngestSources,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    fmt: str | None = None,
) -> StreamingQuery:
    """Ingest the chosen source into the bronze table (stateless: no shuffle)."""
    df = bronze_stream(source, sources).select(*BRONZE_COLUMNS)
    return append_stream(df, path, checkpoint, fmt, trigger)


def start_silver(
    bronze: DataFrame,
    path: str,
    checkpoint: str,
    source: str = "autoloader",
    trigger: dict | None = None,
    cfg: PipelineConfig = DEFAULT,
    fmt: str | None = None,
) -> StreamingQuery:
    """Refine a bronze stream into the silver table, with sequence gaps carried from micro-batch to micro-batch.

    Each micro-batch becomes one commit of the table (see ``skytrace.streaming.commits``)."""
    state = f"{checkpoint.rstrip('/')}-last-samples"
    make_folder(bronze.sparkSession, path)  # so that the next hop can start before the first commit
    w = bronze.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.foreachBatch(lambda rows, number: refine_batch(rows, number, path, state, source, cfg, fmt)).start()


def _by_date(windows: DataFrame, partition_by_date: bool) -> tuple[DataFrame, list[str] | None]:
    if not partition_by_date:
        return windows, None
    return windows.withColumn("window_date", utc_date("window_start")), ["window_date"]


def start_quality(
    silver: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, cfg: PipelineConfig = DEFAULT,
    fmt: str | None = None, shuffle_partitions: int | None = None, partition_by_date: bool = False,
) -> StreamingQuery:
    """Append each final 100 ms quality window to the gold quality table (optionally in
    UTC-date folders, so date-bounded readers and compaction of closed days prune)."""
    df, parts = _by_date(quality_windows(silver, cfg), partition_by_date)
    return append_stream(df, path, checkpoint, fmt, trigger, partition_by=parts, shuffle_partitions=shuffle_partitions)


def start_features(
    silver: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, cfg: PipelineConfig = DEFAULT,
    fmt: str | None = None, shuffle_partitions: int | None = None, partition_by_date: bool = False,
) -> StreamingQuery:
    """Append each final 100 ms feature window to the gold features table (optionally in
    UTC-date folders)."""
    df, parts = _by_date(feature_windows(silver, cfg), partition_by_date)
    return append_stream(df, path, checkpoint, fmt, trigger, partition_by=parts, shuffle_partitions=shuffle_partitions)


def start_summary(
    quality: DataFrame,
    path: str,
    checkpoint: str,
    table: str | None = "flight.qc_flight_summary",
    trigger: dict | None = None,
    cfg: PipelineConfig = DEFAULT,
    fmt: str | None = None,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Roll the gold quality stream into 10-minute summaries, registered as ``table``."""
    if table and "." in table:
        quality.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    return append_stream(quality_summary(quality, cfg), path, checkpoint, fmt, trigger, table=table,
                         shuffle_partitions=shuffle_partitions)


def tail(spark: SparkSession, path: str, like: DataFrame | None = None, fmt: str | None = None) -> DataFrame:
    """Stream a layer table written by a previous hop (schema taken from its snapshot, or from ``like``).

    There is no cap on files per micro-batch: it could split what the previous hop wrote at once, and
    the first part would move the watermark past the rest. To read a backlog of a table written in commits
    bit by bit, use ``drain_commits``.
    """
    schema = (like if like is not None else read_table(spark, path, fmt).drop(COMMIT)).schema
    return stream_files(spark, path, schema, fmt).select(*schema.names)


def start_flow(
    spark: SparkSession,
    source: str,
    sources: IngestSources,
    lake: str,
    checkpoints: str,
    trigger: dict | None = None,
    cfg: PipelineConfig = DEFAULT,
    shuffle_partitions: int | None = None,
    drain_each: bool = False,
    summary_table: str | None = "flight.qc_flight_summary",
    partition_by_date: bool = False,
    commits_per_batch: int = 1,
) -> dict[str, StreamingQuery]:
    """Start every hop: source -> bronze -> silver -> gold quality and features -> summary.

    Tables go under ``lake`` (``bronze``, ``silver``, ``gold/qc_windowed``,
    ``gold/features``, ``gold/qc_flight_summary``) and each query keeps its own checkpoint
    under ``checkpoints``, so every hop restarts on its own. A hop tails the previous
    hop's table with the schema that hop's transform declares, so no snapshot is needed
    before data arrives. With ``drain_each`` (for ``availableNow`` runs) each hop finishes
    before the next starts (hops without new input don't start), and the gold hops read silver in whole commits, ``commits_per_batch`` at a time.
    ``partition_by_date`` writes the gold window tables in UTC-date folders.
    """

    def run(q: StreamingQuery) -> StreamingQuery:
        return drain(q) if drain_each else q

    queries: dict[str, StreamingQuery] = {}
    bronze_df = bronze_stream(source, sources).select(*BRONZE_COLUMNS)
    queries["bronze"] = run(append_stream(bronze_df, f"{lake}/bronze", f"{checkpoints}/bronze", trigger=trigger))
    bronze = tail(spark, f"{lake}/bronze", bronze_df)
    silver_df = silver_columns(bronze, cfg)
    queries["silver"] = run(start_silver(bronze, f"{lake}/silver", f"{checkpoints}/silver", source, trigger, cfg))

    def from_silver(name: str, start: Callable[..., StreamingQuery]) -> None:
        def begin(silver: DataFrame) -> StreamingQuery:
            queries[name] = start(silver, f"{lake}/gold/{name}", f"{checkpoints}/{name}", trigger, cfg,
                                  shuffle_partitions=shuffle_partitions, partition_by_date=partition_by_date)
            return queries[name]

        if drain_each:
            drain_commits(spark, f"{lake}/silver", silver_df.schema, f"{checkpoints}/{name}", begin, commits_per_batch)
        else:
            begin(tail(spark, f"{lake}/silver", silver_df))

    from_silver("qc_windowed", start_quality)
    from_silver("features", start_features)
    if drain_each and not files(spark, f"{lake}/gold/qc_windowed"):
        return queries  # nothing has come in yet
    gold, _ = _by_date(quality_windows(silver_df, cfg), partition_by_date)
    windows = tail(spark, f"{lake}/gold/qc_windowed", gold).drop("window_date")
    queries["qc_flight_summary"] = run(start_summary(windows, f"{lake}/gold/qc_flight_summary",
                                                     f"{checkpoints}/qc_flight_summary", summary_table, trigger, cfg,
                                                     shuffle_partitions=shuffle_partitions))
    return queries
