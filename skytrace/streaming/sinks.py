"""Append sinks for the layer tables, one checkpoint per streaming query.

Each query writes through Spark's file sink, whose commit log makes the output exactly
once across restarts: a restarted query resumes from its checkpoint's offsets and state
and never re-emits a committed micro-batch. Readers of the table (batch or streaming)
see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skytrace.plans.layout import table_format


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str | None = None,
    trigger: dict | None = None,
    partition_by: list[str] | None = None,
    table: str | None = None,
    query_name: str | None = None,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Start appending ``df`` to the table at ``path`` (optionally registered as ``table``).

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (e.g. ``{"availableNow": True}``
    to drain what is available and stop, or ``{"processingTime": "10 seconds"}``).
    ``shuffle_partitions`` sets the number of state partitions of a new query; Spark keeps
    it in the checkpoint, so it only matters on the first start. It should follow the
    expected state size, not the default shuffle setting of batch jobs.
    """
    if shuffle_partitions:
        conf = df.sparkSession.conf
        before = conf.get("spark.sql.shuffle.partitions")
        conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
        try:
            return append_stream(df, path, checkpoint, fmt, trigger, partition_by, table, query_name)
        finally:
            conf.set("spark.sql.shuffle.partitions", before)
    w = df.writeStream.format(fmt or table_format(df.sparkSession)).outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if trigger:
        w = w.trigger(**trigger)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if table:
        return w.option("path", path).toTable(table)
    return w.start(path)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait until an ``availableNow`` query has processed all input, raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
