"""Tables written commit by commit, and reading a backlog of them in whole commits.

A query that writes through ``foreachBatch`` puts each micro-batch into a folder of its own,
``commit=<number>``. A micro-batch repeated after a failure finds its folder complete and leaves it as
it is, so nothing is written twice and files that others have read never change.

The next hop must not see part of a commit: the first part would move its watermark past the rest.
``drain_commits`` therefore hands it whole commits, oldest first, a set number at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skytrace.plans.layout import files, table_format
from skytrace.sources.readers import stream_files
from skytrace.streaming.sinks import drain

COMMIT = "commit"


def commit_path(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/{COMMIT}={number:012d}"


def write_commit(rows: DataFrame, path: str, number: int, fmt: str | None = None) -> str:
    """Write a micro-batch's rows as commit ``number`` of the table, unless that is complete. Returns its folder."""
    spark, folder = rows.sparkSession, commit_path(path, number)
    if not files(spark, f"{folder}/_SUCCESS"):
        rows.write.format(fmt or table_format(spark)).mode("overwrite").save(folder)
    return folder


def commits(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the table's complete commits, in order."""
    done = files(spark, f"{path.rstrip('/')}/{COMMIT}=*/_SUCCESS")
    return sorted(int(f.rsplit(f"{COMMIT}=", 1)[1].split("/")[0]) for f in done)


def drain_commits(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    checkpoint: str,
    start: Callable[[DataFrame], StreamingQuery],
    commits_per_batch: int = 1,
    fmt: str | None = None,
) -> int:
    """Let a query read all new commits of the table at ``path``, ``commits_per_batch`` whole ones at a time.

    ``start`` starts or resumes the query, with an ``availableNow`` trigger, over the stream it is given. The number
    of the last commit read is kept beside the query's ``checkpoint``. If a run ends before it is noted,
    the query's own checkpoint knows the files already read. Returns how many commits were read.
    """
    noted = f"{checkpoint.rstrip('/')}-{COMMIT}s"
    last = max((int(f.rsplit("=", 1)[1]) for f in files(spark, f"{noted}/last=*")), default=-1)
    new = [n for n in commits(spark, path) if n > last]
    for i in range(0, len(new), commits_per_batch):
        group = new[i : i + commits_per_batch]
        folders = ",".join(f"{n:012d}" for n in group)
        drain(start(stream_files(spark, f"{path.rstrip('/')}/{COMMIT}={{{folders}}}", schema, fmt)))
        spark.range(0).write.mode("overwrite").parquet(f"{noted}/last={group[-1]:012d}")
    return len(new)
