"""Streaming silver refinement: sequence gaps carried across micro-batches.

``lag`` is not available on a stream, so each micro-batch is refined as a batch: gaps are found in chunks
of event time, as in the batch job, and a flight's first row follows its last sample so far. So no task
holds a whole flight, however many of the rows it has.

The last samples are kept beside the query's checkpoint, one small table per micro-batch with the last
sample of each flight in it. What a flight's last sample was before a micro-batch is the latest one in the
tables of the earlier ones. A repeated micro-batch thus finds the same state and gives the same rows.

A row ordered before its flight's last sample arrived too late for its predecessor to be known: it gets a
NULL gap and no row follows it. So do rows missing event time, sequence or flight key.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.functions.columns import epoch_ms_to_timestamp
from skytrace.operators.sequence import key_fields_present, previous_sample, sequence_gaps
from skytrace.plans.layout import files
from skytrace.streaming.commits import COMMIT, commit_path, write_commit

#: Micro-batches after which the last samples of all flights are written together again.
WHOLE_EVERY = 50


def last_samples(spark: SparkSession, folder: str, before: int, cfg: PipelineConfig = DEFAULT) -> DataFrame | None:
    """Each flight's last (event time, sequence) before micro-batch ``before``; None if there is none."""
    first = (before - 1) // WHOLE_EVERY * WHOLE_EVERY
    parts = [commit_path(folder, n) for n in range(max(0, first), before)]
    parts = [p for p in parts if files(spark, f"{p}/_SUCCESS")]
    if not parts:
        return None
    return spark.read.parquet(*parts).groupBy(cfg.key).agg(F.max("last").alias("last"))


def gaps_after(rows: DataFrame, last: DataFrame | None, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Add ``seq_gap`` to the rows of a micro-batch that follow the flights' ``last`` samples."""
    if last is None:
        return sequence_gaps(rows, cfg)
    placed = rows.join(last.select(F.col(cfg.key).alias("_key"), "last"), F.col(cfg.key) == F.col("_key"), "left")
    stale = F.coalesce(F.struct(cfg.time_ms, cfg.seq) < F.col("last"), F.lit(False))
    # a row without a time has no place in the order
    placed = placed.select(*rows.columns, F.when(~stale, F.col(cfg.time_ms)).alias("_time"), F.col("last")[cfg.seq].alias("_last_seq"))
    before = previous_sample(placed, replace(cfg, time_ms="_time"))
    gap = F.try_subtract(F.col(cfg.seq), F.coalesce("_prev_seq", "_last_seq"))
    return before.select(*rows.columns, F.when(F.col("_time").isNotNull(), gap).alias("seq_gap"))


def refine_batch(
    rows: DataFrame, number: int, path: str, state: str, source: str, cfg: PipelineConfig = DEFAULT, fmt: str | None = None
) -> None:
    """Write micro-batch ``number`` of bronze rows to the silver table at ``path``, and its flights' last samples to ``state``."""
    spark = rows.sparkSession
    gapped = gaps_after(rows, last_samples(spark, state, number, cfg), cfg)
    silver = gapped.select(*rows.columns, epoch_ms_to_timestamp(cfg.time_ms).alias("ts"), "seq_gap", F.lit(source).alias("source"))
    written = spark.read.schema(silver.schema).format(fmt or "parquet").load(write_commit(silver, path, number, fmt))
    last = written.where(key_fields_present(cfg)).groupBy(cfg.key).agg(F.max(F.struct(cfg.time_ms, cfg.seq)).alias("last"))
    if number % WHOLE_EVERY == 0 and (before := last_samples(spark, state, number, cfg)) is not None:
        last = last.unionByName(before).groupBy(cfg.key).agg(F.max("last").alias("last"))
    write_commit(last, state, number, "parquet")


def silver_columns(bronze: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """What the silver table of a bronze stream looks like (no rows are computed)."""
    return bronze.select(
        *bronze.columns, epoch_ms_to_timestamp(cfg.time_ms).alias("ts"), F.lit(None).cast("long").alias("seq_gap"),
        F.lit("").alias("source"),
    )


def read_silver(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """All rows of a silver table that a stream writes."""
    return (spark.read.format(fmt) if fmt else spark.read).load(path).drop(COMMIT)
