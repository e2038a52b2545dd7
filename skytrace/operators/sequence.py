"""Sequence-counter analysis: per-flight gaps, validation of key fields, loss summaries.

A gap is ``seq`` minus the ``seq`` of the flight's previous sample in (timestamp, seq)
order. A plain ``lag`` over ``Window.partitionBy(flight)`` would put every row of a flight
into one task, and a single long-running flight (or a test rig streaming all day) can hold
a large share of the table. Here the ordering is split into event-time chunks:

1. per (flight, chunk) a hash aggregate (merged map-side) finds the last (timestamp, seq), packed into one ordered key; ``lag`` over this table of one row
   per flight-second carries each chunk's predecessor;
2. ``lag`` inside each (flight, chunk) partition - bounded by sample rate x chunk length;
   the join to the carried sample uses the window's own partitioning, so the large side
   is not shuffled again.

The plan is the same for every input size, and building it runs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.functions.columns import epoch_ms_to_timestamp, floor_divide, pair_key, pair_key_high, pair_key_low

DEFAULT_CHUNK_MS = 1000


def key_fields_present(cfg: PipelineConfig = DEFAULT):
    """True when event time, sequence number and flight key are all present."""
    return F.col(cfg.time_ms).isNotNull() & F.col(cfg.seq).isNotNull() & F.col(cfg.key).isNotNull()


def previous_sample(
    df: DataFrame,
    cfg: PipelineConfig = DEFAULT,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Add ``_prev_ts`` and ``_prev_seq``: event time and sequence number of the flight's
    previous sample in (timestamp, seq) order; columns and row multiplicity are unchanged.

    Rows missing event time, sequence or key get NULL and are no row's predecessor; the
    first row of a flight gets NULL. Rows tied on (timestamp, seq) - a re-sent copy - are
    ordered by arrival time, then by the remaining columns, so the result does not depend
    on how the input was partitioned.
    """
    key, t, s = cfg.key, cfg.time_ms, cfg.seq
    cols = df.columns
    rest = [c for c in cols if c not in (key, t, s)]
    first = {"arrived_at": 0, "source_file": 1}
    tiebreak = sorted(rest, key=lambda c: first.get(c, 2))
    rem = F.pmod(F.col(t), F.lit(chunk_ms))
    valid = df.filter(key_fields_present(cfg)).withColumn("_chunk", floor_divide(t, chunk_ms))
    invalid = (
        df.filter(~key_fields_present(cfg))
        .withColumn("_prev_ts", F.lit(None).cast("bigint"))
        .withColumn("_prev_seq", F.lit(None).cast("bigint"))
    )

    # the time part of the key is the offset within the chunk, so the key stays small for
    # any timestamp
    summary = valid.groupBy(key, "_chunk").agg(F.max(pair_key(rem, s)).alias("_last"))
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    carried = summary.select(
        key, "_chunk", F.lag("_last").over(by_chunk).alias("_carry"), F.lag("_chunk").over(by_chunk).alias("_carry_chunk")
    )
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(t, s, *tiebreak)
    ordered = (
        valid.withColumn("_in_ts", F.lag(t).over(in_chunk))
        .withColumn("_in_seq", F.lag(s).over(in_chunk))
        .join(carried, [key, "_chunk"], "left")
    )
    first_in_chunk = F.col("_in_seq").isNull()
    carried_ts = F.try_add(F.try_multiply(F.col("_carry_chunk"), F.lit(chunk_ms)), pair_key_high("_carry"))
    out = ordered.select(
        *cols,
        F.when(first_in_chunk, carried_ts).otherwise(F.col("_in_ts")).alias("_prev_ts"),
        F.when(first_in_chunk, pair_key_low("_carry")).otherwise(F.col("_in_seq")).alias("_prev_seq"),
    )
    return out.unionByName(invalid.select(*cols, "_prev_ts", "_prev_seq"))


def sequence_gaps(
    df: DataFrame,
    cfg: PipelineConfig = DEFAULT,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Add ``seq_gap`` (bigint) to every row; columns and row multiplicity are unchanged.

    ``seq`` minus the previous sample's ``seq`` (see ``previous_sample``): NULL for a
    flight's first row and for rows missing a key field; 0 for the second of two copies.
    """
    cols = df.columns
    gap = F.try_subtract(F.col(cfg.seq), F.col("_prev_seq"))
    return previous_sample(df, cfg, chunk_ms).select(*cols, gap.alias("seq_gap"))


def dropouts(samples: DataFrame, cfg: PipelineConfig = DEFAULT, min_gap_ms: int = 1000,
                  chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Stretches longer than ``min_gap_ms`` in which a flight delivered no sample.

    One row per stretch: the last sample time before it and the first after it, its
    length in ms, and how far the sequence counter moved across it (a counter that keeps
    counting shows samples lost; one that restarts shows a reboot).
    """
    t, s = cfg.time_ms, cfg.seq
    keyed = samples.select(cfg.key, t, s)
    prev = previous_sample(keyed, cfg, chunk_ms)
    gap = F.try_subtract(F.col(t), F.col("_prev_ts"))
    return prev.filter(gap > min_gap_ms).select(
        cfg.key,
        epoch_ms_to_timestamp("_prev_ts").alias("gap_start"),
        epoch_ms_to_timestamp(t).alias("gap_end"),
        gap.alias("gap_ms"),
        F.try_subtract(F.col(s), F.col("_prev_seq")).alias("seq_jump"),
    )


def split_invalid(df: DataFrame, cfg: PipelineConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected); rejected rows get ``reason`` naming the first
    missing field among event time, sequence and flight key. NULL or NaN sensor values and
    empty flight ids never reject a row."""
    reason = (
        F.when(F.col(cfg.time_ms).isNull(), F.lit("missing_timestamp"))
        .when(F.col(cfg.seq).isNull(), F.lit("missing_seq"))
        .when(F.col(cfg.key).isNull(), F.lit("missing_flight_id"))
    )
    valid = df.filter(key_fields_present(cfg))
    rejected = df.filter(~key_fields_present(cfg)).withColumn("reason", reason)
    return valid, rejected


def loss_summary(silver: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Per flight: samples with full keys, loss events, lost samples, repeats, backward steps."""
    g = F.col("seq_gap")
    return (
        silver.filter(key_fields_present(cfg))
        .groupBy(cfg.key)
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_if(g > 1).alias("loss_events"),
            F.coalesce(F.sum(F.when(g > 1, g - 1)), F.lit(0)).cast("bigint").alias("lost_samples"),
            F.count_if(g == 0).alias("repeats"),
            F.count_if(g < 0).alias("backward_steps"),
        )
    )
