"""Sensor drift: the moment at which a motion sensor's level shifted most.

Each distinct time of a flight splits its readings in two. How well the two means explain the readings
follows from the number and sum of the readings before the split, so running sums along the flight
decide. They are taken within chunks of time; a table with one row per flight and chunk carries the
sums of all earlier chunks, so no task holds a whole flight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.functions.columns import epoch_ms_to_timestamp, finite, floor_divide
from skytrace.schema import MOTION_CHANNELS as CHANNELS

CHUNK_MS = 10_000


def level_shifts(samples: DataFrame, cfg: PipelineConfig = DEFAULT, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """For each flight and motion sensor axis, the split in time that explains most of the readings' variance.

    Returns ``flight_id``, ``channel``, ``readings``, ``shift_at`` (the first time after the split), ``mean_before``,
    ``mean_after`` and ``strength``, the share of the variance explained, from 0 to 1. The last four are NULL if
    all readings are equal or share one time. NULL, NaN and infinite readings and rows without an event time
    don't count. A NULL flight is one flight. Of equally good splits, the latest is taken.
    """
    t = cfg.time_ms
    rows = samples.where(F.col(t).isNotNull()).select(
        F.col(cfg.key).alias("flight_id"), F.col(t).alias("_t"), *[finite(c).alias(c) for c in CHANNELS]
    )
    totals = rows.groupBy("flight_id").agg(*[
        F.struct(
            F.count(c).alias("n"), F.sum(c).alias("sum"), (F.var_pop(c) * F.count(c)).alias("squares"), (F.min(c) < F.max(c)).alias("varies")
        ).alias(f"all_{c}")
        for c in CHANNELS
    ])

    sums = [f"{what}_{c}" for c in CHANNELS for what in ("n", "sum")]
    instants = rows.groupBy("flight_id", "_t").agg(*[
        a for c in CHANNELS for a in (F.count(c).alias(f"n_{c}"), F.coalesce(F.sum(c), F.lit(0.0)).alias(f"sum_{c}"))
    ]).withColumn("_chunk", floor_divide("_t", chunk_ms))
    earlier = lambda part, order: W.partitionBy(*part).orderBy(order).rowsBetween(W.unboundedPreceding, -1)
    before = lambda c, window: F.coalesce(F.sum(c).over(window), F.lit(0))
    chunks = instants.groupBy("flight_id", "_chunk").agg(*[F.sum(c).alias(c) for c in sums])
    carried = chunks.select(
        F.col("flight_id").alias("_flight"), F.col("_chunk").alias("_in"),
        *[before(c, earlier(["flight_id"], "_chunk")).alias(f"carried_{c}") for c in sums],
    )
    running = instants.select(
        "flight_id", "_chunk", "_t", *[F.col(f"n_{c}") for c in CHANNELS],
        *[before(c, earlier(["flight_id", "_chunk"], "_t")).alias(f"before_{c}") for c in sums],
    )
    placed = running.join(carried, F.col("flight_id").eqNullSafe(F.col("_flight")) & (F.col("_chunk") == F.col("_in")))
    total = totals.withColumnRenamed("flight_id", "_of")
    placed = placed.join(total, F.col("flight_id").eqNullSafe(F.col("_of")))

    def split(c: str) -> Column:
        n, added = (F.col(f"before_{what}_{c}") + F.col(f"carried_{what}_{c}") for what in ("n", "sum"))
        whole = F.col(f"all_{c}")
        off = added - n * (whole["sum"] / whole["n"])  # how far the first part is from the overall mean
        gain = off * off * whole["n"] / (n * (whole["n"] - n))
        found = F.struct(gain.alias("gain"), F.col("_t").alias("t"), n.alias("n"), added.alias("sum"))
        return F.max(F.when((F.col(f"n_{c}") > 0) & (n > 0) & whole["varies"], found)).alias(f"best_{c}")

    best = placed.groupBy("flight_id").agg(*[split(c) for c in CHANNELS]).withColumnRenamed("flight_id", "_flight")
    joined = totals.join(best, F.col("flight_id").eqNullSafe(F.col("_flight")))
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(f"all_{c}").alias("a"), F.col(f"best_{c}").alias("b")) for c in CHANNELS]))
    return joined.select("flight_id", each.alias("x")).select("flight_id", "x.*").where("a.n > 0").select(
        "flight_id", "channel", F.col("a.n").alias("readings"), epoch_ms_to_timestamp(F.col("b.t")).alias("shift_at"),
        (F.col("b.sum") / F.col("b.n")).alias("mean_before"),
        ((F.col("a.sum") - F.col("b.sum")) / (F.col("a.n") - F.col("b.n"))).alias("mean_after"),
        F.when(F.col("b").isNotNull(), F.least(F.lit(1.0), F.try_divide("b.gain", "a.squares"))).alias("strength"),
    )
