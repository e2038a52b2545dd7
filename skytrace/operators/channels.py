"""Per-channel health of the raw samples: missing and NaN readings per flight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.schema import SENSOR_CHANNELS


def channel_gaps(samples: DataFrame, cfg: PipelineConfig = DEFAULT, channels: list[str] | None = None) -> DataFrame:
    """One row per flight and channel: samples, NULL readings, NaN readings, NULL rate.

    Counted in one wide aggregate per flight (merged map-side) and only then unpivoted, so
    the rows are never multiplied by the number of channels before the shuffle.
    """
    chans = channels or SENSOR_CHANNELS
    aggs = [F.count(F.lit(1)).alias("samples")]
    for c in chans:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_if(F.isnan(c)).alias(f"{c}__nans"),
        ]
    wide = samples.groupBy(cfg.key).agg(*aggs)
    stack_args = ", ".join(f"'{c}', `{c}__nulls`, `{c}__nans`" for c in chans)
    long = wide.select(
        cfg.key, "samples", F.expr(f"stack({len(chans)}, {stack_args}) AS (channel, nulls, nans)")
    )
    return long.select(cfg.key, "channel", "samples", "nulls", "nans", (F.col("nulls") / F.col("samples")).alias("null_rate"))
