"""Control-jitter percentiles from a compact history.

The history keeps, for each flight, day and metric, the number of windows, the largest value and a KLL sketch of
the values. Sketches merge, so percentiles of any set of flights and days come from the history alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.columns import utc_date

METRICS = ["roll_jitter", "pitch_jitter", "yaw_jitter", "ail_jitter", "elev_jitter", "rud_jitter"]
#: Size of a sketch. Its percentiles are off by less than 0.3 % of the values, merged ones too.
SKETCH_SIZE = 2048


def jitter_history(features: DataFrame) -> DataFrame:
    """Summaries of feature windows: ``day`` (UTC, of the window's start), ``flight_id``, ``metric``, ``windows``,
    ``max_jitter`` and ``sketch``. NULL and NaN values don't count; a metric without values has no row."""
    values = {m: F.when(~F.isnan(m), F.col(m)) for m in METRICS}
    daily = features.groupBy(utc_date("window_start").alias("day"), "flight_id").agg(*[
        F.struct(
            F.lit(m).alias("metric"), F.count(v).alias("windows"), F.max(v).alias("max_jitter"),
            F.kll_sketch_agg_double(v, F.lit(SKETCH_SIZE)).alias("sketch"),
        ).alias(m)
        for m, v in values.items()
    ])
    rows = daily.select("day", "flight_id", F.explode(F.array(*METRICS)).alias("m")).select("day", "flight_id", "m.*")
    return rows.where("windows > 0")


def fleet_percentiles(history: DataFrame) -> DataFrame:
    """Percentiles of each day and metric over all flights of the history."""
    merged = history.groupBy("day", "metric").agg(
        F.sum("windows").alias("windows"), F.kll_merge_agg_double("sketch").alias("sketch"), F.max("max_jitter").alias("max_jitter")
    )
    quantile = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
    return merged.select(
        "day", "metric", "windows", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), quantile(0.99).alias("p99"), "max_jitter"
    )
