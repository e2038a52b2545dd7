"""Forecast of unstable attitude from interference and jitter, learnt from earlier windows."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig

HOUR_MS = 3_600_000
LEVELS = ["emi_max", "emi_avg", "roll_jitter", "pitch_jitter", "yaw_jitter", "ail_jitter", "elev_jitter", "rud_jitter"]


def _level(column: str) -> Column:
    """Logarithm of a reading that is never negative; 0 for a missing or infinite one."""
    value = F.col(column)
    return F.when((value >= 0) & (value < float("inf")), F.log1p(value)).otherwise(0.0)


def with_outlook(windows: DataFrame, horizon_ms: int = 1000, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Add to feature windows what is known at their end, and ``unstable_next``, what followed.

    ``unstable_next`` tells whether any window that starts within ``horizon_ms`` of the window's end is
    an anomaly; windows without a successor in that time are left out. The predictors look back as far.
    Flights are cut into hours, and windows near a cut are given to both sides, so no flight is one task.
    """
    size = cfg.sample_window_ms
    rows = windows.select(
        "flight_id", "window_start", F.unix_millis("window_start").alias("_at"),
        *[_level(c).alias(c) for c in LEVELS],
        F.coalesce(F.col("perf_anomaly").cast("double"), F.lit(0.0)).alias("anomaly"),
        F.col("emi_max").isNull().cast("double").alias("no_emi"),
        F.col("roll_jitter").isNull().cast("double").alias("no_attitude"),
    )

    def hour(shift_ms: int) -> Column:
        return F.floor((F.col("_at") + shift_ms) / HOUR_MS)

    reach = size + horizon_ms
    shared = rows.withColumn("_hour", F.explode(F.array_distinct(F.array(hour(-reach), hour(reach)))))
    flight = W.partitionBy("flight_id", "_hour").orderBy("_at")
    past = flight.rangeBetween(-horizon_ms, 0)
    future = flight.rangeBetween(size, size + horizon_ms - 1)
    return (
        shared.select(
            "*",
            *[F.avg(c).over(past).alias(f"{c}_mean") for c in LEVELS],
            *[F.max(c).over(past).alias(f"{c}_peak") for c in LEVELS],
            F.avg("anomaly").over(past).alias("anomaly_share"),
            (F.max("anomaly").over(future) > 0).alias("unstable_next"),
        )
        .where((F.col("_hour") == hour(0)) & F.col("unstable_next").isNotNull())
        .drop("_hour", "_at")
    )


PREDICTORS = [
    *LEVELS, *(f"{c}_{kind}" for c in LEVELS for kind in ("mean", "peak")),
    "anomaly", "anomaly_share", "no_emi", "no_attitude",
]


def learn_instability(outlook: DataFrame) -> PipelineModel:
    """Fit the probability of ``unstable_next``; the table needs at least one row."""
    steps = [
        VectorAssembler(inputCols=PREDICTORS, outputCol="predictors"),
        LogisticRegression(featuresCol="predictors", labelCol="unstable", regParam=0.05, maxIter=50),
    ]
    return Pipeline(stages=steps).fit(outlook.withColumn("unstable", F.col("unstable_next").cast("double")))


def instability_probability(model: PipelineModel, outlook: DataFrame) -> DataFrame:
    """Add ``probability``, the model's chance of ``unstable_next``."""
    return model.transform(outlook).withColumn("probability", vector_to_array("probability")[1])
