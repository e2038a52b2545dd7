"""Train and apply the forecast of unstable attitude."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.operators.forecast import instability_probability, learn_instability, with_outlook
from skytrace.plans.layout import new_run_dir
from skytrace.plans.publish import feature_gold


def forecast_instability(
    windows: DataFrame, split_ms: int, folder: str, horizon_ms: int = 1000, cfg: PipelineConfig = DEFAULT
) -> DataFrame:
    """Learn from feature windows whose outcome was known at ``split_ms``, score those that start later.

    The model is saved as ``folder/model``, to be loaded with ``PipelineModel.load``. Without any window to
    learn from there is no model, and every probability is 0.5.
    """
    outlook = with_outlook(windows, horizon_ms, cfg)
    outlook.write.parquet(f"{folder}/outlook")
    outlook = windows.sparkSession.read.schema(outlook.schema).parquet(f"{folder}/outlook")
    start = F.unix_millis("window_start")
    known = outlook.where(start + cfg.sample_window_ms + horizon_ms <= split_ms)
    asked = outlook.where(start >= split_ms)
    if known.isEmpty():
        scored = asked.withColumn("probability", F.lit(0.5))
    else:
        model = learn_instability(known)
        model.save(f"{folder}/model")
        scored = instability_probability(model, asked)
    return scored.select("flight_id", "window_start", "unstable_next", "probability")


def emi_instability_forecast(spark: SparkSession, base: str, split_ms: int = 1_772_496_000_000) -> DataFrame:
    """Probability that a flight's attitude becomes unstable within the next second, window by window.

    Learns from all flights before ``split_ms`` (2026-03-03 00:00 UTC) and scores the windows after it.
    """
    return forecast_instability(feature_gold(spark, base), split_ms, new_run_dir(spark, "instability"))
