"""Per-flight 100 ms window metrics: the single aggregate every quality and feature job uses.

Rows are grouped by the flight key and an epoch-aligned tumbling window on the exact event
time. Groups are small by construction (one flight, 100 ms), so the hash aggregate spreads
even a flight holding a large share of all rows over many tasks, and the partial aggregate
runs map-side before the shuffle. One aggregate computes the quality and the feature
metrics together; Catalyst prunes the ones a job does not select.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.functions.columns import epoch_ms_to_timestamp
from skytrace.schema import GYRO_CHANNELS, IMU_CHANNELS, MOTION_CHANNELS

QUALITY_COLUMNS = [
    "window_start", "window_end", "flight_id", "count",
    "ax_std", "ay_std", "az_std", "gx_std", "gy_std", "gz_std",
    "emi_max", "emi_avg", "rssi_max",
    "qc_missing_ok", "qc_noise_ok", "qc_emi_ok", "qc_score",
]

FEATURE_COLUMNS = [
    "window_start", "window_end", "flight_id",
    "roll_jitter", "pitch_jitter", "yaw_jitter", "ail_jitter", "elev_jitter", "rud_jitter",
    "emi_max", "emi_avg", "perf_anomaly", "emi_spike",
]

RULE_COLUMNS = [
    "window_start", "window_end", "flight_id", "sample_count", "imu_nulls", "gyro_nulls",
    "gx_std", "emi_max", "ok_min_samples", "ok_no_nulls", "ok_noise", "ok_emi",
]

_JITTER_NAMES = {
    "roll": "roll_jitter", "pitch": "pitch_jitter", "yaw": "yaw_jitter",
    "cmd_ail": "ail_jitter", "cmd_elev": "elev_jitter", "cmd_rud": "rud_jitter",
}


def with_event_time(samples: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Add ``ts``, the exact event timestamp, unless the table already has it."""
    if "ts" in samples.columns:
        return samples
    return samples.withColumn("ts", epoch_ms_to_timestamp(cfg.time_ms))


def _any_null(cols: list[str]) -> Column:
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def window_metrics(samples: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Aggregate samples into one row per (window, flight) holding at least one sample.

    Windows are half-open ``[window_start, window_end)`` of ``cfg.sample_window`` aligned to
    the epoch; rows without an event time join no window. NULL keys form their own group.
    On a streaming input the event time is watermarked with ``cfg.sample_lateness`` so each
    window is final once the watermark passes its end.
    """
    df = with_event_time(samples, cfg)
    if df.isStreaming:
        df = df.withWatermark("ts", cfg.sample_lateness)
    aggs = [
        F.count(F.lit(1)).alias("count"),
        *[F.stddev_pop(c).alias(f"{c}_std") for c in MOTION_CHANNELS],
        F.max("emi_noise").alias("emi_max"),
        F.avg("emi_noise").alias("emi_avg"),
        F.max("rssi").alias("rssi_max"),
        *[F.stddev_pop(c).alias(name) for c, name in _JITTER_NAMES.items()],
        F.count_if(_any_null(IMU_CHANNELS)).alias("imu_nulls"),
        F.count_if(_any_null(GYRO_CHANNELS)).alias("gyro_nulls"),
        F.count("gx").alias("gx_values"),
        F.count("emi_noise").alias("emi_values"),
    ]
    return (
        df.groupBy(F.window("ts", cfg.sample_window).alias("w"), F.col(cfg.key).alias("flight_id"))
        .agg(*aggs)
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "flight_id",
            *_metric_names(),
        )
    )


def _metric_names() -> list[str]:
    return (
        ["count"]
        + [f"{c}_std" for c in MOTION_CHANNELS]
        + ["emi_max", "emi_avg", "rssi_max"]
        + list(_JITTER_NAMES.values())
        + ["imu_nulls", "gyro_nulls", "gx_values", "emi_values"]
    )


def quality_flags(metrics: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Add the three 0/1 quality flags and the 0-100 composite score.

    A window passes completeness with at least ``min_samples`` rows. A missing gyro or EMI
    metric (no reading at all) passes its check; a NaN metric fails it, since NaN ranks
    above every number.
    """
    missing_ok = (F.col("count") >= cfg.min_samples).cast("int")
    noise_ok = (F.col("gx_std").isNull() | (F.col("gx_std") < cfg.gyro_std_cap)).cast("int")
    emi_ok = (F.col("emi_max").isNull() | (F.col("emi_max") < cfg.emi_cap)).cast("int")
    return (
        metrics.withColumn("qc_missing_ok", missing_ok)
        .withColumn("qc_noise_ok", noise_ok)
        .withColumn("qc_emi_ok", emi_ok)
        .withColumn(
            "qc_score",
            F.col("qc_missing_ok") * cfg.weight_missing
            + F.col("qc_noise_ok") * cfg.weight_noise
            + F.col("qc_emi_ok") * cfg.weight_emi,
        )
    )


def feature_flags(metrics: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Add ``perf_anomaly`` (any attitude jitter above the threshold, three-valued) and
    ``emi_spike`` (peak EMI above the spike threshold, NULL without readings)."""
    t = cfg.jitter_threshold
    anomaly = (F.col("roll_jitter") > t) | (F.col("pitch_jitter") > t) | (F.col("yaw_jitter") > t)
    return metrics.withColumn("perf_anomaly", anomaly).withColumn(
        "emi_spike", F.col("emi_max") > cfg.spike_threshold
    )


def rule_flags(metrics: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """True/false form of the written expectations; a missing metric gives a NULL check."""
    return (
        metrics.withColumnRenamed("count", "sample_count")
        .withColumn("ok_min_samples", F.col("sample_count") >= cfg.min_samples)
        .withColumn("ok_no_nulls", (F.col("imu_nulls") == 0) & (F.col("gyro_nulls") == 0))
        .withColumn("ok_noise", F.col("gx_std") < cfg.gyro_std_cap)
        .withColumn("ok_emi", F.col("emi_max") < cfg.emi_cap)
    )


def quality_windows(samples: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Scored 100 ms quality windows (the gold ``qc_windowed`` table)."""
    return quality_flags(window_metrics(samples, cfg), cfg).select(*QUALITY_COLUMNS)


def feature_windows(samples: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Per-window control jitter, EMI level and flags (the gold ``features`` table)."""
    return feature_flags(window_metrics(samples, cfg), cfg).select(*FEATURE_COLUMNS)


def rule_windows(samples: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Window metrics with the four rule checks (the ``qc_rules`` view plus its checks)."""
    return rule_flags(window_metrics(samples, cfg), cfg).select(*RULE_COLUMNS)


def combined_windows(samples: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Quality and feature columns of each window from one aggregate (one shuffle)."""
    m = feature_flags(quality_flags(window_metrics(samples, cfg), cfg), cfg)
    cols = QUALITY_COLUMNS + [c for c in FEATURE_COLUMNS if c not in QUALITY_COLUMNS]
    return m.select(*cols, "gx_values", "emi_values")
