"""Rollups of the 100 ms gold windows: per flight, per hour, per 10 minutes, fleet-wide.

Each rollup is a plain grouped aggregate over window rows, weighting every window equally
whatever its sample count. All aggregates are algebraic (count, sum, avg, max and the
regression moments behind correlation), so Spark merges partial results map-side and a
flight with a very large number of windows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.functions.columns import floor_to_ms, pearson, share_true, share_true_among

HOUR_MS = 3_600_000
_MOTION_STD = ["ax_std", "ay_std", "az_std", "gx_std", "gy_std", "gz_std"]
_AXES = [("roll", "roll_jitter"), ("pitch", "pitch_jitter"), ("yaw", "yaw_jitter")]


# ---------------------------------------------------------------- quality windows


def flight_summary(qc: DataFrame) -> DataFrame:
    """Per flight: number of windows, mean score, peak EMI."""
    return qc.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("qc_score").alias("qc_avg"),
        F.max("emi_max").alias("emi_peak"),
    )


def quality_trends(qc: DataFrame) -> DataFrame:
    """Mean score per flight and UTC hour of the window start."""
    return (
        qc.withColumn("hour_bucket", floor_to_ms("window_start", HOUR_MS))
        .groupBy("flight_id", "hour_bucket")
        .agg(F.avg("qc_score").alias("qc_avg_hour"))
    )


def quality_summary(qc: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """10-minute per-flight summaries, each window placed by its end time.

    A window ending exactly on a bucket boundary belongs to the bucket starting there.
    On a streaming input the window end is watermarked with ``cfg.summary_lateness`` and
    each bucket is emitted once final.
    """
    df = qc.withColumn("event_time", F.col("window_end"))
    if df.isStreaming:
        df = df.withWatermark("event_time", cfg.summary_lateness)
    return (
        df.groupBy("flight_id", F.window("event_time", cfg.summary_window).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.avg("qc_score").alias("qc_avg"),
            F.max("emi_max").alias("emi_peak"),
            F.avg("ax_std").alias("ax_std_avg"),
            F.avg("gx_std").alias("gx_std_avg"),
        )
        .select(
            F.col("bucket.start").alias("win_start"),
            F.col("bucket.end").alias("win_end"),
            "flight_id", "windows", "qc_avg", "emi_peak", "ax_std_avg", "gx_std_avg",
        )
    )


def score_histogram(qc: DataFrame) -> DataFrame:
    """Fleet-wide number of windows per score value."""
    return qc.groupBy("qc_score").agg(F.count(F.lit(1)).alias("windows"))


def outcome_rates(qc: DataFrame) -> DataFrame:
    """Per flight: shares of complete, noisy and EMI-contaminated windows."""
    return qc.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("windows"),
        share_true(F.col("qc_missing_ok") == 1).alias("complete_rate"),
        share_true(F.col("qc_noise_ok") == 0).alias("noisy_rate"),
        share_true(F.col("qc_emi_ok") == 0).alias("emi_rate"),
    )


def flag_combinations(qc: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Per flight, windows for each occurring combination of the three quality flags."""
    return (
        qc.groupBy("flight_id", "qc_missing_ok", "qc_noise_ok", "qc_emi_ok")
        .agg(F.count(F.lit(1)).alias("windows"))
        .withColumn(
            "qc_score",
            F.col("qc_missing_ok") * cfg.weight_missing
            + F.col("qc_noise_ok") * cfg.weight_noise
            + F.col("qc_emi_ok") * cfg.weight_emi,
        )
    )


def dead_sensor_windows(windows: DataFrame) -> DataFrame:
    """Windows where the gyro x axis or the EMI probe gave no reading (NaN is a reading).

    Takes the combined window table, which carries the reading counts ``gx_values`` and
    ``emi_values`` next to the score.
    """
    return (
        windows.withColumn("gyro_dead", F.col("gx_values") == 0)
        .withColumn("emi_dead", F.col("emi_values") == 0)
        .filter(F.col("gyro_dead") | F.col("emi_dead"))
        .select("window_start", "window_end", "flight_id", "count", "gyro_dead", "emi_dead", "qc_score")
    )


def window_coverage(qc: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Per flight, windows holding data against the windows its first-to-last span covers."""
    start_ms = F.unix_millis("window_start")
    agg = qc.groupBy("flight_id").agg(
        F.min("window_start").alias("first_window_start"),
        F.max("window_start").alias("last_window_start"),
        F.count(F.lit(1)).alias("windows_present"),
        F.min(start_ms).alias("_first_ms"),
        F.max(start_ms).alias("_last_ms"),
    )
    spanned = (F.col("_last_ms") - F.col("_first_ms")) / cfg.sample_window_ms + 1
    return agg.select(
        "flight_id", "first_window_start", "last_window_start", "windows_present",
        spanned.cast("bigint").alias("windows_spanned"),
        (F.col("windows_present") / spanned).alias("coverage"),
    )


def motion_noise(qc: DataFrame) -> DataFrame:
    """Per flight, mean and peak of the six accelerometer and gyro sigma values."""
    aggs = [F.count(F.lit(1)).alias("windows")]
    for c in _MOTION_STD:
        aggs += [F.avg(c).alias(f"{c}_avg"), F.max(c).alias(f"{c}_max")]
    return qc.groupBy("flight_id").agg(*aggs)


# ---------------------------------------------------------------- feature windows


def emi_correlation(features: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Pearson correlation of mean EMI with roll, pitch and yaw jitter across windows,
    with the joint and the conditional rate of an anomaly given an EMI spike.

    ``by`` defaults to per flight; pass ``[]`` for one fleet-wide row.
    """
    keys = ["flight_id"] if by is None else by
    spike, anomaly = F.col("emi_spike"), F.col("perf_anomaly")
    aggs = [pearson("emi_avg", j).alias(f"corr_emi_{axis}") for axis, j in _AXES]
    aggs += [
        share_true(spike & anomaly).alias("p_anomaly_and_emi"),
        share_true_among(anomaly, spike).alias("p_anomaly_given_emi"),
    ]
    return features.groupBy(*keys).agg(*aggs)


def fleet_correlation(features: DataFrame) -> DataFrame:
    """One row over all windows of all flights: window count and the three correlations."""
    return features.agg(
        F.count(F.lit(1)).alias("windows"),
        *[pearson("emi_avg", j).alias(f"corr_emi_{axis}") for axis, j in _AXES],
    )


def correlation_long(corr: DataFrame) -> DataFrame:
    """Per-flight correlations in long form: one row per flight and attitude axis."""
    return corr.select(
        "flight_id",
        F.expr(
            "stack(3, 'roll', corr_emi_roll, 'pitch', corr_emi_pitch, 'yaw', corr_emi_yaw)"
            " AS (axis, correlation)"
        ),
    )


def spike_anomaly_contingency(features: DataFrame) -> DataFrame:
    """Per flight, windows for each (emi_spike, perf_anomaly) pair, NULL a value of its own."""
    return features.groupBy("flight_id", "emi_spike", "perf_anomaly").agg(
        F.count(F.lit(1)).alias("windows")
    )


def feature_trends(features: DataFrame) -> DataFrame:
    """Per flight and UTC hour: mean EMI and roll jitter, anomaly and spike rates."""
    return (
        features.withColumn("hour_bucket", floor_to_ms("window_start", HOUR_MS))
        .groupBy("flight_id", "hour_bucket")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.avg("emi_avg").alias("emi_avg_mean"),
            F.avg("roll_jitter").alias("roll_jitter_mean"),
            share_true(F.col("perf_anomaly")).alias("anomaly_rate"),
            share_true(F.col("emi_spike")).alias("spike_rate"),
        )
    )


def servo_jitter(features: DataFrame) -> DataFrame:
    """Per flight, mean and maximum jitter of the three servo commands across windows."""
    names = ["ail_jitter", "elev_jitter", "rud_jitter"]
    return features.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("windows"),
        *[F.avg(c).alias(f"{c}_avg") for c in names],
        *[F.max(c).alias(f"{c}_max") for c in names],
    )


def emi_scatter(features: DataFrame) -> DataFrame:
    """Scatter-plot data: window start, flight, mean EMI and the three attitude jitters."""
    return features.select(
        "window_start", "flight_id", "emi_avg", "roll_jitter", "pitch_jitter", "yaw_jitter"
    )


def flight_scorecard(windows: DataFrame) -> DataFrame:
    """One row per flight joining quality and feature results, from the combined window
    table in a single grouped aggregate (no join, so a NULL flight key keeps its row)."""
    spike, anomaly = F.col("emi_spike"), F.col("perf_anomaly")
    return windows.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("qc_score").alias("qc_avg"),
        F.max("emi_max").alias("emi_peak"),
        share_true(F.col("qc_missing_ok") == 1).alias("complete_rate"),
        *[pearson("emi_avg", j).alias(f"corr_emi_{axis}") for axis, j in _AXES],
        share_true_among(anomaly, spike).alias("p_anomaly_given_emi"),
    )
