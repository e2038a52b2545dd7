"""Quality jobs and reports over the 100 ms gold quality windows.

Every report here recomputes the windows from the sample table it is given, so its work
scales with that table; ``skytrace.plans.publish`` writes the gold tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.operators import rollups
from skytrace.operators.windows import combined_windows, quality_windows, rule_windows
from skytrace.plans.layout import SAMPLES, load


def samples(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, SAMPLES)


def qc_windowed_gold(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Scored 100 ms windows of every flight."""
    return quality_windows(samples(spark, base), cfg)


def qc_rule_checks(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Window metrics with the written expectations as true/false checks; the metrics are
    also published as the session view ``qc_rules``."""
    df = rule_windows(samples(spark, base), cfg)
    df.select(
        "window_start", "window_end", "flight_id", "sample_count", "imu_nulls", "gyro_nulls", "gx_std", "emi_max"
    ).createOrReplaceTempView("qc_rules")
    return df


def flight_summary_view(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    return rollups.flight_summary(qc_windowed_gold(spark, base, cfg))


def qc_trends_view(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    return rollups.quality_trends(qc_windowed_gold(spark, base, cfg))


def qc_summary_10m(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    return rollups.quality_summary(qc_windowed_gold(spark, base, cfg), cfg)


def qc_score_histogram(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    return rollups.score_histogram(qc_windowed_gold(spark, base, cfg))


def qc_outcome_rates(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    return rollups.outcome_rates(qc_windowed_gold(spark, base, cfg))


def qc_flag_combinations(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    return rollups.flag_combinations(qc_windowed_gold(spark, base, cfg), cfg)


def dead_sensor_windows(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    return rollups.dead_sensor_windows(combined_windows(samples(spark, base), cfg))


def window_coverage_by_flight(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    return rollups.window_coverage(qc_windowed_gold(spark, base, cfg), cfg)


def imu_noise_by_flight(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    return rollups.motion_noise(qc_windowed_gold(spark, base, cfg))


# ---------------------------------------------------------------- checking SQL
# Independent DuckDB statements over the input tables (registered as views under their
# names) stating what each report returns; the tests compare the jobs against them.

WINDOW_METRICS_SQL = """
WITH win AS (
  SELECT flight_id, "timestamp" - ("timestamp" % 100) AS ws,
         count(*) AS count,
         stddev_pop(ax) AS ax_std, stddev_pop(ay) AS ay_std, stddev_pop(az) AS az_std,
         stddev_pop(gx) AS gx_std, stddev_pop(gy) AS gy_std, stddev_pop(gz) AS gz_std,
         max(emi_noise) AS emi_max, avg(emi_noise) AS emi_avg, max(rssi) AS rssi_max,
         stddev_pop(roll) AS roll_jitter, stddev_pop(pitch) AS pitch_jitter, stddev_pop(yaw) AS yaw_jitter,
         stddev_pop(cmd_ail) AS ail_jitter, stddev_pop(cmd_elev) AS elev_jitter, stddev_pop(cmd_rud) AS rud_jitter,
         count_if(ax IS NULL OR ay IS NULL OR az IS NULL) AS imu_nulls,
         count_if(gx IS NULL OR gy IS NULL OR gz IS NULL) AS gyro_nulls,
         count(gx) AS gx_values, count(emi_noise) AS emi_values
  FROM telemetry_samples
  WHERE "timestamp" IS NOT NULL
  GROUP BY flight_id, ws
), flagged AS (
  SELECT *, epoch_ms(ws) AS window_start, epoch_ms(ws + 100) AS window_end,
         CAST(count >= 10 AS INTEGER) AS qc_missing_ok,
         CAST(gx_std IS NULL OR gx_std < 80 AS INTEGER) AS qc_noise_ok,
         CAST(emi_max IS NULL OR emi_max < 0.8 AS INTEGER) AS qc_emi_ok,
         (roll_jitter > 2.5 OR pitch_jitter > 2.5 OR yaw_jitter > 2.5) AS perf_anomaly,
         emi_max > 0.8 AS emi_spike
  FROM win
), qc AS (
  SELECT *, 40 * qc_missing_ok + 30 * qc_noise_ok + 30 * qc_emi_ok AS qc_score FROM flagged
)
"""

SCORED_WINDOWS_SQL = WINDOW_METRICS_SQL + """
SELECT window_start, window_end, flight_id, count, ax_std, ay_std, az_std, gx_std, gy_std, gz_std,
       emi_max, emi_avg, rssi_max, qc_missing_ok, qc_noise_ok, qc_emi_ok, qc_score
FROM qc
"""

RULE_CHECKS_SQL = WINDOW_METRICS_SQL + """
SELECT window_start, window_end, flight_id, count AS sample_count, imu_nulls, gyro_nulls, gx_std, emi_max,
       count >= 10 AS ok_min_samples, (imu_nulls = 0 AND gyro_nulls = 0) AS ok_no_nulls,
       gx_std < 80 AS ok_noise, emi_max < 0.8 AS ok_emi
FROM qc
"""

FLIGHT_SUMMARY_SQL = WINDOW_METRICS_SQL + """
SELECT flight_id, count(*) AS windows, avg(qc_score) AS qc_avg, max(emi_max) AS emi_peak
FROM qc GROUP BY flight_id
"""

HOURLY_SCORE_SQL = WINDOW_METRICS_SQL + """
SELECT flight_id, epoch_ms(ws - ws % 3600000) AS hour_bucket, avg(qc_score) AS qc_avg_hour
FROM qc GROUP BY flight_id, ws - ws % 3600000
"""

TEN_MINUTE_SUMMARY_SQL = WINDOW_METRICS_SQL + """
SELECT epoch_ms(b) AS win_start, epoch_ms(b + 600000) AS win_end, flight_id,
       count(*) AS windows, avg(qc_score) AS qc_avg, max(emi_max) AS emi_peak,
       avg(ax_std) AS ax_std_avg, avg(gx_std) AS gx_std_avg
FROM (SELECT *, (ws + 100) - (ws + 100) % 600000 AS b FROM qc)
GROUP BY flight_id, b
"""

SCORE_HISTOGRAM_SQL = WINDOW_METRICS_SQL + """
SELECT qc_score, count(*) AS windows FROM qc GROUP BY qc_score
"""

OUTCOME_RATES_SQL = WINDOW_METRICS_SQL + """
SELECT flight_id, count(*) AS windows,
       avg(CASE WHEN qc_missing_ok = 1 THEN 1.0 ELSE 0.0 END) AS complete_rate,
       avg(CASE WHEN qc_noise_ok = 0 THEN 1.0 ELSE 0.0 END) AS noisy_rate,
       avg(CASE WHEN qc_emi_ok = 0 THEN 1.0 ELSE 0.0 END) AS emi_rate
FROM qc GROUP BY flight_id
"""

FLAG_COMBINATIONS_SQL = WINDOW_METRICS_SQL + """
SELECT flight_id, qc_missing_ok, qc_noise_ok, qc_emi_ok, count(*) AS windows, any_value(qc_score) AS qc_score
FROM qc GROUP BY flight_id, qc_missing_ok, qc_noise_ok, qc_emi_ok
"""

DEAD_SENSOR_WINDOWS_SQL = WINDOW_METRICS_SQL + """
SELECT window_start, window_end, flight_id, count, gx_values = 0 AS gyro_dead, emi_values = 0 AS emi_dead, qc_score
FROM qc WHERE gx_values = 0 OR emi_values = 0
"""

WINDOW_COVERAGE_SQL = WINDOW_METRICS_SQL + """
SELECT flight_id, epoch_ms(min(ws)) AS first_window_start, epoch_ms(max(ws)) AS last_window_start,
       count(*) AS windows_present, CAST((max(ws) - min(ws)) / 100 + 1 AS BIGINT) AS windows_spanned,
       count(*) / ((max(ws) - min(ws)) / 100 + 1) AS coverage
FROM qc GROUP BY flight_id
"""

MOTION_NOISE_SQL = WINDOW_METRICS_SQL + """
SELECT flight_id, count(*) AS windows,
       avg(ax_std) AS ax_std_avg, max(ax_std) AS ax_std_max, avg(ay_std) AS ay_std_avg, max(ay_std) AS ay_std_max,
       avg(az_std) AS az_std_avg, max(az_std) AS az_std_max, avg(gx_std) AS gx_std_avg, max(gx_std) AS gx_std_max,
       avg(gy_std) AS gy_std_avg, max(gy_std) AS gy_std_max, avg(gz_std) AS gz_std_avg, max(gz_std) AS gz_std_max
FROM qc GROUP BY flight_id
"""
