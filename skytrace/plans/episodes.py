"""Reports on stretches of a flight: interference episodes and device runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.operators import company, episodes
from skytrace.plans.features import FEATURE_WINDOWS_SQL
from skytrace.plans.layout import SAMPLES, load
from skytrace.plans.publish import feature_gold
from skytrace.plans.quality import WINDOW_METRICS_SQL


def emi_episodes(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Interference episodes of each flight and how long the attitude took to calm down afterwards.

    The feature windows are written first, as several steps read them.
    """
    return episodes.emi_episodes(feature_gold(spark, base, cfg))


def emi_servo_response(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """How servo commands and attitude behave in the second before and after interference sets in."""
    windows = feature_gold(spark, base, cfg)
    return episodes.response_curve(windows, episodes.emi_episodes(windows))


def shared_interference(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """How many other aircraft flew during each interference episode, and how many of them were disturbed
    too: many point to a source outside, none to one on board."""
    windows = feature_gold(spark, base, cfg)
    return company.shared_interference(windows, episodes.emi_episodes(windows), cfg.sample_window_ms)


def rig_run_summary(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Length, sample rate and quality of every run between two restarts of a device."""
    return episodes.device_runs(load(spark, base, SAMPLES), cfg)


# ---------------------------------------------------------------- checking SQL

EMI_EPISODES_SQL = WINDOW_METRICS_SQL + """
, spikes AS (
  SELECT flight_id, ws, emi_max, ws - lag(ws) OVER (PARTITION BY flight_id ORDER BY ws) AS gap FROM qc WHERE emi_spike
), numbered AS (
  SELECT *, count_if(gap IS NULL OR gap > 1000) OVER (PARTITION BY flight_id ORDER BY ws) AS n FROM spikes
), e AS (
  SELECT flight_id, min(ws) AS a, max(ws) + 100 AS b, count(*) AS spike_windows, max(emi_max) AS emi_peak
  FROM numbered GROUP BY flight_id, n
)
SELECT e.flight_id, epoch_ms(a) AS episode_start, epoch_ms(b) AS episode_end, any_value(spike_windows) AS spike_windows,
       any_value(e.emi_peak) AS emi_peak, count_if(ws < b) AS windows,
       count(*) FILTER (WHERE ws < b AND perf_anomaly) AS anomaly_windows,
       (min(ws) FILTER (WHERE ws >= b AND NOT perf_anomaly) - b) / 1000.0 AS recovery_s
FROM e JOIN qc ON e.flight_id IS NOT DISTINCT FROM qc.flight_id AND ws >= a GROUP BY e.flight_id, a, b
"""

SERVO_RESPONSE_SQL = f"""
WITH episodes AS ({EMI_EPISODES_SQL}), windows AS ({FEATURE_WINDOWS_SQL})
SELECT w.flight_id, CAST(o AS INTEGER) AS offset_ms, count(*) AS episodes, avg(ail_jitter) AS ail_jitter,
       avg(elev_jitter) AS elev_jitter, avg(rud_jitter) AS rud_jitter, avg(roll_jitter) AS roll_jitter,
       avg(pitch_jitter) AS pitch_jitter, avg(yaw_jitter) AS yaw_jitter, avg(emi_avg) AS emi_avg
FROM episodes e, range(-1000, 1001, 100) offsets(o), windows w
WHERE w.flight_id IS NOT DISTINCT FROM e.flight_id AND epoch_ms(w.window_start) = epoch_ms(episode_start) + o
GROUP BY w.flight_id, o
"""

SHARED_INTERFERENCE_SQL = f"""
WITH episodes AS (
  SELECT *, translate(trim(flight_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS aircraft
  FROM ({EMI_EPISODES_SQL})
), windows AS (
  SELECT translate(trim(flight_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS other, window_start, emi_spike
  FROM ({FEATURE_WINDOWS_SQL}) WHERE flight_id IS NOT NULL
)
SELECT flight_id, episode_start, episode_end, any_value(emi_peak) AS emi_peak, count(DISTINCT other) AS others_active,
       count(DISTINCT other) FILTER (WHERE emi_spike) AS others_hit
FROM episodes LEFT JOIN windows
  ON window_start >= episode_start AND window_start < episode_end AND other IS DISTINCT FROM aircraft
GROUP BY flight_id, episode_start, episode_end
"""

DEVICE_RUNS_SQL = """
WITH rows AS (
  SELECT translate(trim(flight_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS device,
         "timestamp" AS t, seq, gx, emi_noise
  FROM telemetry_samples WHERE "timestamp" IS NOT NULL AND seq IS NOT NULL AND flight_id IS NOT NULL
), pairs AS (
  SELECT DISTINCT device, t, seq FROM rows
), steps AS (
  SELECT *, seq - lag(seq) OVER w AS ds, t - lag(t) OVER w AS dt FROM pairs WINDOW w AS (PARTITION BY device ORDER BY t, seq)
), numbered AS (
  SELECT *, count_if(ds IS NULL OR ds < -1000 OR dt > 60000) OVER (PARTITION BY device ORDER BY t, seq) AS run FROM steps
), runs AS (
  SELECT device, run, min(t) AS a, max(t) AS b, count(*) AS samples FROM numbered GROUP BY device, run
), win AS (
  SELECT device, run, count(*) AS n, stddev_pop(gx) AS gx_std, max(emi_noise) AS emi_max
  FROM rows JOIN numbered USING (device, t, seq) GROUP BY device, run, t - t % 100
), scores AS (
  SELECT device, run, count(*) AS windows,
         avg(40 * CAST(n >= 10 AS INTEGER) + 30 * CAST(gx_std IS NULL OR gx_std < 80 AS INTEGER)
             + 30 * CAST(emi_max IS NULL OR emi_max < 0.8 AS INTEGER)) AS qc_avg
  FROM win GROUP BY device, run
)
SELECT device AS flight_id, epoch_ms(a) AS run_start, epoch_ms(b) AS run_end, device = 'RIG-BENCH-07' AS bench, samples,
       (b - a) / 1000.0 AS duration_s, CASE WHEN b > a THEN (samples - 1) / ((b - a) / 1000.0) END AS sample_rate_hz,
       windows, qc_avg
FROM runs JOIN scores USING (device, run)
"""
