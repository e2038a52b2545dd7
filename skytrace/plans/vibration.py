"""Vibration report: worn propellers and loose mounts show as strong swings at one frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.operators import vibration
from skytrace.plans.layout import SAMPLES, load


def vibration_spectrum(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Vibration strength of each flight and gyro axis by frequency."""
    return vibration.vibration_spectrum(load(spark, base, SAMPLES), cfg)


# checking SQL: the sums of each second and frequency, term by term
VIBRATION_SQL = "WITH readings AS (" + " UNION ALL ".join(
    f"""
  SELECT flight_id, '{c}' AS axis, timestamp // 1000 AS segment, timestamp % 1000 / 1000.0 AS t, {c} AS x
  FROM telemetry_samples WHERE timestamp IS NOT NULL AND isfinite({c})"""
    for c in ("gx", "gy", "gz")
) + """
), segments AS (
  SELECT flight_id, axis, segment, count(*) AS n, avg(x) AS m FROM readings GROUP BY ALL HAVING count(*) >= 100
), amplitudes AS (
  SELECT r.flight_id, r.axis, segment, f, 2 / any_value(n) * sqrt(
    pow(sum((x - m) * cos(2 * pi() * f * t)), 2) + pow(sum((x - m) * sin(2 * pi() * f * t)), 2)) AS a
  FROM readings r JOIN segments s USING (axis, segment), range(1, 50) frequencies(f)
  WHERE r.flight_id IS NOT DISTINCT FROM s.flight_id GROUP BY r.flight_id, r.axis, segment, f
)
SELECT flight_id, axis, f AS frequency_hz, count(*) AS segments, avg(a) AS amplitude, max(a) AS peak_amplitude
FROM amplitudes GROUP BY flight_id, axis, f
"""
