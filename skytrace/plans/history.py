"""Reports over longer spans: daily jitter percentiles from a stored history, and sensor drift."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.operators.drift import level_shifts
from skytrace.operators.percentiles import fleet_percentiles, jitter_history
from skytrace.operators.windows import feature_windows
from skytrace.plans.layout import SAMPLES, load, new_run_dir

DAY_MS = 86_400_000


def add_days(samples: DataFrame, path: str, days: Iterable[date] | None = None, cfg: PipelineConfig = DEFAULT) -> None:
    """Write the jitter history of the given days (of all days if None) to the table at ``path``.

    Only samples of these days are read, and only their part of the table is replaced.
    """
    if days is not None:
        starts = [(day - date(1970, 1, 1)).days * DAY_MS for day in days]
        wanted = F.lit(False)
        for start in starts:
            wanted = wanted | F.col(cfg.time_ms).between(start, start + DAY_MS - 1)
        samples = samples.where(wanted)
    history = jitter_history(feature_windows(samples, cfg))
    history.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").save(path)


def jitter_percentiles(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """The fleet's control-jitter percentiles of each day, from a history written first."""
    path = f"{new_run_dir(spark, 'jitter_percentiles')}/history"
    add_days(load(spark, base, SAMPLES), path, cfg=cfg)
    schema = "flight_id string, metric string, windows long, max_jitter double, sketch binary, day date"
    return fleet_percentiles(spark.read.schema(schema).load(path))


def sensor_drift(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Per flight and motion sensor axis, when its level shifted most and by how much."""
    return level_shifts(load(spark, base, SAMPLES), cfg)


# checking SQL: the best split of each flight's readings by running sums over the whole flight
_CHANNEL = """
SELECT flight_id, '{c}' AS channel, timestamp AS t, {c} AS x FROM telemetry_samples WHERE timestamp IS NOT NULL AND isfinite({c})"""

LEVEL_SHIFTS_SQL = "WITH readings AS (" + " UNION ALL ".join(
    _CHANNEL.format(c=c) for c in ("ax", "ay", "az", "gx", "gy", "gz")
) + """
), totals AS (
  SELECT flight_id, channel, count(*) AS readings, avg(x) AS m, var_pop(x) * count(*) AS squares, min(x) < max(x) AS varies
  FROM readings GROUP BY flight_id, channel
), instants AS (
  SELECT r.flight_id, r.channel, t, count(*) AS n, sum(x - m) AS s
  FROM readings r JOIN totals a ON r.flight_id IS NOT DISTINCT FROM a.flight_id AND r.channel = a.channel GROUP BY r.flight_id, r.channel, t
), splits AS (
  SELECT flight_id, channel, t, sum(n) OVER w AS n1, sum(s) OVER w AS s1
  FROM instants WINDOW w AS (PARTITION BY flight_id, channel ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), best AS (
  SELECT a.flight_id, a.channel, max({'gain': s1 * s1 * readings / (n1 * (readings - n1)), 't': t, 'n1': n1, 's1': s1}) AS b
  FROM splits s JOIN totals a ON s.flight_id IS NOT DISTINCT FROM a.flight_id AND s.channel = a.channel
  WHERE n1 > 0 AND varies GROUP BY a.flight_id, a.channel
)
SELECT a.flight_id, a.channel, readings, epoch_ms(b.t) AS shift_at, m + b.s1 / b.n1 AS mean_before,
       m - b.s1 / (readings - b.n1) AS mean_after, b.gain / squares AS strength
FROM totals a LEFT JOIN best ON a.flight_id IS NOT DISTINCT FROM best.flight_id AND a.channel = best.channel
"""
