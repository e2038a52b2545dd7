"""Timeline report: flights on one even time grid, for dashboards that lay them over each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.operators import timeline
from skytrace.plans.layout import SAMPLES, load


def flight_timeline(spark: SparkSession, base: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Every flight's attitude, commands, link and EMI each 100 ms, counted from its first sample."""
    return timeline.flight_timeline(load(spark, base, SAMPLES), cfg)


# checking SQL: the whole grid of each flight, joined to the readings before and after each instant
_CHANNEL = """
  SELECT g.f, g.g, '{c}' AS c, CASE WHEN a.t = b.t THEN a.x WHEN b.t - a.t <= 1000 THEN a.x + {way} * (g.g - a.t) / (b.t - a.t) END AS v
  FROM grid g ASOF JOIN (SELECT * FROM readings WHERE c = '{c}') a ON g.f = a.f AND g.g >= a.t
  ASOF JOIN (SELECT * FROM readings WHERE c = '{c}') b ON g.f = b.f AND g.g <= b.t"""

TIMELINE_SQL = """
WITH samples AS (
  SELECT coalesce('=' || flight_id, '') AS f, timestamp AS t, * FROM telemetry_samples WHERE timestamp IS NOT NULL
), spans AS (
  SELECT f, any_value(flight_id) AS flight_id, min(t) AS a, max(t) AS b FROM samples GROUP BY f
), grid AS (
  SELECT f, unnest(range(a, b + 1, 100)) AS g FROM spans
), readings AS (
  SELECT f, t, c, x FROM (""" + " UNION ALL ".join(f"SELECT f, t, seq, '{c}' AS c, {c} AS x FROM samples" for c in timeline.CHANNELS) + """)
  WHERE isfinite(x) QUALIFY row_number() OVER (PARTITION BY f, t, c ORDER BY seq DESC NULLS LAST, x DESC) = 1
), long AS (""" + " UNION ALL ".join(
    _CHANNEL.format(c=c, way="(b.x - a.x - 360 * round((b.x - a.x) / 360))" if c == "yaw" else "(b.x - a.x)") for c in timeline.CHANNELS
) + """
)
SELECT any_value(flight_id) AS flight_id, g - any_value(a) AS elapsed_ms, epoch_ms(g) AS ts, """ + ", ".join(
    f"max({'v - 360 * floor(v / 360)' if c == 'yaw' else 'v'}) FILTER (WHERE c = '{c}') AS {c}" for c in timeline.CHANNELS
) + """
FROM long JOIN spans USING (f) WHERE v IS NOT NULL GROUP BY f, g
"""
