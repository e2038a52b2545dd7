"""Batch ingest jobs and ingest-health reports: silver refinement, validation, sequence
loss, delivery delay, channel health, lateness, payload failures and landing-file audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.functions.columns import epoch_ms_to_timestamp
from skytrace.operators.arrival import arrival_delay, late_windows
from skytrace.operators.channels import channel_gaps
from skytrace.operators.sequence import dropouts, loss_summary, sequence_gaps, split_invalid
from skytrace.plans.layout import BROKER, LANDING, SAMPLES, load
from skytrace.schema import SENSOR_CHANNELS
from skytrace.sources.landing import file_audit
from skytrace.sources.payloads import gateway_load, parse_failures


def refine_to_silver(bronze: DataFrame, source: str = "autoloader", cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Silver rows: bronze unchanged plus exact ``ts``, per-flight ``seq_gap`` and ``source``.

    Batch form; the streaming form carries each flight's last sample across micro-batches
    (``skytrace.streaming.silver``).
    """
    cols = bronze.columns
    gaps = sequence_gaps(bronze, cfg)
    return gaps.select(
        *cols,
        epoch_ms_to_timestamp(cfg.time_ms).alias("ts"),
        "seq_gap",
        F.lit(source).alias("source"),
    )


def bronze_to_silver(spark: SparkSession, base: str, source: str = "autoloader") -> DataFrame:
    """Silver refinement of the gateway samples, which stand in for bronze here."""
    return refine_to_silver(load(spark, base, SAMPLES), source)


def silver_validation(spark: SparkSession, base: str) -> DataFrame:
    """Rejected samples with the reason; the valid ones are what silver receives."""
    _, rejected = split_invalid(load(spark, base, SAMPLES))
    return rejected


def write_validated(bronze: DataFrame, silver_path: str, quarantine_path: str, source: str = "autoloader") -> None:
    """Write valid rows on to silver (with sequence gaps) and rejected rows with their
    reason to the quarantine table."""
    valid, rejected = split_invalid(bronze)
    refine_to_silver(valid, source).write.mode("append").save(silver_path)
    rejected.write.mode("append").save(quarantine_path)


def sequence_loss_summary(spark: SparkSession, base: str) -> DataFrame:
    samples = load(spark, base, SAMPLES).select("timestamp", "seq", "flight_id")
    return loss_summary(sequence_gaps(samples))


def link_dropouts(spark: SparkSession, base: str, min_gap_ms: int = 1000) -> DataFrame:
    """Per flight, every stretch of more than ``min_gap_ms`` without a sample."""
    return dropouts(load(spark, base, SAMPLES), min_gap_ms=min_gap_ms)


def arrival_delay_by_flight(spark: SparkSession, base: str) -> DataFrame:
    return arrival_delay(load(spark, base, SAMPLES))


def sensor_null_rates(spark: SparkSession, base: str) -> DataFrame:
    return channel_gaps(load(spark, base, SAMPLES))


def late_sample_windows(spark: SparkSession, base: str) -> DataFrame:
    samples = load(spark, base, SAMPLES).select("timestamp", "flight_id", "arrived_at")
    return late_windows(samples)


def payload_parse_failures(spark: SparkSession, base: str) -> DataFrame:
    return parse_failures(load(spark, base, BROKER))


def gateway_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Traffic and lateness of each ground gateway, minute by minute."""
    return gateway_load(load(spark, base, BROKER))


def landing_file_audit(spark: SparkSession, base: str) -> DataFrame:
    return file_audit(load(spark, base, LANDING))


# ---------------------------------------------------------------- checking SQL
# Independent DuckDB statements over the input tables stating what each report returns.
# Payload parsing and landing-file parsing follow Spark's JSON and CSV readers and are
# checked against a plain-Python parser in the tests instead.

_KEYS_PRESENT = '"timestamp" IS NOT NULL AND seq IS NOT NULL AND flight_id IS NOT NULL'

_TIEBREAK = ", ".join(
    f"{c} NULLS FIRST" for c in ["arrived_at", "source_file"] + [c for c in SENSOR_CHANNELS]
)

_GAPS = f"""
WITH gaps AS (
  SELECT *, seq - lag(seq) OVER (PARTITION BY flight_id ORDER BY "timestamp", seq, {_TIEBREAK}) AS seq_gap
  FROM telemetry_samples WHERE {_KEYS_PRESENT}
  UNION ALL
  SELECT *, CAST(NULL AS BIGINT) AS seq_gap FROM telemetry_samples WHERE NOT ({_KEYS_PRESENT})
)
"""

SILVER_SQL = _GAPS + """
SELECT "timestamp", seq, flight_id, ax, ay, az, gx, gy, gz, mx, my, mz, roll, pitch, yaw,
       cmd_ail, cmd_elev, cmd_rud, rssi, emi_noise, source_file, CAST(arrived_at AS TIMESTAMP) AS arrived_at,
       epoch_ms("timestamp") AS ts, seq_gap, 'autoloader' AS source
FROM gaps
"""

REJECTED_SAMPLES_SQL = f"""
SELECT * REPLACE (CAST(arrived_at AS TIMESTAMP) AS arrived_at),
       CASE WHEN "timestamp" IS NULL THEN 'missing_timestamp'
            WHEN seq IS NULL THEN 'missing_seq' ELSE 'missing_flight_id' END AS reason
FROM telemetry_samples WHERE NOT ({_KEYS_PRESENT})
"""

SEQUENCE_LOSS_SQL = _GAPS + f"""
SELECT flight_id, count(*) AS samples, count(*) FILTER (WHERE seq_gap > 1) AS loss_events,
       CAST(coalesce(sum(CASE WHEN seq_gap > 1 THEN seq_gap - 1 END), 0) AS BIGINT) AS lost_samples,
       count(*) FILTER (WHERE seq_gap = 0) AS repeats, count(*) FILTER (WHERE seq_gap < 0) AS backward_steps
FROM gaps WHERE {_KEYS_PRESENT} GROUP BY flight_id
"""

ARRIVAL_DELAY_SQL = """
SELECT flight_id, count(*) AS samples, avg(d) AS mean_delay_ms, max(d) AS max_delay_ms,
       count_if(d > 2000) AS over_budget
FROM (SELECT flight_id, (epoch_us(arrived_at) - "timestamp" * 1000) / 1000.0 AS d
      FROM telemetry_samples WHERE "timestamp" IS NOT NULL)
GROUP BY flight_id
"""

CHANNEL_GAPS_SQL = "\nUNION ALL\n".join(
    f"SELECT flight_id, '{c}' AS channel, count(*) AS samples, count_if({c} IS NULL) AS nulls,"
    f" count(*) FILTER (WHERE isnan({c})) AS nans, count_if({c} IS NULL) / count(*) AS null_rate"
    f" FROM telemetry_samples GROUP BY flight_id"
    for c in SENSOR_CHANNELS
)

LATE_WINDOWS_SQL = """
WITH seen AS (
  SELECT flight_id, "timestamp", "timestamp" - "timestamp" % 100 AS ws,
         max("timestamp") OVER (ORDER BY epoch_us(arrived_at)
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM telemetry_samples
)
SELECT flight_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 100) AS window_end,
       count_if(m IS NOT NULL AND ws + 100 <= m - 2000) AS late_rows, count(*) AS total_rows
FROM seen WHERE "timestamp" IS NOT NULL
GROUP BY flight_id, ws
HAVING count_if(m IS NOT NULL AND ws + 100 <= m - 2000) > 0
"""

LINK_DROPOUTS_SQL = f"""
WITH prev AS (
  SELECT flight_id, "timestamp", seq,
         lag("timestamp") OVER w AS prev_ts, lag(seq) OVER w AS prev_seq
  FROM telemetry_samples WHERE {_KEYS_PRESENT}
  WINDOW w AS (PARTITION BY flight_id ORDER BY "timestamp", seq)
)
SELECT flight_id, epoch_ms(prev_ts) AS gap_start, epoch_ms("timestamp") AS gap_end,
       "timestamp" - prev_ts AS gap_ms, seq - prev_seq AS seq_jump
FROM prev WHERE "timestamp" - prev_ts > 1000
"""
