"""Stretches of a flight: interference episodes, and runs between restarts of the sample counter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.functions.columns import aircraft_id, epoch_ms_to_timestamp, floor_divide
from skytrace.operators.running import running
from skytrace.operators.sequence import key_fields_present, previous_sample
from skytrace.operators.windows import quality_flags

HOUR_MS = 3_600_000
NEVER = 1 << 62


def emi_episodes(windows: DataFrame, max_gap_ms: int = 1000) -> DataFrame:
    """Join feature windows with an EMI spike into episodes, one row each.

    A spike window that starts more than ``max_gap_ms`` after the flight's last one opens a new episode.
    ``windows`` counts all windows from the first spike to the last, ``anomaly_windows`` those with an
    unstable attitude, and ``recovery_s`` is the time from the end until the first window known to be
    stable, NULL if there is none.
    """
    at = F.col("_at")
    spike = F.coalesce("emi_spike", F.lit(False))
    rows = windows.select(
        "flight_id", F.unix_millis("window_start").alias("_at"), F.unix_millis("window_end").alias("_end"),
        "emi_max", spike.alias("_spike"), "perf_anomaly",
    )
    spike_at = F.when(F.col("_spike"), at)
    seen = running(
        rows, "flight_id", "_at", HOUR_MS,
        before={"_last": spike_at}, after={"_next": spike_at, "_stable": F.when(~F.col("perf_anomaly"), at)},
    )
    opens = F.col("_spike") & (F.col("_last").isNull() | (at - F.col("_last") > max_gap_ms))
    placed = running(seen, "flight_id", "_at", HOUR_MS, upto={"_start": F.when(opens, at)})
    inside = placed.where(F.col("_spike") | (F.col("_next") - F.col("_last") <= max_gap_ms))

    def of_spikes(value: str) -> Column:
        return F.when(F.col("_spike"), F.col(value))

    # the later a window, the later the next stable one, so the largest is that of the last spike
    episodes = inside.withColumn("_stable", F.coalesce("_stable", F.lit(NEVER))).groupBy("flight_id", "_start").agg(
        F.max(of_spikes("_end")).alias("_end"),
        F.count_if("_spike").alias("spike_windows"),
        F.max(of_spikes("emi_max")).alias("emi_peak"),
        F.count("*").alias("windows"),
        F.count_if("perf_anomaly").alias("anomaly_windows"),
        F.max(of_spikes("_stable")).alias("_stable"),
    )
    return episodes.select(
        "flight_id",
        F.timestamp_millis("_start").alias("episode_start"),
        F.timestamp_millis("_end").alias("episode_end"),
        "spike_windows", "emi_peak", "windows", "anomaly_windows",
        F.when(F.col("_stable") < NEVER, (F.col("_stable") - F.col("_end")) / 1000).alias("recovery_s"),
    )


#: What the response curve follows from window to window.
RESPONSES = ("ail_jitter", "elev_jitter", "rud_jitter", "roll_jitter", "pitch_jitter", "yaw_jitter", "emi_avg")


def response_curve(windows: DataFrame, episodes: DataFrame, span_ms: int = 1000, step_ms: int = 100) -> DataFrame:
    """Mean servo and attitude jitter of each flight around the moment interference sets in.

    One row per flight and ``offset_ms``, from ``span_ms`` before an episode's start to as long after it: ``episodes``,
    how many of them have a window there, and the means over these windows. A window near several
    episodes counts for each. NULL values are skipped; a NaN makes its mean NaN. Offsets without a window have no row.
    """
    offsets = F.explode(F.sequence(F.lit(-span_ms), F.lit(span_ms), F.lit(step_ms)))
    wanted = episodes.select(F.col("flight_id").alias("_flight"), F.unix_millis("episode_start").alias("_start"), offsets.alias("offset_ms"))
    # the time is part of the key, so a flight with many windows is spread over the tasks
    near = F.col("flight_id").eqNullSafe(F.col("_flight")) & (F.unix_millis("window_start") == F.col("_start") + F.col("offset_ms"))
    return windows.join(wanted, near).groupBy("flight_id", "offset_ms").agg(
        F.count("*").alias("episodes"), *[F.avg(c).alias(c) for c in RESPONSES]
    )


def device_runs(
    samples: DataFrame,
    cfg: PipelineConfig = DEFAULT,
    bench_device: str = "RIG-BENCH-07",
    counter_drop: int = 1000,
    pause_ms: int = 60_000,
) -> DataFrame:
    """One row per run of a device: length, sample rate and mean quality score.

    Spellings of a flight id that differ in ASCII case or in blanks around it are one device. A run ends
    where the sample counter falls by more than ``counter_drop`` or nothing was sampled for more than
    ``pause_ms``. Copies of a sample count once, but stay in the quality windows. Samples without event
    time, counter or flight id belong to no run.
    """
    key, t, s = cfg.key, cfg.time_ms, cfg.seq
    rows = samples.where(key_fields_present(cfg)).select(aircraft_id(key).alias(key), t, s, "gx", "emi_noise")
    # sums that leave the range of a long are NULL: nothing can lie beyond them
    opens = (
        F.col("_prev_ts").isNull()
        | F.coalesce(F.col(s) < F.try_subtract(F.col("_prev_seq"), F.lit(counter_drop)), F.lit(False))
        | F.coalesce(F.col(t) > F.try_add(F.col("_prev_ts"), F.lit(pause_ms)), F.lit(False))
    )
    placed = running(previous_sample(rows, cfg), key, t, 60_000, upto={"_run": F.when(opens, F.col(t))})
    copy = (F.col("_prev_ts") == F.col(t)) & (F.col("_prev_seq") == F.col(s))
    windows = placed.groupBy(key, "_run", floor_divide(t, cfg.sample_window_ms).alias("_window")).agg(
        F.count("*").alias("count"),
        F.stddev_pop("gx").alias("gx_std"),
        F.max("emi_noise").alias("emi_max"),
        F.count_if(~F.coalesce(copy, F.lit(False))).alias("_samples"),
        F.max(t).alias("_last"),
    )
    runs = quality_flags(windows, cfg).groupBy(key, "_run").agg(
        F.sum("_samples").alias("samples"), F.max("_last").alias("_last"),
        F.count("*").alias("windows"), F.avg("qc_score").alias("qc_avg"),
    )
    seconds = (F.col("_last").cast("double") - F.col("_run")) / 1000
    return runs.select(
        F.col(key).alias("flight_id"),
        epoch_ms_to_timestamp("_run").alias("run_start"),
        epoch_ms_to_timestamp("_last").alias("run_end"),
        (F.col(key) == bench_device).alias("bench"),
        "samples",
        seconds.alias("duration_s"),
        F.try_divide(F.col("samples") - 1, seconds).alias("sample_rate_hz"),
        "windows", "qc_avg",
    )
