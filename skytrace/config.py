"""Thresholds, weights and durations of the quality rules, kept in one place.

The defaults are the written quality expectations of the telemetry project: at least
10 samples per 100 ms window, gyro noise sigma below 80 deg/s, peak EMI below 0.8, and a
0-100 score made of 40 points for completeness and 30 each for noise and EMI.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PipelineConfig:
    """Parameters of the telemetry pipeline; every job takes one (defaults shown)."""

    # sample windows and their lateness budget, in milliseconds
    sample_window_ms: int = 100
    sample_lateness_ms: int = 2000
    # summary windows over the sample windows and their lateness budget
    summary_window: str = "10 minutes"
    summary_lateness: str = "15 minutes"
    # quality expectations
    min_samples: int = 10
    gyro_std_cap: float = 80.0
    emi_cap: float = 0.8
    # composite score weights: completeness, noise, EMI
    weight_missing: int = 40
    weight_noise: int = 30
    weight_emi: int = 30
    # feature flags
    jitter_threshold: float = 2.5
    spike_threshold: float = 0.8
    # key columns
    key: str = "flight_id"
    time_ms: str = "timestamp"
    seq: str = "seq"

    @property
    def sample_window(self) -> str:
        """The sample window as a Spark interval string."""
        return f"{self.sample_window_ms} milliseconds"

    @property
    def sample_lateness(self) -> str:
        """The sample lateness budget as a Spark interval string."""
        return f"{self.sample_lateness_ms} milliseconds"


DEFAULT = PipelineConfig()


# Session settings for running the jobs on a cluster (pass to SparkSession.builder.config).
# Adaptive execution sizes shuffle partitions from runtime statistics, splits skewed join
# partitions and turns a join into a broadcast only when the measured side is small;
# RocksDB keeps streaming state off the JVM heap; UTC makes date partitions and displayed
# times independent of the cluster's zone (bucket arithmetic is zone-free either way).
CLUSTER_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
