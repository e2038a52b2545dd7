"""Named jobs and reports, for running them by name (see ``python -m skytrace``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skytrace.plans import episodes, forecast, history, ingest, quality, rebuild, recovery, streams, tables, timeline, vibration

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "qc_rule_checks": quality.qc_rule_checks,
    "qc_score_histogram": quality.qc_score_histogram,
    "qc_outcome_rates": quality.qc_outcome_rates,
    "qc_flag_combinations": quality.qc_flag_combinations,
    "dead_sensor_windows": quality.dead_sensor_windows,
    "window_coverage_by_flight": quality.window_coverage_by_flight,
    "imu_noise_by_flight": quality.imu_noise_by_flight,
    # stretches of a flight
    "emi_episodes": episodes.emi_episodes,
    "emi_servo_response": episodes.emi_servo_response,
    "shared_interference": episodes.shared_interference,
    "emi_instability_forecast": forecast.emi_instability_forecast,
    "rig_run_summary": episodes.rig_run_summary,
    "jitter_percentiles": history.jitter_percentiles,
    "sensor_drift": history.sensor_drift,
    "vibration_spectrum": vibration.vibration_spectrum,
    "flight_timeline": timeline.flight_timeline,
    "rebuild_silver_from_raw": rebuild.rebuild_silver_from_raw,
    "recover_rejected_samples": recovery.recover_rejected_samples,
    "schema_drift_report": recovery.schema_drift_report,
    "sequence_loss_summary": ingest.sequence_loss_summary,
    "arrival_delay_by_flight": ingest.arrival_delay_by_flight,
    "sensor_null_rates": ingest.sensor_null_rates,
    "late_sample_windows": ingest.late_sample_windows,
    "link_dropouts": ingest.link_dropouts,
    "payload_parse_failures": ingest.payload_parse_failures,
    "gateway_throughput": ingest.gateway_throughput,
    "landing_file_audit": ingest.landing_file_audit,
    # bronze ingest (drains what the source holds now)
    "kafka_to_bronze": streams.kafka_to_bronze,
    "hub_to_bronze": streams.hub_to_bronze,
    "csv_landing_to_bronze": streams.csv_landing_to_bronze,
    "json_landing_to_bronze": streams.json_landing_to_bronze,
    "ingest_source_switch": streams.ingest_source_switch,
    # table upkeep
    "compact_and_cluster": tables.compact_and_cluster,
    "register_gold_catalog": tables.register_gold_catalog,
    "batch_backfill_range": tables.batch_backfill_range,
    "quality_features_compaction_graph": tables.quality_features_compaction_graph,
}
