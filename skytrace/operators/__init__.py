"""DataFrame -> DataFrame transforms of the telemetry pipeline."""
