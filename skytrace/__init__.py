"""skytrace: Spark-native quality analytics for high-rate aircraft sensor telemetry.

The package turns raw sensor messages into layered tables and reports:

* ``sources``   - readers and payload decoders for broker, event-hub and landing-file input;
* ``functions`` - small column expressions shared by every job (time, windows, correlation);
* ``operators`` - DataFrame -> DataFrame transforms (window metrics, quality scores, jitter
  features, sequence gaps, lateness, rollups);
* ``streaming`` - Structured Streaming jobs built from the same operators;
* ``plans``     - ready-to-run jobs and reports that read the layer tables by path.

Every transform works on batch and streaming DataFrames alike unless its docstring says otherwise.
"""

from skytrace.config import PipelineConfig

__all__ = ["PipelineConfig"]
