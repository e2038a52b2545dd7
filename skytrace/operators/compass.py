"""How far interference misleads the compass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig


def heading_error(mx: str = "mx", my: str = "my", yaw: str = "yaw") -> Column:
    """Smaller angle in degrees between the magnetic heading and ``yaw``.

    NULL unless all readings are finite and the magnetometer shows a direction. There is no tilt
    correction.
    """
    finite = F.lit(True)
    for c in (mx, my, yaw):
        finite = finite & (F.abs(c) < float("inf"))  # NaN ranks above infinity
    turn = F.pmod(F.degrees(F.atan2(-F.col(my), F.col(mx))) - F.col(yaw), F.lit(360.0))
    return F.when(finite & ((F.col(mx) != 0) | (F.col(my) != 0)), F.least(turn, 360.0 - turn))


def compass_interference(samples: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Per flight, the compass error in windows with an EMI spike and in those without.

    Errors are summed up per sample window together with the window's EMI peak, so no sample has to be
    joined to the flag of its window.
    """
    t = F.col(cfg.time_ms)
    error = heading_error()
    windows = (
        samples.where(t.isNotNull())
        .groupBy(cfg.key, F.try_subtract(t, F.pmod(t, F.lit(cfg.sample_window_ms))).alias("_window"))
        .agg(
            (F.max("emi_noise") > cfg.spike_threshold).alias("emi_spike"),
            F.count(error).alias("_n"), F.sum(error).alias("_sum"), F.max(error).alias("_max"),
        )
        .where("_n > 0")
    )
    return windows.groupBy(cfg.key, "emi_spike").agg(
        F.sum("_n").alias("samples"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_error_deg"),
        F.max("_max").alias("max_error_deg"),
    )
