"""Flights on an even time grid, so that they can be laid over each other.

An instant's value lies between two readings at most ``max_gap_ms`` apart. So each reading needs to see only the
chunk of time before its own, and no task holds a whole flight. Every reading then fills the instants
between its predecessor and itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.functions.columns import epoch_ms_to_timestamp, finite, floor_divide

CHANNELS = ("roll", "pitch", "yaw", "cmd_ail", "cmd_elev", "cmd_rud", "rssi", "emi_noise")


def _turn(angle: Column) -> Column:
    """The angle in [0, 360)."""
    turned = F.pmod(angle, F.lit(360.0))
    return F.when(turned < 360, turned).otherwise(0.0)  # a tiny negative angle is rounded up to 360


def flight_timeline(samples: DataFrame, cfg: PipelineConfig = DEFAULT, step_ms: int = 100, max_gap_ms: int = 1000) -> DataFrame:
    """Attitude, servo commands, link strength and EMI of each flight every ``step_ms`` from its first sample.

    A channel's value is the reading of that very instant, else lies on the straight line between the readings
    before and after it. It is NULL where one is missing or they are more than ``max_gap_ms`` apart. ``yaw`` turns the
    shorter way round. Of several readings at one time, that with the highest ``seq`` counts, then the greatest.
    NULL, NaN and infinite readings and rows without an event time don't count. A NULL flight is one flight.
    Instants without any value have no row.

    Returns ``flight_id``, ``elapsed_ms`` since the first sample, ``ts`` and the channels.
    """
    t = cfg.time_ms
    rows = samples.where(F.col(t).isNotNull())
    instants = rows.groupBy(F.col(cfg.key).alias("flight_id"), F.col(t).alias("_t")).agg(*[
        F.max(F.when(finite(c).isNotNull(), F.struct("seq", F.col(c).alias("x"))))["x"].alias(c) for c in CHANNELS
    ])
    firsts = rows.groupBy(F.col(cfg.key).alias("_flight")).agg(F.min(t).alias("_first"))

    # each row stands in its own chunk, and as a possible predecessor in the next one
    chunk = floor_divide("_t", max_gap_ms)
    placed = instants.withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("_chunk", chunk + F.col("_later"))
    earlier = W.partitionBy("flight_id", "_chunk").orderBy("_t").rowsBetween(W.unboundedPreceding, -1)
    seen = placed.withColumns({
        f"_before_{c}": F.last(F.when(F.col(c).isNotNull(), F.struct(F.col("_t").alias("t"), F.col(c).alias("x"))), True).over(earlier)
        for c in CHANNELS
    }).where("_later = 0")

    def joined(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col("_t") - F.col(f"_before_{c}.t") <= max_gap_ms)

    since = F.least(F.col("_t") - 1, *[F.when(joined(c), F.col(f"_before_{c}.t")) for c in CHANNELS])
    steps = seen.join(firsts, F.col("flight_id").eqNullSafe(F.col("_flight"))).withColumns({
        "_since": since - F.col("_first"), "_until": F.col("_t") - F.col("_first"),
    }).withColumns({"_from": (floor_divide("_since", step_ms) + 1) * step_ms, "_to": floor_divide("_until", step_ms) * step_ms})
    filled = steps.where("_from <= _to").withColumn("elapsed_ms", F.explode(F.sequence("_from", "_to", F.lit(step_ms).cast("long"))))

    def value(c: str) -> Column:
        at, before = F.col("_first") + F.col("elapsed_ms"), F.col(f"_before_{c}")
        way = F.col(c) - before["x"]
        if c == "yaw":
            way = F.pmod(way + 180, F.lit(360.0)) - 180
        between = before["x"] + way * ((at - before["t"]) / (F.col("_t") - before["t"]))
        found = F.when(at == F.col("_t"), F.col(c)).when(joined(c) & (at > before["t"]), between)
        return F.when(found.isNotNull(), _turn(found)) if c == "yaw" else found

    values = filled.select("flight_id", "elapsed_ms", (F.col("_first") + F.col("elapsed_ms")).alias("_at"), *[value(c).alias(c) for c in CHANNELS])
    # the channels of an instant can come from different readings, but each from one only
    whole = values.where(F.coalesce(*CHANNELS).isNotNull()).groupBy("flight_id", "elapsed_ms", "_at").agg(*[F.max(c).alias(c) for c in CHANNELS])
    return whole.select("flight_id", "elapsed_ms", epoch_ms_to_timestamp("_at").alias("ts"), *CHANNELS)
