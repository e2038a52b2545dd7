"""Re-sent samples matched with their direct delivery while both stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.functions.columns import aircraft_id
from skytrace.operators.sequence import key_fields_present

RESENT_SUFFIX = "_retx.csv"
TOTALS = ["direct", "resent", "matched", "resent_first", "lag_us"]


def sample_deliveries(samples: DataFrame, wait_ms: int = 900_000, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Deliveries of each sample that follow one another within ``wait_ms``; batch or streaming.

    One row per such group: ``flight_id`` in its plain spelling, rows of each kind, re-sent rows ``matched``
    by a direct one at most ``wait_ms`` away, those that came before the earliest such row, and the sum of their
    lags behind it. A stream emits a group and forgets it once its wait is over. Rows that only have an
    arrival time count nowhere but move a stream's clock on, as a heartbeat does.
    """
    wait_us = wait_ms * 1000
    resent = F.coalesce(F.col("source_file").endswith(RESENT_SUFFIX), F.lit(False))
    # the condition names the arrival time, as rows must not be dropped before they have moved the clock
    counts = F.col("arrived_at").isNotNull() & F.when(F.col("arrived_at").isNotNull(), key_fields_present(cfg))
    rows = samples.withWatermark("arrived_at", "0 seconds").where(counts)
    # one instant longer than the wait, which belongs to it
    together = F.session_window("arrived_at", f"{wait_ms + 1} milliseconds")
    at = F.unix_micros("arrived_at")
    groups = rows.groupBy(aircraft_id(cfg.key).alias("flight_id"), cfg.time_ms, cfg.seq, together).agg(
        F.count_if(~resent).alias("direct"),
        F.collect_set(F.when(~resent, at)).alias("_direct"),
        F.collect_list(F.when(resent, at)).alias("_resent"),
    )

    def lag(arrival: Column) -> Column:
        return arrival - F.array_min(F.filter("_direct", lambda d: F.abs(arrival - d) <= wait_us))

    lags = F.array_compact(F.transform("_resent", lag))
    return groups.withColumn("_lags", lags).select(
        "flight_id", "direct", F.size("_resent").cast("bigint").alias("resent"), F.size("_lags").cast("bigint").alias("matched"),
        F.size(F.filter("_lags", lambda x: x < 0)).cast("bigint").alias("resent_first"),
        F.aggregate("_lags", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("lag_us"),
    )


def start_resend_match(samples: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep adding up, per flight, what ``sample_deliveries`` finds.

    Each micro-batch writes its sums to a folder of its own, named by its number. One that is repeated
    after a stop replaces them, so nothing counts twice.
    """

    def add(groups: DataFrame, batch: int) -> None:
        sums = groups.groupBy("flight_id").agg(*[F.sum(c).alias(c) for c in TOTALS])
        sums.write.mode("overwrite").save(f"{folder}/batch={batch}")

    writer = sample_deliveries(samples).writeStream.outputMode("append").foreachBatch(add)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def resend_report(sums: DataFrame) -> DataFrame:
    """Per flight: rows delivered directly and re-sent, and what re-sending recovered, repeated or brought sooner."""
    total = sums.groupBy("flight_id").agg(*[F.sum(c).alias(c) for c in TOTALS])
    return total.select(
        "flight_id", "direct", "resent", "matched", (F.col("resent") - F.col("matched")).alias("recovered"), "resent_first",
        F.when(F.col("matched") > 0, F.col("lag_us") / F.col("matched") / 1e6).alias("mean_lag_s"),
    )
