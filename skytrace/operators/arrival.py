"""Arrival-time analysis: delivery delay and lateness against an event-time watermark.

``late_rows`` marks each sample that a watermark of ``lateness`` behind the largest event
time seen so far had already closed when the sample arrived. The running maximum is over
the global arrival order, which a window without partitions would compute in one task.
Instead:

* arrivals are cut into buckets of 100 ms, and a hash aggregate, merged map-side, gives each
  bucket's largest event time;
* these become a prefix maximum in two levels (buckets within a minute, then minutes), so no
  task sees more than a minute of buckets or the list of minutes, both bounded by the time
  span rather than the data volume;
* that small table settles nearly all rows: they are late by what earlier buckets held, or in
  time whatever their own bucket holds;
* only for the rows in between are arrival instants ordered within their bucket, together with
  the few samples whose event time exceeds all earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.functions.columns import epoch_ms_to_timestamp

DEFAULT_BUCKET_US = 100_000  # arrival buckets of 100 ms
BUCKETS_PER_GROUP = 600  # one group spans a minute of arrivals


def arrival_delay(samples: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Per flight: samples, mean and max delay from event time to gateway arrival (ms,
    fractions kept) and rows later than the lateness budget."""
    # try_ arithmetic: a corrupt event time gives a NULL delay instead of failing the job
    delay = F.try_subtract(F.unix_micros("arrived_at"), F.try_multiply(F.col(cfg.time_ms), F.lit(1000))) / 1000.0
    return (
        samples.filter(F.col(cfg.time_ms).isNotNull())
        .withColumn("delay_ms", delay)
        .groupBy(cfg.key)
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.avg("delay_ms").alias("mean_delay_ms"),
            F.max("delay_ms").alias("max_delay_ms"),
            F.count_if(F.col("delay_ms") > cfg.sample_lateness_ms).alias("over_budget"),
        )
    )


def _prefix_max_before(bucket_max: DataFrame) -> DataFrame:
    """For each bucket, the largest event time of all strictly earlier buckets."""
    b = bucket_max.withColumn("_group", F.floor(F.col("_bucket") / BUCKETS_PER_GROUP).cast("bigint"))
    in_group = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_before_in_group", F.max("_bmax").over(in_group))
    group_max = b.groupBy("_group").agg(F.max("_bmax").alias("_gmax"))
    # one row per minute of arrivals: bounded by the time span, not by the data volume
    groups = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    group_before = group_max.select("_group", F.max("_gmax").over(groups).alias("_before_groups"))
    return b.join(group_before, "_group").select(
        "_bucket", F.greatest("_before_in_group", "_before_groups").alias("_before_bucket")
    )


def late_rows(samples: DataFrame, cfg: PipelineConfig = DEFAULT, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Add ``_window_start_ms`` and ``is_late`` to each sample with an event time.

    A sample is late when some sample that arrived strictly earlier (any flight) has an
    event time at least ``lateness`` past the end of this sample's window.
    """
    t, size = cfg.time_ms, cfg.sample_window_ms
    arr = F.unix_micros("arrived_at")
    bucket = F.floor(arr / bucket_us).cast("bigint")
    bucket_max = samples.groupBy(bucket.alias("_bucket")).agg(F.max(t).alias("_bmax"))
    bounds = bucket_max.join(_prefix_max_before(bucket_max), "_bucket")

    wstart = F.try_subtract(F.col(t), F.pmod(F.col(t), F.lit(size)))
    closing = F.try_add(F.col("_window_start_ms"), F.lit(size + cfg.sample_lateness_ms))

    def closed_by(seen: str) -> Column:
        return F.coalesce(F.col(seen) >= closing, F.lit(False))

    placed = samples.filter(F.col(t).isNotNull()).withColumns({"_arr": arr, "_bucket": bucket, "_window_start_ms": wstart})
    judged = placed.join(bounds, "_bucket", "left").withColumn("is_late", closed_by("_before_bucket"))
    is_open = ~F.col("is_late") & closed_by("_bmax")
    raises = F.coalesce(F.col(t) > F.col("_before_bucket"), F.lit(True))
    instants = judged.filter(is_open | raises).groupBy("_bucket", "_arr").agg(F.max(F.when(raises, F.col(t))).alias("_imax"))
    earlier = Window.partitionBy("_bucket").orderBy("_arr").rowsBetween(Window.unboundedPreceding, -1)
    seen = instants.select("_bucket", "_arr", F.max("_imax").over(earlier).alias("_seen"))
    ordered = judged.filter(is_open).join(seen, ["_bucket", "_arr"]).withColumn("is_late", closed_by("_seen"))
    columns = [*samples.columns, "_window_start_ms", "is_late"]
    return judged.filter(~is_open).select(*columns).unionAll(ordered.select(*columns))


def late_windows(samples: DataFrame, cfg: PipelineConfig = DEFAULT, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Flight windows holding at least one late sample, with late and total row counts."""
    size = cfg.sample_window_ms
    return (
        late_rows(samples, cfg, bucket_us)
        .groupBy(cfg.key, "_window_start_ms")
        .agg(F.count_if("is_late").alias("late_rows"), F.count(F.lit(1)).alias("total_rows"))
        .filter(F.col("late_rows") > 0)
        .select(
            cfg.key,
            epoch_ms_to_timestamp("_window_start_ms").alias("window_start"),
            epoch_ms_to_timestamp(F.try_add(F.col("_window_start_ms"), F.lit(size))).alias("window_end"),
            "late_rows",
            "total_rows",
        )
    )
