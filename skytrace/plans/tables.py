"""Table upkeep: compaction and clustering, catalog registration, range backfill, and the
scheduled quality -> features -> backfill/compaction graph.

Layer tables are plain folders in the session's default format (``spark.sql.sources.default``,
Parquet unless set). Batch-maintained gold tables are partitioned by the
UTC date of the window (``window_date``), so a backfill rewrites only the dates it touches
(dynamic partition overwrite) and date-bounded readers prune whole folders. Folders a
running stream appends to are never rewritten in place: compaction writes a new folder and
re-points the catalog table at it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.functions.columns import utc_date
from skytrace.operators.arrival import late_rows
from skytrace.operators.rollups import emi_correlation, quality_summary
from skytrace.operators.windows import (
    FEATURE_COLUMNS,
    QUALITY_COLUMNS,
    combined_windows,
    feature_windows,
    quality_windows,
)
from skytrace.plans.ingest import refine_to_silver
from skytrace.plans.layout import SAMPLES, files, load, new_run_dir, table_format, work_root

DEFAULT_ROWS_PER_FILE = 2_000_000
DATABASE = "flight"

# checking SQL: compaction returns the input rows unchanged
BRONZE_ROWS_SQL = "SELECT * REPLACE (CAST(arrived_at AS TIMESTAMP) AS arrived_at) FROM telemetry_samples"


# ---------------------------------------------------------------- compaction


def compact(
    spark: SparkSession,
    src: str,
    dst: str,
    key: str = "flight_id",
    order: str | None = "timestamp",
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    fmt: str | None = None,
) -> str:
    """Rewrite the table at ``src`` into ``dst``: fewer, larger files, rows of one key
    together and in ``order``. The rows are unchanged as a multiset; a date-partitioned
    gold table keeps its ``window_date`` partitions.

    Range partitioning on (key, order) samples the key distribution, so a key holding a
    large share of the rows is split over several files instead of one oversized task; a
    row id as the last range key splits even a mass of identical copies. The id comes from
    the scan position, so a retried task recomputes the same ids.
    """
    fmt = fmt or table_format(spark)
    df = spark.read.format(fmt).load(src)
    cols = df.columns
    parts = [c for c in ("window_date",) if c in cols]
    sort_cols = parts + [key] + ([order] if order and order in cols else [])
    files = max(1, math.ceil(df.count() / rows_per_file))
    writer = (
        df.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(files, *sort_cols, "_row")
        .sortWithinPartitions(*sort_cols)
        .select(*cols)
        .write.format(fmt)
        .mode("errorifexists")
    )
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(dst)
    return dst


def fragmented_dates(spark: SparkSession, path: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> dict[date, int]:
    """Dates of a date-partitioned table that lie in more files than their rows need, each with the number needed.

    Only the files' names and row counts are read."""
    rows = spark.read.load(path).select("window_date", "_metadata.file_path")
    per_file = rows.groupBy("window_date", "file_path").agg(F.count("*").alias("n"))
    needed = F.ceil(F.sum("n") / rows_per_file).cast("int").alias("needed")
    dates = per_file.groupBy("window_date").agg(F.count("*").alias("files"), needed).where("files > needed")
    return {r["window_date"]: r["needed"] for r in dates.orderBy("window_date").collect()}  # at most one row per day


def compact_dates(
    spark: SparkSession, path: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE, key: str = "flight_id", order: str = "window_start"
) -> list[date]:
    """Compact a date-partitioned table in place, but only the dates that new small files have fragmented.

    Rows stay the same and lie together by flight, in time order. A second run without new files
    rewrites nothing. Returns the dates rewritten.
    """
    dates = fragmented_dates(spark, path, rows_per_file)
    for day, needed in dates.items():
        rows = spark.read.load(path).where(F.col("window_date") == F.lit(day)).withColumn("_row", F.monotonically_increasing_id())
        placed = rows.repartitionByRange(needed, key, order, "_row").sortWithinPartitions(key, order).drop("_row")
        _overwrite_dates(spark, path, placed, [day])
    return list(dates)


def is_stream_sink(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is the output folder of a stream: it holds a streaming file sink's
    ``_spark_metadata`` commit log, or folders of single commits."""
    return any(files(spark, f"{path.rstrip('/')}/{name}") for name in ("_spark_metadata", "commit=*"))


def _order_column(name: str) -> str:
    if name == "qc_flight_summary":
        return "win_start"
    if name in ("qc_windowed", "features"):
        return "window_start"
    return "timestamp"


def compact_layers(
    spark: SparkSession,
    tables: dict[str, str],
    out_root: str,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    streaming_paths: set[str] | None = None,
    ended_streams: set[str] | None = None,
) -> dict[str, str]:
    """Compact each named layer table into ``out_root/<name>`` and re-point a catalog table
    of that name when one exists. Returns the new folders.

    Folders a stream appends to are left untouched: the ones listed in
    ``streaming_paths`` and every streaming file-sink folder, since re-pointing readers to
    a copy would hide the rows the stream keeps appending. Name the folders of streams that
    have ended for good in ``ended_streams``; these are compacted like any other.
    """
    busy, ended = streaming_paths or set(), ended_streams or set()
    moved = {}
    for name, path in tables.items():
        if path in busy or (path not in ended and is_stream_sink(spark, path)):
            continue
        moved[name] = compact(spark, path, f"{out_root}/{name}", order=_order_column(name), rows_per_file=rows_per_file)
        qualified = f"{DATABASE}.{name}"
        if spark.catalog.tableExists(qualified):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{moved[name]}'")
            if _is_partitioned(spark, qualified):
                spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
            spark.sql(f"REFRESH TABLE {qualified}")
    return moved


def compact_and_cluster(spark: SparkSession, base: str) -> DataFrame:
    """Build silver and gold from the sample table (standing in for bronze), compact all
    five layer tables clustered by flight, and return the compacted bronze rows."""
    run = new_run_dir(spark, "compact_and_cluster")
    bronze = f"{base.rstrip('/')}/{SAMPLES}.parquet"
    silver = f"{run}/silver"
    refine_to_silver(load(spark, base, SAMPLES)).write.save(silver)
    lake = build_gold(spark, spark.read.load(silver), run)
    compacted = compact(spark, bronze, f"{run}/compacted/bronze", fmt="parquet")
    compact_layers(spark, {"silver": silver, **lake}, f"{run}/compacted")
    return spark.read.parquet(compacted)


# ---------------------------------------------------------------- catalog


def register_table(spark: SparkSession, name: str, path: str, database: str = DATABASE) -> None:
    """Register the folder as an external table, or point the table of that name at it."""
    table = f"{database}.{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING {table_format(spark)} LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    if _is_partitioned(spark, table):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {table}")


def register_catalog(spark: SparkSession, lake: dict[str, str], database: str = DATABASE) -> None:
    """Idempotently create the database, register the gold tables by location and publish
    the dashboard views (persistent) and the rule views (session).

    ``lake`` maps ``qc_windowed``, ``features``, ``qc_flight_summary`` and optionally
    ``silver`` to their folders.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in ("qc_windowed", "features", "qc_flight_summary"):
        if name not in lake:
            continue
        register_table(spark, name, lake[name], database)
    for view_sql in dashboard_views(database).values():
        spark.sql(view_sql)
    if "silver" in lake:
        from skytrace.operators.windows import rule_windows

        rules = rule_windows(spark.read.load(lake["silver"]))
        rules.drop("ok_min_samples", "ok_no_nulls", "ok_noise", "ok_emi").createOrReplaceTempView("qc_rules")
        rules.createOrReplaceTempView("qc_rule_checks")


def _is_partitioned(spark: SparkSession, table: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(table))


def dashboard_views(database: str = DATABASE) -> dict[str, str]:
    """SQL of the three dashboard views over the registered gold tables, by view name."""
    return {
        "flight_summary": f"""CREATE OR REPLACE VIEW {database}.flight_summary AS
            SELECT flight_id, count(*) AS windows, avg(qc_score) AS qc_avg, max(emi_max) AS emi_peak
            FROM {database}.qc_windowed GROUP BY flight_id""",
        "emi_vs_jitter": f"""CREATE OR REPLACE VIEW {database}.emi_vs_jitter AS
            SELECT window_start, flight_id, emi_avg, roll_jitter, pitch_jitter, yaw_jitter
            FROM {database}.features""",
        "qc_trends": f"""CREATE OR REPLACE VIEW {database}.qc_trends AS
            SELECT flight_id,
                   timestamp_millis(unix_millis(window_start) - pmod(unix_millis(window_start), 3600000)) AS hour_bucket,
                   avg(qc_score) AS qc_avg_hour
            FROM {database}.qc_windowed
            GROUP BY flight_id, timestamp_millis(unix_millis(window_start) - pmod(unix_millis(window_start), 3600000))""",
    }


def write_gold(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write gold windows partitioned by the UTC date of the window start."""
    (
        df.withColumn("window_date", utc_date("window_start"))
        .write.mode(mode)
        .partitionBy("window_date")
        .save(path)
    )


def build_gold(spark: SparkSession, silver: DataFrame, root: str, cfg: PipelineConfig = DEFAULT) -> dict[str, str]:
    """Batch build of the gold tables from silver: quality windows, features, summaries.

    Quality and feature windows come from one aggregate over silver (one scan, one
    shuffle); its result is checkpointed to the shared folder so both tables are written
    from it without recomputing, and a lost executor does not send the job back to silver.
    """
    lake = {
        "qc_windowed": f"{root}/gold/qc_windowed",
        "features": f"{root}/gold/features",
        "qc_flight_summary": f"{root}/gold/qc_flight_summary",
    }
    _ensure_checkpoint_dir(spark)
    windows = combined_windows(silver, cfg).checkpoint()
    write_gold(windows.select(*QUALITY_COLUMNS), lake["qc_windowed"])
    write_gold(windows.select(*FEATURE_COLUMNS), lake["features"])
    qc = spark.read.load(lake["qc_windowed"]).drop("window_date")
    quality_summary(qc, cfg).write.mode("overwrite").save(lake["qc_flight_summary"])
    return lake


def register_gold_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Build silver and gold from the sample table, register them and publish the views;
    returns the published ``flight.flight_summary`` view."""
    run = new_run_dir(spark, "register_gold_catalog")
    silver_path = f"{run}/silver"
    refine_to_silver(load(spark, base, SAMPLES)).write.save(silver_path)
    lake = build_gold(spark, spark.read.load(silver_path), run)
    lake["silver"] = silver_path
    register_catalog(spark, lake)
    return spark.table(f"{DATABASE}.flight_summary")


# ---------------------------------------------------------------- backfill


def _ms(ts: str | datetime | None) -> int | None:
    if ts is None:
        return None
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp() * 1000)


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Reliable checkpoints go to the shared work folder (``spark.checkpoint.dir``)."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")


def _iso(ms: int) -> str:
    """Epoch milliseconds as an ISO-8601 UTC timestamp (the form backfill ranges take)."""
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc).isoformat()


def _window_in_range(col: str, start_ms: int | None, end_ms: int | None):
    ms = F.unix_millis(F.col(col))
    cond = F.lit(True)
    if start_ms is not None:
        cond = cond & (ms >= start_ms)
    if end_ms is not None:
        cond = cond & (ms < end_ms)
    return cond


def _date_in_range(start_ms: int | None, end_ms: int | None):
    """The partition filter that belongs to ``_window_in_range``: readers skip all other dates."""
    cond = F.lit(True)
    for ms, side in ((start_ms, "__ge__"), (end_ms, "__le__")):
        if ms is not None:
            cond = cond & getattr(F.col("window_date"), side)(F.lit(datetime.fromtimestamp(ms / 1000, tz=timezone.utc).date()))
    return cond


def _overwrite_dates(spark: SparkSession, path: str, rows: DataFrame, dates: Iterable[date]) -> None:
    """Replace the table's partitions of the given dates by ``rows``, which may have been read from them.

    The rows are materialised by ``checkpoint()`` first, cutting the lineage to the files being replaced.
    """
    _ensure_checkpoint_dir(spark)
    rows = rows.checkpoint()
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window_date").save(path)
    # a date without any row left gets no file above, so its old files are replaced here
    filled = {r["window_date"] for r in rows.select("window_date").distinct().collect()}
    for day in sorted(set(dates) - filled):
        rows.drop("window_date").limit(0).write.mode("overwrite").save(f"{path}/window_date={day}")


def _table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where no folder or no data file is yet; other errors are raised."""
    try:
        return spark.read.load(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def backfill(
    spark: SparkSession,
    silver: DataFrame,
    gold: dict[str, str],
    range_start: str | datetime | None = None,
    range_end: str | datetime | None = None,
    cfg: PipelineConfig = DEFAULT,
) -> DataFrame:
    """Recompute quality and feature windows whose start lies in ``[range_start, range_end)``
    from every silver row (late ones included) and replace exactly those windows in gold.

    Only the dates the range touches are read and rewritten (dynamic partition overwrite); rows of
    those dates outside the range are carried over unchanged. Running it twice leaves the same tables.
    Returns the new quality rows.
    """
    start_ms, end_ms = _ms(range_start), _ms(range_end)
    rows = silver
    t = F.col(cfg.time_ms)
    if start_ms is not None:
        rows = rows.filter(t >= start_ms - cfg.sample_window_ms)
    if end_ms is not None:
        rows = rows.filter(t < end_ms + cfg.sample_window_ms)
    fresh = {
        "qc_windowed": quality_windows(rows, cfg),
        "features": feature_windows(rows, cfg),
    }
    for name, recomputed in fresh.items():
        path = gold[name]
        recomputed = recomputed.filter(_window_in_range("window_start", start_ms, end_ms))
        if start_ms is None and end_ms is None:
            write_gold(recomputed, path, "overwrite")
            continue
        new = recomputed.withColumn("window_date", utc_date("window_start"))
        old = _table_or_none(spark, path)
        replaced: list[date] = []  # dates with old windows in the range
        if old is not None:
            old = old.filter(_date_in_range(start_ms, end_ms))
            in_range = _window_in_range("window_start", start_ms, end_ms)
            stale = old.filter(in_range).select("window_date").distinct()
            replaced = [r["window_date"] for r in stale.collect()]  # at most one row per day
            dates = new.select("window_date").unionByName(stale).distinct()
            kept = old.join(F.broadcast(dates), "window_date", "left_semi").filter(~in_range)
            new = new.unionByName(kept.select(*new.columns))
        _overwrite_dates(spark, path, new, replaced)
    return spark.read.load(gold["qc_windowed"]).filter(
        _date_in_range(start_ms, end_ms) & _window_in_range("window_start", start_ms, end_ms)
    ).drop("window_date")


def repair_late_windows(
    spark: SparkSession,
    silver: DataFrame,
    gold: dict[str, str],
    arrived_from: datetime | None = None,
    arrived_until: datetime | None = None,
    cfg: PipelineConfig = DEFAULT,
) -> DataFrame:
    """Recompute only the windows that late samples belong to, and leave all others as they are.

    A stream drops samples that arrive after their window is final. This finds the windows of such samples that
    arrived in ``[arrived_from, arrived_until)``, recomputes them from every silver row, and replaces them in gold.
    Dates without any such window keep their files. Running it again changes nothing. Returns the
    windows touched: ``flight_id``, ``window_start`` and ``window_date``.
    """
    late = late_rows(silver, cfg).where("is_late")
    if arrived_from is not None:
        late = late.where(F.col("arrived_at") >= F.lit(arrived_from))
    if arrived_until is not None:
        late = late.where(F.col("arrived_at") < F.lit(arrived_until))
    _ensure_checkpoint_dir(spark)
    start = F.timestamp_millis("_window_start_ms")
    touched = late.select(F.col(cfg.key).alias("flight_id"), start.alias("window_start")).distinct()
    touched = touched.withColumn("window_date", utc_date("window_start")).checkpoint()
    first, last = touched.agg(F.min(F.unix_millis("window_start")), F.max(F.unix_millis("window_start"))).first()
    if first is None:
        return touched
    dates = [r["window_date"] for r in touched.select("window_date").distinct().collect()]  # one row per day

    def of_touched(rows: DataFrame, flight: str, window_start, how: str) -> DataFrame:
        own = touched.select(F.col("flight_id").alias("_flight"), F.col("window_start").alias("_start"))
        return rows.join(own, rows[flight].eqNullSafe(F.col("_flight")) & (window_start == F.col("_start")), how)

    t = F.col(cfg.time_ms)
    near = silver.where((t >= first) & (t < last + cfg.sample_window_ms))
    rows = of_touched(near, cfg.key, F.timestamp_millis(t - F.pmod(t, F.lit(cfg.sample_window_ms))), "left_semi")
    for name, windows in (("qc_windowed", quality_windows(rows, cfg)), ("features", feature_windows(rows, cfg))):
        new = windows.withColumn("window_date", utc_date("window_start"))
        old = _table_or_none(spark, gold[name])
        if old is not None:
            old = old.where(F.col("window_date").isin(dates))
            new = new.unionByName(of_touched(old, "flight_id", F.col("window_start"), "left_anti").select(*new.columns))
        _overwrite_dates(spark, gold[name], new, dates)
    return touched


def batch_backfill_range(
    spark: SparkSession,
    base: str,
    range_start: str | datetime | None = None,
    range_end: str | datetime | None = None,
) -> DataFrame:
    """Gold as the live stream leaves it (samples arriving after their window was final are
    missing), then a backfill of the range from all samples; returns the range's windows."""
    run = new_run_dir(spark, "batch_backfill_range")
    samples = load(spark, base, SAMPLES)
    on_time = late_rows(samples).filter(~F.col("is_late")).drop("_window_start_ms", "is_late")
    gold = {"qc_windowed": f"{run}/gold/qc_windowed", "features": f"{run}/gold/features"}
    write_gold(quality_windows(on_time), gold["qc_windowed"])
    write_gold(feature_windows(on_time), gold["features"])
    return backfill(spark, samples, gold, range_start, range_end)


# ---------------------------------------------------------------- job graph


def run_job_graph(spark: SparkSession, silver_path: str, root: str, cfg: PipelineConfig = DEFAULT) -> dict[str, str]:
    """The scheduled graph: quality scoring, then features and correlation, then backfill
    and compaction - each step starts only after the previous one succeeded (an exception
    stops the graph). Returns the folders of the compacted gold tables."""
    silver = spark.read.load(silver_path)
    gold = {"qc_windowed": f"{root}/gold/qc_windowed", "features": f"{root}/gold/features"}
    # step 1: quality scoring and the 10-minute summary
    write_gold(quality_windows(silver, cfg), gold["qc_windowed"])
    qc = spark.read.load(gold["qc_windowed"]).drop("window_date")
    gold["qc_flight_summary"] = f"{root}/gold/qc_flight_summary"
    quality_summary(qc, cfg).write.mode("overwrite").save(gold["qc_flight_summary"])
    # step 2: features and the correlation refresh
    write_gold(feature_windows(silver, cfg), gold["features"])
    feats = spark.read.load(gold["features"]).drop("window_date")
    gold["emi_perf_corr"] = f"{root}/gold/emi_perf_corr"
    emi_correlation(feats).write.mode("overwrite").save(gold["emi_perf_corr"])
    # step 3: backfill of all closed windows from every row, then compaction
    backfill(spark, silver, gold, cfg=cfg)
    tables = {k: gold[k] for k in ("qc_windowed", "features", "qc_flight_summary")}
    return compact_layers(spark, tables, f"{root}/compacted")


def quality_features_compaction_graph(spark: SparkSession, base: str) -> DataFrame:
    """Run the job graph over silver built from the sample table; returns the compacted
    gold quality windows."""
    run = new_run_dir(spark, "quality_features_compaction_graph")
    silver_path = f"{run}/silver"
    refine_to_silver(load(spark, base, SAMPLES)).write.save(silver_path)
    out = run_job_graph(spark, silver_path, run)
    return spark.read.load(out["qc_windowed"]).drop("window_date")
