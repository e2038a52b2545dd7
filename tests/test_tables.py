"""Compaction keeps rows, backfill replaces exactly its range and is repeatable, the catalog
publishes the gold tables and views."""

import os
import tempfile

from pyspark.sql import functions as F

from skytrace.operators.windows import quality_windows
from skytrace.plans import tables
from skytrace.plans.ingest import refine_to_silver
from skytrace.plans.layout import SAMPLES, load, table_path
from tests.compare import spark_rows


def _multiset(df, digits=None):
    cols, rows = spark_rows(df.select(*sorted(df.columns)))
    if digits is not None:
        rows = [tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in rows]
    return sorted(map(repr, rows))


def test_compaction_keeps_rows_and_clusters(spark, odd):
    dst = os.path.join(tempfile.mkdtemp(), "bronze")
    tables.compact(spark, table_path(odd, SAMPLES), dst, rows_per_file=4000)
    src = load(spark, odd, SAMPLES)
    out = spark.read.parquet(dst)
    assert _multiset(out) == _multiset(src)
    # each file holds a contiguous key range: no flight appears in more files than needed
    per_file = out.groupBy(F.input_file_name().alias("f")).agg(F.min("flight_id").alias("lo"), F.max("flight_id").alias("hi"))
    ranges = sorted((r.lo or "", r.hi or "") for r in per_file.collect())
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2


def test_backfill_replaces_range_only_and_is_repeatable(spark, sf001):
    samples = load(spark, sf001, SAMPLES)
    work = tempfile.mkdtemp()
    gold = {"qc_windowed": f"{work}/qc", "features": f"{work}/features"}
    # gold as a stream leaves it when it finalised windows before their last rows came
    stale = samples.filter(F.col("arrived_at") < F.expr("timestamp_millis(timestamp) + INTERVAL 1 SECOND"))
    tables.write_gold(quality_windows(stale), gold["qc_windowed"])
    tables.write_gold(quality_windows(stale).select("window_start", "window_end", "flight_id"), gold["features"])
    before = spark.read.parquet(gold["qc_windowed"]).drop("window_date").cache()
    lo = samples.agg(F.min("timestamp")).first()[0]
    start, end = f"{tables._iso(lo + 3_600_000)}", f"{tables._iso(lo + 5 * 3_600_000)}"
    first = tables.backfill(spark, samples, {**gold, "features": f"{work}/f2"}, start, end)
    in_range = F.unix_millis("window_start").between(lo + 3_600_000, lo + 5 * 3_600_000 - 1)
    expect = quality_windows(samples).filter(in_range)
    assert _multiset(first) == _multiset(expect)
    # only the range's dates are read
    assert "PartitionFilters: [isnotnull(window_date" in first._jdf.queryExecution().executedPlan().toString()
    after = spark.read.parquet(gold["qc_windowed"]).drop("window_date")
    assert _multiset(after.filter(~in_range)) == _multiset(before.filter(~in_range))
    again = tables.backfill(spark, samples, {**gold, "features": f"{work}/f2"}, start, end)
    assert _multiset(again) == _multiset(first)
    assert _multiset(spark.read.parquet(gold["qc_windowed"]).drop("window_date")) == _multiset(after)


def test_register_catalog_views(spark, sf0001):
    work = tempfile.mkdtemp()
    silver = f"{work}/silver"
    refine_to_silver(load(spark, sf0001, SAMPLES)).write.parquet(silver)
    lake = tables.build_gold(spark, spark.read.parquet(silver), work)
    lake["silver"] = silver
    tables.register_catalog(spark, lake)
    tables.register_catalog(spark, lake)  # idempotent
    names = {t.name for t in spark.catalog.listTables("flight")}
    assert {"qc_windowed", "features", "qc_flight_summary", "flight_summary", "emi_vs_jitter", "qc_trends"} <= names
    n_flights = spark.table("flight.qc_windowed").select("flight_id").distinct().count()
    assert spark.table("flight.flight_summary").count() == n_flights
    assert spark.table("qc_rules").count() == spark.table("flight.qc_windowed").count()


def test_compact_layers_skips_stream_sinks_and_keeps_partitions(spark, sf0001):
    from skytrace.schema import gateway_sample_schema
    from skytrace.sources.readers import stream_files
    from skytrace.streaming.jobs import AVAILABLE_NOW, start_quality
    from skytrace.streaming.sinks import drain

    work = tempfile.mkdtemp()
    samples = load(spark, sf0001, SAMPLES)
    batch_gold = f"{work}/gold_batch"
    tables.write_gold(quality_windows(samples), batch_gold)
    stream_gold = f"{work}/gold_stream"
    stream = stream_files(spark, f"{sf0001}/{SAMPLES}.parquet*", gateway_sample_schema())
    drain(start_quality(stream, stream_gold, f"{work}/chk", AVAILABLE_NOW))
    assert tables.is_stream_sink(spark, stream_gold) and not tables.is_stream_sink(spark, batch_gold)
    moved = tables.compact_layers(spark, {"qc_windowed": batch_gold, "features": stream_gold}, f"{work}/out")
    assert set(moved) == {"qc_windowed"}
    out = spark.read.parquet(moved["qc_windowed"])
    assert "window_date" in out.columns
    assert _multiset(out) == _multiset(spark.read.parquet(batch_gold))
    assert any(d.startswith("window_date=") for d in os.listdir(moved["qc_windowed"]))

    ended = tables.compact_layers(spark, {"features": stream_gold}, f"{work}/ended", ended_streams={stream_gold})
    assert _multiset(spark.read.parquet(ended["features"])) == _multiset(spark.read.parquet(stream_gold))


def test_layer_tables_follow_the_default_format(spark, sf0001):
    from skytrace.plans.streams import kafka_to_bronze

    want = spark.read.load(f"{sf0001}/{SAMPLES}.parquet").select("flight_id").distinct().count()
    spark.conf.set("spark.sql.sources.default", "orc")
    try:
        work = tempfile.mkdtemp()
        samples = load(spark, sf0001, SAMPLES)
        lake = tables.build_gold(spark, samples, work)
        tables.register_catalog(spark, lake, "flight_orc")
        assert spark.table("flight_orc.flight_summary").count() == want
        tables.backfill(spark, samples, lake, "2026-03-02T10:00:00Z", "2026-03-02T11:00:00Z")
        assert spark.read.orc(lake["qc_windowed"]).count() == quality_windows(samples).count()
        assert kafka_to_bronze(spark, sf0001).inputFiles()[0].endswith(".orc")
    finally:
        spark.conf.unset("spark.sql.sources.default")


def test_window_date_does_not_follow_session_zone(spark, sf0001):
    from skytrace.functions.columns import utc_date

    df = spark.createDataFrame([(1_772_495_999_950,)], "ms long").select(F.timestamp_millis("ms").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        local = df.select(utc_date("t").cast("string").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert local == "2026-03-02"


def test_compaction_splits_a_mass_of_copies(spark):
    from tests.helpers import T0, sample, samples_df

    work = tempfile.mkdtemp()
    rows = [sample(T0, 1)] * 400 + [sample(T0 + i, i) for i in range(2, 40)]
    samples_df(spark, rows).repartition(4).write.parquet(f"{work}/src")
    tables.compact(spark, f"{work}/src", f"{work}/dst", rows_per_file=100)
    out = spark.read.parquet(f"{work}/dst")
    per_file = out.filter(F.col("seq") == 1).groupBy(F.input_file_name()).count().collect()
    assert len(per_file) >= 3 and sum(r["count"] for r in per_file) == 400
    assert out.count() == len(rows)


def test_job_graph_output_equals_scored_windows(spark, sf0001):
    work = tempfile.mkdtemp()
    silver = f"{work}/silver"
    refine_to_silver(load(spark, sf0001, SAMPLES)).write.parquet(silver)
    out = tables.run_job_graph(spark, silver, work)
    assert set(out) == {"qc_windowed", "features", "qc_flight_summary"}
    got = spark.read.parquet(out["qc_windowed"]).drop("window_date")
    # sums may add up in another order once silver is read back from files
    assert _multiset(got, 9) == _multiset(quality_windows(load(spark, sf0001, SAMPLES)), 9)
    corr = spark.read.parquet(f"{work}/gold/emi_perf_corr")
    assert corr.count() == got.select("flight_id").distinct().count()


def _gold_files(spark, path):
    rows = spark.read.load(path).select("window_date", "_metadata.file_path", "_metadata.file_modification_time").distinct()
    return {(str(r[0]), r[1], r[2]) for r in rows.collect()}


def test_only_windows_with_late_samples_are_repaired(spark):
    from skytrace.operators.arrival import late_rows
    from skytrace.operators.windows import feature_windows
    from tests.helpers import T0, sample, samples_df

    day, work = 86_400_000, tempfile.mkdtemp()
    rows = [sample(T0 + d * day + 40 * i, 1000 * d + i, flight="AB"[i % 2]) for d in range(3) for i in range(300)]
    late = [sample(T0 + day + 2000 + 30 * i, 5000 + i, flight=f, arrived_ms=T0 + day + 9000) for i in range(5) for f in ("A", "NEW", None)]
    samples = samples_df(spark, rows + late)
    seen = late_rows(samples).where("not is_late")
    gold = {"qc_windowed": f"{work}/qc", "features": f"{work}/features"}
    tables.write_gold(quality_windows(seen), gold["qc_windowed"])
    tables.write_gold(feature_windows(seen), gold["features"])
    before = _gold_files(spark, gold["qc_windowed"])
    touched = tables.repair_late_windows(spark, samples, gold)
    assert {r.flight_id for r in touched.collect()} == {"A", "NEW", None} and touched.count() == 6
    assert _multiset(spark.read.load(gold["qc_windowed"]).drop("window_date"), 9) == _multiset(quality_windows(samples), 9)
    assert _multiset(spark.read.load(gold["features"]).drop("window_date"), 9) == _multiset(feature_windows(samples), 9)
    after = _gold_files(spark, gold["qc_windowed"])
    assert {f for f in before if f[0] != "2026-03-03"} == {f for f in after if f[0] != "2026-03-03"}
    assert not before & {f for f in after if f[0] == "2026-03-03"}
    from datetime import datetime, timezone

    nothing = tables.repair_late_windows(spark, samples, gold, arrived_from=datetime(2027, 1, 1, tzinfo=timezone.utc))
    assert nothing.count() == 0 and _gold_files(spark, gold["qc_windowed"]) == after


def test_compaction_rewrites_fragmented_dates_only(spark):
    from tests.helpers import T0, sample, samples_df

    path = f"{tempfile.mkdtemp()}/qc"
    windows = quality_windows(samples_df(spark, [sample(T0 + d * 86_400_000 + 100 * i, i, flight="ABC"[i % 3]) for d in range(2) for i in range(90)]))
    tables.write_gold(windows.repartition(6), path)
    assert [str(d) for d in tables.compact_dates(spark, path, rows_per_file=50)] == ["2026-03-02", "2026-03-03"]
    assert _multiset(spark.read.load(path).drop("window_date")) == _multiset(windows)
    files = _gold_files(spark, path)
    assert len(files) == 4
    assert tables.compact_dates(spark, path, rows_per_file=50) == [] and _gold_files(spark, path) == files
    more = quality_windows(samples_df(spark, [sample(T0 + 86_400_000 + 50_000, 999)]))
    tables.write_gold(more, path, mode="append")
    assert [str(d) for d in tables.compact_dates(spark, path, rows_per_file=50)] == ["2026-03-03"]
    assert {f for f in files if f[0] == "2026-03-02"} <= _gold_files(spark, path)
    assert _multiset(spark.read.load(path).drop("window_date")) == _multiset(windows.unionAll(more))
