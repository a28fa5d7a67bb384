"""Jobs that keep state: reruns and restarts must neither lose nor repeat
rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adpulse.functions.text import file_day
from adpulse.operators import aggregates as agg
from adpulse.plans import line_jobs, partials
from adpulse.schemas import AD_LOG, AD_LOG_LINES
from adpulse.sinks.versions import KEPT_VERSIONS, VersionedTable, read_version
from adpulse.sources import log_lines
from adpulse.sources.tables import read_table
from adpulse.streaming import log_streams


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ingest_rerun_replaces_rows(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "ad_log_lines")
    table, quarantine = os.path.join(scratch, "log"), os.path.join(scratch, "bad")
    line_jobs.ingest_lines(lines, table, quarantine)
    line_jobs.ingest_lines(lines, table, quarantine)
    one_file = lines.select("log_file").first()[0]
    line_jobs.ingest_lines(lines.where(F.col("log_file") == one_file), table, quarantine)
    loaded = line_jobs.read_ingested(spark, table)
    assert _rows(loaded) == _rows(log_lines.parse_log_lines(lines))
    bad = line_jobs.read_quarantine(spark, table, quarantine)
    assert bad.count() == log_lines.malformed_lines(lines).count()
    assert set(bad.columns) >= {"log_file", "line_no", "value", "reason"}


def test_upsert_batches_in_any_repetition(spark, odd_dir, scratch):
    log = read_table(spark, odd_dir, "ad_log")
    table = os.path.join(scratch, "daily")
    days = sorted(r[0] for r in log.select(file_day("log_file")).distinct().collect())
    for day in days:
        partials.apply_log_batch(log.where(file_day("log_file") == day), table)
    partials.apply_log_batch(log.where(file_day("log_file") == days[0]), table)
    assert _rows(partials.read_daily_table(spark, table)) == _rows(agg.daily_metrics(log))


def _stage(spark, df, folder, key, days):
    for day in days:
        df.where(file_day(key) == day).coalesce(1).write.mode("append").parquet(folder)


def test_stream_restart_counts_once(spark, odd_dir, scratch):
    log = read_table(spark, odd_dir, "ad_log")
    src, run = os.path.join(scratch, "src"), os.path.join(scratch, "run")
    days = sorted(r[0] for r in log.select(file_day("log_file")).distinct().collect())
    _stage(spark, log, src, "log_file", days[:3])
    events = log_streams.file_stream(spark, src, AD_LOG, max_files_per_trigger=1)
    log_streams.start_daily_metrics(events, f"{run}/daily", f"{run}/cp-daily").awaitTermination()
    log_streams.start_area_report(events, f"{run}/area", f"{run}/cp-area").awaitTermination()
    _stage(spark, log, src, "log_file", days[3:])
    for _ in range(2):
        events = log_streams.file_stream(spark, src, AD_LOG, max_files_per_trigger=2)
        log_streams.start_daily_metrics(events, f"{run}/daily", f"{run}/cp-daily").awaitTermination()
        log_streams.start_terminal_report(events, f"{run}/terminal", f"{run}/cp-terminal").awaitTermination()
        log_streams.start_area_report(events, f"{run}/area", f"{run}/cp-area").awaitTermination()
    assert _rows(read_version(spark, f"{run}/daily").select("date", "pv", "click", "click_rate")) == _rows(agg.daily_metrics(log))
    assert _rows(read_version(spark, f"{run}/terminal")) == _rows(agg.terminal_report(log))
    expected_area = agg.activity(log, ("date", "area_id")).select("date", "area_id", "pv", "click", "user_count")
    assert _rows(log_streams.read_area_report(spark, f"{run}/area")) == _rows(expected_area)


def test_line_streams_write_each_line_once(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "ad_log_lines")
    src, run = os.path.join(scratch, "src"), os.path.join(scratch, "run")
    days = sorted(r[0] for r in lines.select(file_day("log_file")).distinct().collect())
    for staged in (days[:2], days[2:]):
        _stage(spark, lines, src, "log_file", staged)
        stream = log_streams.file_stream(spark, src, AD_LOG_LINES, max_files_per_trigger=1)
        log_streams.start_log_ingest(stream, f"{run}/log", f"{run}/bad", f"{run}/cp-log").awaitTermination()
        log_streams.start_advertiser_detail(stream, f"{run}/detail", f"{run}/cp-detail", "larkspur").awaitTermination()
    assert _rows(log_streams.read_ingested_stream(spark, f"{run}/log")) == _rows(log_lines.parse_log_lines(lines))
    kept = spark.read.parquet(f"{run}/detail/rows").select("log_file", "line_no", "value")
    assert _rows(kept) == _rows(log_lines.advertiser_lines(lines, "larkspur"))
    text = spark.read.text(f"{run}/detail/lines")
    assert text.count() == kept.count()


def test_failed_batch_leaves_table_unchanged(spark, odd_dir, scratch):
    log = read_table(spark, odd_dir, "ad_log")
    table = os.path.join(scratch, "daily")
    days = sorted(r[0] for r in log.select(file_day("log_file")).distinct().collect())
    first = log.where(file_day("log_file") == days[0])
    partials.apply_log_batch(first, table)
    before = _rows(partials.read_daily_table(spark, table))
    # A batch that fails while it is written, as a lost job would.
    broken = log.where(file_day("log_file") == days[1]).withColumn(
        "date", F.when(F.col("id") == F.col("id"), F.raise_error(F.lit("write interrupted"))).cast("string")
    )
    try:
        partials.apply_log_batch(broken, table)
    except Exception:
        pass
    assert _rows(partials.read_daily_table(spark, table)) == before
    for day in days:
        partials.apply_log_batch(log.where(file_day("log_file") == day), table)
    assert _rows(partials.read_daily_table(spark, table)) == _rows(agg.daily_metrics(log))


def test_stream_stopped_mid_way_resumes(spark, odd_dir, scratch):
    import time

    log = read_table(spark, odd_dir, "ad_log")
    src, run = os.path.join(scratch, "src"), os.path.join(scratch, "run")
    days = sorted(r[0] for r in log.select(file_day("log_file")).distinct().collect())
    _stage(spark, log, src, "log_file", days)
    events = log_streams.file_stream(spark, src, AD_LOG, max_files_per_trigger=1)
    query = log_streams.start_daily_metrics(events, f"{run}/daily", f"{run}/cp")
    deadline = time.time() + 120
    while (query.lastProgress is None or query.lastProgress["batchId"] < 0) and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    events = log_streams.file_stream(spark, src, AD_LOG, max_files_per_trigger=3)
    log_streams.start_daily_metrics(events, f"{run}/daily", f"{run}/cp").awaitTermination()
    result = read_version(spark, f"{run}/daily").select("date", "pv", "click", "click_rate")
    assert _rows(result) == _rows(agg.daily_metrics(log))


def test_corrected_file_replaces_all_of_its_rows(spark, scratch):
    """A line moves to another day, another becomes well-formed (made-up lines)."""
    table, bad = os.path.join(scratch, "log"), os.path.join(scratch, "bad")
    line = "1\ta\t5\t1\t100\t1.1\t1\td\t{}"
    first = [("f", 1, line.format("20190101")), ("f", 2, "short"), ("g", 1, line.format("20190101"))]
    line_jobs.ingest_lines(spark.createDataFrame(first, "log_file string, line_no long, value string"), table, bad)
    second = [("f", 1, line.format("20190102")), ("f", 2, line.format("") + "\tx")]
    corrected = spark.createDataFrame(second, "log_file string, line_no long, value string")
    line_jobs.ingest_lines(corrected, table, bad)
    loaded = line_jobs.read_ingested(spark, table)
    assert sorted(map(tuple, loaded.select("log_file", "line_no", "date").collect())) == [
        ("f", 1, "20190102"), ("f", 2, ""), ("g", 1, "20190101"),
    ]
    assert line_jobs.read_quarantine(spark, table, bad).count() == 0


def test_file_day_without_typed_rows_loses_its_counts(spark, odd_dir, scratch):
    log = read_table(spark, odd_dir, "ad_log")
    day = log.select(file_day("log_file").alias("d")).first()[0]
    batch = log.where(file_day("log_file") == day)
    partials.apply_log_batch(batch, os.path.join(scratch, "daily"))
    partials.apply_log_batch(batch.withColumn("view_type", F.lit(None).cast("int")), os.path.join(scratch, "daily"))
    assert partials.read_daily_table(spark, os.path.join(scratch, "daily")).count() == 0


def test_streams_read_folder_tables_and_resume(spark, odd_dir, scratch):
    data, run = os.path.join(scratch, "data"), os.path.join(scratch, "run")
    lines, log = read_table(spark, odd_dir, "ad_log_lines"), read_table(spark, odd_dir, "ad_log")
    lines.repartition(3).write.parquet(f"{data}/ad_log_lines.parquet")
    log.repartition(3).write.parquet(f"{data}/ad_log.parquet")
    assert _rows(log_streams.daily_metrics_stream(spark, data, run=f"{run}/daily")) == _rows(agg.daily_metrics(log))
    assert log_streams.advertiser_detail_stream(spark, data, advertiser="nobody").count() == 0
    first = log_streams.ad_log_ingest_stream(spark, data, run=f"{run}/log").count()
    lines.limit(0).union(lines.where("line_no = 1")).write.mode("append").parquet(f"{data}/ad_log_lines.parquet")
    more = log_lines.parse_log_lines(lines.where("line_no = 1")).count()
    assert log_streams.ad_log_ingest_stream(spark, data, run=f"{run}/log").count() == first + more


def test_readers_find_a_whole_table_during_every_batch(spark, odd_dir, scratch):
    log = read_table(spark, odd_dir, "ad_log")
    src, run = os.path.join(scratch, "src"), os.path.join(scratch, "run")
    days = sorted(r[0] for r in log.select(file_day("log_file")).distinct().collect())
    _stage(spark, log, src, "log_file", days)
    events = log_streams.file_stream(spark, src, AD_LOG, max_files_per_trigger=1)
    query = log_streams.start_daily_metrics(events, f"{run}/daily", f"{run}/cp")
    table, reads = VersionedTable(spark, f"{run}/daily"), []
    while query.isActive:
        if table.current():
            reads.append(table.read().agg(F.sum("pv")).first()[0])
    query.awaitTermination()
    assert len(reads) > 3 and None not in reads and reads == sorted(reads)
    left = [name for name in os.listdir(f"{run}/daily") if name.endswith(".complete")]
    assert len(left) == KEPT_VERSIONS < len(days)


def test_replayed_area_batch_counts_once(spark, odd_dir, scratch):
    """A batch that stopped after storing its devices, and one replayed after
    it was published."""
    log = read_table(spark, odd_dir, "ad_log").select("date", "area_id", "device_id", "view_type")
    report = VersionedTable(spark, os.path.join(scratch, "area"))
    first, second = log.filter("date < '20190104'"), log.filter("date >= '20190103'")
    log_streams._merge_area_batch(report, first, 0)
    publish, report.publish = report.publish, lambda *args: (_ for _ in ()).throw(OSError("stopped"))
    with pytest.raises(OSError):
        log_streams._merge_area_batch(report, second, 1)
    report.publish = publish
    for _ in range(2):
        log_streams._merge_area_batch(report, second, 1)
    expected = agg.activity(first.union(second), ("date", "area_id"))
    assert _rows(log_streams.read_area_report(spark, report.path)) == _rows(expected)


def test_daily_table_is_a_plain_one(spark, odd_dir, scratch):
    log = read_table(spark, odd_dir, "ad_log")
    partials.apply_log_batch(log, os.path.join(scratch, "daily"))
    folder = VersionedTable(spark, os.path.join(scratch, "daily")).folder("daily")
    assert _rows(spark.read.parquet(folder)) == _rows(agg.daily_metrics(log))
    with pytest.raises(FileNotFoundError):
        read_version(spark, os.path.join(scratch, "nothing"))
