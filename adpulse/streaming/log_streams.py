"""Continuously maintained log reports and loads.

The jobs at the end run until they have caught up. Given the ``run`` folder
of an earlier call, they go on from where it stopped and read new files only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from adpulse.operators import aggregates as agg
from adpulse.plans.log_reports import DEFAULT_ADVERTISER
from adpulse.schemas import AD_LOG, AD_LOG_LINES, INGESTED_LOG, LOG_FIELDS
from adpulse.session import work_dir
from adpulse.sinks.tables import replace_partitions
from adpulse.sinks.versions import VersionedTable, publish_batches, read_version
from adpulse.sources import log_lines
from adpulse.sources.tables import with_empty_date


MAX_FILES_PER_BATCH = 1000


def file_stream(
    spark: SparkSession,
    folder: str,
    schema,
    file_glob: str | None = None,
    max_files_per_trigger: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with a fixed schema.

    ``file_glob`` picks files by name; ``max_files_per_trigger`` bounds the
    size of each micro-batch, so a first run works through a backlog in steps.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def _start(
    df: DataFrame,
    mode: str,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    until_caught_up: bool,
) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    return writer.start()


def _batch_partitions(path: str, partition_by: list[str], fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by, "batch_id")
            .format(fmt)
            .save(path)
        )

    return write


def start_daily_metrics(events: DataFrame, table: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the daily metrics of every event seen so far.

    Per-day impressions and clicks are the query's state; each micro-batch
    publishes a new version of the table with rates from the totals, so rows
    arriving late still update their own day. Read it with
    :func:`adpulse.sinks.versions.read_version`, at any time.
    """
    counts = agg.metric_counts(events, "date")
    return _start(counts, "complete", publish_batches(events.sparkSession, table, agg.with_click_rate), checkpoint, until_caught_up)


def start_terminal_report(events: DataFrame, table: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the terminal report (four rows) of every event
    seen so far; the state is one row of counts. Read it with
    :func:`adpulse.sinks.versions.read_version`."""
    counts = agg.terminal_counts(events)
    return _start(counts, "complete", publish_batches(events.sparkSession, table, agg.terminal_rows), checkpoint, until_caught_up)


DEVICES = StructType([StructField(c, StringType()) for c in ("date", "area_id", "device_id")] + [StructField("batch_id", LongType())])


def _merge_area_batch(report: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Add a batch to the area report, once, however often it is replayed.

    Devices new to their day and area are stored under the batch's id. Only
    stored devices of the days in the batch are read.
    """
    if report.number() >= batch_id:
        return
    spark, path = batch.sparkSession, f"{report.path}/devices"
    batch = batch.persist()
    days = [day for (day,) in batch.select("date").distinct().collect()]
    stored = lambda: with_empty_date(spark.read.schema(DEVICES).parquet(path)).filter(F.col("date").isin(days))
    new = batch.select("date", "area_id", "device_id").distinct()
    if report.number() >= 0:
        new = new.join(stored().filter(F.col("batch_id") < batch_id), ["date", "area_id", "device_id"], "left_anti")
    replace_partitions(new.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["date", "batch_id"])

    none = F.lit(0).cast("bigint")
    devices = stored().filter(F.col("batch_id") == batch_id).groupBy("date", "area_id").agg(F.count(F.lit(1)).alias("user_count"))
    parts = batch.groupBy("date", "area_id").agg(agg.impressions(), agg.clicks()).withColumn("user_count", none)
    parts = parts.union(devices.select("date", "area_id", none, none, "user_count"))
    if report.number() >= 0:
        parts = parts.union(report.read().select(*parts.columns))
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("pv", "click", "user_count")]
    report.publish({"table": parts.groupBy("date", "area_id").agg(*sums)}, batch_id)
    batch.unpersist()


def start_area_report(events: DataFrame, table: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Keep per-day, per-area impressions, clicks and distinct devices in one
    table, current after each micro-batch.

    The devices of each day and area are stored beside the table, so a device
    seen in several batches counts once and the query itself keeps no state.
    A table belongs to one ``checkpoint``. Read it with
    :func:`read_area_report`.
    """
    report = VersionedTable(events.sparkSession, table)
    columns = events.select("date", "area_id", "device_id", "view_type")
    return _start(columns, "append", lambda batch, i: _merge_area_batch(report, batch, i), checkpoint, until_caught_up)


def read_area_report(spark: SparkSession, table: str) -> DataFrame:
    """The area report kept by :func:`start_area_report`."""
    return read_version(spark, table)


def start_log_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Parse raw log lines as they arrive into the typed log table at
    ``table`` (partitioned by event day) and their malformed lines into
    ``quarantine``.

    Each micro-batch is written under its batch id, so a batch replayed
    after a restart replaces its own rows and every line lands once.
    """
    write_rows = _batch_partitions(table, ["date"])
    write_bad = _batch_partitions(quarantine, [])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_rows(log_lines.parse_log_lines(batch), batch_id)
        write_bad(log_lines.malformed_lines(batch), batch_id)

    return _start(lines, "append", on_batch, checkpoint, until_caught_up)


def read_ingested_stream(spark: SparkSession, table: str) -> DataFrame:
    """The typed log rows written by :func:`start_log_ingest`."""
    schema = StructType(INGESTED_LOG.fields + [StructField("batch_id", LongType())])
    return with_empty_date(spark.read.schema(schema).parquet(table)).select("log_file", "line_no", *LOG_FIELDS)


def start_advertiser_detail(
    lines: DataFrame, out: str, checkpoint: str, advertiser: str = DEFAULT_ADVERTISER, until_caught_up: bool = True
) -> StreamingQuery:
    """Extract one advertiser's well-formed lines as they arrive.

    Kept lines are appended verbatim as text under ``<out>/lines`` and, with
    their file and line number, as rows under ``<out>/rows``; both are
    written per batch id, so each line lands once across restarts.
    """
    kept = log_lines.advertiser_lines(lines, advertiser)
    write_text = _batch_partitions(f"{out}/lines", [], fmt="text")
    write_rows = _batch_partitions(f"{out}/rows", [])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_text(batch.select("value"), batch_id)
        write_rows(batch, batch_id)

    return _start(kept, "append", on_batch, checkpoint, until_caught_up)


def _run_dir(spark: SparkSession, name: str, run: str | None) -> str:
    """The folder of a stream's checkpoint and results: ``run``, where an
    earlier call stopped, or a new one."""
    return run or work_dir(spark, f"{name}-{uuid.uuid4().hex}")


def _table_stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """A table of a data folder as a stream, whether it is one file or a
    folder of part files. The path is a pattern, which matches either."""
    return file_stream(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]", schema)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table_stream(spark, data_dir, "ad_log", AD_LOG)


def _raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table_stream(spark, data_dir, "ad_log_lines", AD_LOG_LINES)


def daily_metrics_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Stream the log of a data folder into a daily metrics table until it
    has caught up, and return the table."""
    run = _run_dir(spark, "daily-metrics-stream", run)
    start_daily_metrics(_events(spark, data_dir), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return read_version(spark, f"{run}/table").select("date", "pv", "click", "click_rate")


def terminal_report_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Stream the log into a terminal report until caught up; return it."""
    run = _run_dir(spark, "terminal-report-stream", run)
    start_terminal_report(_events(spark, data_dir), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return read_version(spark, f"{run}/table")


def area_report_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Stream the log into a per-day, per-area report until caught up."""
    run = _run_dir(spark, "area-report-stream", run)
    start_area_report(_events(spark, data_dir), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return read_area_report(spark, f"{run}/table")


def ad_log_ingest_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Stream raw log lines into the typed log table until caught up."""
    run = _run_dir(spark, "ad-log-ingest-stream", run)
    start_log_ingest(_raw_lines(spark, data_dir), f"{run}/table", f"{run}/quarantine", f"{run}/checkpoint").awaitTermination()
    return read_ingested_stream(spark, f"{run}/table")


def advertiser_detail_stream(
    spark: SparkSession, data_dir: str, advertiser: str = DEFAULT_ADVERTISER, run: str | None = None
) -> DataFrame:
    """Stream one advertiser's well-formed raw lines out until caught up."""
    run = _run_dir(spark, "advertiser-detail-stream", run)
    start_advertiser_detail(_raw_lines(spark, data_dir), f"{run}/out", f"{run}/checkpoint", advertiser).awaitTermination()
    return spark.read.schema(AD_LOG_LINES).parquet(f"{run}/out/rows").select("log_file", "line_no", "value")
