"""Daily totals built from partial counts.

A pre-aggregation step emits partial impressions and clicks per log split
and day; a retried task may emit a partial twice. Merging sums each partial
once and recomputes the click rate from the sums; partial rates are never
averaged. The same merge keeps a daily metrics table current as each day's
log files arrive: each file day is one batch whose partial counts replace
that file day's earlier partials, so applying a batch again changes
nothing and late rows update the earlier days they belong to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.text import file_day
from adpulse.operators import aggregates as agg
from adpulse.session import work_dir
from adpulse.sinks.text import refuse_input_overlap
from adpulse.sinks.versions import VersionedTable, read_version
from adpulse.sources.tables import read_table

_RATE_SQL = "CAST(CASE WHEN pv <> 0 THEN CAST(click AS FLOAT) / CAST(pv AS FLOAT) ELSE 0 END AS FLOAT)"


def merge_partial_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals from per-split partial counts, each partial counted once."""
    return agg.merge_partial_metrics(read_table(spark, data_dir, "daily_partials"))


MERGE_PARTIAL_DAILY_METRICS_SQL = f"""SELECT date, pv, click, {_RATE_SQL} AS click_rate FROM (
  SELECT date, CAST(sum(pv) AS BIGINT) AS pv, CAST(sum(click) AS BIGINT) AS click
  FROM (SELECT DISTINCT split_id, date, pv, click FROM daily_partials) GROUP BY date)"""


def apply_log_batch(log: DataFrame, table: str) -> None:
    """Merge a batch of log rows into the daily metrics table at ``table``.

    The table is a :class:`adpulse.sinks.versions.VersionedTable` with two
    parts that change together: ``daily``, keyed by date, and ``batches``, the
    counts that each applied file day brought to each date. A file day's
    counts replace those it had before, so a batch applied twice, or applied
    again after a failed attempt, leaves the table as one application does.
    """
    refuse_input_overlap(log, table)
    versions = VersionedTable(log.sparkSession, table)
    by_file = log.withColumn("file_day", file_day("log_file"))
    # A row without a date for each file day, so that one that no longer has
    # typed rows replaces its counts too.
    none = F.lit(0).cast("bigint")
    held = by_file.groupBy("file_day").agg(F.lit(None).cast("string").alias("date"), none.alias("pv"), none.alias("click"))
    batches = agg.metric_counts(by_file, ("file_day", "date")).unionByName(held)
    if versions.number() >= 0:
        new = batches.select(F.col("file_day").alias("_new")).distinct()
        earlier = versions.read("batches")
        batches = batches.unionByName(earlier.join(new, F.col("file_day").eqNullSafe(F.col("_new")), "left_anti"))
    batches = batches.persist()
    totals = batches.where("date IS NOT NULL").groupBy("date").agg(
        F.sum("pv").cast("bigint").alias("pv"), F.sum("click").cast("bigint").alias("click")
    )
    versions.publish({"batches": batches, "daily": agg.with_click_rate(totals)})
    batches.unpersist()


def read_daily_table(spark: SparkSession, table: str) -> DataFrame:
    """The daily metrics table as :func:`apply_log_batch` keeps it."""
    return read_version(spark, table, "daily")


def daily_metrics_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Apply the log to a daily metrics table and return the table.

    ``table`` defaults to a new folder under the session's checkpoint
    folder. All file days of the log are applied in one write; each is
    still its own batch of partials, so applying them one at a time in
    file-day order gives the same table.
    """
    target = table or work_dir(spark, f"daily-metrics-{uuid.uuid4().hex}")
    apply_log_batch(read_table(spark, data_dir, "ad_log"), target)
    return read_daily_table(spark, target)


DAILY_METRICS_UPSERT_SQL = f"""SELECT date, pv, click, {_RATE_SQL} AS click_rate FROM (
  SELECT date, CAST(count(*) FILTER (WHERE view_type = 1) AS BIGINT) AS pv,
         CAST(count(*) FILTER (WHERE view_type = 2) AS BIGINT) AS click
  FROM ad_log WHERE view_type IS NOT NULL GROUP BY date)"""
