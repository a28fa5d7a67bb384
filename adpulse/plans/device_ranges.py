"""Distinct devices of any range of days, from summaries stored per day.

A summary is a sketch of the devices that one load of log files brought to a
day and area. Sketches merge without counting a device twice, across days,
loads and repeated loads alike, so a range is answered from its days'
sketches alone and no log is read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import filters as flt
from adpulse.session import work_dir
from adpulse.sinks.text import refuse_input_overlap
from adpulse.sources.tables import read_table, with_empty_date

# Sketches of 2**14 registers: at most 16 KB each, standard error 0.8%.
SKETCH_SIZE = 14

SUMMARIES = "area_id string, devices binary, date string"


def add_device_summaries(log: DataFrame, table: str) -> None:
    """Summarise the devices of log rows per day and area, and add the
    summaries to those at ``table``. Loads can come in any order, hold late
    rows and be repeated."""
    refuse_input_overlap(log, table)
    # Sketches leave out empty text, which is a device like any other here.
    sketch = F.hll_sketch_agg(F.concat(F.lit("d"), "device_id"), SKETCH_SIZE)
    summaries = log.groupBy("date", "area_id").agg(sketch.alias("devices"))
    summaries.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(table)


def devices_in_range(spark: SparkSession, table: str, start: str, end: str) -> DataFrame:
    """Each area's estimated distinct devices from day ``start`` to day
    ``end``, both included. Only the summaries of those days are read."""
    stored = with_empty_date(spark.read.schema(SUMMARIES).parquet(table))
    merged = F.hll_sketch_estimate(F.hll_union_agg("devices"))
    return flt.date_range(stored, start, end).groupBy("area_id").agg(merged.cast("double").alias("user_count_est"))


def area_user_count_of_range(spark: SparkSession, data_dir: str, start: str = "20190102", end: str = "20190105") -> DataFrame:
    """Estimated distinct devices per area over a range of days (within 5%),
    from summaries of the whole log."""
    table = work_dir(spark, f"device-summaries-{uuid.uuid4().hex}")
    add_device_summaries(read_table(spark, data_dir, "ad_log"), table)
    return devices_in_range(spark, table, start, end)
