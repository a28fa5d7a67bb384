"""Writing Parquet tables whose partitions can be replaced one by one.

With dynamic partition overwrite, a write replaces exactly the partitions
it produces rows for and leaves every other partition alone. A job that
writes the partitions of the input it processed can therefore be rerun,
after a failure or on purpose, without duplicating rows, and the job commit
makes a half-finished attempt invisible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adpulse.functions.text import file_day
from adpulse.sinks.text import refuse_input_overlap
from adpulse.sources.tables import table_path


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` to a Parquet table, replacing only the partitions it holds.

    Rows are rebalanced on the partition columns first, so every partition
    is written as a few large files rather than a small file per input task;
    adaptive execution splits a partition that holds a large share of rows.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_log_by_file_day(log: DataFrame, data_dir: str) -> None:
    """Write log rows to the ``ad_log`` table of a data folder, one partition
    for each file day, so that jobs on one day's files read no others. The
    days in ``log`` are replaced, other days stay."""
    refuse_input_overlap(log, table_path(data_dir, "ad_log"))
    replace_partitions(log.withColumn("file_day", file_day("log_file")), table_path(data_dir, "ad_log"), ["file_day"])
