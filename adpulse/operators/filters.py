"""Row filters and per-row labels over the parsed log.

All of them are narrow: they run inside the scan stage with no shuffle, and
equality and range filters on stored columns reach the Parquet reader as
pushed filters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.metrics import is_click, is_impression
from adpulse.functions.terminal import OTHER, TERMINAL_TYPES, terminal_type
from adpulse.functions.text import file_day


def advertiser_rows(log: DataFrame, advertiser: str) -> DataFrame:
    """One advertiser's rows, matched exactly (case, spaces and Unicode
    matter). All columns unchanged, repeated rows kept, view_type unchecked."""
    return log.where(F.col("advertiser_id") == F.lit(advertiser))


def event_flags(log: DataFrame) -> DataFrame:
    """Drop events without a view type and add ``pv`` and ``click`` flags
    (1 or 0, as int). Codes other than 1 and 2 get 0 and 0."""
    return log.where(F.col("view_type").isNotNull()).withColumns(
        {
            "pv": is_impression().cast("int"),
            "click": is_click().cast("int"),
        }
    )


def classify_terminal(
    log: DataFrame,
    mapping: Mapping[str, str] = TERMINAL_TYPES,
    unknown: str = OTHER,
    name: str = "terminal_type",
) -> DataFrame:
    """Add the terminal type of each row's ``terminal_id`` (exact text)."""
    return log.withColumn(name, terminal_type("terminal_id", mapping, unknown))


def date_range(log: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows whose event day lies in ``[start, end]`` in text order; a missing
    bound does not limit. The file a row came from does not matter."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end))
    return log if start is None and end is None else log.where(cond)


def file_day_rows(log: DataFrame, day: str) -> DataFrame:
    """Rows that arrived in the log files of one file day, from every host,
    whatever their event day.

    The file name test goes first so a Parquet scan can skip row groups
    whose file names cannot contain the day.
    """
    return log.where(F.col("log_file").contains(f"ad_{day}") & (file_day("log_file") == F.lit(day)))


def late_rows(log: DataFrame) -> DataFrame:
    """Rows whose event day precedes the day of the file they arrived in,
    with that ``file_day`` added."""
    return log.withColumn("file_day", file_day("log_file")).where(F.col("date") < F.col("file_day"))
