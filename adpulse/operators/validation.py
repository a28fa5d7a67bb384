"""Checks that validate inputs before they are loaded or joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.filters import late_rows
from adpulse.sources.log_lines import malformed_lines


def malformed_line_report(lines: DataFrame, value: str = "value", file_col: str = "log_file") -> DataFrame:
    """Number of malformed lines per file and reason (``too_few_fields`` or
    ``bad_view_type``); valid lines, including lines with extra fields, are
    not reported."""
    bad = malformed_lines(lines, value, carry=(file_col,))
    return bad.groupBy(file_col, "reason").agg(F.count(F.lit(1)).alias("lines"))


def lookup_conflicts(area_info: DataFrame) -> DataFrame:
    """Area codes defined on two or more lookup lines, with the number of
    lines, the number of distinct names and the name that wins (the latest
    line's)."""
    return (
        area_info.groupBy("area_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("area_name").alias("names"),
            F.max_by("area_name", "line_no").alias("final_name"),
        )
        .where(F.col("lines") >= 2)
    )


def late_row_counts(log: DataFrame) -> DataFrame:
    """Late rows per file day and event day: rows whose event day precedes
    the day of the file they arrived in."""
    return late_rows(log).groupBy("file_day", "date").agg(F.count(F.lit(1)).alias("rows"))
