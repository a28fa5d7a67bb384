"""Reading area report files and the area name lookup.

There are two kinds of daily area report files, told apart by file name:
a file whose base name starts with ``sum_user_count`` holds
``date, area_id, user_count`` lines; any other holds ``date, area_id, pv,
click`` lines. Both kinds are read as one tagged table so one pass and one
shuffle serve every report built from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.fields import field, field_sql, int_sql, split_fields
from adpulse.functions.sql import ident, text
from adpulse.sources.text import read_text_lines

USER_COUNT_PREFIX = "sum_user_count"
METRICS = "metrics"
USERS = "users"


def tag_report_lines(
    lines: DataFrame,
    file_col: str = "src_file",
    value: str = "value",
    user_prefix: str = USER_COUNT_PREFIX,
    carry: tuple[str, ...] = ("src_file", "line_no"),
) -> DataFrame:
    """Type report lines by the kind of file they come from.

    Returns the ``carry`` columns plus ``source`` (``users`` or
    ``metrics``), ``date``, ``area_id``, ``pv``, ``click`` and
    ``user_count``. Measures a line's kind does not have are 0; fields beyond
    those of its kind are ignored. One row per input line.
    """
    fields = f"split({ident(value)}, {text(chr(9))}, -1)"
    is_users = f"startswith(substring_index({ident(file_col)}, '/', -1), {text(user_prefix)})"

    def measure(position: int) -> str:
        return int_sql(field_sql(fields, position), "BIGINT")

    return lines.selectExpr(
        *[ident(c) for c in carry],
        f"CASE WHEN {is_users} THEN {text(USERS)} ELSE {text(METRICS)} END AS source",
        f"{field_sql(fields, 1)} AS date",
        f"{field_sql(fields, 2)} AS area_id",
        f"CASE WHEN {is_users} THEN CAST(0 AS BIGINT) ELSE {measure(3)} END AS pv",
        f"CASE WHEN {is_users} THEN CAST(0 AS BIGINT) ELSE {measure(4)} END AS click",
        f"CASE WHEN {is_users} THEN {measure(3)} ELSE CAST(0 AS BIGINT) END AS user_count",
    )


def report_lines_of_day(lines: DataFrame, day: str, file_col: str = "src_file") -> DataFrame:
    """Lines of the report files stored under a folder named for ``day``."""
    return lines.where(F.col(file_col).contains(f"/{day}/"))


def metrics_side(tagged: DataFrame) -> DataFrame:
    """The area metrics lines of a tagged report table."""
    return tagged.where(F.col("source") == METRICS).select("date", "area_id", "pv", "click")


def users_side(tagged: DataFrame) -> DataFrame:
    """The area user-count lines of a tagged report table."""
    return tagged.where(F.col("source") == USERS).select("date", "area_id", "user_count")


def area_lookup(area_info: DataFrame, key: str = "area_id", name: str = "area_name", order: str = "line_no") -> DataFrame:
    """One name per area code: the name on the code's latest line.

    Names are taken as stored: no trimming, empty names kept.
    """
    return area_info.groupBy(key).agg(F.max_by(name, order).alias(name))


def parse_lookup_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lookup file lines ``area_id TAB area_name`` as ``area_id, area_name,
    line_no``; lines with fewer than two fields are left out."""
    fields = split_fields(value)
    return lines.where(F.size(fields) >= 2).select(
        field(fields, 1).alias("area_id"), field(fields, 2).alias("area_name"), F.col("line_no")
    )


def read_report_files(spark, paths, recursive: bool = True) -> DataFrame:
    """Read area report files as rows ``(src_file, line_no, value)``, such as
    those that :func:`adpulse.plans.log_reports.write_area_report_files`
    writes."""
    lines = read_text_lines(spark, paths, recursive=recursive)
    return lines.select(F.regexp_replace("file", "^file:", "").alias("src_file"), "line_no", "value")


def read_tagged_files(spark, paths) -> DataFrame:
    """Area report files as the typed table of :func:`tag_report_lines`,
    without file names and line numbers."""
    lines = read_text_lines(spark, paths, recursive=True, number_lines=False)
    return tag_report_lines(lines, file_col="file", carry=())


def read_lookup_file(spark, path) -> DataFrame:
    """Read an area lookup text file (``area_id TAB area_name`` per line) as
    ``area_id, area_name, line_no``, ready for :func:`area_lookup`."""
    return parse_lookup_lines(read_text_lines(spark, path))
