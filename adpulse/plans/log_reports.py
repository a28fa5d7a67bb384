"""Reports over the parsed advertising log (table ``ad_log``).

Events are counted by event day (``date``), not by the day of the file they
arrived in, unless a job says otherwise: late rows count under their own
day. Repeated rows count every time in impressions and clicks and once in
distinct devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.terminal import TERMINAL_TYPE_NAMES
from adpulse.functions.text import file_day, float_text, tsv_line
from adpulse.operators import aggregates as agg
from adpulse.operators import filters as flt
from adpulse.operators import ordering as order
from adpulse.operators import validation
from adpulse.operators.joins import name_areas
from adpulse.sinks.text import write_by_category, write_lines, write_named_files
from adpulse.sources.reports import area_lookup as lookup_of
from adpulse.sources.tables import read_log_of_day, read_table

# Parameters used when a job is run without them: the busiest advertiser of
# the example week, the middle days of that week as a date range, and two of
# its file days.
DEFAULT_ADVERTISER = "larkspur"
DEFAULT_RANGE = ("20190102", "20190104")
DEFAULT_METRICS_FILE_DAY = "20190103"
DEFAULT_TERMINAL_FILE_DAY = "20190107"

# Shared SQL fragments for the DuckDB statements below.
_TERMINAL_TYPE_SQL = """CASE WHEN terminal_id IN ('1.1', '1.2', '2.1', '2.2', '4.1') THEN 'Mobile'
            WHEN terminal_id = '3.1' THEN 'PC'
            WHEN terminal_id IN ('5.1', '6.1') THEN 'WeChat'
            ELSE 'Other' END"""
_RATE_SQL = "CAST(CASE WHEN pv <> 0 THEN CAST(click AS FLOAT) / CAST(pv AS FLOAT) ELSE 0 END AS FLOAT)"
_COUNTS_SQL = "CAST(count(*) FILTER (WHERE view_type = 1) AS BIGINT) AS pv, CAST(count(*) FILTER (WHERE view_type = 2) AS BIGINT) AS click"
_FILE_DAY_SQL = "CASE WHEN contains(log_file, 'ad_') THEN substr(string_split(log_file, 'ad_')[-1], 1, 8) END"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_log")


def advertiser_rows(spark: SparkSession, data_dir: str, advertiser: str = DEFAULT_ADVERTISER) -> DataFrame:
    """One advertiser's log rows, matched exactly, all columns unchanged."""
    return flt.advertiser_rows(_log(spark, data_dir), advertiser)


ADVERTISER_ROWS_SQL = "SELECT * FROM ad_log WHERE advertiser_id = 'larkspur'"


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log events with a view type, flagged as impression (``pv``) or click."""
    return flt.event_flags(_log(spark, data_dir))


EVENT_FLAGS_SQL = """SELECT *, CAST(CASE WHEN view_type = 1 THEN 1 ELSE 0 END AS INT) AS pv,
       CAST(CASE WHEN view_type = 2 THEN 1 ELSE 0 END AS INT) AS click
FROM ad_log WHERE view_type IS NOT NULL"""


def terminal_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log event with the terminal type of its terminal code."""
    return flt.classify_terminal(_log(spark, data_dir))


TERMINAL_CLASSIFICATION_SQL = f"SELECT *, {_TERMINAL_TYPE_SQL} AS terminal_type FROM ad_log"


def log_date_range(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_RANGE[0], end: str | None = DEFAULT_RANGE[1]
) -> DataFrame:
    """Log rows of the event days from ``start`` to ``end``, inclusive."""
    return flt.date_range(_log(spark, data_dir), start, end)


LOG_DATE_RANGE_SQL = "SELECT * FROM ad_log WHERE date >= '20190102' AND date <= '20190104'"


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and click rate per event day."""
    return agg.daily_metrics(_log(spark, data_dir))


DAILY_METRICS_SQL = f"""SELECT date, pv, click, {_RATE_SQL} AS click_rate FROM (
  SELECT date, {_COUNTS_SQL} FROM ad_log WHERE view_type IS NOT NULL GROUP BY date)"""


def terminal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and clicks per terminal type, always four rows."""
    return agg.terminal_report(_log(spark, data_dir))


_TERMINAL_REPORT_SQL = """WITH t(terminal_type) AS (VALUES ('Mobile'), ('PC'), ('WeChat'), ('Other')),
 s AS (SELECT {tt} AS terminal_type, {counts} FROM ad_log
       WHERE view_type IS NOT NULL {extra} GROUP BY 1)
SELECT t.terminal_type, coalesce(s.pv, 0) AS pv, coalesce(s.click, 0) AS click
FROM t LEFT JOIN s USING (terminal_type)"""
TERMINAL_REPORT_SQL = _TERMINAL_REPORT_SQL.format(tt=_TERMINAL_TYPE_SQL, counts=_COUNTS_SQL, extra="")


def area_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and clicks per event day and area code."""
    return agg.area_metrics(_log(spark, data_dir))


AREA_METRICS_SQL = f"SELECT date, area_id, {_COUNTS_SQL} FROM ad_log WHERE view_type IS NOT NULL GROUP BY date, area_id"


def area_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per event day and area code."""
    return agg.area_user_count(_log(spark, data_dir))


AREA_USER_COUNT_SQL = (
    "SELECT date, area_id, CAST(count(DISTINCT device_id) AS BIGINT) AS user_count FROM ad_log GROUP BY date, area_id"
)


def daily_ranking(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Days ranked by impressions (ties: earlier day first), with clicks and
    click rate, optionally within an inclusive range of event days."""
    log = flt.date_range(_log(spark, data_dir), start, end)
    return order.rank_days(agg.daily_metrics(log))


DAILY_RANKING_SQL = f"""SELECT *, CAST(row_number() OVER (ORDER BY pv DESC, date ASC) AS INT) AS rank
FROM ({DAILY_METRICS_SQL})"""


def advertiser_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and click rate per advertiser and event day."""
    return agg.daily_metrics(_log(spark, data_dir), ("advertiser_id", "date"))


ADVERTISER_DAILY_METRICS_SQL = f"""SELECT advertiser_id, date, pv, click, {_RATE_SQL} AS click_rate FROM (
  SELECT advertiser_id, date, {_COUNTS_SQL} FROM ad_log WHERE view_type IS NOT NULL GROUP BY advertiser_id, date)"""


def daily_terminal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and click rate per event day and terminal type."""
    log = flt.classify_terminal(_log(spark, data_dir))
    return agg.daily_metrics(log, ("date", "terminal_type"))


DAILY_TERMINAL_METRICS_SQL = f"""SELECT date, terminal_type, pv, click, {_RATE_SQL} AS click_rate FROM (
  SELECT date, {_TERMINAL_TYPE_SQL} AS terminal_type, {_COUNTS_SQL}
  FROM ad_log WHERE view_type IS NOT NULL GROUP BY 1, 2)"""


def advertiser_terminal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and clicks per advertiser and terminal type."""
    log = flt.classify_terminal(_log(spark, data_dir))
    return agg.metric_counts(log, ("advertiser_id", "terminal_type"))


ADVERTISER_TERMINAL_REPORT_SQL = f"""SELECT advertiser_id, {_TERMINAL_TYPE_SQL} AS terminal_type, {_COUNTS_SQL}
FROM ad_log WHERE view_type IS NOT NULL GROUP BY 1, 2"""


def advertiser_area_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and distinct devices per advertiser, event day and
    area code."""
    return agg.activity(_log(spark, data_dir), ("advertiser_id", "date", "area_id"))


ADVERTISER_AREA_METRICS_SQL = f"""SELECT advertiser_id, date, area_id, {_COUNTS_SQL},
       CAST(count(DISTINCT device_id) AS BIGINT) AS user_count
FROM ad_log GROUP BY advertiser_id, date, area_id"""


def daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per event day."""
    return agg.distinct_devices(_log(spark, data_dir), "date", "devices")


DAILY_ACTIVE_DEVICES_SQL = "SELECT date, CAST(count(DISTINCT device_id) AS BIGINT) AS devices FROM ad_log GROUP BY date"


def daily_metrics_of_file_day(
    spark: SparkSession, data_dir: str, file_day: str = DEFAULT_METRICS_FILE_DAY
) -> DataFrame:
    """Daily metrics over the log files of one file day, from every host.

    Late rows in those files count under their own earlier days; rows of
    that day that arrived in other days' files are not counted.
    """
    return agg.daily_metrics(read_log_of_day(spark, data_dir, file_day))


DAILY_METRICS_OF_FILE_DAY_SQL = f"""SELECT date, pv, click, {_RATE_SQL} AS click_rate FROM (
  SELECT date, {_COUNTS_SQL} FROM ad_log
  WHERE view_type IS NOT NULL AND {_FILE_DAY_SQL} = '20190103' GROUP BY date)"""


def daily_metrics_lines(daily: DataFrame) -> DataFrame:
    """Daily metrics as text lines ``date, pv, click, click_rate``."""
    rendered = daily.withColumn("click_rate_text", float_text("click_rate"))
    return rendered.select(tsv_line(["date", "pv", "click", "click_rate_text"]).alias("line"))


def write_daily_metrics_of_file_day(
    spark: SparkSession, data_dir: str, out: str, file_day: str = DEFAULT_METRICS_FILE_DAY
) -> None:
    """Write the daily metrics of one file day as one TAB-separated line per day."""
    write_lines(daily_metrics_lines(daily_metrics_of_file_day(spark, data_dir, file_day)), out)


def daily_metrics_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics rendered as headerless TAB-separated lines, the form in
    which the ranking job reads them back."""
    return daily_metrics_lines(daily_metrics(spark, data_dir))


# The shortest text of a 32-bit float ``{r}`` that reads back as the same
# float, in the form Java programs print: positional from 0.001 up to 10^7,
# else ``m.mmmE<exp>``. Candidates with 0 to 11 decimals are tried in order.
_POSITIONAL_SQL = ", ".join(
    f"CASE WHEN CAST(printf('%.{k}f', {{r}}) AS FLOAT) = {{r}} THEN printf('%.{k}f', {{r}}){' || \'.0\'' if k == 0 else ''} END"
    for k in range(12)
)
_SCIENTIFIC_SQL = ", ".join(
    f"CASE WHEN CAST(printf('%.{k}e', {{r}}) AS FLOAT) = {{r}} THEN "
    f"split_part(printf('%.{k}e', {{r}}), 'e', 1){' || \'.0\'' if k == 0 else ''} || 'E' "
    f"|| CAST(CAST(split_part(printf('%.{k}e', {{r}}), 'e', 2) AS INTEGER) AS VARCHAR) END"
    for k in range(9)
)
_FLOAT_TEXT_SQL = f"""CASE WHEN {{r}} = 0 THEN '0.0'
  WHEN abs({{r}}) >= 0.001 AND abs({{r}}) < 10000000 THEN coalesce({_POSITIONAL_SQL})
  ELSE coalesce({_SCIENTIFIC_SQL}) END"""

DAILY_METRICS_TSV_SQL = f"""SELECT concat_ws(chr(9), date, CAST(pv AS VARCHAR), CAST(click AS VARCHAR),
       {_FLOAT_TEXT_SQL.format(r='click_rate')}) AS line
FROM ({DAILY_METRICS_SQL})"""


def write_daily_metrics_tsv(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the daily metrics lines, replacing earlier output; refuses an
    output path that holds the input."""
    write_lines(daily_metrics_tsv(spark, data_dir), out, mode="overwrite")


def terminal_report_of_file_day(
    spark: SparkSession, data_dir: str, file_day: str = DEFAULT_TERMINAL_FILE_DAY
) -> DataFrame:
    """Impressions and clicks per terminal type over the log files of one
    file day, whatever the event days of their rows; always four rows."""
    return agg.terminal_report(read_log_of_day(spark, data_dir, file_day))


TERMINAL_REPORT_OF_FILE_DAY_SQL = _TERMINAL_REPORT_SQL.format(
    tt=_TERMINAL_TYPE_SQL, counts=_COUNTS_SQL, extra=f"AND {_FILE_DAY_SQL} = '20190107'"
)


def terminal_report_by_file_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terminal report of every file day: four rows per day of log
    files, zeros for a type without events, as running the one-day report
    on each day's files gives; computed in one pass over the log."""
    log = _log(spark, data_dir).withColumn("file_day", file_day("log_file"))
    return agg.terminal_rows(agg.terminal_counts(log, by=["file_day"]), by=["file_day"])


TERMINAL_REPORT_BY_FILE_DAY_SQL = f"""WITH t(terminal_type) AS (VALUES ('Mobile'), ('PC'), ('WeChat'), ('Other')),
 days AS (SELECT DISTINCT {_FILE_DAY_SQL} AS file_day FROM ad_log WHERE view_type IS NOT NULL),
 s AS (SELECT {_FILE_DAY_SQL} AS file_day, {_TERMINAL_TYPE_SQL} AS terminal_type, {_COUNTS_SQL}
       FROM ad_log WHERE view_type IS NOT NULL GROUP BY 1, 2)
SELECT days.file_day, t.terminal_type, coalesce(s.pv, 0) AS pv, coalesce(s.click, 0) AS click
FROM days CROSS JOIN t LEFT JOIN s ON s.file_day IS NOT DISTINCT FROM days.file_day AND s.terminal_type = t.terminal_type"""


def daily_metrics_by_file_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics of each day's log files: impressions, clicks and click
    rate per file day and event day, so each file's late rows show under the
    earlier days they belong to; summed over file days they give the daily
    metrics."""
    log = _log(spark, data_dir).withColumn("file_day", file_day("log_file"))
    return agg.daily_metrics(log, ("file_day", "date"))


DAILY_METRICS_BY_FILE_DAY_SQL = f"""SELECT file_day, date, pv, click, {_RATE_SQL} AS click_rate FROM (
  SELECT {_FILE_DAY_SQL} AS file_day, date, {_COUNTS_SQL} FROM ad_log
  WHERE view_type IS NOT NULL GROUP BY 1, 2)"""


def terminal_report_lines(report: DataFrame) -> DataFrame:
    """Terminal report rows as lines ``terminal_type, pv, click``, with the type
    kept as a column for writing one file per type."""
    return report.select("terminal_type", tsv_line(["terminal_type", "pv", "click"]).alias("line"))


def write_terminal_report_of_file_day(
    spark: SparkSession, data_dir: str, out: str, file_day: str = DEFAULT_TERMINAL_FILE_DAY
) -> None:
    """Write the terminal report of one file day, one file per terminal type."""
    lines = terminal_report_lines(terminal_report_of_file_day(spark, data_dir, file_day))
    write_by_category(lines, out, "terminal_type", one_file_per_category=True)


def area_report_file_lines(log: DataFrame) -> DataFrame:
    """The lines of the per-day area metrics and area user-count report
    files of a parsed log.

    ``file`` is the base name, ``sum_group_by_area_<date>.txt`` for metrics
    (groups with at least one event with a view type) and
    ``sum_user_count_by_area_<date>.txt`` for distinct devices (every
    group). Both files come from one aggregation over the log.
    """
    groups = log.groupBy("date", "area_id").agg(
        F.count_if(F.col("view_type").isNotNull()).alias("typed"),
        agg.impressions(),
        agg.clicks(),
        agg.devices("user_count"),
    )
    metrics = F.struct(
        F.concat(F.lit("sum_group_by_area_"), F.col("date"), F.lit(".txt")).alias("file"),
        tsv_line(["date", "area_id", "pv", "click"]).alias("line"),
    )
    users = F.struct(
        F.concat(F.lit("sum_user_count_by_area_"), F.col("date"), F.lit(".txt")).alias("file"),
        tsv_line(["date", "area_id", "user_count"]).alias("line"),
    )
    both = F.when(F.col("typed") > 0, F.array(metrics, users)).otherwise(F.array(users))
    return groups.select(F.inline(both))


def area_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the per-day area metrics and area user-count report files
    built from the parsed log; see :func:`area_report_file_lines`."""
    return area_report_file_lines(_log(spark, data_dir))


# The report file lines of a parsed log table ``{log}``, in SQL.
_AREA_REPORT_FILES_SQL = """WITH g AS (
  SELECT date, area_id, count_if(view_type IS NOT NULL) AS typed, {counts},
         CAST(count(DISTINCT device_id) AS BIGINT) AS user_count
  FROM {log} GROUP BY date, area_id)
SELECT 'sum_group_by_area_' || date || '.txt' AS file,
       concat_ws(chr(9), date, area_id, CAST(pv AS VARCHAR), CAST(click AS VARCHAR)) AS line
FROM g WHERE typed > 0
UNION ALL
SELECT 'sum_user_count_by_area_' || date || '.txt' AS file,
       concat_ws(chr(9), date, area_id, CAST(user_count AS VARCHAR)) AS line
FROM g"""
AREA_REPORT_FILES_SQL = _AREA_REPORT_FILES_SQL.format(counts=_COUNTS_SQL, log="ad_log")


def write_area_report_files(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the area report files of the log under ``<out>/<date>/<file>``;
    see :func:`write_report_file_lines`."""
    write_report_file_lines(area_report_files(spark, data_dir), out)


def write_report_file_lines(lines: DataFrame, out: str) -> None:
    """Write ``(file, line)`` rows as area report files under
    ``<out>/<date>/<file>``: one metrics and one user-count file per day,
    read back by :func:`adpulse.sources.reports.read_report_files`."""
    day = F.regexp_extract("file", r"(?s)^sum_(?:group|user_count)_by_area_(.*)\.txt$", 1)
    write_named_files(lines.withColumn("folder", day), out)


def terminal_detail_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with its terminal type, NULL view types included."""
    return flt.classify_terminal(_log(spark, data_dir))


TERMINAL_DETAIL_BY_TYPE_SQL = TERMINAL_CLASSIFICATION_SQL


def write_terminal_detail_by_type(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write every log row as a TAB-separated line into the folder of its
    terminal type (``<out>/terminal_type=Mobile/`` and so on). The label is
    the last field of each line. All four type folders are made, empty for
    a type without rows."""
    detail = terminal_detail_by_type(spark, data_dir)
    lines = detail.select("terminal_type", tsv_line(detail.columns).alias("line"))
    write_by_category(lines, out, "terminal_type", categories=TERMINAL_TYPE_NAMES, rebalance=False)


def late_rows_by_file_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per file day and event day whose event day precedes the file day."""
    return validation.late_row_counts(_log(spark, data_dir))


LATE_ROWS_BY_FILE_DAY_SQL = f"""SELECT file_day, date, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT {_FILE_DAY_SQL} AS file_day, date FROM ad_log) WHERE date < file_day GROUP BY file_day, date"""



def log_area_order() -> tuple:
    """Order of the ranking straight from the log: area codes break the last ties."""
    return (
        F.col("pv").desc(),
        F.col("click").desc(),
        F.col("area_name").asc_nulls_first(),
        F.col("date").asc(),
        F.col("area_id").asc(),
    )


def area_ranking_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day and area ranked by impressions and clicks, with distinct
    devices and area names, straight from the log."""
    log = _log(spark, data_dir)
    report = agg.activity(log, ("date", "area_id"))
    named = name_areas(report, lookup_of(read_table(spark, data_dir, "area_info")), keep_id=True)
    ranked = order.rank_rows(named, log_area_order())
    return ranked.select("date", "area_id", "area_name", "pv", "click", "user_count", "rank")


AREA_RANKING_FROM_LOG_SQL = f"""WITH g AS (
  SELECT date, area_id, {_COUNTS_SQL}, CAST(count(DISTINCT device_id) AS BIGINT) AS user_count
  FROM ad_log GROUP BY date, area_id),
 names AS (SELECT area_id, arg_max(area_name, line_no) AS area_name FROM area_info GROUP BY area_id)
SELECT g.date, g.area_id, names.area_name, g.pv, g.click, g.user_count,
       CAST(row_number() OVER (ORDER BY g.pv DESC, g.click DESC, names.area_name ASC NULLS FIRST,
                                        g.date ASC, g.area_id ASC) AS INT) AS rank
FROM g LEFT JOIN names USING (area_id)"""


def write_area_ranking_from_log(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the ranking as one TAB-separated text file in rank order."""
    ranked = area_ranking_from_log(spark, data_dir)
    line = tsv_line(["rank", "date", "area_id", "area_name", "pv", "click", "user_count"],
                    null_text=["", "", "", "null", "", "", ""])
    write_lines(ranked.select("rank", line.alias("line")), out, order_by=["rank"], single_file=True)


def area_user_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per event day and area code (within 5%)."""
    return agg.approx_distinct_devices(_log(spark, data_dir), ("date", "area_id"), "user_count_est")


def daily_active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per event day (within 5%)."""
    return agg.approx_distinct_devices(_log(spark, data_dir), "date", "devices_est")


def advertiser_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices reached per advertiser over the whole log
    (within 5%)."""
    return agg.approx_distinct_devices(_log(spark, data_dir), "advertiser_id", "reach_est")



def area_report_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-day area report straight from the log: what joining the area
    metrics file with the area user-count file of each day gives, computed
    in one pass over the log without writing either file.

    Every group of the log has a user count; a group whose events all lack a
    view type has no metrics line and shows 0 impressions and clicks.
    """
    return agg.activity(_log(spark, data_dir), ("date", "area_id"))


# Impressions, clicks and distinct devices per day and area over all rows.
AREA_ACTIVITY_SQL = f"""SELECT date, area_id, {_COUNTS_SQL}, CAST(count(DISTINCT device_id) AS BIGINT) AS user_count
FROM ad_log GROUP BY date, area_id"""

AREA_REPORT_FROM_LOG_SQL = AREA_ACTIVITY_SQL
