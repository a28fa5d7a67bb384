"""Jobs over raw log lines (table ``ad_log_lines``: file, line number, text).

Raw lines are checked before they are counted: a line is valid when it has
at least nine TAB-separated fields (after trailing empty fields are dropped)
and its view type is empty or a 32-bit integer. Malformed lines never reach
a report; jobs that load lines also write them to a quarantine with their
file, line number and reason.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adpulse.functions.fields import field_sql, split_fields_sql
from adpulse.functions.sql import ident
from adpulse.functions.text import float_text, tsv_line
from adpulse.operators import aggregates as agg
from adpulse.operators import ordering as order
from adpulse.operators import validation
from adpulse.operators.words import token_count
from adpulse.plans.log_reports import (
    _AREA_REPORT_FILES_SQL,
    DEFAULT_ADVERTISER,
    area_report_file_lines,
    daily_metrics_lines,
    terminal_report_lines,
    write_report_file_lines,
)
from adpulse.schemas import DAILY_METRICS, INGESTED_LOG, LOG_FIELDS
from adpulse.sinks.text import refuse_input_overlap, write_by_category, write_lines
from adpulse.sources import log_lines
from adpulse.sources.tables import read_table, with_empty_date
from adpulse.sources.text import read_tsv

# Line checks in SQL: the split line ``f`` (trailing empty fields dropped, an
# empty line one empty field) and the reason a line is malformed.
_CHECKED_LINES_SQL = r"""WITH s AS (
  SELECT log_file, line_no, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f
  FROM ad_log_lines),
checked AS (
  SELECT *, CASE WHEN len(f) < 9 THEN 'too_few_fields'
                 WHEN f[7] <> '' AND (NOT regexp_full_match(f[7], '[+-]?[0-9]+')
                                      OR TRY_CAST(f[7] AS INTEGER) IS NULL) THEN 'bad_view_type'
            END AS reason
  FROM s),
parsed AS (
  SELECT log_file, line_no, f[1] AS id, f[2] AS advertiser_id, f[3] AS duration, f[4] AS position,
         f[5] AS area_id, f[6] AS terminal_id,
         CAST(CASE WHEN f[7] = '' THEN NULL ELSE TRY_CAST(f[7] AS INTEGER) END AS INTEGER) AS view_type,
         f[8] AS device_id, f[9] AS date
  FROM checked WHERE reason IS NULL)
"""
_RATE_SQL = "CAST(CASE WHEN pv <> 0 THEN CAST(click AS FLOAT) / CAST(pv AS FLOAT) ELSE 0 END AS FLOAT)"
_COUNTS_SQL = (
    "CAST(count(*) FILTER (WHERE view_type = 1) AS BIGINT) AS pv, "
    "CAST(count(*) FILTER (WHERE view_type = 2) AS BIGINT) AS click"
)


# Marks paths of text log files where a job takes a data folder.
TEXT_LOGS = "text:"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log lines of a data folder, or those of the comma-separated text
    files and folders after ``text:``."""
    if data_dir.startswith(TEXT_LOGS):
        return log_lines.read_log_files(spark, data_dir.removeprefix(TEXT_LOGS).split(","))
    return read_table(spark, data_dir, "ad_log_lines")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_lines.parse_log_lines(_lines(spark, data_dir))


def ad_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw lines parsed into the typed log table, keyed by file and
    line number; malformed lines produce no row."""
    return _parsed(spark, data_dir)


AD_LOG_INGEST_SQL = _CHECKED_LINES_SQL + "SELECT * FROM parsed"


def ingest_lines(lines: DataFrame, table: str, quarantine: str) -> None:
    """Load raw log lines into the typed log table at ``table`` and their
    malformed lines into ``quarantine``.

    Every load adds its rows under a load id and, when they are complete,
    names the files it held. Of each file only the last load counts, so
    loading a corrected file replaces all rows and malformed lines of the
    file, and a load that stopped half way is not seen. Typed rows are
    partitioned by event day and written by the tasks that read the lines.
    Read both with :func:`read_ingested` and :func:`read_quarantine`.
    """
    refuse_input_overlap(lines, table, quarantine)
    load = F.lit(f"{time.time_ns():020d}-{uuid.uuid4().hex}").alias("load_id")
    parsed = log_lines.parse_log_lines(lines)
    parsed.select("*", load).write.mode("append").partitionBy("date").parquet(f"{table}/rows")
    log_lines.malformed_lines(lines).select("*", load).write.mode("append").parquet(quarantine)
    lines.select("log_file").distinct().select("log_file", load).write.mode("append").parquet(f"{table}/loads")


def _last_load(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    loads = spark.read.parquet(f"{table}/loads").groupBy("log_file").agg(F.max("load_id").alias("load_id"))
    return rows.join(loads, ["log_file", "load_id"], "left_semi")


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The typed log table written by :func:`ingest_lines`, columns in the
    order of the log lines' key and fields."""
    schema = StructType(INGESTED_LOG.fields + [StructField("load_id", StringType())])
    rows = spark.read.schema(schema).parquet(f"{table}/rows")
    return _last_load(spark, table, with_empty_date(rows)).select("log_file", "line_no", *LOG_FIELDS)


def read_quarantine(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    """The malformed lines of the files in ``table``, with their reason."""
    return _last_load(spark, table, spark.read.parquet(quarantine)).drop("load_id")


def write_ad_log_ingest(spark: SparkSession, data_dir: str, out: str, quarantine: str) -> None:
    """Load the raw lines of a data folder into the typed log table at
    ``out`` and their malformed lines into ``quarantine``."""
    ingest_lines(_lines(spark, data_dir), out, quarantine)


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines per file and reason."""
    return validation.malformed_line_report(_lines(spark, data_dir))


MALFORMED_LINE_REPORT_SQL = _CHECKED_LINES_SQL + (
    "SELECT log_file, reason, CAST(count(*) AS BIGINT) AS lines FROM checked "
    "WHERE reason IS NOT NULL GROUP BY log_file, reason"
)


def well_formed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with exactly nine fields, unchanged."""
    return log_lines.lines_with_fields(_lines(spark, data_dir))


WELL_FORMED_LINES_SQL = _CHECKED_LINES_SQL + "SELECT log_file, line_no, value FROM checked WHERE len(f) = 9"


def advertiser_detail_extract(
    spark: SparkSession, data_dir: str, advertiser: str = DEFAULT_ADVERTISER
) -> DataFrame:
    """One advertiser's well-formed raw lines, unchanged."""
    return log_lines.advertiser_lines(_lines(spark, data_dir), advertiser)


ADVERTISER_DETAIL_EXTRACT_SQL = _CHECKED_LINES_SQL + (
    "SELECT log_file, line_no, value FROM checked WHERE len(f) = 9 AND f[2] = 'larkspur'"
)


def advertiser_detail_by_day(
    spark: SparkSession, data_dir: str, advertiser: str = DEFAULT_ADVERTISER
) -> DataFrame:
    """One advertiser's well-formed raw lines with the event day of each
    (its ninth field), for delivering the detail extract day by day."""
    kept = log_lines.advertiser_lines(_lines(spark, data_dir), advertiser)
    return kept.withColumn("date", F.expr(field_sql(split_fields_sql(ident("value")), 9)))


ADVERTISER_DETAIL_BY_DAY_SQL = _CHECKED_LINES_SQL + (
    "SELECT log_file, line_no, value, f[9] AS date FROM checked WHERE len(f) = 9 AND f[2] = 'larkspur'"
)


def write_advertiser_detail_by_day(
    spark: SparkSession, data_dir: str, out: str, advertiser: str = DEFAULT_ADVERTISER
) -> None:
    """Write one advertiser's well-formed lines verbatim into one folder per
    event day, ``<out>/date=<day>/``, replacing earlier output."""
    detail = advertiser_detail_by_day(spark, data_dir, advertiser)
    write_by_category(detail.select("value", "date"), out, "date", line="value")


def write_advertiser_detail_extract(
    spark: SparkSession, data_dir: str, out: str, advertiser: str = DEFAULT_ADVERTISER
) -> None:
    """Write one advertiser's well-formed lines verbatim as text, replacing
    earlier output; refuses an output path that holds the input. The job
    is narrow: each task filters and writes its own split, no shuffle."""
    write_lines(advertiser_detail_extract(spark, data_dir, advertiser), out, line="value")


def daily_metrics_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and click rate per event day from valid raw lines."""
    return agg.daily_metrics(_parsed(spark, data_dir))


DAILY_METRICS_FROM_LINES_SQL = _CHECKED_LINES_SQL + (
    f"SELECT date, pv, click, {_RATE_SQL} AS click_rate FROM ("
    f"SELECT date, {_COUNTS_SQL} FROM parsed WHERE view_type IS NOT NULL GROUP BY date)"
)


def write_daily_metrics_from_lines(spark: SparkSession, data_dir: str, out: str, quarantine: str) -> None:
    """Write one TAB-separated line per day (replacing earlier output) and
    the malformed lines to ``quarantine``."""
    lines = _lines(spark, data_dir)
    refuse_input_overlap(lines, out, quarantine)
    write_lines(daily_metrics_lines(agg.daily_metrics(log_lines.parse_log_lines(lines))), out)
    log_lines.malformed_lines(lines).write.mode("overwrite").parquet(quarantine)


def daily_ranking_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days ranked by impressions (ties: earlier day first) from valid raw
    lines; the click rate is carried over from the daily metrics."""
    return order.rank_days(daily_metrics_from_lines(spark, data_dir))


DAILY_RANKING_FROM_LINES_SQL = (
    "SELECT *, CAST(row_number() OVER (ORDER BY pv DESC, date ASC) AS INT) AS rank FROM ("
    + DAILY_METRICS_FROM_LINES_SQL
    + ")"
)


def write_daily_ranking_from_lines(
    spark: SparkSession, data_dir: str, daily_out: str, ranking_out: str, quarantine: str
) -> None:
    """Run the two-step ranking: write the daily metrics as text (and the
    quarantine), read that text back and write the ranked days as one file
    in rank order. The rate is read back, not recomputed."""
    refuse_input_overlap(_lines(spark, data_dir), daily_out, ranking_out, quarantine)
    write_daily_metrics_from_lines(spark, data_dir, daily_out, quarantine)
    daily = read_tsv(spark, daily_out, DAILY_METRICS)
    ranked = order.rank_days(daily)
    rendered = ranked.withColumn("click_rate_text", float_text("click_rate"))
    line = tsv_line(["date", "pv", "click", "click_rate_text"])
    write_lines(rendered.select("rank", line.alias("line")), ranking_out, order_by=["rank"], single_file=True)


def terminal_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and clicks per terminal type from valid raw lines, always
    four rows."""
    return agg.terminal_report(_parsed(spark, data_dir))


TERMINAL_REPORT_FILES_SQL = _CHECKED_LINES_SQL + f"""
, t(terminal_type) AS (VALUES ('Mobile'), ('PC'), ('WeChat'), ('Other')),
 c AS (SELECT CASE WHEN terminal_id IN ('1.1', '1.2', '2.1', '2.2', '4.1') THEN 'Mobile'
                   WHEN terminal_id = '3.1' THEN 'PC'
                   WHEN terminal_id IN ('5.1', '6.1') THEN 'WeChat'
                   ELSE 'Other' END AS terminal_type, {_COUNTS_SQL}
       FROM parsed WHERE view_type IS NOT NULL GROUP BY 1)
SELECT t.terminal_type, coalesce(c.pv, 0) AS pv, coalesce(c.click, 0) AS click
FROM t LEFT JOIN c USING (terminal_type)"""


def write_terminal_report_files(spark: SparkSession, data_dir: str, out: str, quarantine: str) -> None:
    """Write the terminal report one file per type (each line keeps its type)
    and the malformed lines to ``quarantine``."""
    lines = _lines(spark, data_dir)
    refuse_input_overlap(lines, out, quarantine)
    report = agg.terminal_report(log_lines.parse_log_lines(lines))
    write_by_category(terminal_report_lines(report), out, "terminal_type", one_file_per_category=True)
    log_lines.malformed_lines(lines).write.mode("overwrite").parquet(quarantine)


def area_report_files_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the per-day area metrics and area user-count report
    files built from valid raw log lines, so the area join can run from raw
    logs end to end; malformed lines are left out."""
    return area_report_file_lines(_parsed(spark, data_dir))


AREA_REPORT_FILES_FROM_LINES_SQL = _CHECKED_LINES_SQL + "\n" + _AREA_REPORT_FILES_SQL.format(
    counts=_COUNTS_SQL, log="parsed"
).replace("WITH g AS (", ", g AS (", 1)


def write_area_report_files_from_lines(spark: SparkSession, data_dir: str, out: str, quarantine: str) -> None:
    """Write the area report files of the valid raw lines (see
    :func:`adpulse.plans.log_reports.write_report_file_lines`) and the
    malformed lines to ``quarantine``."""
    lines = _lines(spark, data_dir)
    refuse_input_overlap(lines, out, quarantine)
    write_report_file_lines(area_report_file_lines(log_lines.parse_log_lines(lines)), out)
    log_lines.malformed_lines(lines).write.mode("overwrite").parquet(quarantine)


def log_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each TAB-separated token occurs across raw log lines."""
    return token_count(_lines(spark, data_dir))


LOG_WORD_COUNT_SQL = _CHECKED_LINES_SQL + (
    "SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(f) AS word FROM s) GROUP BY word"
)


def write_log_word_count(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write ``word TAB count`` lines in byte order of word; fails without
    writing when ``out`` already exists. Output files are in order, each
    sorted, so their concatenation is the whole list in order."""
    counts = log_word_count(spark, data_dir).orderBy("word")
    write_lines(counts.select(tsv_line(["word", "count"]).alias("line")), out, mode="errorifexists")
