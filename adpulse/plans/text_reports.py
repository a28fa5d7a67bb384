"""Reports on text log files, text to text.

The area ranking is built in steps. Each saves its result as text under a
name of its own, and the next reads that text, so a run can start from any
saved report as well as from the logs:

1. ``files`` - per day, the area metrics and the area user counts;
2. ``joined`` - both in one row per day and area;
3. ``named`` - area names in place of area codes;
4. ``ranking`` - each day's areas by impressions, then clicks.

The daily, terminal and area reports of a log are built together, from one
pass over its lines. Log lines are rows of ``log_file`` and ``value`` with a
line number or the key of one, as ``read_log_files`` gives them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.metrics import click_rate
from adpulse.functions.terminal import terminal_type
from adpulse.functions.text import float_text, tsv_line
from adpulse.operators import aggregates as agg
from adpulse.operators.joins import join_tagged_reports, name_areas
from adpulse.plans.line_jobs import _CHECKED_LINES_SQL, _COUNTS_SQL, _RATE_SQL, _lines
from adpulse.plans.log_reports import area_report_file_lines, write_report_file_lines
from adpulse.schemas import AREA_RANKING, AREA_REPORT, NAMED_AREA_REPORT
from adpulse.session import work_dir
from adpulse.sinks.text import refuse_input_overlap, write_lines, write_tsv
from adpulse.sources import log_lines
from adpulse.sources.reports import area_lookup, read_tagged_files
from adpulse.sources.tables import read_table
from adpulse.sources.text import read_tsv

# The steps of the area ranking, by the folder that each writes.
AREA_STEPS = ("files", "joined", "named", "ranking")

NO_NAME = "null"


def save_area_files(lines: DataFrame, out: str, quarantine: str) -> None:
    """Write each day's area metrics and user-count files from log lines, and
    the malformed lines, as text, to ``quarantine``."""
    refuse_input_overlap(lines, out, quarantine)
    write_quarantine(lines, quarantine)
    write_report_file_lines(area_report_file_lines(log_lines.parse_log_lines(lines, carry=("log_file",))), out)


def save_joined_report(spark: SparkSession, files: str, out: str) -> None:
    """Join saved area report files into one line per day and area. Their
    base names tell which hold user counts."""
    joined = join_tagged_reports(read_tagged_files(spark, files), ("date", "area_id"))
    write_tsv(joined.select(*AREA_REPORT.fieldNames()), out)


def save_named_report(spark: SparkSession, joined: str, lookup: DataFrame, out: str) -> None:
    """Put area names into a saved joined report; ``lookup`` has a line for
    each name given to an area, the last of which holds. Areas without a name
    get the text ``null``. Fails on a name with a TAB or a line break."""
    named = name_areas(read_tsv(spark, joined, AREA_REPORT), area_lookup(lookup))
    write_tsv(named.select(*NAMED_AREA_REPORT.fieldNames()), out, null_text=["", NO_NAME, "", "", ""])


def save_area_ranking(spark: SparkSession, named: str, out: str) -> None:
    """Rank a saved named report within each day and write it in that order."""
    by_day = Window.partitionBy("date").orderBy(F.desc("pv"), F.desc("click"), "area_name", "user_count")
    ranked = read_tsv(spark, named, NAMED_AREA_REPORT).withColumn("rank", F.row_number().over(by_day))
    write_tsv(ranked.select(*AREA_RANKING.fieldNames()).orderBy("date", "rank"), out)


def save_area_reports(
    spark: SparkSession, source: str | DataFrame, lookup: DataFrame, out: str, start: str | None = None
) -> None:
    """Run the steps of the area ranking, each into its folder below ``out``.

    ``source`` are log lines, or the saved result of the step named by
    ``start``, from which the later steps go on.
    """
    if start is not None and start not in AREA_STEPS[:-1]:
        raise ValueError(f"start must be one of {AREA_STEPS[:-1]}")
    steps = AREA_STEPS if start is None else AREA_STEPS[AREA_STEPS.index(start) + 1 :]
    folders = {step: f"{out.rstrip('/')}/{step}" for step in steps}
    inputs = spark.read.option("recursiveFileLookup", "true").text(source) if start else source
    for held in (inputs, lookup):
        refuse_input_overlap(held, *folders.values())
    if start is None:
        save_area_files(source, folders["files"], f"{out.rstrip('/')}/quarantine")
    else:
        folders[start] = source
    if "joined" in steps:
        save_joined_report(spark, folders["files"], folders["joined"])
    if "named" in steps:
        save_named_report(spark, folders["joined"], lookup, folders["named"])
    save_area_ranking(spark, folders["named"], folders["ranking"])


def area_ranking_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's areas ranked by impressions and clicks, from raw log lines
    through all saved reports."""
    out = work_dir(spark, f"area-ranking-{uuid.uuid4().hex}")
    save_area_reports(spark, _lines(spark, data_dir), read_table(spark, data_dir, "area_info"), out)
    return read_tsv(spark, f"{out}/ranking", AREA_RANKING)


AREA_RANKING_FROM_LINES_SQL = _CHECKED_LINES_SQL + f""", g AS (
  SELECT date, area_id, {_COUNTS_SQL}, CAST(count(DISTINCT device_id) AS BIGINT) AS user_count
  FROM parsed GROUP BY date, area_id),
names AS (SELECT area_id, arg_max(area_name, line_no) AS area_name FROM area_info GROUP BY area_id),
named AS (SELECT date, coalesce(area_name, 'null') AS area_name, pv, click, user_count FROM g LEFT JOIN names USING (area_id))
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY pv DESC, click DESC, area_name, user_count) AS INT) AS rank,
       area_name, pv, click, user_count
FROM named"""


def write_quarantine(lines: DataFrame, out: str) -> None:
    """Write the malformed lines as text: file, line number, reason, and the
    line as it was."""
    malformed = log_lines.quarantined_lines(lines)
    text = F.concat_ws("\t", tsv_line(["log_file", "line_no", "reason"]), "value")
    write_lines(malformed.select(text.alias("line")), out)


def area_day_counts(lines: DataFrame) -> DataFrame:
    """All that the three reports need, per day and area: events with a view
    type, impressions, clicks, distinct devices, and the counts of each
    terminal type."""
    events = log_lines.parse_log_lines(lines, carry=("log_file",)).withColumn("_type", terminal_type("terminal_id"))
    return events.groupBy("date", "area_id").agg(
        F.count("view_type").alias("typed"), agg.impressions(), agg.clicks(), agg.devices(), *agg.terminal_sums()
    )


def combined_reports(counts: DataFrame) -> DataFrame:
    """The daily, terminal and area reports of :func:`area_day_counts` as one
    table: ``report, date, name, pv, click, click_rate, user_count``."""
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)
    terminals = counts.agg(*[total(c) for c in counts.columns if c[-1].isdigit()])
    reports = {
        "daily": counts.filter("typed > 0").groupBy("date").agg(total("pv"), total("click")).withColumn("name", F.lit("")),
        "terminal": agg.terminal_rows(terminals).withColumnRenamed("terminal_type", "name").withColumn("date", F.lit("")),
        "area": counts.withColumnRenamed("area_id", "name"),
    }
    found = None
    for report, rows in reports.items():
        users = F.col("user_count") if report == "area" else F.lit(None).cast("bigint")
        rows = rows.select(
            F.lit(report).alias("report"), "date", "name", "pv", "click", click_rate("click", "pv").alias("click_rate"), users.alias("user_count")
        )
        found = rows if found is None else found.union(rows)
    return found


def save_log_reports(lines: DataFrame, out: str) -> DataFrame:
    """Write the daily, terminal and area reports of log lines as text below
    ``out``, with the malformed lines, and return them as one table.

    The lines are parsed once; their counts per day and area are kept in
    ``<out>/counts`` and all reports are made from them. Earlier output is
    replaced.
    """
    folders = {name: f"{out.rstrip('/')}/{name}" for name in ("quarantine", "counts", "daily", "terminal", "area")}
    refuse_input_overlap(lines, *folders.values())
    write_quarantine(lines, folders["quarantine"])
    spark, counts = lines.sparkSession, area_day_counts(lines)
    counts.write.mode("overwrite").parquet(folders["counts"])
    reports = combined_reports(spark.read.schema(counts.schema).parquet(folders["counts"]))
    columns = {
        "daily": ["date", "pv", "click", "click_rate"],
        "terminal": ["name", "pv", "click", "click_rate"],
        "area": ["date", "name", "pv", "click", "click_rate", "user_count"],
    }
    for report, names in columns.items():
        rows = reports.filter(F.col("report") == report).withColumn("click_rate", float_text("click_rate"))
        write_tsv(rows.select(*names).orderBy(*names[:2]), folders[report])
    return reports


def log_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily, terminal and area reports of raw log lines, written as text
    and returned as one table."""
    return save_log_reports(_lines(spark, data_dir), work_dir(spark, f"log-reports-{uuid.uuid4().hex}"))


LOG_REPORT_RUN_SQL = _CHECKED_LINES_SQL + f""", terminals AS (
  SELECT view_type, CASE WHEN terminal_id IN ('1.1', '1.2', '2.1', '2.2', '4.1') THEN 'Mobile'
                         WHEN terminal_id = '3.1' THEN 'PC'
                         WHEN terminal_id IN ('5.1', '6.1') THEN 'WeChat' ELSE 'Other' END AS name
  FROM parsed
  UNION ALL SELECT NULL, unnest(['Mobile', 'PC', 'WeChat', 'Other'])),
reports AS (
  SELECT 'daily' AS report, date, '' AS name, {_COUNTS_SQL}, CAST(NULL AS BIGINT) AS user_count
  FROM parsed WHERE view_type IS NOT NULL GROUP BY date
  UNION ALL SELECT 'terminal', '', name, {_COUNTS_SQL}, NULL FROM terminals GROUP BY name
  UNION ALL SELECT 'area', date, area_id, {_COUNTS_SQL}, CAST(count(DISTINCT device_id) AS BIGINT) FROM parsed GROUP BY date, area_id)
SELECT report, date, name, pv, click, {_RATE_SQL} AS click_rate, user_count FROM reports"""
