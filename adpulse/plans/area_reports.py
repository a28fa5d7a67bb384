"""Area reports: the daily area metrics and user-count report files joined
into one report, named from the area lookup, ranked and laid out.

Report files come in pairs per day, stored under a folder named for the day:
``sum_group_by_area_<day>.txt`` (``date, area_id, pv, click``) and
``sum_user_count_by_area_<day>.txt`` (``date, area_id, user_count``); the
``sum_user_count`` prefix tells them apart. An area repeated within one kind
of file keeps its greatest line. The join keeps areas of either file, with
missing measures 0, and takes the day from the user-count side. The lookup
(``area_info``) names areas; for a code on several lines the latest line wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.text import tsv_line
from adpulse.operators import ordering as order
from adpulse.operators import validation
from adpulse.operators.joins import join_tagged_reports, name_areas
from adpulse.sinks.text import refuse_input_overlap, write_lines
from adpulse.sources import reports
from adpulse.sources.tables import read_table

# Day used when a job is run without one: the last day of the example week.
DEFAULT_DAY = "20190107"

# Report lines typed by the kind of file they come from, in SQL.
_TAGGED_SQL = """WITH t AS (
  SELECT src_file, line_no,
         CASE WHEN starts_with(string_split(src_file, '/')[-1], 'sum_user_count') THEN 'users'
              ELSE 'metrics' END AS source,
         string_split(value, chr(9)) AS f
  FROM report_lines),
tagged AS (
  SELECT src_file, line_no, source, f[1] AS date, f[2] AS area_id,
         CASE WHEN source = 'users' THEN 0 ELSE TRY_CAST(f[3] AS BIGINT) END AS pv,
         CASE WHEN source = 'users' THEN 0 ELSE TRY_CAST(f[4] AS BIGINT) END AS click,
         CASE WHEN source = 'users' THEN TRY_CAST(f[3] AS BIGINT) ELSE 0 END AS user_count
  FROM t),
names AS (SELECT area_id, arg_max(area_name, line_no) AS area_name FROM area_info GROUP BY area_id)
"""

# One day's joined report ``joined``, keyed by area code alone.
_JOINED_SQL = _TAGGED_SQL + """,
day AS (SELECT * FROM tagged WHERE contains(src_file, '/20190107/')),
m AS (SELECT area_id, pv, click FROM (
        SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY date DESC, pv DESC, click DESC) AS rn
        FROM day WHERE source = 'metrics') WHERE rn = 1),
u AS (SELECT area_id, date, user_count FROM (
        SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY date DESC, user_count DESC) AS rn
        FROM day WHERE source = 'users') WHERE rn = 1),
joined AS (
  SELECT u.date AS date, coalesce(m.area_id, u.area_id) AS area_id,
         coalesce(m.pv, 0) AS pv, coalesce(m.click, 0) AS click, coalesce(u.user_count, 0) AS user_count,
         m.area_id IS NOT NULL AS has_metrics, u.area_id IS NOT NULL AS has_users
  FROM m FULL OUTER JOIN u ON m.area_id = u.area_id),
named AS (SELECT joined.*, names.area_name FROM joined LEFT JOIN names USING (area_id))
"""

_AREA_ORDER_SQL = "pv DESC, click DESC, area_name ASC NULLS FIRST, date ASC NULLS FIRST, user_count ASC"


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tag_report_lines(read_table(spark, data_dir, "report_lines"))


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.area_lookup(read_table(spark, data_dir, "area_info"))


def tagged_report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both kinds of area report files as one typed table: ``source`` is
    ``users`` for user-count files and ``metrics`` otherwise."""
    return _tagged(spark, data_dir)


TAGGED_REPORT_SCAN_SQL = _TAGGED_SQL + "SELECT * FROM tagged"


def area_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per area code, the latest line winning."""
    return _lookup(spark, data_dir)


AREA_LOOKUP_SQL = _TAGGED_SQL + "SELECT * FROM names"


def area_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area codes defined on several lookup lines, with their final name."""
    return validation.lookup_conflicts(read_table(spark, data_dir, "area_info"))


AREA_LOOKUP_CONFLICTS_SQL = """SELECT area_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT area_name) AS BIGINT) AS names, arg_max(area_name, line_no) AS final_name
FROM area_info GROUP BY area_id HAVING count(*) >= 2"""


def joined_day(tagged: DataFrame, day: str, how: str = "full") -> DataFrame:
    """One day's area metrics joined with its user counts, keyed by area."""
    of_day = tagged.where(F.col("src_file").contains(f"/{day}/"))
    return join_tagged_reports(of_day, ("area_id",), how)


def area_report_join(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day's area report: metrics and user counts, one row per area of
    either file (full outer join on the area code)."""
    return joined_day(_tagged(spark, data_dir), day)


AREA_REPORT_JOIN_SQL = _JOINED_SQL + "SELECT date, area_id, pv, click, user_count FROM joined"


def write_area_report(report: DataFrame, out: str) -> None:
    """Write an area report as TAB-separated text, a NULL day as an empty field."""
    write_lines(report.select(tsv_line(["date", "area_id", "pv", "click", "user_count"]).alias("line")), out)


def area_report_inner(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day's area report restricted to areas present in both files."""
    return joined_day(_tagged(spark, data_dir), day, how="inner")


AREA_REPORT_INNER_SQL = _JOINED_SQL + (
    "SELECT date, area_id, pv, click, user_count FROM joined WHERE has_metrics AND has_users"
)


def area_report_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """All days' area reports: one row per day and area of either file."""
    return join_tagged_reports(_tagged(spark, data_dir), ("date", "area_id"), "full")


AREA_REPORT_BY_DAY_SQL = _TAGGED_SQL + """,
m AS (SELECT date, area_id, max(struct_pack(pv := pv, click := click)) AS s
      FROM tagged WHERE source = 'metrics' GROUP BY date, area_id),
u AS (SELECT date, area_id, max(user_count) AS user_count FROM tagged WHERE source = 'users' GROUP BY date, area_id)
SELECT coalesce(m.date, u.date) AS date, coalesce(m.area_id, u.area_id) AS area_id,
       coalesce(m.s.pv, 0) AS pv, coalesce(m.s.click, 0) AS click, coalesce(u.user_count, 0) AS user_count
FROM m FULL OUTER JOIN u ON m.date = u.date AND m.area_id = u.area_id"""


def area_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's area report next to the change since the previous day with
    reports. An area missing on one of the two days has 0 there.

    Every row counts for its own day and, as the earlier value, for the next
    one, so the days are compared by one aggregation.
    """
    daily = join_tagged_reports(_tagged(spark, data_dir), ("date", "area_id"))
    following = F.lead("date").over(Window.orderBy("date"))  # one row for each day
    days = daily.select("date").distinct().select("date", following.alias("next_date"), F.lag("date").over(Window.orderBy("date")).isNull().alias("is_first"))
    own = F.when(~F.col("is_first"), F.struct("date", F.lit(1).alias("now")))
    later = F.when(F.col("next_date").isNotNull(), F.struct(F.col("next_date").alias("date"), F.lit(0).alias("now")))
    counted = daily.join(days, "date").withColumn("day", F.explode(F.array(own, later))).where("day IS NOT NULL")
    measures = ("pv", "click", "user_count")
    return counted.groupBy("day.date", "area_id").agg(
        *[F.sum(F.col("day.now") * F.col(m)).cast("bigint").alias(m) for m in measures],
        *[F.sum((2 * F.col("day.now") - 1) * F.col(m)).cast("bigint").alias(f"{m}_change") for m in measures],
    )


AREA_REPORT_CHANGES_SQL = AREA_REPORT_BY_DAY_SQL.replace("\nSELECT coalesce(m.date", ",\nr AS (SELECT coalesce(m.date", 1) + """),
d AS (SELECT date, lag(date) OVER (ORDER BY date) AS before FROM (SELECT DISTINCT date FROM r)),
k AS (SELECT DISTINCT d.date, d.before, r.area_id FROM d JOIN r ON r.date IN (d.date, d.before) WHERE d.before IS NOT NULL)
SELECT k.date, k.area_id, coalesce(a.pv, 0) AS pv, coalesce(a.click, 0) AS click, coalesce(a.user_count, 0) AS user_count,
       coalesce(a.pv, 0) - coalesce(b.pv, 0) AS pv_change, coalesce(a.click, 0) - coalesce(b.click, 0) AS click_change,
       coalesce(a.user_count, 0) - coalesce(b.user_count, 0) AS user_count_change
FROM k LEFT JOIN r a ON a.date = k.date AND a.area_id = k.area_id LEFT JOIN r b ON b.date = k.before AND b.area_id = k.area_id"""


def area_join_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """All days' report files joined on the area code alone: one row per
    area, each side keeping its greatest ``(date, measures)``, the day taken
    from the user-count side.

    Keyed by area only, a multi-day input collapses to one line per area per
    side, so days mix; :func:`area_report_by_day` is the per-day report.
    This form reproduces area reports that were built over several days'
    files at once.
    """
    return join_tagged_reports(_tagged(spark, data_dir), ("area_id",), "full")


def named_area_report(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day's area report with area names in place of area codes; an
    area without a lookup line keeps its row with a NULL name."""
    return name_areas(area_report_join(spark, data_dir, day), _lookup(spark, data_dir))


NAMED_AREA_REPORT_SQL = _JOINED_SQL + "SELECT date, area_name, pv, click, user_count FROM named"


def named_report_lines(named: DataFrame) -> DataFrame:
    """Named area report rows as TAB-separated lines: a NULL day as an empty
    field, a NULL name as ``null``. Fails on a value holding a TAB or a
    line break."""
    line = tsv_line(["date", "area_name", "pv", "click", "user_count"], null_text=["", "null", "", "", ""])
    return named.select(line.alias("line"))


def write_named_area_report(spark: SparkSession, data_dir: str, out: str, day: str = DEFAULT_DAY) -> None:
    """Write one day's named area report as TAB-separated text."""
    write_lines(named_report_lines(named_area_report(spark, data_dir, day)), out)


def named_area_report_inner(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day's named area report keeping only areas that have a name."""
    return name_areas(area_report_join(spark, data_dir, day), _lookup(spark, data_dir), how="inner")


NAMED_AREA_REPORT_INNER_SQL = _JOINED_SQL + (
    "SELECT date, names.area_name, pv, click, user_count FROM joined JOIN names USING (area_id)"
)


def named_area_report_tsv(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day's named area report as TAB-separated text lines."""
    return named_report_lines(named_area_report(spark, data_dir, day))


NAMED_AREA_REPORT_TSV_SQL = _JOINED_SQL + """SELECT concat_ws(chr(9), coalesce(date, ''), coalesce(area_name, 'null'),
       CAST(pv AS VARCHAR), CAST(click AS VARCHAR), CAST(user_count AS VARCHAR)) AS line FROM named"""


def group_leader_click(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day's named area report (area codes kept) where every row also
    gets the greatest click count among rows with the same impressions."""
    named = name_areas(area_report_join(spark, data_dir, day), _lookup(spark, data_dir), keep_id=True)
    return order.group_leader_click(named)


GROUP_LEADER_CLICK_SQL = _JOINED_SQL + """SELECT date, area_id, area_name, pv, click, user_count,
       max(click) OVER (PARTITION BY pv) AS group_max_click FROM named"""


def area_ranking(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day's named area report ranked by impressions, then clicks."""
    ranked = order.rank_areas(named_area_report(spark, data_dir, day))
    return ranked.select("rank", "date", "area_name", "pv", "click", "user_count")


AREA_RANKING_SQL = _JOINED_SQL + f"""SELECT CAST(row_number() OVER (ORDER BY {_AREA_ORDER_SQL}) AS INT) AS rank,
       date, area_name, pv, click, user_count FROM named"""


def write_area_ranking(spark: SparkSession, data_dir: str, out: str, day: str = DEFAULT_DAY) -> None:
    """Write the day's area ranking as one text file in rank order."""
    ranked = area_ranking(spark, data_dir, day)
    line = tsv_line(["date", "area_name", "pv", "click", "user_count"], null_text=["", "null", "", "", ""])
    write_lines(ranked.select("rank", line.alias("line")), out, order_by=["rank"], single_file=True)


def area_ranking_seven_columns(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The day's area ranking in the seven-column layout ``date, area_name,
    pv, group_max_click, user_count, pv, click``: each row shows its
    impression group's top click count next to its own counts."""
    named = named_area_report(spark, data_dir, day)
    ranked = order.rank_areas(order.group_leader_click(named))
    return ranked.select("rank", "date", "area_name", "pv", "group_max_click", "user_count", "click")


AREA_RANKING_SEVEN_COLUMNS_SQL = _JOINED_SQL + f"""SELECT CAST(row_number() OVER (ORDER BY {_AREA_ORDER_SQL}) AS INT) AS rank,
       date, area_name, pv, max(click) OVER (PARTITION BY pv) AS group_max_click, user_count, click
FROM named"""


def write_area_ranking_seven_columns(
    spark: SparkSession, data_dir: str, out: str, day: str = DEFAULT_DAY
) -> None:
    """Write ``date, area_name, pv, group_max_click, user_count, pv, click``
    lines in rank order, one file."""
    ranked = area_ranking_seven_columns(spark, data_dir, day)
    line = tsv_line(
        ["date", "area_name", "pv", "group_max_click", "user_count", "pv", "click"],
        null_text=["", "null", "", "", "", "", ""],
    )
    write_lines(ranked.select("rank", line.alias("line")), out, order_by=["rank"], single_file=True)


def pv_bucket_sort(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, n: int = 3) -> DataFrame:
    """The day's named area report in ``n`` buckets by impressions modulo
    ``n``, each bucket in ranking order."""
    return order.bucket_layout(named_area_report(spark, data_dir, day), n)


PV_BUCKET_SORT_SQL = _JOINED_SQL + f"""SELECT CAST(((pv % 3) + 3) % 3 AS INT) AS bucket,
       CAST(row_number() OVER (PARTITION BY ((pv % 3) + 3) % 3 ORDER BY {_AREA_ORDER_SQL}) AS INT) AS seq,
       date, area_name, pv, click, user_count FROM named"""


def write_pv_bucket_sort(
    spark: SparkSession, data_dir: str, out: str, day: str = DEFAULT_DAY, n: int = 3
) -> None:
    """Write one sorted file per bucket, ``<out>/bucket=<b>/``."""
    laid = pv_bucket_sort(spark, data_dir, day, n)
    refuse_input_overlap(laid, out)
    line = tsv_line(["date", "area_name", "pv", "click", "user_count"], null_text=["", "null", "", "", ""])
    out_rows = laid.repartition("bucket").sortWithinPartitions("bucket", "seq")
    out_rows.select(line.alias("value"), "bucket").write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("bucket").text(out)
