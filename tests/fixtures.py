"""Small hand-made inputs with known results. Every row is made up for the
tests; ``|`` in the texts below stands for one TAB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.schemas import AD_LOG, AREA_INFO, REPORT_LINES

AD_LOG_TEXT = """\
1|apple|15|1|11|1.1|1|d1|20190101
2|apple|15|1|11|1.2|1|d2|20190101
3|birch|30|2|44|3.1|1|d3|20190101
4|apple|15|1|11|1.1|2|d1|20190101
5|Apple|15|1|44|9.9|2|d4|20190102
6|birch|30|2|44|4.1|3|d3|20190103
7|apple|15|1|11|2.1||d5|20190104
8|cedar|5|3|31|2.2|1|d6|20190107
9|cedar|5|3|31|3.1|2|d6|20190107
10|apple|5|3|31|8.8|2|d7|20190107"""

METRICS_TEXT = """\
20190107|44|25|13
20190107|11|25|9
20190107|31|40|2
20190107|99|7|1"""

USERS_TEXT = """\
20190107|44|24
20190107|11|20
20190107|31|33
20190107|50|5"""

LOOKUP_TEXT = """\
44|广东
11|old name
31|上海
50|重庆
11|北京"""

WORDS_TEXT = ["a|b|a", "A|a b", "|b||", "", "||"]


def tabs(text: str) -> str:
    return text.replace("|", "\t")


def ad_log(spark: SparkSession) -> DataFrame:
    rows = []
    for line in AD_LOG_TEXT.splitlines():
        f = line.split("|")
        view_type = int(f[6]) if f[6] else None
        rows.append((*f[:6], view_type, f[7], f[8], f"/logs/h1/ad_{f[8]}.txt"))
    return spark.createDataFrame(rows, AD_LOG)


def report_lines(spark: SparkSession, day: str = "20190107", extra_metrics: list[str] | None = None) -> DataFrame:
    rows = []
    metrics = METRICS_TEXT.splitlines() + (extra_metrics or [])
    for i, line in enumerate(metrics, start=1):
        rows.append((f"/reports/area/{day}/sum_group_by_area_{day}.txt", i, tabs(line)))
    for i, line in enumerate(USERS_TEXT.splitlines(), start=1):
        rows.append((f"/reports/area/{day}/sum_user_count_by_area_{day}.txt", i, tabs(line)))
    return spark.createDataFrame(rows, REPORT_LINES)


def area_info(spark: SparkSession) -> DataFrame:
    rows = [(*line.split("|"), i) for i, line in enumerate(LOOKUP_TEXT.splitlines(), start=1)]
    return spark.createDataFrame(rows, AREA_INFO)
