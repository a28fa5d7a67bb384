"""Known results on small hand-made inputs (see tests/fixtures.py)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adpulse.operators import aggregates as agg
from adpulse.operators import filters as flt
from adpulse.operators import ordering as order
from adpulse.operators.joins import join_area_reports, name_areas
from adpulse.operators.validation import lookup_conflicts, malformed_line_report
from adpulse.operators.words import token_count, word_count
from adpulse.plans import area_reports, log_reports
from adpulse.plans.area_reports import joined_day
from adpulse.sources import log_lines
from adpulse.sources.reports import area_lookup, metrics_side, tag_report_lines, users_side
from tests import fixtures


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The hand-made inputs as a data folder."""
    path = str(tmp_path_factory.mktemp("golden"))
    for name in ("ad_log", "report_lines", "area_info"):
        getattr(fixtures, name)(spark).write.parquet(f"{path}/{name}.parquet")
    return path


def test_advertiser_rows_exact_match(spark):
    ids = [r.id for r in flt.advertiser_rows(fixtures.ad_log(spark), "apple").collect()]
    assert sorted(ids, key=int) == ["1", "2", "4", "7", "10"]


def test_daily_ranking(spark):
    daily = agg.daily_metrics(fixtures.ad_log(spark))
    ranked = [tuple(r) for r in order.rank_days(daily).orderBy("rank").collect()]
    assert ranked == [
        ("20190101", 3, 1, pytest.approx(0.33333334), 1),
        ("20190107", 1, 2, 2.0, 2),
        ("20190102", 0, 1, 0.0, 3),
        ("20190103", 0, 0, 0.0, 4),
    ]


def test_terminal_report_always_four_rows(spark):
    rows = {r.terminal_type: (r.pv, r.click) for r in agg.terminal_report(fixtures.ad_log(spark)).collect()}
    assert rows == {"Mobile": (3, 1), "PC": (1, 1), "WeChat": (0, 0), "Other": (0, 2)}
    empty = agg.terminal_report(fixtures.ad_log(spark).where(F.lit(False)))
    assert sorted(tuple(r) for r in empty.collect()) == [("Mobile", 0, 0), ("Other", 0, 0), ("PC", 0, 0), ("WeChat", 0, 0)]


def test_area_metrics_and_users_of_one_day(spark):
    log = flt.date_range(fixtures.ad_log(spark), "20190107", "20190107")
    assert [tuple(r) for r in agg.area_metrics(log).collect()] == [("20190107", "31", 1, 2)]
    assert [tuple(r) for r in agg.area_user_count(log).collect()] == [("20190107", "31", 2)]


def test_date_range_and_file_day(spark):
    log = fixtures.ad_log(spark)
    assert flt.date_range(log, "20190102", "20190104").count() == 3
    assert flt.date_range(log, None, "20190101").count() == 4
    assert flt.file_day_rows(log, "20190107").count() == 3


def _area_report(spark, extra=None):
    return joined_day(tag_report_lines(fixtures.report_lines(spark, extra_metrics=extra)), "20190107")


def test_area_join_is_full_outer_with_user_side_date(spark):
    rows = {r.area_id: tuple(r) for r in _area_report(spark).collect()}
    assert rows == {
        "11": ("20190107", "11", 25, 9, 20),
        "31": ("20190107", "31", 40, 2, 33),
        "44": ("20190107", "44", 25, 13, 24),
        "50": ("20190107", "50", 0, 0, 5),
        "99": (None, "99", 7, 1, 0),
    }


def test_repeated_area_keeps_latest_date(spark):
    with_old = _area_report(spark, extra=["20190106|44|99|99"])
    assert {tuple(r) for r in with_old.collect()} == {tuple(r) for r in _area_report(spark).collect()}


def test_inner_join_keeps_areas_of_both_files(spark):
    tagged = tag_report_lines(fixtures.report_lines(spark))
    inner = join_area_reports(metrics_side(tagged), users_side(tagged), how="inner")
    assert sorted(r.area_id for r in inner.collect()) == ["11", "31", "44"]


def _named(spark):
    return name_areas(_area_report(spark), area_lookup(fixtures.area_info(spark)))


def test_area_ranking(spark):
    ranked = order.rank_areas(_named(spark)).orderBy("rank")
    rows = [tuple(r)[1:] for r in ranked.collect()]
    assert rows == [
        ("20190107", "上海", 40, 2, 33),
        ("20190107", "广东", 25, 13, 24),
        ("20190107", "北京", 25, 9, 20),
        (None, None, 7, 1, 0),
        ("20190107", "重庆", 0, 0, 5),
    ]


def test_seven_column_layout(spark):
    named = order.group_leader_click(_named(spark))
    ranked = order.rank_areas(named).orderBy("rank")
    rows = [(r.date, r.area_name, r.pv, r.group_max_click, r.user_count, r.pv, r.click) for r in ranked.collect()]
    assert rows == [
        ("20190107", "上海", 40, 2, 33, 40, 2),
        ("20190107", "广东", 25, 13, 24, 25, 13),
        ("20190107", "北京", 25, 13, 20, 25, 9),
        (None, None, 7, 1, 0, 7, 1),
        ("20190107", "重庆", 0, 0, 5, 0, 0),
    ]


def test_bucket_layout(spark):
    laid = order.bucket_layout(_named(spark), 3).collect()
    by_bucket = {}
    for r in sorted(laid, key=lambda r: (r.bucket, r.seq)):
        by_bucket.setdefault(r.bucket, []).append(r.area_name)
    assert by_bucket == {0: ["重庆"], 1: ["上海", "广东", "北京", None]}


def test_lookup_latest_line_wins_and_conflicts(spark):
    names = {r.area_id: r.area_name for r in area_lookup(fixtures.area_info(spark)).collect()}
    assert names["11"] == "北京"
    conflicts = [tuple(r) for r in lookup_conflicts(fixtures.area_info(spark)).collect()]
    assert conflicts == [("11", 2, 2, "北京")]


def test_token_count(spark):
    lines = spark.createDataFrame([(fixtures.tabs(t),) for t in fixtures.WORDS_TEXT], "value string")
    got = sorted(tuple(r) for r in token_count(lines).collect())
    assert got == [("", 2), ("A", 1), ("a", 2), ("a b", 1), ("b", 2)]


def test_word_count_splits_on_blanks(spark):
    docs = spark.createDataFrame([(1, "a  b\tc\r\nd a"), (2, None), (3, " a ")], "doc_id bigint, text string")
    assert sorted(tuple(r) for r in word_count(docs).collect()) == [("a", 3), ("b", 1), ("c", 1), ("d", 1)]


# Each case changes the first log line; ``valid`` is whether parsing keeps
# it, ``nine`` whether it has exactly nine fields.
MALFORMED_CASES = [
    ("empty date", "1|apple|15|1|11|1.1|1|d1|", False, False, "too_few_fields"),
    ("tenth field", "1|apple|15|1|11|1.1|1|d1|20190101|x", True, False, None),
    ("two trailing tabs", "1|apple|15|1|11|1.1|1|d1|20190101||", True, True, None),
    ("letter view type", "1|apple|15|1|11|1.1|x|d1|20190101", False, True, "bad_view_type"),
    ("spaced view type", "1|apple|15|1|11|1.1| 1|d1|20190101", False, True, "bad_view_type"),
    ("leading zero", "1|apple|15|1|11|1.1|01|d1|20190101", True, True, None),
    ("plus sign", "1|apple|15|1|11|1.1|+1|d1|20190101", True, True, None),
    ("too large", "1|apple|15|1|11|1.1|99999999999|d1|20190101", False, True, "bad_view_type"),
    ("empty line", "", False, False, "too_few_fields"),
    ("empty view type", "1|apple|15|1|11|1.1||d1|20190101", True, True, None),
]


@pytest.mark.parametrize("case,text,valid,nine,reason", MALFORMED_CASES, ids=[c[0] for c in MALFORMED_CASES])
def test_malformed_lines(spark, case, text, valid, nine, reason):
    lines = spark.createDataFrame([("/logs/h1/ad_20190101.txt", 1, fixtures.tabs(text))], "log_file string, line_no bigint, value string")
    parsed = log_lines.parse_log_lines(lines).collect()
    assert len(parsed) == (1 if valid else 0)
    if valid and text.split("|")[6] in ("01", "+1"):
        assert parsed[0].view_type == 1
    assert log_lines.lines_with_fields(lines).count() == (1 if nine else 0)
    report = [tuple(r) for r in malformed_line_report(lines).collect()]
    assert report == ([] if reason is None else [("/logs/h1/ad_20190101.txt", reason, 1)])
    with_advertiser = log_lines.advertiser_lines(lines, "apple").collect()
    assert len(with_advertiser) == (1 if nine else 0)
    if nine:
        assert with_advertiser[0].value == fixtures.tabs(text)


def test_parse_fails_on_malformed_when_asked(spark):
    lines = spark.createDataFrame([("f", 1, "")], "log_file string, line_no bigint, value string")
    with pytest.raises(Exception):
        log_lines.parse_log_lines(lines, on_malformed="fail").collect()


def test_merge_partials_counts_each_partial_once(spark):
    partials = spark.createDataFrame(
        [(1, "d1", 10, 5, 0.5), (1, "d1", 10, 5, 0.5), (2, "d1", 30, 3, 0.1), (2, "d0", 0, 4, 0.0)],
        "split_id bigint, date string, pv bigint, click bigint, click_rate float",
    )
    got = sorted(tuple(r) for r in agg.merge_partial_metrics(partials).collect())
    assert got == [("d0", 0, 4, 0.0), ("d1", 40, 8, pytest.approx(0.2))]


def test_buckets_are_never_negative(spark):
    report = spark.createDataFrame(
        [("d", "a", -4, 1, 1), ("d", "b", -3, 1, 1), ("d", "c", 5, 0, 2)],
        "date string, area_name string, pv bigint, click bigint, user_count bigint",
    )
    assert {(r.area_name, r.bucket) for r in order.bucket_layout(report, 3).collect()} == {("a", 2), ("b", 0), ("c", 2)}


def test_events_and_terminals_of_each_row(spark, folder):
    flags = {r["id"]: (r["pv"], r["click"]) for r in log_reports.event_flags(spark, folder).collect()}
    assert flags == {i: (int(i in "1238"), int(i in ("4", "5", "9", "10"))) for i in ("1", "2", "3", "4", "5", "6", "8", "9", "10")}
    types = {r["id"]: r["terminal_type"] for r in log_reports.terminal_classification(spark, folder).collect()}
    assert types == {i: "Mobile" for i in "124678"} | {"3": "PC", "9": "PC", "5": "Other", "10": "Other"}


def test_daily_and_terminal_metrics_of_advertisers(spark, folder):
    daily = {tuple(r) for r in log_reports.advertiser_daily_metrics(spark, folder).collect()}
    assert daily == {
        ("apple", "20190101", 2, 1, 0.5), ("birch", "20190101", 1, 0, 0.0), ("Apple", "20190102", 0, 1, 0.0),
        ("birch", "20190103", 0, 0, 0.0), ("cedar", "20190107", 1, 1, 1.0), ("apple", "20190107", 0, 1, 0.0),
    }
    by_type = {tuple(r) for r in log_reports.daily_terminal_metrics(spark, folder).collect()}
    assert by_type == {
        ("20190101", "Mobile", 2, 1, 0.5), ("20190101", "PC", 1, 0, 0.0), ("20190102", "Other", 0, 1, 0.0), ("20190103", "Mobile", 0, 0, 0.0),
        ("20190107", "Mobile", 1, 0, 0.0), ("20190107", "PC", 0, 1, 0.0), ("20190107", "Other", 0, 1, 0.0),
    }
    terminals = {tuple(r) for r in log_reports.advertiser_terminal_report(spark, folder).collect()}
    assert terminals == {
        ("apple", "Mobile", 2, 1), ("apple", "Other", 0, 1), ("Apple", "Other", 0, 1), ("birch", "PC", 1, 0), ("birch", "Mobile", 0, 0),
        ("cedar", "Mobile", 1, 0), ("cedar", "PC", 0, 1),
    }


def test_late_rows(spark, scratch):
    """One row of the third day arrived with the file of the seventh."""
    late = F.when(F.col("id") == "6", "/logs/h1/ad_20190107.txt").otherwise(F.col("log_file"))
    fixtures.ad_log(spark).withColumn("log_file", late).write.parquet(f"{scratch}/ad_log.parquet")
    assert [tuple(r) for r in log_reports.late_rows_by_file_day(spark, scratch).collect()] == [("20190107", "20190103", 1)]


def test_area_reports_of_all_days_and_named_ones(spark, folder):
    by_day = {tuple(r) for r in area_reports.area_report_by_day(spark, folder).collect()}
    assert by_day == {("20190107", *r) for r in [("44", 25, 13, 24), ("11", 25, 9, 20), ("31", 40, 2, 33), ("99", 7, 1, 0), ("50", 0, 0, 5)]}
    named = {tuple(r) for r in area_reports.named_area_report_inner(spark, folder).collect()}
    assert {r[1:] for r in named} == {("广东", 25, 13, 24), ("北京", 25, 9, 20), ("上海", 40, 2, 33), ("重庆", 0, 0, 5)}
