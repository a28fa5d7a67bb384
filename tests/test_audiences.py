"""Device reports over a few made-up log rows, with results worked out by hand."""

from __future__ import annotations

import pytest

from adpulse.plans import audiences, log_reports
from adpulse.schemas import AD_LOG

# advertiser, device, view type, day, file
EVENTS = [
    ("larkspur", "d1", 1, "20190101", "b"),
    ("larkspur", "d1", 1, "20190101", "a"),  # the same event, shipped again in another file
    ("larkspur", "d1", 2, "20190102", "a"),
    ("larkspur", "d2", 2, "20190101", "a"),  # clicked a day before it was shown the ad
    ("larkspur", "d2", 1, "20190102", "a"),
    ("larkspur", "", None, "20190103", "a"),
    ("Larkspur", "d1", 2, "20190102", "a"),  # another advertiser, whose ads d1 never saw
    ("other", "", 1, "20190101", "a"),
    ("other", "d3", 3, "20190101", "a"),
    ("alone", "d4", 1, "20190102", "a"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("events"))
    rows = [("1", a, "5", "1", "110000", "1.1", v, d, day, f"/logs/h/{f}.txt") for a, d, v, day, f in EVENTS]
    schema = (
        "id string, advertiser_id string, duration string, position string, area_id string, terminal_id string,"
        " view_type int, device_id string, date string, log_file string"
    )
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/ad_log.parquet")
    return path


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_audience_overlap(spark, folder):
    assert rows(audiences.advertiser_audience_overlap(spark, folder)) == [("Larkspur", 1, 1), ("other", 1, 2)]
    assert rows(audiences.advertiser_audience_overlap(spark, folder, "nobody")) == []


def test_reach_frequency(spark, folder):
    assert rows(audiences.advertiser_reach_frequency(spark, folder)) == [
        ("alone", 1, 1, 0), ("larkspur", 1, 1, 1), ("larkspur", 2, 1, 1), ("other", 1, 1, 0)
    ]


def test_retention(spark, folder):
    assert rows(audiences.device_retention(spark, folder)) == [
        ("20190101", "20190101", 4, 4), ("20190101", "20190102", 2, 4), ("20190101", "20190103", 1, 4), ("20190102", "20190102", 1, 1)
    ]


def test_unmatched_clicks(spark, folder):
    assert rows(audiences.unmatched_click_report(spark, folder)) == [
        ("Larkspur", "20190102", 1, 1), ("larkspur", "20190101", 1, 1), ("larkspur", "20190102", 1, 0)
    ]


def test_reports_run_on_the_log_without_repeats(spark, folder, tmp_path):
    audiences.write_deduplicated_ad_log(spark, folder, str(tmp_path / "clean"))
    clean = audiences.deduplicated_ad_log(spark, folder)
    assert clean.count() == 9 and clean.where("copies = 2 AND log_file = '/logs/h/a.txt'").count() == 1
    assert [r[:3] for r in rows(log_reports.daily_metrics(spark, str(tmp_path / "clean")))] == [("20190101", 2, 1), ("20190102", 2, 2)]
    with pytest.raises(ValueError):
        audiences.write_deduplicated_ad_log(spark, folder, folder)


def test_events_with_many_copies_are_combined_first(spark, scratch, monkeypatch):
    """One event is shipped 40 times in three files; a NULL view type is an event of its own."""
    monkeypatch.setattr(audiences, "TASK_ROWS", 10)
    often = [("7", "a", "5", "1", "110000", "1.1", 1, "d1", "20190101", f"/logs/h/{'bac'[i % 3]}.txt") for i in range(40)]
    others = [(str(i), "a", "5", "1", "110000", "1.1", None, "d1", "20190101", "/logs/h/c.txt") for i in (7, 8, 8)]
    spark.createDataFrame(often + others, AD_LOG).write.parquet(f"{scratch}/ad_log.parquet")
    found = audiences.deduplicated_ad_log(spark, scratch).select("id", "view_type", "log_file", "copies").collect()
    assert {tuple(r) for r in found} == {("7", 1, "/logs/h/a.txt", 40), ("7", None, "/logs/h/c.txt", 1), ("8", None, "/logs/h/c.txt", 2)}
    assert len(found) == 3


def test_retargeting_audience(spark, folder, scratch):
    """Nobody saw larkspur's ads without a click some day; d4 saw the ads of alone."""
    assert rows(audiences.retargeting_audience(spark, folder)) == []
    assert rows(audiences.retargeting_audience(spark, folder, "alone")) == [("d4", 1, "20190102")]
    for advertiser in ("other", "alone"):  # the second list takes the first one's place
        audiences.write_retargeting_audience(spark, folder, f"{scratch}/list", advertiser)
    assert [r[0] for r in spark.read.text(f"{scratch}/list").collect()] == ["d4"]


def test_click_benchmark(spark, scratch):
    """Two placements with click rates of 1/4 and 2, and one never shown."""
    shown = [("a", "1", 1)] * 3 + [("b", "1", 1), ("b", "1", 2), ("b", "2", 1), ("a", "2", 2), ("b", "2", 2), ("c", "3", 2), ("d", "1", 3)]
    table = spark.createDataFrame([(a, "1.1", p, v) for a, p, v in shown], "advertiser_id string, terminal_id string, position string, view_type int")
    table.write.parquet(f"{scratch}/ad_log.parquet")
    assert rows(audiences.advertiser_click_benchmark(spark, scratch)) == [("a", 3, 1, 0.75), ("b", 2, 2, 2.25), ("c", 0, 1, 0.0)]


def test_cleaned_log_feeds_the_reports(spark, scratch, small_dir):
    audiences.write_advertiser_name_cleanup(spark, small_dir, f"{scratch}/clean")
    names = {r["advertiser_id"]: r["main_name"] for r in audiences.advertiser_name_cleanup(spark, small_dir).collect()}
    assert names[" larkspur"] == names["LARKSPUR"] == "larkspur"
    before, after = (log_reports.advertiser_daily_metrics(spark, d).collect() for d in (small_dir, f"{scratch}/clean"))
    assert sum(r["pv"] for r in before) == sum(r["pv"] for r in after)
    assert {r["advertiser_id"] for r in after} <= set(names.values())
