"""Physical plans: filters reach the scan, aggregations are partial, the
lookup is broadcast, narrow jobs do not shuffle, nothing runs in Python."""

from __future__ import annotations

import os

from adpulse.plans import area_reports, audiences, documents, line_jobs, log_reports, partials
from adpulse.sinks.tables import write_log_by_file_day
from adpulse.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_advertiser_filter_is_pushed_and_narrow(spark, small_dir):
    plan = _plan(log_reports.advertiser_rows(spark, small_dir))
    assert "Exchange" not in plan
    assert "EqualTo(advertiser_id,larkspur)" in plan


def test_daily_metrics_reads_two_columns_and_aggregates_partially(spark, small_dir):
    df = log_reports.daily_metrics(spark, small_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<view_type:int,date:string>" in plan
    partial = plan.index("partial_count")
    assert plan.index("Exchange hashpartitioning(date") < partial
    assert "IsNotNull(view_type)" in plan


def test_distinct_devices_first_group_on_the_device(spark, small_dir):
    plan = _plan(log_reports.area_user_count(spark, small_dir))
    assert "Exchange hashpartitioning(date#" in plan and "device_id" in plan.split("Exchange")[2]


def test_file_day_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(log_reports.daily_metrics_of_file_day(spark, small_dir))
    assert "StringContains(log_file,ad_20190103)" in plan


def test_lookup_join_is_broadcast(spark, small_dir):
    plan = _plan(area_reports.named_area_report(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_area_join_shuffles_once(spark, small_dir):
    plan = _plan(area_reports.area_report_join(spark, small_dir))
    assert plan.count("Exchange") == 1


def test_repeated_events_are_not_sorted_before_the_shuffle(spark, small_dir):
    """Such a sort would hold a whole file split in memory."""
    after, before = _plan(audiences.deduplicated_ad_log(spark, small_dir)).split("Exchange", 1)
    assert "Sort" in after and "Sort" not in before


def test_no_plan_runs_python(spark, small_dir):
    jobs = [
        getattr(mod, name)
        for mod in (log_reports, line_jobs, area_reports, partials, documents)
        for name in dir(mod)
        if name.endswith("_SQL") and not name.startswith("_") and callable(getattr(mod, name[:-4].lower(), None))
        for name in [name[:-4].lower()]
        if name != "daily_metrics_upsert"
    ]
    for job in jobs:
        plan = _plan(job(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_group_maxima_are_broadcast_back(spark, small_dir):
    df = area_reports.area_ranking_seven_columns(spark, small_dir)
    df.collect()
    plan = _plan(df)
    assert "isFinalPlan=true" in plan
    assert any("BroadcastHashJoin [pv#" in line for line in plan.splitlines())


def test_file_day_jobs_open_no_other_day(spark, small_dir, scratch):
    """The other days' files are damaged, which any attempt to read them shows."""
    write_log_by_file_day(read_table(spark, small_dir, "ad_log"), scratch)
    for root, _, files in os.walk(f"{scratch}/ad_log.parquet"):
        for name in files:
            if name.endswith(".parquet") and "file_day=20190103" not in root:
                os.remove(os.path.join(root, f".{name}.crc"))
                with open(os.path.join(root, name), "wb") as file:
                    file.write(b"damaged")
    found = log_reports.daily_metrics_of_file_day(spark, scratch, "20190103")
    assert "PartitionFilters: [(isnull(file_day" in _plan(found)
    assert sorted(found.collect()) == sorted(log_reports.daily_metrics_of_file_day(spark, small_dir, "20190103").collect())
