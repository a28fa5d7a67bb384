"""Distinct-device estimates stay within 5% of the exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adpulse.operators import aggregates as agg
from adpulse.plans import device_ranges, log_reports
from adpulse.sources.tables import read_table


@pytest.mark.parametrize(
    "job,keys,est",
    [
        (log_reports.area_user_count_approx, ["date", "area_id"], "user_count_est"),
        (log_reports.daily_active_devices_approx, ["date"], "devices_est"),
        (log_reports.advertiser_reach_approx, ["advertiser_id"], "reach_est"),
    ],
)
def test_estimates_within_five_percent(spark, mid_dir, job, keys, est):
    exact = agg.distinct_devices(read_table(spark, mid_dir, "ad_log"), keys, "exact")
    got = job(spark, mid_dir)
    joined = got.join(exact, keys, "full")
    assert joined.where(F.col(est).isNull() | F.col("exact").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col(est) - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.05


@pytest.mark.parametrize("start,end", [("20190102", "20190105"), ("", "20190101"), ("20190107", "20190107"), ("20190105", "20190102")])
def test_ranges_of_days_from_stored_summaries(spark, mid_dir, scratch, start, end):
    """Loads in any order, one of them repeated, count each device once."""
    log, table = read_table(spark, mid_dir, "ad_log"), f"{scratch}/summaries"
    for load in (log.where("id % 3 = 1"), log.where("id % 3 != 1"), log.where("id % 3 = 1")):
        device_ranges.add_device_summaries(load, table)
    found = device_ranges.devices_in_range(spark, table, start, end)
    exact = agg.distinct_devices(log.where(F.col("date").between(start, end)), "area_id", "exact")
    both = found.join(exact, "area_id", "full").collect()
    assert bool(both) == (start <= end)
    assert all(abs(r["user_count_est"] - r["exact"]) <= 0.05 * r["exact"] for r in both)
