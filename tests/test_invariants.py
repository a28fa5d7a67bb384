"""Properties that hold whatever the data: merging any split of the log
gives the daily totals, the terminal report sums to the daily totals,
naming areas never changes the row count, and no result depends on how rows
are partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adpulse.operators import aggregates as agg
from adpulse.operators import ordering as order
from adpulse.operators.joins import join_area_reports, name_areas
from adpulse.plans import area_reports, log_reports
from adpulse.sources.reports import area_lookup
from adpulse.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("splits", [1, 7, 50])
def test_merging_any_split_gives_daily_totals(spark, odd_dir, splits):
    log = read_table(spark, odd_dir, "ad_log")
    split = F.pmod(F.xxhash64("id", "device_id", "log_file"), F.lit(splits)).alias("split_id")
    partial = agg.daily_metrics(log.withColumn("split_id", split), ("split_id", "date"))
    retried = partial.unionByName(partial.where(F.col("split_id") == 0))
    merged = agg.merge_partial_metrics(retried)
    assert _rows(merged) == _rows(agg.daily_metrics(log))


def test_terminal_totals_equal_daily_totals(spark, odd_dir):
    log = read_table(spark, odd_dir, "ad_log")
    t = agg.terminal_report(log).agg(F.sum("pv"), F.sum("click")).first()
    d = agg.daily_metrics(log).agg(F.sum("pv"), F.sum("click")).first()
    assert tuple(t) == tuple(d)


def test_naming_keeps_rows_and_join_keeps_every_key(spark, mid_dir):
    report = area_reports.area_report_join(spark, mid_dir)
    named = name_areas(report, area_lookup(read_table(spark, mid_dir, "area_info")))
    assert named.count() == report.count()
    log = read_table(spark, mid_dir, "ad_log")
    metrics, users = agg.area_metrics(log), agg.area_user_count(log)
    joined = join_area_reports(metrics, users, ("date", "area_id"))
    keys = metrics.select("date", "area_id").union(users.select("date", "area_id")).distinct()
    assert _rows(joined.select("date", "area_id")) == _rows(keys)


@pytest.mark.parametrize(
    "job",
    [log_reports.daily_ranking, log_reports.area_ranking_from_log, area_reports.area_ranking_seven_columns,
     log_reports.advertiser_area_metrics, area_reports.pv_bucket_sort],
)
def test_results_do_not_depend_on_partitioning(spark, odd_dir, job):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(job(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = _rows(job(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert few == many


def test_rank_matches_a_sort(spark, odd_dir):
    named = area_reports.named_area_report(spark, odd_dir)
    ranked = [tuple(r)[1:] for r in order.rank_areas(named).orderBy("rank").collect()]
    sorted_rows = [tuple(r) for r in order.sort_areas(named).collect()]
    assert ranked == sorted_rows


def test_area_join_across_days_matches_brute_force(spark, odd_dir):
    tagged = area_reports.tagged_report_scan(spark, odd_dir).collect()
    metrics, users = {}, {}
    for r in tagged:
        if r.source == "metrics":
            metrics[r.area_id] = max(metrics.get(r.area_id, (r.date, r.pv, r.click)), (r.date, r.pv, r.click))
        else:
            users[r.area_id] = max(users.get(r.area_id, (r.date, r.user_count)), (r.date, r.user_count))
    expected = set()
    for area in set(metrics) | set(users):
        m = metrics.get(area, (None, 0, 0))
        u = users.get(area, (None, 0))
        expected.add((u[0], area, m[1], m[2], u[1]))
    got = {tuple(r) for r in area_reports.area_join_across_days(spark, odd_dir).collect()}
    assert got == expected


def test_distributed_rank_equals_window_rank(spark, odd_dir):
    log = read_table(spark, odd_dir, "ad_log")
    keys = (F.col("date").desc(), F.col("id").asc(), F.col("device_id").asc(), F.col("log_file").asc(), F.col("area_id").asc())
    rows = log.select("date", "id", "device_id", "log_file", "area_id").distinct().repartition(8)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        distributed = order.rank_rows_distributed(rows, keys)
        assert distributed.rdd.getNumPartitions() > 1
        got = {tuple(r)[1:]: r[0] for r in distributed.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = {tuple(r)[1:]: r[0] for r in order.rank_rows(rows, keys).collect()}
    assert got == expected


def test_file_day_reports_add_up(spark, odd_dir):
    by_file_day = log_reports.daily_metrics_by_file_day(spark, odd_dir)
    summed = agg.with_click_rate(
        by_file_day.groupBy("date").agg(F.sum("pv").cast("bigint").alias("pv"), F.sum("click").cast("bigint").alias("click"))
    )
    assert _rows(summed) == _rows(log_reports.daily_metrics(spark, odd_dir))
    terminal = log_reports.terminal_report_by_file_day(spark, odd_dir)
    day = log_reports.DEFAULT_TERMINAL_FILE_DAY
    one_day = terminal.where(F.col("file_day") == day).drop("file_day")
    assert _rows(one_day) == _rows(log_reports.terminal_report_of_file_day(spark, odd_dir, day))
    assert terminal.groupBy("file_day").count().where("count != 4").count() == 0
