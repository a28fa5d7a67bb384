"""Sources and sinks: text round trips, line numbering, overwrite guards,
per-category folders and report files written from the log."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators import aggregates as agg
from adpulse.operators.joins import join_area_reports
from adpulse.plans import area_reports, documents, line_jobs, log_reports
from adpulse.schemas import AD_LOG, DAILY_METRICS
from adpulse.sinks.tables import replace_partitions
from adpulse.sinks.text import write_by_category, write_lines
from adpulse.sources.reports import metrics_side, read_report_files, tag_report_lines, users_side
from adpulse.sources.tables import read_table
from adpulse.sources.text import read_text_lines, read_tsv


def _text(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out.extend(f.read().splitlines())
    return out


def test_line_numbers_survive_split_files(spark, scratch):
    path = os.path.join(scratch, "big.txt")
    lines = [f"line {i}\t{'x' * (i % 37)}" for i in range(1, 5001)]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    other = os.path.join(scratch, "small.txt")
    with open(other, "w", encoding="utf-8") as f:
        f.write("a\n\nb\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, [path, other])
        assert df.rdd.getNumPartitions() > 10
        got = {(os.path.basename(r.file), r.line_no): r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {**{("big.txt", i): v for i, v in enumerate(lines, start=1)},
                   ("small.txt", 1): "a", ("small.txt", 2): "", ("small.txt", 3): "b"}


def test_daily_metrics_text_round_trip(spark, mid_dir, scratch):
    out = os.path.join(scratch, "daily")
    log_reports.write_daily_metrics_tsv(spark, mid_dir, out)
    back = read_tsv(spark, out, DAILY_METRICS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, log_reports.daily_metrics(spark, mid_dir).collect()))
    n = back.count()
    log_reports.write_daily_metrics_tsv(spark, mid_dir, out)
    assert len(_text(out)) == n


def test_writer_refuses_to_overwrite_its_input(spark, scratch):
    src = os.path.join(scratch, "src")
    spark.createDataFrame([("a",)], "line string").write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(ValueError):
        write_lines(df, src)
    with pytest.raises(ValueError):
        write_lines(df, scratch)
    write_lines(df, os.path.join(scratch, "elsewhere"))


def test_word_count_output_fails_when_present(spark, small_dir, scratch):
    out = os.path.join(scratch, "words")
    line_jobs.write_log_word_count(spark, small_dir, out)
    lines = _text(out)
    words = [ln.rsplit("\t", 1)[0] for ln in lines]
    assert [w.encode() for w in words] == sorted(w.encode() for w in words)
    assert len(lines) == line_jobs.log_word_count(spark, small_dir).count()
    with pytest.raises(Exception):
        line_jobs.write_log_word_count(spark, small_dir, out)


def test_terminal_files_one_per_type(spark, small_dir, scratch):
    out = os.path.join(scratch, "terminal")
    quarantine = os.path.join(scratch, "quarantine")
    line_jobs.write_terminal_report_files(spark, small_dir, out, quarantine)
    folders = sorted(d for d in os.listdir(out) if d.startswith("terminal_type="))
    assert folders == ["terminal_type=Mobile", "terminal_type=Other", "terminal_type=PC", "terminal_type=WeChat"]
    for d in folders:
        parts = [p for p in os.listdir(os.path.join(out, d)) if p.startswith("part-")]
        assert len(parts) == 1
        (line,) = _text(os.path.join(out, d))
        assert line.split("\t")[0] == d.split("=")[1]
    assert spark.read.parquet(quarantine).count() == line_jobs.malformed_line_report(spark, small_dir).agg(F.sum("lines")).first()[0]


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_detail_by_type_keeps_every_row(spark, data, scratch, request):
    small_dir = request.getfixturevalue(data)
    out = os.path.join(scratch, "detail")
    log_reports.write_terminal_detail_by_type(spark, small_dir, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("terminal_type="))
    assert folders == ["terminal_type=Mobile", "terminal_type=Other", "terminal_type=PC", "terminal_type=WeChat"]
    total = 0
    for d in os.listdir(out):
        if d.startswith("terminal_type="):
            rows = _text(os.path.join(out, d))
            assert all(r.split("\t")[-1] == d.split("=")[1] for r in rows)
            total += len(rows)
    assert total == read_table(spark, small_dir, "ad_log").count()


def test_report_files_from_the_log_feed_the_area_join(spark, small_dir, scratch):
    out = os.path.join(scratch, "reports")
    log_reports.write_area_report_files(spark, small_dir, out)
    lines = read_report_files(spark, out)
    tagged = tag_report_lines(lines)
    assert tagged.where(F.col("source") == "users").count() > 0
    joined = join_area_reports(metrics_side(tagged), users_side(tagged), ("date", "area_id"))
    log = read_table(spark, small_dir, "ad_log")
    direct = join_area_reports(agg.area_metrics(log), agg.area_user_count(log), ("date", "area_id"))
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)
    day = tagged.select("date").first()[0]
    assert area_reports.joined_day(tagged, day).count() > 0


def test_rankings_are_written_in_rank_order(spark, small_dir, scratch):
    out = os.path.join(scratch, "ranking")
    area_reports.write_area_ranking(spark, small_dir, out)
    lines = _text(out)
    expected = area_reports.area_ranking(spark, small_dir).orderBy("rank").collect()
    assert [ln.split("\t")[2] for ln in lines] == [str(r.pv) for r in expected]
    seven = os.path.join(scratch, "seven")
    area_reports.write_area_ranking_seven_columns(spark, small_dir, seven)
    assert all(len(ln.split("\t")) == 7 for ln in _text(seven))


def test_bucket_files(spark, small_dir, scratch):
    out = os.path.join(scratch, "buckets")
    area_reports.write_pv_bucket_sort(spark, small_dir, out, n=3)
    for d in os.listdir(out):
        if d.startswith("bucket="):
            b = int(d.split("=")[1])
            rows = [ln.split("\t") for ln in _text(os.path.join(out, d))]
            assert all(int(r[2]) % 3 == b for r in rows)
            pvs = [int(r[2]) for r in rows]
            assert pvs == sorted(pvs, reverse=True)


def test_two_step_daily_ranking(spark, small_dir, scratch):
    daily, ranking, q = (os.path.join(scratch, n) for n in ("daily", "ranking", "quarantine"))
    line_jobs.write_daily_ranking_from_lines(spark, small_dir, daily, ranking, q)
    expected = line_jobs.daily_ranking_from_lines(spark, small_dir).orderBy("rank").collect()
    assert [ln.split("\t")[0] for ln in _text(ranking)] == [r.date for r in expected]


def test_named_report_text(spark, small_dir, scratch):
    out = os.path.join(scratch, "named")
    area_reports.write_named_area_report(spark, small_dir, out)
    assert len(_text(out)) == area_reports.area_report_join(spark, small_dir).count()


def test_category_writer(spark, scratch):
    df = spark.createDataFrame([("a", "x\t1"), ("b", "y\t2"), ("a", "z\t3")], "k string, line string")
    out = os.path.join(scratch, "cat")
    write_by_category(df, out, "k")
    assert sorted(_text(os.path.join(out, "k=a"))) == ["x\t1", "z\t3"]


def test_category_writer_makes_empty_folders_for_listed_categories(spark, scratch):
    df = spark.createDataFrame([("a", "x\t1"), ("b", "y\t2"), ("a", "z\t3")], "k string, line string")
    out = os.path.join(scratch, "cat_listed")
    write_by_category(df, out, "k", categories=["a", "b", "c"])
    assert sorted(d for d in os.listdir(out) if d.startswith("k=")) == ["k=a", "k=b", "k=c"]
    assert os.listdir(os.path.join(out, "k=c")) == []
    back = spark.read.text(out)
    assert sorted((r.k, r.value) for r in back.collect()) == [("a", "x\t1"), ("a", "z\t3"), ("b", "y\t2")]
    write_by_category(df, out, "k", categories=["a", "b", "c"])
    assert spark.read.text(out).count() == 3


def test_category_writer_refuses_names_that_need_escaping(spark, scratch):
    df = spark.createDataFrame([("a", "x")], "k string, line string")
    with pytest.raises(ValueError):
        write_by_category(df, os.path.join(scratch, "cat_bad"), "k", categories=["a/b"])


def test_document_word_count_output(spark, small_dir, scratch):
    out = os.path.join(scratch, "doc_words")
    documents.write_document_word_count(spark, small_dir, out)
    assert len(_text(out)) == documents.document_word_count(spark, small_dir).count()


def test_raw_log_files_parse_like_the_line_table(spark, small_dir, scratch):
    from adpulse.sources.log_lines import parse_log_lines, read_log_files

    table = read_table(spark, small_dir, "ad_log_lines")
    by_file = {}
    for r in table.collect():
        by_file.setdefault(r.log_file, {})[r.line_no] = r.value
    root = os.path.join(scratch, "raw")
    for name, lines in by_file.items():
        path = root + name
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(lines[i] + "\n" for i in sorted(lines)))
    raw = read_log_files(spark, root)
    strip = F.regexp_extract("log_file", r"(/logs/.*)$", 1).alias("log_file")
    got = parse_log_lines(raw).withColumn("log_file", strip)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, parse_log_lines(table).collect()), key=str)
    day = sorted(by_file)[0].rsplit("ad_", 1)[1][:8]
    one_day = read_log_files(spark, root, file_day=day)
    assert {r.log_file.rsplit("/", 1)[1] for r in one_day.select("log_file").distinct().collect()} == {f"ad_{day}.txt"}


def test_command_line_run(spark, small_dir, scratch):
    from adpulse import cli

    assert "daily_ranking" in cli.jobs() and "write_area_ranking" not in cli.jobs()
    out = os.path.join(scratch, "cli")
    cli.run(spark, "area_ranking", small_dir, out, {"day": "20190105"}, "tsv")
    assert len(_text(out)) == area_reports.area_ranking(spark, small_dir, day="20190105").count()
    cli.run(spark, "pv_bucket_sort", small_dir, out + "_pq", {"n": "2"}, "parquet")
    assert {r.bucket for r in spark.read.parquet(out + "_pq").collect()} <= {0, 1}


def test_command_line_writes_a_jobs_own_layout(spark, small_dir, scratch):
    from adpulse import cli

    assert set(cli.writers()) <= set(cli.jobs())
    out = os.path.join(scratch, "cli_detail")
    assert cli.main(["run", "terminal_detail_by_type", small_dir, out, "--format", "job"]) == 0
    assert sorted(d for d in os.listdir(out) if d.startswith("terminal_type=")) == [
        "terminal_type=Mobile", "terminal_type=Other", "terminal_type=PC", "terminal_type=WeChat"
    ]
    extract = os.path.join(scratch, "cli_extract")
    cli.run(spark, "advertiser_detail_extract", small_dir, extract, {}, "job")
    expected = line_jobs.advertiser_detail_extract(spark, small_dir)
    assert sorted(_text(extract)) == sorted(r.value for r in expected.collect())
    files, bad = os.path.join(scratch, "cli_terminal"), os.path.join(scratch, "cli_bad")
    cli.run(spark, "terminal_report_files", small_dir, files, {"quarantine": bad}, "job")
    assert len([d for d in os.listdir(files) if d.startswith("terminal_type=")]) == 4
    with pytest.raises(ValueError):
        cli.run(spark, "daily_metrics", small_dir, os.path.join(scratch, "cli_none"), {}, "job")


def test_lookup_file_and_tsv_writer(spark, scratch):
    from adpulse.sinks.text import write_tsv
    from adpulse.sources.reports import area_lookup, read_lookup_file

    path = os.path.join(scratch, "area_info.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("44\t广东\n11\told name\n31\t上海 \n50\t\n11\t北京\nshort\n")
    lookup = {r.area_id: r.area_name for r in area_lookup(read_lookup_file(spark, path)).collect()}
    assert lookup == {"44": "广东", "11": "北京", "31": "上海 "}
    out = os.path.join(scratch, "tsv")
    df = spark.createDataFrame([("a", None, 1)], "x string, y string, n bigint")
    write_tsv(df, out, null_text=["", "null", ""])
    assert _text(out) == ["a\tnull\t1"]
    with pytest.raises(Exception):
        write_tsv(df, out, mode="errorifexists")


def test_plain_report_files_feed_the_day_join(spark, small_dir, scratch):
    table = read_table(spark, small_dir, "report_lines")
    by_file = {}
    for r in table.collect():
        by_file.setdefault(r.src_file, {})[r.line_no] = r.value
    root = os.path.join(scratch, "files")
    for name, lines in by_file.items():
        path = root + name
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("".join(lines[i] + "\n" for i in sorted(lines)))
    from_files = tag_report_lines(read_report_files(spark, root))
    day = area_reports.DEFAULT_DAY
    got = area_reports.joined_day(from_files, day)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        map(tuple, area_reports.area_report_join(spark, small_dir, day).collect()), key=str
    )


def test_command_line_lists_jobs(capsys):
    from adpulse import cli

    assert cli.main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert any(line.startswith("daily_ranking: ") for line in listed)
    assert len(listed) == len(cli.jobs())


def test_report_files_from_raw_lines(spark, small_dir, scratch):
    out, quarantine = os.path.join(scratch, "reports"), os.path.join(scratch, "bad")
    line_jobs.write_area_report_files_from_lines(spark, small_dir, out, quarantine)
    tagged = tag_report_lines(read_report_files(spark, out))
    expected = line_jobs.area_report_files_from_lines(spark, small_dir)
    assert tagged.count() == expected.count()
    assert spark.read.parquet(quarantine).count() == line_jobs.malformed_line_report(spark, small_dir).agg(F.sum("lines")).first()[0]


def test_no_output_may_hold_the_input(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    read_table(spark, small_dir, "ad_log_lines").write.parquet(f"{data}/ad_log_lines.parquet")
    before = sorted(os.listdir(f"{data}/ad_log_lines.parquet"))
    out = os.path.join(scratch, "out")
    working = spark._jvm.java.lang.System.getProperty("user.dir")
    for held in (data, f"file:{data}", f"file://{data}/ad_log_lines.parquet", os.path.relpath(data, working)):
        with pytest.raises(ValueError):
            line_jobs.write_daily_metrics_from_lines(spark, data, out, held)
        with pytest.raises(ValueError):
            line_jobs.write_daily_metrics_from_lines(spark, data, held, out)
    with pytest.raises(ValueError):
        line_jobs.write_daily_metrics_from_lines(spark, data, out, f"{out}/bad")
    assert sorted(os.listdir(f"{data}/ad_log_lines.parquet")) == before and not os.path.exists(out)


def test_fewer_buckets_replace_more(spark, small_dir, scratch):
    out = os.path.join(scratch, "buckets")
    for n in (3, 2):
        area_reports.write_pv_bucket_sort(spark, small_dir, out, n=n)
    assert sorted(d for d in os.listdir(out) if d.startswith("bucket=")) == ["bucket=0", "bucket=1"]


def test_empty_devices_and_file_days_without_view_type_count(spark):
    """Made-up rows: one device without a name, one day without view types."""
    row = ("1", "a", "5", "1", "100", "1.1", None, "", "20190101", "/logs/h/ad_20190101.txt")
    log = spark.createDataFrame([row], AD_LOG)
    assert agg.approx_distinct_devices(log, "date", "n").first()["n"] == 1.0
    by_day = log.withColumn("file_day", F.lit("20190101"))
    assert agg.terminal_rows(agg.terminal_counts(by_day, by=["file_day"]), by=["file_day"]).count() == 4


def test_advertiser_detail_by_day_folders(spark, small_dir, scratch):
    out = os.path.join(scratch, "by_day")
    line_jobs.write_advertiser_detail_by_day(spark, small_dir, out)
    detail = line_jobs.advertiser_detail_by_day(spark, small_dir)
    total = 0
    for d in os.listdir(out):
        if d.startswith("date="):
            rows = _text(os.path.join(out, d))
            assert all(r.split("\t")[8] == d.split("=", 1)[1] for r in rows)
            total += len(rows)
    assert total == detail.count()


def test_daily_metrics_of_file_day_output(spark, small_dir, scratch):
    out = os.path.join(scratch, "file_day_daily")
    log_reports.write_daily_metrics_of_file_day(spark, small_dir, out)
    expected = log_reports.daily_metrics_lines(log_reports.daily_metrics_of_file_day(spark, small_dir))
    assert sorted(_text(out)) == sorted(r.line for r in expected.collect())


def test_terminal_report_of_file_day_output(spark, small_dir, scratch):
    out = os.path.join(scratch, "file_day_terminal")
    log_reports.write_terminal_report_of_file_day(spark, small_dir, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("terminal_type="))
    assert folders == ["terminal_type=Mobile", "terminal_type=Other", "terminal_type=PC", "terminal_type=WeChat"]
    report = {r.terminal_type: (r.pv, r.click) for r in log_reports.terminal_report_of_file_day(spark, small_dir).collect()}
    for d in folders:
        assert len([p for p in os.listdir(os.path.join(out, d)) if p.startswith("part-")]) == 1
        (line,) = _text(os.path.join(out, d))
        label, pv, click = line.split("\t")
        assert label == d.split("=")[1]
        assert (int(pv), int(click)) == report[label]


def test_area_ranking_from_log_output_is_one_file_in_rank_order(spark, small_dir, scratch):
    out = os.path.join(scratch, "ranking_from_log")
    log_reports.write_area_ranking_from_log(spark, small_dir, out)
    assert len([p for p in os.listdir(out) if p.startswith("part-")]) == 1
    lines = _text(out)
    assert [int(x.split("\t")[0]) for x in lines] == list(range(1, len(lines) + 1))
    ranked = log_reports.area_ranking_from_log(spark, small_dir)
    by_rank = {r["rank"]: r for r in ranked.collect()}
    assert len(lines) == len(by_rank)
    for x in lines:
        rank, date, area_id, area_name, pv, click, users = x.split("\t")
        r = by_rank[int(rank)]
        assert (date, area_id, int(pv), int(click), int(users)) == (r.date, r.area_id, r.pv, r.click, r.user_count)
        assert area_name == (r.area_name if r.area_name is not None else "null")


def test_daily_metrics_from_lines_output_and_quarantine(spark, small_dir, scratch):
    out = os.path.join(scratch, "lines_daily")
    quarantine = os.path.join(scratch, "lines_daily_bad")
    line_jobs.write_daily_metrics_from_lines(spark, small_dir, out, quarantine)
    expected = log_reports.daily_metrics_lines(line_jobs.daily_metrics_from_lines(spark, small_dir))
    assert sorted(_text(out)) == sorted(r.line for r in expected.collect())
    bad = line_jobs.malformed_line_report(spark, small_dir).agg(F.sum("lines")).first()[0] or 0
    assert spark.read.parquet(quarantine).count() == bad


def test_category_writer_splits_a_hot_category_over_several_writers(spark, scratch):
    rows = spark.range(0, 20000, numPartitions=8).select(
        F.when(F.col("id") % 1000 == 0, F.lit("cold")).otherwise(F.lit("hot")).alias("k"),
        F.concat(F.lit("row\t"), F.col("id").cast("string")).alias("line"),
    )
    out = os.path.join(scratch, "hot")
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        write_by_category(rows, out, "k")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    hot_parts = [p for p in os.listdir(os.path.join(out, "k=hot")) if p.startswith("part-")]
    assert len(hot_parts) > 1
    assert spark.read.text(out).count() == 20000


def test_partition_writer_replaces_only_its_partitions_and_splits_a_hot_one(spark, scratch):
    rows = spark.range(0, 20000, numPartitions=8).select(
        F.when(F.col("id") % 1000 == 0, F.lit("2019-01-02")).otherwise(F.lit("2019-01-01")).alias("date"),
        F.col("id"),
    )
    out = os.path.join(scratch, "table")
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        replace_partitions(rows, out, ["date"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    hot = [p for p in os.listdir(os.path.join(out, "date=2019-01-01")) if p.startswith("part-")]
    assert len(hot) > 1
    again = spark.createDataFrame([("2019-01-02", 7)], "date string, id bigint")
    replace_partitions(again, out, ["date"])
    back = spark.read.parquet(out)
    assert back.where("date = '2019-01-01'").count() == 19980
    assert [tuple(r) for r in back.where("date = '2019-01-02'").select("id").collect()] == [(7,)]
