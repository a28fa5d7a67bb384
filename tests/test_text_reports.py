"""Reports from text log files to text, each step by itself. All log lines,
areas and names are made up for the tests."""

from __future__ import annotations

import os

import pytest

from adpulse import cli
from adpulse.plans import text_reports
from adpulse.sinks.text import write_named_files
from adpulse.sources.log_lines import parse_log_lines, quarantined_lines, read_log_files
from adpulse.sources.reports import read_lookup_file

# id, advertiser, duration, position, area, terminal, view type, device, date
FIRST_LOG = """\
1|apple|15|1|11|1.1|1|d1|20190101
2|apple|15|1|11|3.1|1|d2|20190101
3|birch|30|2|44|3.1|2|d3|20190101
cut|short
4|birch|30|2|44|5.1|1|d3|20190101
5|birch|30|2|44|5.1|x|d3|20190101"""
SECOND_LOG = """\
6|apple|15|1|77|9.9||d1|20190102

7|apple|15|1|11|1.1|2|d1|20190101"""
LOOKUP = "11|Old\n44|Elm\n11|Oak"

DAY_ONE = ["20190101|1|Oak|2|1|2", "20190101|2|Elm|1|1|1"]
DAY_TWO = ["20190102|1|null|0|0|1"]


def write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text.replace("|", "\t") + "\n")
    return path


def lines_of(folder: str) -> list[str]:
    """All lines below a folder, in the order of its files."""
    found = []
    for root, _, files in sorted(os.walk(folder)):
        for name in sorted(f for f in files if not f.startswith((".", "_"))):
            with open(os.path.join(root, name), encoding="utf-8") as file:
                found += [line.rstrip("\n").replace("\t", "|") for line in file]
    return found


@pytest.fixture()
def logs(scratch) -> str:
    write(f"{scratch}/logs/h1/ad_20190101.txt", FIRST_LOG)
    write(f"{scratch}/logs/h2/ad_20190102.txt", SECOND_LOG)
    return f"{scratch}/logs"


@pytest.fixture()
def lookup(scratch) -> str:
    return write(f"{scratch}/names/area_info.txt", LOOKUP)


def test_area_ranking_from_text_logs(spark, logs, lookup, scratch):
    out = f"{scratch}/out"
    cli.main(["areas", logs, "--lookup", lookup, "--out", out])
    assert sorted(os.listdir(f"{out}/files/20190101")) == [
        ".sum_group_by_area_20190101.txt.crc", ".sum_user_count_by_area_20190101.txt.crc",
        "sum_group_by_area_20190101.txt", "sum_user_count_by_area_20190101.txt",
    ]
    assert not [f for f in os.listdir(f"{out}/files") if "=" in f]
    assert lines_of(f"{out}/files/20190101") == ["20190101|11|2|1", "20190101|44|1|1", "20190101|11|2", "20190101|44|1"]
    # Events without a view type are in the user counts only.
    assert os.path.isfile(f"{out}/files/20190102/sum_user_count_by_area_20190102.txt")
    assert not os.path.exists(f"{out}/files/20190102/sum_group_by_area_20190102.txt")
    assert sorted(lines_of(f"{out}/joined")) == ["20190101|11|2|1|2", "20190101|44|1|1|1", "20190102|77|0|0|1"]
    assert sorted(lines_of(f"{out}/named")) == ["20190101|Elm|1|1|1", "20190101|Oak|2|1|2", "20190102|null|0|0|1"]
    assert lines_of(f"{out}/ranking") == DAY_ONE + DAY_TWO
    bad = sorted(line.split("/")[-1] for line in lines_of(f"{out}/quarantine"))
    assert bad == [
        "ad_20190101.txt|4|too_few_fields|cut|short",
        "ad_20190101.txt|6|bad_view_type|5|birch|30|2|44|5.1|x|d3|20190101",
        "ad_20190102.txt|2|too_few_fields|",
    ]


@pytest.mark.parametrize("start", text_reports.AREA_STEPS[:-1])
def test_later_steps_start_from_saved_reports(spark, logs, lookup, scratch, start):
    names = read_lookup_file(spark, lookup)
    text_reports.save_area_reports(spark, read_log_files(spark, logs), names, f"{scratch}/whole")
    cli.main(["areas", f"{scratch}/whole/{start}", "--start", start, "--lookup", lookup, "--out", f"{scratch}/rest"])
    assert lines_of(f"{scratch}/rest/ranking") == DAY_ONE + DAY_TWO
    assert not os.path.exists(f"{scratch}/rest/{start}")


def test_no_step_replaces_its_input(spark, lookup, scratch):
    write(f"{scratch}/out/named/part.txt", "20190101|11|2|1|2")
    names = read_lookup_file(spark, lookup)
    with pytest.raises(ValueError, match="holds input"):
        text_reports.save_area_reports(spark, f"{scratch}/out/named", names, f"{scratch}/out", "joined")
    with pytest.raises(ValueError, match="start"):
        text_reports.save_area_reports(spark, f"{scratch}/out/named", names, f"{scratch}/new", "ranking")


def test_name_with_a_tab_or_line_break_is_refused(spark, scratch):
    joined = write(f"{scratch}/joined/part.txt", "20190101|11|2|1|2")
    for name in ("a\tb", "a\nb"):
        names = spark.createDataFrame([("11", name, 1)], "area_id string, area_name string, line_no long")
        with pytest.raises(Exception, match="TAB or a line break"):
            text_reports.save_named_report(spark, joined, names, f"{scratch}/named")


def test_log_reports_from_text_logs(spark, logs, scratch):
    out = f"{scratch}/out"
    for _ in range(2):  # the second run replaces the first
        cli.main(["reports", f"{logs}/h1", f"{logs}/h2/ad_20190102.txt", "--out", out])
    assert lines_of(f"{out}/daily") == ["20190101|3|2|0.6666667"]
    assert lines_of(f"{out}/terminal") == ["Mobile|1|1|1.0", "Other|0|0|0.0", "PC|1|1|1.0", "WeChat|1|0|0.0"]
    assert lines_of(f"{out}/area") == ["20190101|11|2|1|0.5|2", "20190101|44|1|1|1.0|1", "20190102|77|0|0|0.0|1"]
    assert len(lines_of(f"{out}/quarantine")) == 3
    with pytest.raises(ValueError, match="holds input"):
        cli.main(["reports", f"{scratch}/out/daily", "--out", out])


def test_line_jobs_take_text_logs(spark, logs, scratch):
    cli.main(["run", "daily_metrics_from_lines", f"text:{logs}/h1,{logs}/h2", f"{scratch}/daily", "--format", "tsv"])
    assert lines_of(f"{scratch}/daily") == ["20190101|3|2|0.6666667"]


def test_odd_dates_stay_below_the_output_folder(spark, scratch):
    rows = [("..", "a/b", "x"), ("", "plain", "y"), ("a/../b", "c", "z")]
    write_named_files(spark.createDataFrame(rows, "folder string, file string, line string"), f"{scratch}/in/out")
    assert os.listdir(f"{scratch}/in") == ["out"]
    assert sorted(lines_of(f"{scratch}/in/out")) == ["x", "y", "z"]


def test_lines_are_numbered_across_blocks_without_moving_them(spark, scratch):
    """Files are split into blocks, and no table may be broadcast."""
    for name in ("ad_20190101.txt", "ad_20190102.txt"):
        write(f"{scratch}/logs/{name}", "\n".join("bad" if i % 97 == 0 else f"{i}|a|1|1|11|1.1|1|d{i}|{name[3:11]}" for i in range(1, 3001)))
    settings = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        lines = read_log_files(spark, f"{scratch}/logs", number_lines=False)
        assert lines.rdd.getNumPartitions() > 4
        assert "Exchange" not in parse_log_lines(lines, carry=("log_file",))._jdf.queryExecution().executedPlan().toString()
        bad = quarantined_lines(lines)
        found = sorted((r["log_file"][-15:], r["line_no"]) for r in bad.collect())
        assert found == [(name, i) for name in ("ad_20190101.txt", "ad_20190102.txt") for i in range(97, 3001, 97)]
        numbered = read_log_files(spark, f"{scratch}/logs").filter("value NOT LIKE 'bad%'")
        assert numbered.filter("split(value, '\\t')[0] != line_no").count() == 0
        assert numbered.count() == 2 * (3000 - 3000 // 97)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
