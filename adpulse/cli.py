"""Command-line runner: list the jobs, or run one and write its result.

    python -m adpulse list
    python -m adpulse run JOB DATA_DIR OUT [--param NAME=VALUE ...] [--format parquet|tsv|job]
    python -m adpulse reports LOG... --out OUT
    python -m adpulse areas INPUT... --lookup FILE --out OUT [--start files|joined|named]

A job is any function of the ``adpulse.plans`` and ``adpulse.streaming``
modules that takes ``(spark, data_dir, ...)``; ``--param`` sets its other
arguments (``day``, ``advertiser``, ``start``, ``n`` ...). The result is
written to OUT as Parquet, or as headerless TAB-separated lines. With
``--format job`` a job that has its own writer (``write_<job>``) writes its
own layout instead: one folder per category, one file in rank order, a
quarantine of malformed lines (named with ``--param quarantine=PATH``).
Jobs on log lines also take text log files: ``text:PATH,PATH`` for DATA_DIR.

``reports`` writes the daily, terminal and area reports of text log files or
folders of them. ``areas`` ranks each day's areas, from text logs or, with
``--start``, from the saved report of an earlier step.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adpulse.functions.text import float_text, tsv_line
from adpulse.plans import area_reports, audiences, click_rates, device_ranges, documents, line_jobs, log_reports, partials, text_reports
from adpulse.session import build_session
from adpulse.sinks.text import refuse_input_overlap, write_lines
from adpulse.sources.log_lines import read_log_files
from adpulse.sources.reports import read_lookup_file
from adpulse.streaming import log_streams

MODULES = (log_reports, audiences, click_rates, device_ranges, line_jobs, area_reports, partials, documents, text_reports, log_streams)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job: public functions whose first parameters are (spark, data_dir)."""
    found = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and not name.startswith("write_"):
                found[name] = fn
    return found


def writers() -> dict[str, Callable[..., None]]:
    """Jobs that write their own layout: ``write_<job>(spark, data_dir, out, ...)``
    functions, keyed by job name."""
    found = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if not name.startswith("write_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name.removeprefix("write_")] = fn
    return found


def _convert(fn: Callable[..., DataFrame], name: str, text: str):
    default = inspect.signature(fn).parameters[name].default
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    return None if text == "" else text


def run(spark: SparkSession, job: str, data_dir: str, out: str, params: dict[str, str], fmt: str) -> None:
    if fmt == "job":
        writer = writers().get(job)
        if writer is None:
            raise ValueError(f"{job} has no writer of its own; use --format parquet or tsv")
        writer(spark, data_dir, out, **{k: _convert(writer, k, v) for k, v in params.items()})
        return
    fn = jobs()[job]
    kwargs = {k: _convert(fn, k, v) for k, v in params.items()}
    result = fn(spark, data_dir, **kwargs)
    if fmt == "tsv":
        floats = [f.name for f in result.schema.fields if f.dataType.typeName() == "float"]
        rendered = result.withColumns({c: float_text(c) for c in floats}) if floats else result
        write_lines(rendered.select(tsv_line(result.columns).alias("line")), out)
    else:
        refuse_input_overlap(result, out)
        result.write.mode("overwrite").parquet(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adpulse", description="Advertising log reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    r = sub.add_parser("run", help="run a job and write its result")
    r.add_argument("job")
    r.add_argument("data_dir")
    r.add_argument("out")
    r.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    r.add_argument("--format", choices=("parquet", "tsv", "job"), default="parquet")
    logs = sub.add_parser("reports", help="daily, terminal and area reports of text log files")
    logs.add_argument("paths", nargs="+", metavar="LOG")
    areas = sub.add_parser("areas", help="rank areas from text log files or saved reports")
    areas.add_argument("paths", nargs="+", metavar="INPUT")
    areas.add_argument("--lookup", required=True, help="text file of area codes and names")
    areas.add_argument("--start", choices=text_reports.AREA_STEPS[:-1], default=None)
    for command in (logs, areas):
        command.add_argument("--out", required=True)
    for command in (r, logs, areas):
        command.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        own = writers()
        for name, fn in sorted(jobs().items()):
            layout = " [--format job]" if name in own else ""
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}{layout}")
        return 0
    spark = build_session(master=args.master)
    if args.command == "reports":
        text_reports.save_log_reports(read_log_files(spark, args.paths, number_lines=False), args.out)
        return 0
    if args.command == "areas":
        if args.start and len(args.paths) > 1:
            parser.error("--start takes one saved report")
        source = args.paths[0] if args.start else read_log_files(spark, args.paths, number_lines=False)
        text_reports.save_area_reports(spark, source, read_lookup_file(spark, args.lookup), args.out, args.start)
        return 0
    params = dict(p.split("=", 1) for p in args.param)
    run(spark, args.job, args.data_dir, args.out, params, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
