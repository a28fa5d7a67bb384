"""Joining area reports with user counts and with area names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.sql import ident

_HOW = ("full", "inner", "left", "right")


def join_tagged_reports(
    tagged: DataFrame,
    on: Sequence[str] = ("area_id",),
    how: str = "full",
    source: str = "source",
) -> DataFrame:
    """Join area metrics with area user counts from one tagged table.

    ``tagged`` has ``source`` (``metrics`` or ``users``), ``date``,
    ``area_id``, ``pv``, ``click`` and ``user_count``, as produced by
    :func:`adpulse.sources.reports.tag_report_lines`. Returns one row per
    key: ``date``, the keys other than ``date``, ``pv``, ``click`` and
    ``user_count``.

    A key repeated within one side keeps the line with the greatest
    ``(date, measures)`` in column order. ``how="full"`` keeps keys of
    either side with missing measures 0; ``"inner"``, ``"left"`` and
    ``"right"`` keep keys of both sides, of metrics, or of user counts.
    Unless ``date`` is a key, ``date`` comes from the user-count side and is
    NULL when a key has no user count.

    Both sides are read in one pass and grouped together on the key: the
    full outer join is one shuffle and one aggregation, no side is hashed
    whole into memory, and duplicate keys are resolved in the same pass.
    """
    if how not in _HOW:
        raise ValueError(f"how must be one of {_HOW}")
    keys = list(on)
    src = ident(source)
    metrics = (
        f"max(CASE WHEN {src} = 'metrics' THEN named_struct('date', date, "
        "'pv', CAST(pv AS BIGINT), 'click', CAST(click AS BIGINT)) END) AS _m"
    )
    users = (
        f"max(CASE WHEN {src} = 'users' THEN named_struct('date', date, "
        "'user_count', CAST(user_count AS BIGINT)) END) AS _u"
    )
    grouped = tagged.groupBy(*keys).agg(F.expr(metrics), F.expr(users))
    present = {
        "full": "_m IS NOT NULL OR _u IS NOT NULL",
        "inner": "_m IS NOT NULL AND _u IS NOT NULL",
        "left": "_m IS NOT NULL",
        "right": "_u IS NOT NULL",
    }[how]
    date = "date" if "date" in keys else "_u.date AS date"
    return grouped.where(F.expr(present)).selectExpr(
        date,
        *[ident(k) for k in keys if k != "date"],
        "coalesce(_m.pv, CAST(0 AS BIGINT)) AS pv",
        "coalesce(_m.click, CAST(0 AS BIGINT)) AS click",
        "coalesce(_u.user_count, CAST(0 AS BIGINT)) AS user_count",
    )


def join_area_reports(
    metrics: DataFrame,
    users: DataFrame,
    on: Sequence[str] = ("area_id",),
    how: str = "full",
) -> DataFrame:
    """Join area metrics ``(date, area_id, pv, click)`` with area user counts
    ``(date, area_id, user_count)`` held in two DataFrames; see
    :func:`join_tagged_reports` for the rules."""
    zero = F.lit(0).cast("bigint")
    cols = ["date", "area_id"]
    tagged = metrics.select(*cols, "pv", "click", zero.alias("user_count"), F.lit("metrics").alias("source")).unionByName(
        users.select(*cols, zero.alias("pv"), zero.alias("click"), "user_count", F.lit("users").alias("source"))
    )
    return join_tagged_reports(tagged, on, how)


def name_areas(report: DataFrame, lookup: DataFrame, how: str = "left", keep_id: bool = False) -> DataFrame:
    """Put the area name of each row's ``area_id`` in its place.

    ``lookup`` has one row per ``area_id`` (see
    :func:`adpulse.sources.reports.area_lookup`). With ``how="left"`` the row
    count never changes and an unknown area gets a NULL name; ``"inner"``
    keeps only named areas. The lookup is a dimension of a few hundred rows;
    Spark broadcasts it when its estimated size is under the broadcast
    threshold and falls back to a sort-merge join when it is not.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    joined = report.join(lookup.select("area_id", "area_name"), "area_id", how)
    cols = [c for c in report.columns if c != "area_id"]
    head = ["date", "area_id", "area_name"] if keep_id else ["date", "area_name"]
    rest = [c for c in cols if c not in head]
    return joined.select(*head, *rest)
