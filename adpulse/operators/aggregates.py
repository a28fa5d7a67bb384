"""Aggregations: impressions, clicks, click rate and distinct devices.

Every aggregation here is planned by Spark as a partial aggregation in the
scan stage, one shuffle of partial results on the grouping keys and a final
merge, so a hot key (one advertiser or area holding a large share of rows)
reaches its reducer as one partial row per map task, not as raw rows.
Distinct counts are planned as a two-level aggregation that first groups on
``(keys, device_id)``, which spreads a hot key over many reducers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.metrics import click_rate, is_click, is_impression
from adpulse.functions.sql import ident, text
from adpulse.functions.terminal import TERMINAL_TYPE_NAMES, terminal_type


def _keys(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def impressions() -> Column:
    """Number of impressions among the aggregated rows, as bigint."""
    return F.count_if(is_impression()).cast("bigint").alias("pv")


def clicks() -> Column:
    """Number of clicks among the aggregated rows, as bigint."""
    return F.count_if(is_click()).cast("bigint").alias("click")


def devices(name: str = "user_count") -> Column:
    """Exact number of distinct devices among the aggregated rows."""
    return F.count_distinct("device_id").cast("bigint").alias(name)


def metric_counts(log: DataFrame, by: str | Sequence[str] = ("date",)) -> DataFrame:
    """Impressions and clicks per group over events that have a view type.

    Events with a NULL view type are dropped first, so a group made only of
    them is absent; a group whose events all have other codes shows 0 and 0.
    """
    return log.where(F.col("view_type").isNotNull()).groupBy(*_keys(by)).agg(impressions(), clicks())


def with_click_rate(counts: DataFrame) -> DataFrame:
    """Add ``click_rate`` computed from summed ``pv`` and ``click``."""
    return counts.withColumn("click_rate", click_rate("click", "pv"))


def daily_metrics(log: DataFrame, by: str | Sequence[str] = ("date",)) -> DataFrame:
    """Impressions, clicks and click rate per event day (or per ``by``)."""
    return with_click_rate(metric_counts(log, by))


def area_metrics(log: DataFrame) -> DataFrame:
    """Impressions and clicks per event day and area code."""
    return metric_counts(log, ("date", "area_id"))


def distinct_devices(log: DataFrame, by: str | Sequence[str], name: str = "user_count") -> DataFrame:
    """Exact distinct devices per group over all rows, whatever their view type."""
    return log.groupBy(*_keys(by)).agg(devices(name))


def area_user_count(log: DataFrame) -> DataFrame:
    """Distinct devices per event day and area code."""
    return distinct_devices(log, ("date", "area_id"), "user_count")


def activity(log: DataFrame, by: str | Sequence[str]) -> DataFrame:
    """Impressions, clicks and distinct devices per group in one pass.

    Groups are all groups present in the log: impressions and clicks count
    only view types 1 and 2, devices count every row, so a group whose rows
    all lack a view type appears with 0 impressions and clicks.
    """
    return log.groupBy(*_keys(by)).agg(impressions(), clicks(), devices("user_count"))


def approx_distinct_devices(
    log: DataFrame, by: str | Sequence[str], name: str, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct devices per group, from a HyperLogLog sketch.

    Each group keeps a DataSketches HLL sketch: an exact list of hashed
    devices while the group is small, a fixed array of ``2**lg_config_k``
    registers once it is large (relative standard error about
    ``1.04 / 2**(lg_config_k / 2)``, 0.8% at the default). Sketches are
    merged across tasks, so no device ids are shuffled and a hot group costs
    no more than any other. Estimates stay well within 5% of exact counts.
    """
    # Sketches leave out empty text, which is a device like any other here.
    sketch = F.hll_sketch_agg(F.concat(F.lit("d"), "device_id"), lg_config_k)
    return log.groupBy(*_keys(by)).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def terminal_sums(names: Sequence[str] = TERMINAL_TYPE_NAMES, terminal: str = "_type") -> list[Column]:
    """Conditional counts ``pv<i>`` and ``click<i>`` for the ``i``-th terminal
    type, of rows whose type is in the column ``terminal``."""
    return [
        F.expr(f"CAST(count_if({ident(terminal)} = {text(name)} AND view_type = {code}) AS BIGINT) AS {measure}{i}")
        for i, name in enumerate(names)
        for measure, code in (("pv", 1), ("click", 2))
    ]


def terminal_counts(
    log: DataFrame, names: Sequence[str] = TERMINAL_TYPE_NAMES, by: Sequence[str] = ()
) -> DataFrame:
    """Conditional counts ``pv<i>`` and ``click<i>`` for the ``i``-th
    terminal type: one row, or one row for each ``by`` group, also for groups
    whose events all lack a view type."""
    typed = log if by else log.where(F.col("view_type").isNotNull())
    flagged = typed.withColumn("_type", terminal_type("terminal_id"))
    exprs = terminal_sums(names)
    return flagged.groupBy(*by).agg(*exprs) if by else flagged.agg(*exprs)


def terminal_rows(
    counts: DataFrame, names: Sequence[str] = TERMINAL_TYPE_NAMES, by: Sequence[str] = ()
) -> DataFrame:
    """Unfold :func:`terminal_counts` into one row per type (per ``by`` group)."""
    rows = ", ".join(
        f"named_struct('terminal_type', {text(name)}, 'pv', pv{i}, 'click', click{i})" for i, name in enumerate(names)
    )
    return counts.selectExpr(*[ident(c) for c in by], f"inline(array({rows}))")


def terminal_report(log: DataFrame, names: Sequence[str] = TERMINAL_TYPE_NAMES) -> DataFrame:
    """Impressions and clicks per terminal type: always one row per type.

    Computed as one global aggregation of conditional counts that is then
    unfolded into rows, so a type without events still gets its row of
    zeros, there is no skew on the four keys and no join.
    """
    return terminal_rows(terminal_counts(log, names), names)


def merge_partial_metrics(
    partials: DataFrame,
    by: str | Sequence[str] = ("date",),
    partial_key: Sequence[str] = ("split_id", "date"),
) -> DataFrame:
    """Merge pre-aggregated partial counts into totals per ``by``.

    A partial written twice (a retried task) counts once: partials are first
    reduced to one row per ``partial_key``. Counts are summed and the click
    rate is recomputed from the sums; partial rates are never averaged. The
    result does not depend on how partials are split across files or tasks.
    """
    once = partials.groupBy(*partial_key).agg(F.max("pv").alias("pv"), F.max("click").alias("click"))
    totals = once.groupBy(*_keys(by)).agg(
        F.sum("pv").cast("bigint").alias("pv"), F.sum("click").cast("bigint").alias("click")
    )
    return with_click_rate(totals)
