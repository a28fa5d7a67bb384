"""Orderings, ranks and bucketed layouts of reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def day_order() -> tuple[Column, ...]:
    """Days: most impressions first, then the earlier day."""
    return (F.col("pv").desc(), F.col("date").asc())


def area_order() -> tuple[Column, ...]:
    """Areas: most impressions, then most clicks, then name and day (missing
    ones first), then the smaller user count."""
    return (
        F.col("pv").desc(),
        F.col("click").desc(),
        F.col("area_name").asc_nulls_first(),
        F.col("date").asc_nulls_first(),
        F.col("user_count").asc(),
    )


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in ``order``.

    Rows equal in every order column get consecutive positions in any order.
    Meant for reports whose size is bounded by their dimensions (one row
    per day, or per day and area), which are ranked in one ordered task
    after all aggregation is done; the ranked report is also what gets
    written as a single file in rank order.
    """
    position = F.row_number().over(Window.orderBy(*order)).cast("int").alias(name)
    return df.select(position, *df.columns)


# monotonically_increasing_id() keeps the partition index above this bit.
_ROW_BITS = 33


def rank_rows_distributed(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in ``order`` without gathering
    the rows into one task, for inputs too large for :func:`rank_rows`.

    Rows are range-partitioned and sorted on the order, then written once to
    the session's reliable checkpoint folder so every later read sees the
    same partitions. Each partition counts its rows (one row per partition),
    a running sum of those counts gives every partition its first position,
    and that small table, bounded by the number of partitions, is broadcast
    back. Rows equal in every order column get consecutive positions.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise ValueError("set spark.checkpoint.dir to a shared folder to rank large inputs")
        spark.sparkContext.setCheckpointDir(root)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pos", F.monotonically_increasing_id()).withColumns(
        {
            "_part": F.shiftright("_pos", _ROW_BITS),
            "_local": F.col("_pos").bitwiseAND((1 << _ROW_BITS) - 1),
        }
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + F.col("_local") + 1).cast("bigint").alias(name)
    return ranked.select(position, *df.columns)


def sort_days(daily: DataFrame) -> DataFrame:
    """Days ordered by impressions descending, then day ascending."""
    return daily.orderBy(*day_order())


def rank_days(daily: DataFrame, name: str = "rank") -> DataFrame:
    """Daily metrics with their rank by impressions (ties: earlier day first).
    The rate is carried over, not recomputed."""
    ranked = rank_rows(daily, day_order(), name)
    return ranked.select(*daily.columns, name)


def sort_areas(report: DataFrame) -> DataFrame:
    """A named area report ordered by impressions, then clicks, descending."""
    return report.orderBy(*area_order())


def rank_areas(report: DataFrame, name: str = "rank", order: Sequence[Column] | None = None) -> DataFrame:
    """A named area report with its rank in :func:`area_order`."""
    return rank_rows(report, order or area_order(), name)


def group_leader_click(report: DataFrame, name: str = "group_max_click") -> DataFrame:
    """Give every row the greatest ``click`` among rows with the same ``pv``.

    The group maxima are computed as an aggregation (partial in every
    task) and joined back on ``pv``, so a very common ``pv`` value, such as
    0, does not send all of its rows to one window task.
    """
    leaders = report.groupBy("pv").agg(F.max("click").alias(name))
    return report.join(leaders, "pv").select(*report.columns, name)


def bucket_layout(
    report: DataFrame,
    n: int = 1,
    by: str = "pv",
    order: Sequence[Column] | None = None,
    bucket: str = "bucket",
    seq: str = "seq",
) -> DataFrame:
    """Lay rows out in ``n`` buckets by ``by`` modulo ``n`` (never negative),
    each bucket in ``order``.

    ``seq`` is the 1-based position within the bucket; there is no order
    across buckets. The result is partitioned by bucket and sorted within
    each partition, ready to be written as one sorted file per bucket.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    with_bucket = report.withColumn(bucket, F.pmod(F.col(by), F.lit(n)).cast("int"))
    within = Window.partitionBy(bucket).orderBy(*(order or area_order()))
    laid = with_bucket.withColumn(seq, F.row_number().over(within))
    return laid.select(bucket, seq, *report.columns).sortWithinPartitions(bucket, seq)
