"""Small helpers that the text operators share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bits of a map of ids: 16 MB in maps of MAP_BITS each.
ID_BITS = 1 << 27
MAP_BITS = 1 << 15

# Spark's setting to drop shuffle files once the query that wrote them is done.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share, from ``spark.checkpoint.dir``.

    Only a local session may go without the setting: it gets a new temporary
    folder, since all its tasks run on this machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="adpulse-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for this call below the shared folder."""
    return f"{shared_folder(spark)}/adpulse-{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps start from the files: they do not repeat the work, and lost
    executors cost no more than the task they were running. The shuffle files
    behind them are dropped at once.
    """
    spark = df.sparkSession
    path, before = new_folder(spark, name), spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Each document as ``row``, with its ``text`` and, as ``doc_id``, its id
    together with a hash of the text: documents that share an id, or have
    none, are told apart by what they say."""
    text_hash = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    return docs.select(F.struct("doc_id", text_hash.alias("text_hash")).alias("doc_id"), "text", F.struct("*").alias("row"))


def maybe_in(rows: DataFrame, ids: DataFrame, seed: int, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``found``: true if their ``key`` is in ``ids``, a table of
    one column, and for few others, which depend on ``seed``.

    The map that is broadcast has ``ID_BITS`` bits, however many ids there are.
    """
    place = lambda column: F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(ID_BITS)).alias("place")
    number = F.expr(f"place div {MAP_BITS}")
    maps = (
        ids.select(place(ids.columns[0]))
        .select(number.alias("map"), (F.col("place") % MAP_BITS).alias("bit"))
        .repartition("map")
        .groupBy("map")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    byte = f"cast(conv(hex(substring(bits, cast(place % {MAP_BITS} div 8 as int) + 1, 1)), 16, 10) as int)"
    found = F.expr(f"{key} IS NOT NULL AND coalesce(getbit({byte}, cast(place % 8 as int)) = 1, false)")
    placed = rows.select("*", place(key)).join(F.broadcast(maps), number == F.col("map"), "left")
    return placed.select(*rows.columns, found.alias("found"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id``, as ``keyed_rows`` gives it,
    is in ``dropped``; all columns unchanged."""
    return keyed_rows(docs).select("doc_id", "row").join(dropped.select("doc_id"), "doc_id", "left_anti").select("row.*")
