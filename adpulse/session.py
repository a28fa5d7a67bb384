"""Spark session settings and the shared work folder.

Jobs that keep state between runs (streaming checkpoints, merged tables)
write under the folder the cluster names in ``spark.checkpoint.dir``: a
shared file system path every executor and a restarted driver can reach.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for every run: adaptive execution re-plans joins and partition
# counts from measured sizes, splits skewed join partitions and merges small
# ones after a shuffle; partitioned writes replace only the partitions they
# produce. Distinct-count sketches (at most 16 KB each) stay in a hash map
# for up to 4096 groups per task, at most 64 MB, before the aggregation falls
# back to sorting.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

# For streams whose state is large (the distinct devices of the area
# stream): keep state in RocksDB on local disk instead of executor memory.
LARGE_STATE_CONF: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "adpulse", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder for jobs that keep state")
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder named ``name`` under the session's checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}"
