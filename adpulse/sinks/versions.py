"""Tables that readers always find whole while they are being replaced.

A table is a folder of numbered versions. A new version is written beside the
others and counts once its marker exists, so a reader never meets a missing or
half-written table, and an attempt that failed leaves nothing that counts. A
version can hold several tables, which then change together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Versions that stay for readers that have just opened them.
KEPT_VERSIONS = 3

_MARK = ".complete"


class VersionedTable:
    """The versions below ``path``, for one writer and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._at = lambda *names: jvm.org.apache.hadoop.fs.Path("/".join((self.path, *names)))
        self._store = self._at().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._own: list[str] = []

    def current(self) -> str | None:
        """The name of the newest complete version."""
        if not self._store.exists(self._at()):
            return None
        names = [f.getPath().getName() for f in self._store.listStatus(self._at())]
        return max((n.removesuffix(_MARK) for n in names if n.endswith(_MARK)), default=None)

    def number(self) -> int:
        """The number of the newest complete version, -1 if there is none."""
        name = self.current()
        return -1 if name is None else int(name.partition("-")[0])

    def folder(self, table: str = "table") -> str:
        """Where a table of the newest version lies; any Parquet reader can
        read it."""
        name = self.current()
        if name is None:
            raise FileNotFoundError(f"no complete version in {self.path}")
        return f"{self.path}/{name}/{table}"

    def read(self, table: str = "table") -> DataFrame:
        return self._spark.read.parquet(self.folder(table))

    def publish(self, tables: dict[str, DataFrame], number: int | None = None) -> None:
        """Write a new version with ``tables`` and let it count when complete.

        Versions that this writer made are removed once ``KEPT_VERSIONS``
        newer ones exist.
        """
        name = f"{self.number() + 1 if number is None else number:012d}-{uuid.uuid4().hex}"
        for table, rows in tables.items():
            rows.write.parquet(f"{self.path}/{name}/{table}")
        self._store.create(self._at(name + _MARK), False).close()
        self._own.append(name)
        while len(self._own) > KEPT_VERSIONS:
            old = self._own.pop(0)
            self._store.delete(self._at(old + _MARK), False)
            self._store.delete(self._at(old), True)


def read_version(spark: SparkSession, path: str, table: str = "table") -> DataFrame:
    """A table of the newest complete version below ``path``."""
    return VersionedTable(spark, path).read(table)


def publish_batches(spark: SparkSession, path: str, make: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A writer for a stream's batches that publishes ``make(batch)`` as the
    table's version of each batch."""
    table = VersionedTable(spark, path)
    return lambda batch, batch_id: table.publish({"table": make(batch)}, batch_id)
