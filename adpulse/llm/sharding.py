"""Dealing documents into shards of near equal bytes by histogram sort.

Documents are ordered by a hash of their text, then of their id. The
boundaries between shards are found by counting the exact bytes below
candidate keys over all rows, ever more finely around each boundary, and only
then do the rows move, once. Equal texts are neighbours in this order and
share a shard unless that would leave the shards uneven.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import stored

# Hexadecimal digits that each count adds to the candidate keys: at most
# 4096 candidates for each boundary.
DIGITS = 3
TEXT_DIGITS, KEY_DIGITS = 16, 32

# Accepted distance of a boundary from its ideal place, as shares of a shard:
# between any two keys, and to keep a group of equal texts whole.
TOLERANCE, GROUP_TOLERANCE = 0.001, 0.01

_ROW_BITS = 33  # monotonically_increasing_id() keeps the partition above these


@dataclass
class _Search:
    """A boundary under search: rows with keys below ``prefix`` hold
    ``below`` bytes."""

    target: float
    prefix: str = ""
    below: int = 0


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, size, checksum and place in the order."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    digits = lambda column: F.lpad(F.hex(F.xxhash64(column)), 16, "0")
    return docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.concat(digits(text), digits(F.col(id_col))).alias("key"),
    )


def splitters(rows: DataFrame, shards: int) -> list[str]:
    """The least key of each shard but the first.

    ``rows`` has columns ``key`` and ``size``. Each round counts the bytes of
    all rows that a boundary may still fall into, grouped by a longer prefix
    of the key.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    shard = total / shards
    waiting = {i: _Search(shard * i) for i in range(1, shards)} if total else {}
    found = dict.fromkeys(range(1, shards), "~")
    for length in range(DIGITS, KEY_DIGITS + DIGITS, DIGITS):
        if not waiting:
            break
        known = len(next(iter(waiting.values())).prefix)
        inside = F.substring("key", 1, known).isin(sorted({s.prefix for s in waiting.values()}))
        counts = sorted(
            (rows.filter(inside) if known else rows)
            .groupBy(F.substring("key", 1, length).alias("probe"))
            .agg(F.sum("size").alias("bytes"), F.min("key").alias("least"), F.max("key").alias("greatest"))
            .collect()
        )
        for i, search in list(waiting.items()):
            below = search.below
            for probe, size, least, greatest in counts:
                if not probe.startswith(search.prefix):
                    continue
                if below + size < search.target:
                    below += size
                    continue
                before, after = search.target - below, below + size - search.target
                one_text = least[:TEXT_DIGITS] == greatest[:TEXT_DIGITS]
                accepted = shard * (GROUP_TOLERANCE if one_text else TOLERANCE)
                if min(before, after) <= accepted or least == greatest:
                    found[i] = least if before <= after else greatest + "~"
                    del waiting[i]
                else:
                    waiting[i] = _Search(search.target, probe, below)
                break
    return [found[i] for i in range(1, shards)]


def shard_by_bytes(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give each document a shard and its place in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and one more), ``text_crc32``,
    ``shard`` from 0 and ``slot``, gapless from 0 in each shard. A null text
    counts as empty. Repeated rows each get a slot of their own. Other columns
    are not read; an empty table gives an empty result. A shard can differ
    from the ideal by about the size of one document.
    """
    rows = stored(keyed(docs, id_col, text_col), "shard-keys")
    shard = sum((F.col("key") >= F.lit(s)).cast("int") for s in splitters(rows, shards)) if shards > 1 else F.lit(0)
    ordered = rows.withColumn("shard", shard).repartitionByRange("shard", "key").sortWithinPartitions("shard", "key")
    placed = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "shard-order")
    placed = placed.withColumn("part", F.shiftright("at", _ROW_BITS))
    pieces = placed.groupBy("part", "shard").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first")).collect()
    starts, filled = [], dict.fromkeys(range(shards), 0)
    for part, shard_no, n, first in sorted(pieces):
        starts.append((part, shard_no, filled[shard_no] - first))
        filled[shard_no] += n
    # One row for each partition and shard: this table does not grow with the rows.
    offsets = docs.sparkSession.createDataFrame(starts, "part long, shard int, shift long")
    return placed.join(F.broadcast(offsets), ["part", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("at") + F.col("shift")).alias("slot")
    )
