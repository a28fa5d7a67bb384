"""Finding documents with equal texts by composable polynomial fingerprints.

Texts are compared after lower-casing A-Z. A text is cut into chunks, each
chunk gets a polynomial hash, and the hashes combine by length-shifted
arithmetic, ``h(a + b) = h(a) * base ** len(b) + h(b)``, so the chunks of a
huge document are hashed side by side. Texts with equal fingerprints are
then compared chunk by chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import keyed_rows, maybe_in, stored, without

# Two primes below 2**31 and a base for each. A chunk of 2**14 bytes keeps
# the sums of a chunk below 2**53, where float arithmetic is exact.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1566083941)
CHUNK = 1 << 14

# Equal fingerprints are verified in pieces of this many bytes.
COMPARED_BYTES = 1 << 20

KEY = ["hash_a", "hash_b", "n_bytes"]


def chunk_powers(primes: tuple[int, ...] = PRIMES, chunk: int = CHUNK) -> np.ndarray:
    """Powers of the bases, highest first, one column for each prime."""
    columns = []
    for base, prime in zip(BASES, primes):
        power, column = 1, []
        for _ in range(chunk):
            column.append(power)
            power = power * base % prime
        columns.append(column[::-1])
    return np.array(columns, dtype=np.float64).T


def combine(left: int, right: int, right_bytes: int, which: int, primes: tuple[int, ...] = PRIMES) -> int:
    """Fingerprint of two joined pieces from the fingerprints of both."""
    return (left * pow(BASES[which], right_bytes, primes[which]) + right) % primes[which]


def fingerprint(data: bytes, powers: np.ndarray, primes: tuple[int, ...] = PRIMES) -> tuple[int, int]:
    """Both polynomial hashes of ``data``.

    Chunks are counted from the end, so only the first one can be short.
    """
    chunk = len(powers)
    values = np.frombuffer(data, dtype=np.uint8)
    if len(values) <= chunk:
        a, b = values.astype(np.float64) @ powers[chunk - len(values) :]
        return int(a) % primes[0], int(b) % primes[1]
    head = len(values) % chunk
    result = list(fingerprint(data[:head], powers, primes))
    for start in range(head, len(values), 256 * chunk):
        rows = values[start : start + 256 * chunk].reshape(-1, chunk).astype(np.float64) @ powers
        for row in rows:
            result = [combine(result[i], int(row[i]), chunk, i, primes) for i in (0, 1)]
    return result[0], result[1]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """One row for each document: its id, the fingerprint of its lower-cased
    text, and the text's SHA-256."""
    source = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = chunk_powers(primes)
        for batch in batches:
            a, b, sizes, digests = [], [], [], []
            for value in batch.column(1):
                text = value.as_py().lower()
                x, y = fingerprint(text, powers, primes)
                a.append(x)
                b.append(y)
                sizes.append(len(text))
                digests.append(hashlib.sha256(text).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                names=["doc_id", "text_hash", *KEY, "text_sha256"],
            )

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        compute, f"doc_id {id_type}, text_hash long, hash_a long, hash_b long, n_bytes long, text_sha256 string"
    )


def colliding_keys(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints that texts share without being equal.

    The texts of each fingerprint that occurs more than once are cut into
    pieces; all pieces at one place are equal exactly if the least and the
    greatest are. Both are found with partial aggregation, so a text copied
    a million times arrives as one row from each task. A map of fixed size
    keeps most other texts where they are read.
    """
    # Stored, so that the join can split a fingerprint that many documents share.
    shared = stored(marks.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "shared-fingerprints")
    suspects = stored(marks.join(shared, KEY).select("doc_id", "text_hash", *KEY).distinct(), "suspects")
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("hash", F.xxhash64(F.col("text").cast("binary")))
    texts = maybe_in(texts, suspects.select("text_hash"), seed=0, key="hash").filter("found")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    found = (
        texts.join(suspects, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
        .withColumn("text", F.translate("text", upper, lower).cast("binary"))
        .withColumn("place", F.explode(F.expr(f"sequence(0L, greatest(n_bytes - 1, 0L) div {COMPARED_BYTES})")))
        .withColumn("piece", F.expr(f"substring(text, cast(place * {COMPARED_BYTES} + 1 as int), {COMPARED_BYTES})"))
    )
    spread = found.groupBy(*KEY, "place").agg(F.min("piece").alias("least"), F.max("piece").alias("greatest"))
    return spread.filter("least != greatest").select(*KEY).distinct()


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """For each document, the document that stays of all with an equal text.

    Returns ``doc_id``, ``keep_id`` (the greatest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text).
    A null text counts as empty. Rows that repeat an id and its text are
    listed and counted one by one, and stay or go together; a group whose ids
    are all null keeps its rows. Other columns of ``docs`` are not read. An
    empty table gives an empty result.
    """
    marks = stored(fingerprints(docs, id_col, text_col, primes), "fingerprints")
    collisions = stored(colliding_keys(docs, marks, id_col, text_col), "collisions").withColumn("collides", F.lit(True))
    split = F.when(F.col("collides"), F.col("text_sha256")).otherwise("").alias("split")
    marks = marks.join(collisions, KEY, "left").select("doc_id", "text_sha256", *KEY, split)
    key = [*KEY, "split"]
    groups = stored(
        marks.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "text-groups"
    )
    return marks.join(groups, key).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns
    unchanged.

    The row with the greatest id stays; of rows that repeat it, one.
    """
    found = stored(equal_texts(keyed_rows(docs)).select("doc_id", "kept"), "text-decisions")
    repeated = stored(
        found.filter("kept").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("doc_id"), "repeated-rows"
    )
    copies = keyed_rows(docs).join(repeated, "doc_id", "left_semi")
    one_each = copies.groupBy("doc_id").agg(F.max_by("row", F.to_json("row")).alias("row")).select("row.*")
    return without(docs, found.filter("not kept").select("doc_id").union(repeated)).union(one_each)
