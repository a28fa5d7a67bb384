"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

The search cuts the 64 bits into parts of correlated bits and gives each part
a threshold of its own. Thresholds that add up to ``distance - parts + 1``
lose no pair: two fingerprints within ``distance`` bits of each other agree
on at least one part up to that part's threshold. Dynamic programming picks
the thresholds with the fewest estimated candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import keyed_rows, stored, without
from adpulse.llm.components import components

BITS = 64
PARTS = 4
SEED = 42

# Members of buckets with more fingerprints than this are not compared in pairs.
BUCKET_ROWS = 2048

# Writing and shuffling a key costs about as much as comparing this many pairs.
KEY_COST = 30

_HASHED_AT_ONCE = 1 << 15


def simhash(text: bytes, words_each: int = 3) -> int:
    """The fingerprint of a text: each bit is the majority over its shingles.

    A text with fewer words than a shingle is one shingle; one without words
    has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(words_each, len(words))
    n = len(words) - width + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, _HASHED_AT_ONCE):
        part = words[start : start + _HASHED_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(SEED))), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_each: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long."""
    source = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(x.as_py(), words_each) for x in batch.column(1)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], names=["doc_id", "bits"])

    return source.mapInArrow(compute, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, bits long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _mask(bits) -> int:
    return sum(1 << int(b) for b in bits)


def correlated_parts(prints: DataFrame, parts: int = PARTS) -> list[list[int]]:
    """Cut the bit positions into equal parts, correlated bits together.

    The correlations come from all fingerprints; what reaches the driver is
    one 64 x 64 matrix.
    """

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch["bits"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            signs = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32) * 2 - 1
            total += signs.T @ signs
        yield pd.DataFrame({"place": np.arange(BITS * BITS), "value": total.ravel()})

    sums = prints.mapInPandas(products, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    matrix = np.zeros(BITS * BITS)
    for row in sums.collect():
        matrix[row["place"]] = row["value"]
    strength = np.abs(matrix.reshape(BITS, BITS))
    np.fill_diagonal(strength, 0)
    left, cut = list(range(BITS)), []
    for k in range(parts, 0, -1):
        group = [max(left, key=lambda b: strength[b, left].sum())]
        left.remove(group[0])
        for _ in range((len(left) + 1) // k - 1 if k > 1 else len(left)):
            closest = max(left, key=lambda b: strength[b, group].sum())
            group.append(closest)
            left.remove(closest)
        cut.append(sorted(group))
    return cut


def candidate_estimates(prints: DataFrame, parts: list[list[int]], distance: int) -> np.ndarray:
    """Pairs that each part would yield at thresholds 0 to ``distance``.

    A part has few bits, so the count of each of its values fits in a small
    table whatever the number of fingerprints.
    """
    masks = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.lit(_signed(_mask(p))).alias("mask")) for i, p in enumerate(parts)]))
    counts = (
        prints.select("bits", masks.alias("p"))
        .groupBy("p.part", F.col("bits").bitwiseAND(F.col("p.mask")).alias("value"))
        .count()
        .collect()
    )
    pairs = np.zeros((len(parts), distance + 1))
    for i, bits in enumerate(parts):
        rows = [r for r in counts if r["part"] == i]
        values = np.array([r["value"] for r in rows], dtype=np.int64)
        dense = sum(((values >> b) & 1) << k for k, b in enumerate(bits))
        table = np.zeros(1 << len(bits))
        table[dense] = [r["count"] for r in rows]
        places, near = np.arange(len(table)), 0.0
        for t in range(distance + 1):
            for flipped in combinations(range(len(bits)), t):
                near += table @ table[places ^ _mask(flipped)]
            pairs[i, t] = (near - table.sum()) / 2
    return pairs


def allocate_thresholds(pairs: np.ndarray, sizes: list[int], n: int, distance: int) -> list[int]:
    """A threshold for each part, -1 to leave it out, with the least cost.

    The cost of a part counts its candidate pairs and the keys written to
    find them.
    """
    from math import comb

    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for i, size in enumerate(sizes):
        following: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t in range(-1, distance + 1):
                more = 0.0 if t < 0 else pairs[i, t] + KEY_COST * n * comb(size, t)
                if total + t not in following or cost + more < following[total + t][0]:
                    following[total + t] = (cost + more, [*chosen, t])
        best = following
    return best[distance - len(sizes) + 1][1]


def probe_masks(parts: list[list[int]], thresholds: list[int]) -> list[int]:
    """Bits that a bucket's members share: each part less any ``threshold``
    of its bits."""
    return [_mask(set(p) - set(left_out)) for p, t in zip(parts, thresholds) if t >= 0 for left_out in combinations(p, t)]


def cheapest_masks(parts: list[list[int]], pairs: np.ndarray, n: int, distance: int) -> list[int]:
    """The masks of the cheapest search among ``n`` fingerprints.

    The parts as they are need few keys, but have a fixed number of values, so
    their buckets grow with ``n``. Joined in twos they need more keys, and
    buckets stay small among any number of fingerprints. What decides are the
    keys and the pairs that share one by chance: pairs that lie close together
    are compared either way. The estimates for joined parts take the distances
    on both as independent.
    """
    exact = np.diff(pairs, axis=1, prepend=0)
    joined = [np.cumsum(np.convolve(a, b)[: distance + 1]) / max(n * (n - 1) / 2, 1) for a, b in zip(exact[::2], exact[1::2])]
    found = []
    for cut, estimates in ((parts, pairs), ([a + b for a, b in zip(parts[::2], parts[1::2])], np.array(joined))):
        found.append(probe_masks(cut, allocate_thresholds(estimates, [len(p) for p in cut], n, distance)))
    return min(found, key=lambda masks: sum(KEY_COST + n / 2 / 2 ** m.bit_count() for m in masks))


def _links_within(members: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect the members as all pairs within ``distance`` would.

    Each member is linked to the least one it can reach, not to its neighbours:
    short paths leave little to do when links of several buckets are joined.
    """
    members = np.sort(members)
    unsigned = members.view(np.uint64)  # of signed numbers, the bits of the absolute value would count
    near = np.bitwise_count(unsigned[:, None] ^ unsigned[None, :]) <= distance
    waiting = np.ones(len(members), dtype=bool)
    for start in range(len(members)):
        if not waiting[start]:
            continue
        waiting[start], reached = False, [start]
        while reached:
            found = np.flatnonzero(near[reached.pop()] & waiting)
            waiting[found] = False
            reached.extend(found)
            yield from ((int(members[x]), int(members[start])) for x in found)


def _crowded_links(prints: DataFrame, distance: int) -> DataFrame:
    """The same links where many fingerprints lie close together, without
    comparing them in pairs.

    Two fingerprints within ``distance`` have a value between them, at most
    half the distance (rounded down) from one and the rest from the other.
    Whatever is near such a value can be linked to the one that is within the
    lesser half. A value has few neighbours, however many fingerprints there
    are, so the work grows in proportion to them.
    """
    lesser = distance // 2
    flips = [(_mask(c), n <= lesser) for n in range(distance - lesser + 1) for c in combinations(range(BITS), n)]

    def between(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        masks = np.array([m for m, _ in flips], dtype=np.uint64).view(np.int64)
        close = np.array([c for _, c in flips])
        for batch in batches:
            for bits in np.array_split(batch["bits"].to_numpy(dtype=np.int64), len(batch) // 256 + 1):
                yield pd.DataFrame(
                    {"bits": np.repeat(bits, len(masks)), "place": (bits[:, None] ^ masks).ravel(), "close": np.tile(close, len(bits))}
                )

    places = prints.mapInPandas(between, "bits long, place long, close boolean").groupBy("place")
    linked = places.agg(F.min(F.when(F.col("close"), F.col("bits"))).alias("b"), F.collect_list("bits").alias("members"))
    return linked.filter("b IS NOT NULL AND size(members) > 1").select(F.explode("members").alias("a"), "b").filter("a != b").distinct()


def near_links(prints: DataFrame, distance: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a, b`` that connect fingerprints as all pairs within ``distance``
    would; ``a`` and ``b`` themselves can lie further apart.

    Candidates are verified on their 64 bits. Members of buckets over ``bucket_rows`` are
    linked by the values between them, so no task compares a large group in
    pairs.
    """
    parts = correlated_parts(prints)
    pairs = candidate_estimates(prints, parts, distance)
    masks = [_signed(m) for m in cheapest_masks(parts, pairs, prints.count(), distance)]
    keys = prints.withColumn("mask", F.explode(F.array(*map(F.lit, masks)))).withColumn("part", F.col("bits").bitwiseAND(F.col("mask")))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for members in batch["members"] for x in _links_within(np.asarray(members, dtype=np.int64), distance)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    bucket = ["mask", "part"]
    full = stored(keys.groupBy(*bucket).count().filter(F.col("count") > bucket_rows).select(*bucket), "full-buckets")
    small = keys.join(full, bucket, "left_anti").groupBy(*bucket).agg(F.collect_list("bits").alias("members"))
    links = small.filter("size(members) > 1").select("members").mapInPandas(link, "a long, b long")
    return links.union(_crowded_links(keys.join(full, bucket, "left_semi").select("bits").distinct(), distance))


def near_duplicates(
    docs: DataFrame, distance: int = 3, words_each: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of near-duplicates of each document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``: the least id reachable over links between fingerprints
    that differ in at most ``distance`` bits. Words are split at ASCII white
    space and A-Z lower-cased. Null texts, empty ones and those of white space
    have fingerprint 0 and are linked like any other. Repeated rows are each
    listed; other columns are not read; an empty table gives an empty result.
    """
    marks = stored(fingerprints(docs, words_each, id_col, text_col), "simhashes")
    classes = stored(marks.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    roots = components(near_links(classes.select("bits"), distance))
    rooted = stored(
        classes.join(roots, F.col("bits") == F.col("node"), "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root")),
        "simhash-roots",
    )
    least = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash-groups")
    labels = stored(rooted.join(least, "root").select("bits", "component_id"), "simhash-labels")
    return marks.join(labels, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, distance: int = 3, words_each: int = 3) -> DataFrame:
    """``docs`` with the document of the least id of each group of
    near-duplicates, all columns unchanged. Rows that repeat it stay too."""
    return without(docs, near_duplicates(keyed_rows(docs), distance, words_each).filter("doc_id != component_id"))
