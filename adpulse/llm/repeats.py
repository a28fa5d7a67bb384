"""Removing passages that occur more than once in a corpus of texts.

Every stretch of ``length`` bytes that starts at two places is a repeat. To
find them all without moving every byte, each stretch is represented by its
anchor, the 32 bytes in it whose hash is least. Equal stretches have equal
anchors at the same place, so only stretches with a shared anchor can be
equal. Neighbouring stretches mostly share their anchor and travel as one
segment.

Segments that are equal as a whole settle most repeats. The others, at the
edges of repeated passages, are settled by suffix sorting: what follows and
what precedes each anchor is sorted by merge sort. Prefix hashes and binary
search find how far two of them agree, and the bytes confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import stored
from adpulse.llm.rolling import PrefixHashes, mixed

LENGTH = 200
ANCHOR = 32

# Anchors with more different surroundings than this are settled by counting
# the hashes of their stretches instead of being sorted in one task.
SORTED_ROWS = 4096

_STRETCH = 1 << 20  # start places worked on at once
_PLACE_BITS = 22


def _least_places(keys: np.ndarray, width: int) -> np.ndarray:
    """The least key of each run of ``width`` keys, by doubling."""
    n, size = len(keys) - width + 1, 1
    while size * 2 <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    return np.minimum(keys[:n], keys[width - size : width - size + n])


def segments(texts: list[bytes], length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of start places with one anchor in each text.

    Yields arrays: number of the text, first start, number of starts, distance
    from the first start to the anchor, hash of the anchor, hash of the bytes
    of the whole run. Short texts are worked on together, long ones in parts.
    """
    waiting: list[tuple[int, int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        for start in range(0, len(text) - length + 1, _STRETCH):
            waiting.append((i, start, text[start : start + _STRETCH + length - 1]))
            size += len(waiting[-1][2])
            if size >= _STRETCH:
                yield _segments_of(waiting, length)
                waiting, size = [], 0
    if waiting:
        yield _segments_of(waiting, length)


def _segments_of(parts: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(b"".join(p for _, _, p in parts), dtype=np.uint8)
    hashes = PrefixHashes(data)
    places = np.arange(len(data) - ANCHOR + 1)
    anchors = mixed(hashes.between(places, places + ANCHOR))
    keys = (anchors >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | places.astype(np.uint64)
    at = (_least_places(keys, length - ANCHOR + 1) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    sizes = np.array([len(p) for _, _, p in parts])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    # Stretches that reach into the next text don't count.
    own = np.zeros(len(at) + 1, dtype=np.int8)
    own[starts] += 1
    own[ends - length + 1] -= 1
    valid = np.flatnonzero(np.cumsum(own[:-1]))
    edge = np.flatnonzero((np.diff(at[valid]) != 0) | (np.diff(valid) != 1)) + 1
    first, last = valid[np.concatenate([[0], edge])], valid[np.concatenate([edge - 1, [len(valid) - 1]])]
    anchor, part = at[first], np.searchsorted(ends, first, side="right")
    lead, count = anchor - first, last - first + 1
    content = mixed(hashes.between(first, last + length) ^ mixed((lead << 32 | count).astype(np.uint64)))
    numbers, offsets = np.array([i for i, _, _ in parts]), np.array([s for _, s, _ in parts])
    return numbers[part], first - starts[part] + offsets[part], count, lead, anchors[anchor].view(np.int64), content.view(np.int64)


class _Suffixes:
    """Byte strings that start at an anchor, sortable with few comparisons."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.hashes = []
        for text in texts:
            sums = PrefixHashes(np.frombuffer(text, dtype=np.uint8)).sums
            self.hashes.append(sums.tolist())

    def common(self, a: int, b: int) -> int:
        """How many bytes two of them share at the start, by binary search."""
        x, y = self.hashes[a], self.hashes[b]
        low, high = 0, min(len(x), len(y)) - 1
        while low < high:
            middle = (low + high + 1) // 2
            if x[middle] == y[middle]:
                low = middle
            else:
                high = middle - 1
        if self.texts[a][:low] != self.texts[b][:low]:  # the hashes collide
            low = next(i for i in range(low) if self.texts[a][i] != self.texts[b][i])
        return low

    def order(self) -> tuple[list[int], np.ndarray]:
        """The sorted order, and what each shares with the one before it."""

        def merge(left: list[int], right: list[int]) -> list[int]:
            merged, i, j = [], 0, 0
            while i < len(left) and j < len(right):
                n = self.common(left[i], right[j])
                if self.texts[left[i]][n : n + 1] <= self.texts[right[j]][n : n + 1]:
                    merged.append(left[i])
                    i += 1
                else:
                    merged.append(right[j])
                    j += 1
            return merged + left[i:] + right[j:]

        runs = [[i] for i in range(len(self.texts))]
        while len(runs) > 1:
            runs = [merge(runs[i], runs[i + 1]) if i + 1 < len(runs) else runs[i] for i in range(0, len(runs), 2)]
        order = runs[0] if runs else []
        return order, np.array([0, *(self.common(a, b) for a, b in zip(order, order[1:]))][: len(order)])


    def common_with(self, order: list[int], shared: np.ndarray, rank: int) -> np.ndarray:
        """How much each string shares with the one at ``rank``: the least that
        neighbours between them share."""
        common = np.zeros(len(order), dtype=np.int64)
        places = np.array(order)
        common[places[:rank]] = np.minimum.accumulate(shared[rank:0:-1])[::-1]
        common[places[rank + 1 :]] = np.minimum.accumulate(shared[rank + 1 :])
        return common


def repeated_starts(surroundings: list[tuple[int, int, bytes]], length: int = LENGTH) -> list[np.ndarray]:
    """Which start places of each segment have an equal stretch in another.

    ``surroundings`` holds, for segments with one anchor, the distance from
    the first start to the anchor, the number of starts, and the bytes. Two
    stretches that start ``back`` bytes before the anchor are equal if so much
    is shared before it and the rest after it.
    """
    after = _Suffixes([text[lead:] for lead, _, text in surroundings])
    before = _Suffixes([text[:lead][::-1] for lead, _, text in surroundings])
    (after_order, after_shared), (before_order, before_shared) = after.order(), before.order()
    after_rank, before_rank = np.argsort(after_order), np.argsort(before_order)
    found = []
    for i, (lead, n, _) in enumerate(surroundings):
        least = length - np.minimum(after.common_with(after_order, after_shared, after_rank[i]), length)
        most = np.minimum(before.common_with(before_order, before_shared, before_rank[i]), length)
        some = least <= most
        some[i] = False
        marks = np.zeros(length + 2, dtype=np.int64)
        np.add.at(marks, least[some], 1)
        np.subtract.at(marks, most[some] + 1, 1)
        starts = lead - np.flatnonzero(np.cumsum(marks))[::-1]
        found.append(starts[(starts >= 0) & (starts < n)])
    return found


def _runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Stretches at these starts, joined where the starts are neighbours."""
    if not len(starts):
        return []
    edge = np.flatnonzero(np.diff(starts) != 1) + 1
    return [(int(r[0]), int(r[-1]) + length) for r in np.split(starts, edge)]


def _segment_table(rows: DataFrame, length: int) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, *columns in segments([t.as_py() for t in batch.column(2)], length):
                kept = [batch.column(i).take(pa.array(number)) for i in (0, 1)]
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c, k) for c, k in zip(columns, kinds))], names=names)

    names = ["doc_id", "text_hash", "first", "size", "lead", "anchor", "content"]
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"doc_id {id_type}, text_hash long, first long, size int, lead int, anchor long, content long")


def _same_document(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join texts with what was found in them."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return rows.join(found, same, how).drop("found_id", "found_hash")


def _surroundings(rows: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """The bytes of one segment of each kind."""
    wanted = kinds.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "size", "lead", "anchor", "n")).alias("segments"))
    piece = F.expr(f"substring(text, cast(s.first + 1 as int), s.size + {length - 1})")
    found = _same_document(rows, wanted, "inner").select("doc_id", "text_hash", "text", F.explode("segments").alias("s"))
    return found.select("doc_id", "text_hash", "s.*", piece.alias("bytes"))


def _sorted_repeats(surroundings: DataFrame, length: int) -> DataFrame:
    """Repeated stretches at the edges of passages, by suffix sorting."""
    id_type = surroundings.schema["doc_id"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict] = []

        def settle() -> list[dict]:
            found = repeated_starts([(r["lead"], r["size"], r["bytes"]) for r in group], length) if len(group) > 1 else []
            return [
                {"doc_id": r["doc_id"], "text_hash": r["text_hash"], "begin": r["first"] + a, "end": r["first"] + b}
                for r, starts in zip(group, found)
                if r["n"] == 1
                for a, b in _runs(starts, length)
            ]

        for batch in batches:
            rows = []
            schema = pa.schema([batch.schema.field("doc_id"), batch.schema.field("text_hash"), ("begin", pa.int64()), ("end", pa.int64())])
            for row in batch.to_pylist():
                if group and group[0]["anchor"] != row["anchor"]:
                    rows += settle()
                    group = []
                group.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
        if group:
            yield pa.RecordBatch.from_pylist(settle(), schema=schema)

    together = surroundings.repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInArrow(compute, f"doc_id {id_type}, text_hash long, begin long, end long")


def _counted_repeats(surroundings: DataFrame, length: int) -> DataFrame:
    """The same for crowded anchors: count each stretch by its hash, its
    anchor and its distance from it."""
    starts = surroundings.withColumn("start", F.explode(F.expr("sequence(0, size - 1)"))).select(
        "doc_id", "text_hash", "n", "anchor", (F.col("lead") - F.col("start")).alias("back"), (F.col("first") + F.col("start")).alias("begin"),
        F.xxhash64(F.expr(f"substring(bytes, start + 1, {length})")).alias("stretch"),
    )
    key = ["anchor", "back", "stretch"]
    repeated = stored(starts.groupBy(*key).agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select(*key), "crowded-stretches")
    return starts.filter("n = 1").join(repeated, key).select("doc_id", "text_hash", "begin", (F.col("begin") + length).alias("end"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """Each text without the bytes of any ``length``-byte string that also
    starts elsewhere, in the same text or another.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (begin and end of
    each removed run) and ``kept``, the remaining UTF-8 bytes, which can start
    or end inside a character. Repeats are judged on the texts as given. Null
    texts count as empty. Repeated rows are repeats of each other and each
    listed; other columns are not read; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    table = stored(_segment_table(rows, length), "segments")
    anchors = table.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("differ"))
    shared = stored(anchors.filter("n > 1").select("anchor", "differ"), "shared-anchors")
    tied = stored(table.join(shared, "anchor"), "tied-segments")

    one = F.min(F.struct("doc_id", "text_hash", "first", "size", "lead")).alias("one")
    kinds = stored(
        tied.filter("differ").groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), one).select("anchor", "content", "n", "one.*"), "segment-kinds"
    )
    repeated = kinds.filter("n > 1").select("anchor", "content")
    whole = tied.filter("not differ").unionByName(tied.filter("differ").join(repeated, ["anchor", "content"], "left_semi"))
    found = whole.select("doc_id", "text_hash", F.col("first").alias("begin"), (F.col("first") + F.col("size") + (length - 1)).alias("end"))

    around = stored(_surroundings(rows, kinds, length), "surroundings")
    crowded = stored(kinds.groupBy("anchor").count().filter(F.col("count") > sorted_rows).select("anchor"), "crowded-anchors")
    found = found.union(_sorted_repeats(around.join(crowded, "anchor", "left_anti"), length))
    found = found.union(_counted_repeats(around.join(crowded, "anchor", "left_semi"), length))

    spans = found.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("found"))
    texts = _same_document(rows, spans, "left").select("doc_id", "text", "found")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                text, runs = text.as_py(), []
                for span in found.as_py() or ():
                    if runs and span["begin"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append(span)
                edges = [0, *(x for r in runs for x in (r["begin"], r["end"])), len(text)]
                sizes.append(len(text))
                removed.append(sum(r["end"] - r["begin"] for r in runs))
                spans.append(runs)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, span_type), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "spans", "kept"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, spans array<struct<begin: long, end: long>>, kept binary")
