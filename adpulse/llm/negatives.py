"""Mining hard negatives from embeddings.

A hard negative of an anchor and one of its positives has another label and a
score between two shares of the positive's. Scores are inner products. Given
one more component that makes all rows equally long, a window of scores is a
ring of distances around the anchor.

Rows lie in a tree: each node has several split points, and a row goes to the
nearest. For each subtree the node keeps the range of its rows' distances to
every split point. By the triangle inequality, an anchor's distances to the
split points then tell which subtrees can't reach its ring. The leaves that
remain are searched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import stored

SPLIT_POINTS = 8  # of each node
SAMPLE_ROWS = 8192  # that split points are chosen from
MOST_LEVELS = 4
LEAF_ROWS = 1 << 17  # searched at once, at most
LEAST_PARTS = 48  # a leaf with more than this share of all rows is cut

# Scores stay exact below this length of vectors, squared.
_LONGEST = float(1 << 53)
_ANY = 1 << 60
_CELLS = 1 << 23  # scores held at once


def _squared_length() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)


def _floor_percent(x: Column) -> Column:
    """A hundredth of a whole number, rounded down."""
    return ((x - F.pmod(x, F.lit(100))) / 100).cast("long")


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, shorter ones padded with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


@dataclass
class Tree:
    """``points[level][node]`` are a node's split points, and ``lengths`` the
    squared length that all rows are brought to. ``low`` and ``high`` hold for
    ``[level][child]`` the distances of the rows below to the split points
    beside it; children are numbered through each level."""

    points: list[np.ndarray]
    length: float
    low: list[np.ndarray] | None = None
    high: list[np.ndarray] | None = None

    def squared(self, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Squared distances of rows to points, all of equal length."""
        rest = [np.sqrt(np.maximum(self.length - (x * x).sum(axis=1), 0)) for x in (rows, points)]
        return np.maximum(2 * (self.length - rows @ points.T - np.outer(*rest)), 0)

    def path(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """At each level, the child each row goes to and its distances to the split points."""
        node = np.zeros(len(rows), dtype=np.int64)
        for points in self.points:
            distance = np.zeros((len(rows), SPLIT_POINTS))
            for at in np.unique(node):
                own = node == at
                distance[own] = np.sqrt(self.squared(rows[own], points[at]))
            node = node * SPLIT_POINTS + distance.argmin(axis=1)
            yield node, distance

    def reachable(self, row: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The leaves that may hold rows whose score with ``row`` lies in one
        of the windows from ``low`` to ``high``."""
        base = row @ row + self.length
        near, far = (np.sqrt(np.maximum(base - 2.0 * s, 0)) for s in (high, low))
        slack = 1e-6 * np.sqrt(base) + 1e-6
        nodes = np.zeros(1, dtype=np.int64)
        for points, least, most in zip(self.points, self.low, self.high):
            flat = points[nodes].reshape(-1, points.shape[-1])
            distance = np.sqrt(np.maximum(base - 2 * flat @ row, 0)).reshape(len(nodes), 1, SPLIT_POINTS)
            children = nodes[:, None] * SPLIT_POINTS + np.arange(SPLIT_POINTS)
            closest = np.maximum(distance - most[children], least[children] - distance).max(axis=2)
            furthest = (distance + most[children]).min(axis=2)
            meets = (closest[..., None] <= far + slack) & (furthest[..., None] >= near - slack)
            nodes = children[meets.any(axis=2)]
        return nodes


def split_points(sample: np.ndarray, levels: int) -> list[np.ndarray]:
    """Split points for each node: rows of the sample that are far apart."""
    groups, points = [sample], []
    for _ in range(levels):
        level, below = [], []
        for group in groups:
            chosen = [group[0]] if len(group) else [np.zeros(sample.shape[1])]
            gap = np.full(len(group), np.inf)
            while len(chosen) < SPLIT_POINTS:
                gap = np.minimum(gap, ((group - chosen[-1]) ** 2).sum(axis=1))
                chosen.append(group[gap.argmax()] if len(group) else chosen[0])
            level.append(np.array(chosen))
            nearest = ((group[:, None] - level[-1]) ** 2).sum(axis=2).argmin(axis=1)
            below += [group[nearest == i] for i in range(SPLIT_POINTS)]
        points.append(np.array(level))
        groups = below
    return points


@dataclass
class Index:
    """Rows with their ``leaf``, the tree, and for each leaf the number of its
    first block and of its blocks."""

    rows: DataFrame
    tree: Tree
    first: np.ndarray
    blocks: np.ndarray


def build_index(rows: DataFrame) -> Index:
    """Index ``id, label, vector`` (whole numbers) and ``is_anchor``. The tree's size depends on
    the number of rows up to a fixed limit; beyond it, leaves are cut into
    more blocks."""
    spark = rows.sparkSession
    n, width, length = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(_squared_length())).first()
    width = width or 1
    levels = next((k for k in range(2, MOST_LEVELS) if n <= SPLIT_POINTS**k * LEAF_ROWS // 4), MOST_LEVELS)
    sample = rows.select("vector").orderBy(F.xxhash64("id"), F.hash("vector")).limit(SAMPLE_ROWS).toArrow()
    tree = Tree(split_points(_matrix(sample.column(0), width), levels), length or 0.0)
    shared = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *_, (leaf, _) = shared.value.path(_matrix(batch.column(2), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int64())], names=[*batch.schema.names, "leaf"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = [(SPLIT_POINTS ** (k + 1), SPLIT_POINTS) for k in range(levels)]
        low, high = [np.full(s, np.inf) for s in shape], [np.full(s, -np.inf) for s in shape]
        count = [np.zeros(s, dtype=np.int64) for s in shape]
        for batch in batches:
            for level, (child, distance) in enumerate(shared.value.path(_matrix(batch.column(0), width))):
                np.minimum.at(low[level], child, distance)
                np.maximum.at(high[level], child, distance)
                np.add.at(count[level], child, 1)
        for level, counts in enumerate(count):
            child, point = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(child), level)), pa.array(child), pa.array(point), *(pa.array(x[level][child, point]) for x in (low, high, count))],
                names=["level", "child", "point", "low", "high", "n"],
            )

    columns = "id long, label int, vector array<long>, is_anchor boolean, leaf long"
    placed = stored(rows.select("id", "label", "vector", "is_anchor").mapInArrow(place, columns), "vectors")
    ranges = placed.select("vector").mapInArrow(measure, "level long, child long, point long, low double, high double, n long")
    ranges = ranges.groupBy("level", "child", "point").agg(F.min("low"), F.max("high"), F.sum("n"))
    # Subtrees without rows keep a range that nothing reaches.
    tree.low = [np.full((SPLIT_POINTS ** (k + 1), SPLIT_POINTS), np.inf) for k in range(levels)]
    tree.high = [np.full(x.shape, -np.inf) for x in tree.low]
    sizes = np.zeros(SPLIT_POINTS**levels, dtype=np.int64)
    for level, child, point, low, high, count in ranges.collect():  # bounded by the tree's size
        tree.low[level][child, point], tree.high[level][child, point] = low, high
        if level == levels - 1:
            sizes[child] = count
    blocks = -(-sizes // max(min(LEAF_ROWS, -(-n // LEAST_PARTS)), 1))
    return Index(placed, tree, np.cumsum(blocks) - blocks, blocks)


def _route(index: Index, queries: DataFrame, home: bool) -> DataFrame:
    """Each query once for every block it has to search: those of its own leaf
    (``home``), or those of all other leaves that its windows reach."""
    shared = queries.sparkSession.sparkContext.broadcast((index.tree, index.first, index.blocks))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, first, blocks = shared.value
        width = tree.points[0].shape[-1]
        for batch in batches:
            column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            rows, places = _matrix(column["vector"], width), []
            for row, leaf, low, high in zip(rows, column["leaf"].to_pylist(), column["low"].to_pylist(), column["high"].to_pylist()):
                leaves = [leaf]
                if not home:
                    leaves = tree.reachable(row, np.array(low, dtype=float), np.array(high, dtype=float))
                    leaves = leaves[leaves != leaf].tolist()
                places.append([b for x in leaves for b in range(first[x], first[x] + blocks[x])])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.list_(pa.int64()))], names=[*batch.schema.names, "blocks"])

    columns = "query long, id long, label int, vector array<long>, leaf long, low array<long>, high array<long>"
    routed = queries.select("query", "id", "label", "vector", "leaf", "low", "high").mapInArrow(route, f"{columns}, blocks array<long>")
    return routed.withColumn("block", F.explode("blocks")).drop("blocks", "leaf")


def _best(scores: np.ndarray, ids: np.ndarray, fits: np.ndarray, k: int) -> list[dict]:
    """The ``k`` best of the rows in ``fits``; ``less`` is the negated score."""
    if len(fits) > k:
        least = np.partition(scores[fits], len(fits) - k)[len(fits) - k]
        fits = fits[scores[fits] >= least]
    order = fits[np.lexsort((ids[fits], -scores[fits]))][:k]
    return [{"less": -int(s), "id": i} for s, i in zip(scores[order], ids[order].tolist())]


def _visit(index: Index, routed: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Search blocks exactly: for each query and window, the ``k`` best rows of
    each block, as ``query, window, found``.

    A task takes in one block at a time and lets its queries stream past.
    """
    tree, n_blocks = index.tree, int(index.blocks.sum())
    width, exact = tree.points[0].shape[-1], np.float32 if tree.length < 1 << 24 else np.float64

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, held = None, [], None
        for batch in batches:
            block, query = batch.column(0).to_numpy(), batch.column(1)
            asks = query.is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(block)]):
                some = batch.slice(start, end - start)
                ids, labels = some.column(2).to_numpy(), some.column(3).to_numpy()
                vectors = _matrix(some.column(4), width).astype(exact)
                if not asks[start]:
                    if block[start] != current:
                        current, parts = block[start], []
                    parts.append((ids, labels, vectors))
                    held = None
                    continue
                if held is None:
                    held = [np.concatenate(x) for x in zip(*parts)]
                rows = []
                step = max(_CELLS // len(held[0]), 1)
                for at in range(0, len(ids), step):
                    scores = vectors[at : at + step] @ held[2].T
                    for i, own in enumerate(scores, start=at):
                        fits = ((held[1] == labels[i]) == same_label) & (held[0] != ids[i])
                        for window, (low, high) in enumerate(zip(some.column(5)[i].as_py(), some.column(6)[i].as_py())):
                            inside = np.flatnonzero(fits & (own >= low) & (own <= high))
                            if len(inside):
                                rows.append({"query": some.column(1)[i].as_py(), "window": window, "found": _best(own, held[0], inside, k)})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("query", pa.int64()), ("window", pa.int32()), ("found", pa.list_(pa.struct([("less", pa.int64()), ("id", pa.int64())])))])
    numbers = _leaf_blocks(index)
    none = F.lit(None)
    rows = index.rows.join(F.broadcast(numbers), "leaf").select(
        (F.col("first") + F.pmod(F.xxhash64("id", "vector"), "blocks")).alias("block"), none.cast("long").alias("query"), "id", "label", "vector",
        none.cast("array<long>").alias("low"), none.cast("array<long>").alias("high"),
    )
    together = rows.union(routed.select("block", "query", "id", "label", "vector", "low", "high"))
    ordered = together.repartition(max(n_blocks, 1), "block").sortWithinPartitions("block", F.col("query").isNotNull())
    return ordered.mapInArrow(search, "query long, window int, found array<struct<less:long,id:long>>")


def _leaf_blocks(index: Index) -> DataFrame:
    """``leaf, first, blocks`` for each leaf with rows."""
    some = np.flatnonzero(index.blocks)
    rows = [(int(x), int(index.first[x]), int(index.blocks[x])) for x in some]
    return index.rows.sparkSession.createDataFrame(rows, "leaf long, first long, blocks long")


def search_windows(index: Index, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each query (``query, id, label, vector, leaf``) and each of its
    windows of scores from ``low`` to ``high``, the first ``k`` rows with the
    same or with another label, as ``query, window, found``: ``less`` (the
    negated score) and ``id``, best first, ties by the smaller id.

    A query's own leaf comes first. Where it fills a window, only higher
    scores are sought elsewhere.
    """
    merged = lambda found: found.groupBy("query", "window").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    at_home = stored(merged(_visit(index, _route(index, queries, home=True), k, same_label)), "found")
    full = at_home.filter(F.size("found") == k).select("query", "window", (-F.col("found")[k - 1]["less"]).alias("least"))
    raised = full.groupBy("query").agg(F.map_from_entries(F.collect_list(F.struct("window", "least"))).alias("least"))
    raise_low = "transform(low, (x, i) -> greatest(x, coalesce(least[i], x)))"
    onward = queries.join(raised, "query", "left").withColumn("low", F.expr(raise_low))
    return merged(at_home.union(_visit(index, _route(index, onward, home=False), k, same_label)))


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Components are multiplied by ``scale`` and rounded down, so that scores
    are exact. An anchor's positives are the first ``positives`` other rows of
    its label; its negatives are the first ``negatives`` rows of other labels
    whose score lies between the two shares of the positive's. Higher scores
    come first, ties by the smaller id. Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    Rows without an id, label or vector, or with a component that is null or
    not finite, take no part, nor do rows longer than 2**26.5 after scaling,
    whose scores would not be exact. Shorter vectors count as padded with
    zeros. Rows that share the anchor's id are never its partners; other
    repeated rows are each listed. Other columns are not read; an empty table
    gives an empty result.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < _LONGEST / scale))
    rows = vectors.filter(finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("int").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    index = build_index(rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (_squared_length() < _LONGEST)))

    anchors = index.rows.filter("is_anchor").select(F.monotonically_increasing_id().alias("query"), "id", "label", "vector", "leaf")
    anchors = stored(anchors, "anchors").withColumns({"low": F.array(F.lit(-_ANY)), "high": F.array(F.lit(_ANY))})
    partners = search_windows(index, anchors, positives, same_label=True).select("query", F.col("found").alias("positives"))
    share = lambda percent, x: -x["less"] * percent
    asked = stored(
        anchors.join(partners, "query").withColumns({
            "low": F.transform("positives", lambda x: -_floor_percent(-share(least_percent, x))),
            "high": F.transform("positives", lambda x: _floor_percent(share(most_percent, x))),
        }),
        "anchors",
    )
    found = search_windows(index, asked, negatives, same_label=False)
    listed = found.join(asked.select("query", F.col("id").alias("anchor_id"), "positives"), "query")
    return listed.select("anchor_id", F.col("positives")[F.col("window")].alias("positive"), F.posexplode("found").alias("place", "negative")).select(
        "anchor_id",
        F.col("positive.id").alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"),
        (-F.col("positive.less")).alias("positive_score"),
        (-F.col("negative.less")).alias("negative_score"),
    )
