"""Hard negatives against a search of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, query string, leaf string, block string"


def brute_force(rows: list[tuple], every: int, positives: int, count: int) -> list[tuple]:
    good = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for i, label, anchor in good:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(anchor, v)), j, other == label) for j, other, v in good if j != i)
        for less, j, _ in [x for x in scored if x[2]][:positives]:
            fitting = [x for x in scored if not x[2] and 30 * -less <= 100 * -x[0] <= 90 * -less][:count]
            found += [(i, j, rank, other, -less, -score) for rank, (score, other, _) in enumerate(fitting, start=1)]
    return sorted(found)


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(*r, "q", "l", "b") for r in rows], SCHEMA)


@pytest.mark.parametrize("leaf_rows", [negatives.LEAF_ROWS, 20])
def test_negatives_match_brute_force(spark, monkeypatch, leaf_rows):
    """Clusters, a group of equal vectors, gaps and vectors of unequal length."""
    monkeypatch.setattr(negatives, "LEAF_ROWS", leaf_rows)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.4, size=8)).tolist(), int(rng.integers(3))) for i in range(400)]
    rows += [(400 + i, rows[0][1], i % 3) for i in range(60)]
    rows += [(500, None, 1), (510, rows[1][1], None), (520, [float("nan")] * 8, 1), (530, [None] * 8, 1), (540, [math.inf] * 8, 1), (None, rows[2][1], 1)]
    rows += [(550, [0.0] * 8, 0), (560, [], 1), (570, [1.0, 2.0], 2)]
    found = negatives.mine_negatives(table(spark, rows), F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    expected = brute_force(rows, 10, 3, 4)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_far_subtrees_are_left_out(spark):
    """Tight clusters far apart: a ring around an anchor misses most leaves."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(64, 16)) * 20
    rows = np.floor(256 * (centres[np.arange(2000) % 64] + rng.normal(scale=0.01, size=(2000, 16)))).astype(int)
    table = spark.createDataFrame([(i, 0, r.tolist(), False) for i, r in enumerate(rows)], "id long, label int, vector array<long>, is_anchor boolean")
    index = negatives.build_index(table)
    anchor = rows[0].astype(float)
    score = rows @ rows[0]
    close = index.tree.reachable(anchor, np.array([score[0] * 0.999]), np.array([score[0] * 1.001]))
    leaves = {r["id"]: r["leaf"] for r in index.rows.select("id", "leaf").collect()}
    inside = np.flatnonzero((score >= score[0] * 0.999) & (score <= score[0] * 1.001))
    assert {leaves[int(i)] for i in inside} <= set(close.tolist())
    assert len(close) <= np.count_nonzero(index.blocks) / 4


def test_no_rows_and_no_anchors(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [0.5, 0.1], 1)]
    assert not negatives.mine_negatives(table(spark, []), F.col("vec_id") > 0).collect()
    assert not negatives.mine_negatives(table(spark, rows), F.lit(None).cast("boolean")).collect()
