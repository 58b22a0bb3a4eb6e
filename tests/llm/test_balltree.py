"""Exact inner-product search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.llm import balltree


def plain(rows, asks, k):
    out = []
    for q, v in rows:
        if asks(q):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q and len(w) == len(v))
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("n, size, spread, shard_points", [(3, 4, 9, 8192), (900, 8, 2, 200), (2000, 16, 120, 700), (600, 3, 2**40, 150)])
def test_top_scores_equal_brute_force(spark, n, size, spread, shard_points):
    rng = np.random.default_rng(n)
    centres = rng.integers(-spread, spread, (5, size))
    vectors = centres[rng.integers(0, 5, n)] * rng.integers(0, 2, (n, 1)) + rng.integers(-spread // 2, spread // 2 + 1, (n, size))
    if spread > 2**30:
        vectors //= 2**20
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "id long, vector array<bigint>")
    got = balltree.top_inner_products(frame, F.col("id") % 20 == 0, 5, shard_points=shard_points).collect()
    assert sorted(map(tuple, got)) == plain(rows, lambda q: q % 20 == 0, 5)


def test_a_tree_passes_over_far_points():
    rng = np.random.default_rng(0)
    points = np.concatenate([rng.integers(90, 110, (4000, 8)), rng.integers(-110, -90, (4000, 8))])
    tree = balltree.BallTree(np.arange(8000), points)
    seen, scores = [], tree.scores
    tree.scores = lambda queries, rows: seen.append(len(rows)) or scores(queries, rows)
    tree.search(np.array([-1]), np.full((1, 8), 5), np.array([balltree.LOWEST]), 5)
    assert sum(seen) <= 4000


def test_odd_rows(spark):
    rows = [(1, [1, 2], 0), (1, [1, 2], 0), (2, None, 0), (3, [], 0), (4, [1, None], 0), (None, [1, 1], 0), (5, [3, 1], 0), (6, [1, 2, 3], 0),
            (7, [3, 1], 0)]
    frame = spark.createDataFrame(rows, "id long, vector array<bigint>, score int")
    got = balltree.top_inner_products(frame, F.lit(True), 5).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 5, 5), (1, 2, 7, 5), (5, 1, 7, 10), (5, 2, 1, 5), (7, 1, 5, 10), (7, 2, 1, 5)]
    assert balltree.top_inner_products(frame.limit(0), F.lit(True), 5).count() == 0
