"""Approximate inner-product search: answers, order, copies and recall against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.llm import jobs, multiindex

SHAPE = "id long, vector array<float>"


def plain(ids, matrix, queries, k):
    """The true answers, scores in double precision."""
    out = {}
    for q in queries:
        scores = matrix @ matrix[q]
        order = [e for e in np.lexsort((ids, -scores)) if ids[e] != ids[q]][:k]
        out[ids[q]] = [(ids[e], scores[e]) for e in order]
    return out


@pytest.mark.parametrize("spread", ["even", "clustered"])
def test_recall_against_brute_force(spark, spread):
    rng = np.random.default_rng(3)
    n, size = 6000, 24
    matrix = rng.normal(size=(n, size))
    if spread == "clustered":
        matrix = rng.normal(size=(40, size))[rng.integers(0, 40, n)] * 3 + matrix
    matrix = matrix.astype(np.float32).astype(np.float64)
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(matrix.tolist())], SHAPE)
    got = {}
    for r in multiindex.nearest_products(frame, F.col("id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    want = plain(np.arange(n), matrix, range(0, n, 20), 10)
    assert got.keys() == want.keys() and all(len(rows) == 10 for rows in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)
    for q, rows in got.items():
        assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))
        assert [s for _, s in rows] == pytest.approx([matrix[q] @ matrix[i] for i, _ in rows], rel=1e-12)


def test_pairs_come_by_summed_distance():
    rng = np.random.default_rng(5)
    index = multiindex.MultiIndex(4, rng.normal(size=(7, 2)), rng.normal(size=(7, 2)))
    front, back = (d[0] for d in index.distances(rng.normal(size=(1, 4))))
    pairs = list(index.walk(front, back))
    assert [far for far, _, _ in pairs] == sorted((front[:, None] + back).ravel().tolist())
    assert len({(i, j) for _, i, j in pairs}) == 49


def test_copies_keep_their_smallest_ids(spark):
    copies = [(i, [1.0, 2.0, 0.0]) for i in range(100, 400)]
    frame = spark.createDataFrame([*copies, *copies[:5], (1, [0.5, 0.5, 0.0]), (2, [9.0, 9.0, 9.0])], SHAPE)
    got = {}
    for r in multiindex.nearest_products(frame, F.col("id").isin(100, 399), 4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    assert got == {100: [(2, 27.0), (101, 5.0), (102, 5.0), (103, 5.0)], 399: [(2, 27.0), (100, 5.0), (101, 5.0), (102, 5.0)]}


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (2, None, 0), (3, [], 0), (4, [1.0, None], 0), (None, [1.0, 1.0], 0), (5, [0.0, 0.0], 0),
            (6, [float("nan"), 1.0], 0), (7, [float("inf"), 1.0], 0), (8, [3.0], 0), (9, [3.0, 0.0], 0)]
    frame = spark.createDataFrame(rows, f"{SHAPE}, score int")
    got = sorted(map(tuple, multiindex.nearest_products(frame, F.lit(True), 5).collect()))
    assert got == [(1, 1, 8, 3.0), (1, 2, 9, 3.0), (8, 1, 9, 9.0), (8, 2, 1, 3.0), (9, 1, 8, 9.0), (9, 2, 1, 3.0)]
    assert multiindex.nearest_products(frame.limit(0), F.lit(True), 5).count() == 0
    assert multiindex.nearest_products(frame, F.lit(None).cast("boolean"), 5).count() == 0


def test_recall_of_the_job(spark, small, sf0001):
    got = jobs.similar_embeddings(spark, sf0001)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    table = small("embeddings").toPandas().sort_values("vec_id")
    ids, matrix = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(np.float64)
    want = plain(ids, matrix, np.flatnonzero(ids % 20 == 0), 20)
    rows = got.toPandas()
    hits = sum(r.vec_id in {i for i, _ in want[r.query_id]} for r in rows.itertuples())
    assert len(rows) == 20 * len(want) and hits >= 0.9 * len(rows)
