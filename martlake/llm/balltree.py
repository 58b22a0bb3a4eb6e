"""Exact search for the greatest inner products, by branch and bound over ball trees.

The points are dealt into shards, and each shard gets a ball tree: every node
knows the centre and radius of the points below it, which bounds the inner
product that a query can have with any of them.  Nodes are opened by falling
bound, and one whose bound is below a query's current k-th score is passed over.

Each query first searches the one shard that its id is dealt to.  The k-th score
found there goes with it to all other shards, which so start with a high bar
and return only what passes it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import materialize

LEAF = 128  # points in a leaf
BLOCK = 1024  # queries searched together
LOWEST = np.iinfo(np.int64).min


class BallTree:
    """Whole-number points of one length, halved along their widest direction down to leaves."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self.largest = int(np.abs(points).max(initial=0))
        self.floats = points.astype(np.float64)
        self.nodes: list[tuple[np.ndarray, float, np.ndarray, tuple[int, int] | None]] = []
        self.root = self.build(np.arange(len(ids)))

    def build(self, rows: np.ndarray) -> int:
        points = self.floats[rows]
        centre = points.mean(axis=0)
        away = np.sqrt(((points - centre) ** 2).sum(axis=1))
        children = None
        if len(rows) > LEAF:
            end = points[away.argmax()]
            along = points @ (end - points[((points - end) ** 2).sum(axis=1).argmax()])
            order = np.argsort(along, kind="stable")
            children = tuple(self.build(rows[half]) for half in np.array_split(order, 2))
        self.nodes.append((centre, away.max(), rows, children))
        return len(self.nodes) - 1

    def scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        reach = int(np.abs(queries).max(initial=0)) * self.largest * queries.shape[1]
        if reach < 2**53:  # such sums are exact as doubles, which multiply much faster
            return (queries.astype(np.float64) @ self.floats[rows].T).astype(np.int64)
        return queries @ self.points[rows].T

    def search(self, own: np.ndarray, queries: np.ndarray, bar: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each query's ``k`` best points that reach its ``bar``, without the query's own id.

        Places that stay empty have the score ``LOWEST``.
        """
        best = np.full((len(queries), k), LOWEST)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        floats = queries.astype(np.float64)
        length = np.sqrt((floats**2).sum(axis=1))

        def bound(node: int, active: np.ndarray) -> np.ndarray:
            centre, radius, *_ = self.nodes[node]
            slack = 1e-9 * length[active] * (np.sqrt((centre**2).sum()) + radius) + 1e-6
            return floats[active] @ centre + length[active] * radius + slack

        everyone, ties = np.arange(len(queries)), count()
        waiting = [(0.0, next(ties), self.root, everyone, bound(self.root, everyone))]
        while waiting:
            _, _, node, active, most = heapq.heappop(waiting)
            active = active[most >= np.maximum(best[active, -1], bar[active])]
            if not len(active):
                continue
            _, _, rows, children = self.nodes[node]
            if children:
                for child in children:
                    most = bound(child, active)
                    heapq.heappush(waiting, (-most.max(), next(ties), child, active, most))
                continue
            scores = self.scores(queries[active], rows)
            ids = np.broadcast_to(self.ids[rows], scores.shape)
            scores[(ids == own[active][:, None]) | (scores < bar[active][:, None])] = LOWEST
            better = scores.max(axis=1) >= np.maximum(best[active, -1], LOWEST + 1)
            active = active[better]
            scores = np.concatenate([best[active], scores[better]], axis=1)
            ids = np.concatenate([found[active], ids[better]], axis=1)
            order = np.lexsort((ids, -np.maximum(scores, LOWEST + 1)), axis=1)[:, :k]
            best[active] = np.take_along_axis(scores, order, axis=1)
            found[active] = np.take_along_axis(ids, order, axis=1)
        return found, best


def by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length."""
    sizes, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        yield rows, flat[starts[rows][:, None] + np.arange(size)]


def search_shards(rows: DataFrame, k: int) -> DataFrame:
    """Search every ``shard`` for the queries sent to it.

    ``rows`` holds points (``asks`` false) and queries (true) with ``shard``,
    ``id``, ``vector`` and, for queries, the ``bar`` to reach.  In each task a
    shard's points come first and make its trees; its queries follow in blocks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, trees = None, [], None
        for batch in batches:
            shards, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "asks"))
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == stop:
                    continue
                if shards[start] != shard:
                    shard, parts, trees = shards[start], [], None
                if not asks[start]:
                    parts.append(batch.slice(start, stop - start))
                    continue
                if trees is None:
                    trees = {}
                    if parts:
                        points = pa.Table.from_batches(parts).combine_chunks()
                        ids = points.column("id").to_numpy()
                        trees = {m.shape[1]: BallTree(ids[i], m) for i, m in by_length(points.column("vector").combine_chunks())}
                    parts = []
                for at in range(start, stop, BLOCK):
                    block = batch.slice(at, min(BLOCK, stop - at))
                    own, bar = (block.column(c).to_numpy() for c in ("id", "bar"))
                    for i, matrix in by_length(block.column("vector")):
                        if (tree := trees.get(matrix.shape[1])) is None:
                            continue
                        ids, scores = tree.search(own[i], matrix, bar[i], k)
                        full = scores > LOWEST
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.repeat(own[i], full.sum(axis=1))), pa.array(ids[full]), pa.array(scores[full])],
                            ["query_id", "id", "score"])

    dealt = rows.repartition("shard").sortWithinPartitions("shard", "asks")
    return dealt.select("shard", "asks", "id", "vector", "bar").mapInArrow(run, "query_id long, id long, score long")


def top_inner_products(points: DataFrame, asks: Column, k: int = 5, id_column: str = "id", vector_column: str = "vector",
                       shard_points: int = 8192) -> DataFrame:
    """The ``k`` points with the greatest inner product for every row for which ``asks`` holds.

    Vectors are arrays of whole numbers whose inner products fit 64 bits.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; equal scores
    rank by smaller id, and a query's own id is left out.  Fewer points give
    fewer rows.  Rows with a NULL id, a NULL or empty vector or a NULL in it take
    no part, and vectors only meet others of their length.  Points that repeat
    in id and vector count once.
    """
    vector = points[vector_column].cast("array<bigint>")
    rows = points.select(points[id_column].cast("bigint").alias("id"), vector.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    rows = materialize(rows.where("id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
                       .groupBy("id", "vector").agg(F.max("asks").alias("asks")), "vectors")
    shards = -(-rows.count() // shard_points) or 1
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    lowest = F.lit(int(LOWEST)).cast("bigint")
    placed = rows.select(home.alias("shard"), F.lit(False).alias("asks"), "id", "vector", lowest.alias("bar"))
    queries = rows.where("asks").select(home.alias("shard"), F.lit(True).alias("asks"), "id", "vector", lowest.alias("bar"))
    near = materialize(search_shards(placed.union(queries), k), "near")
    bars = near.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("bar"))
    # A query goes to every shard but its own: this stated set of queries meets all points, in blocks.
    sent = (queries.drop("bar").withColumnRenamed("shard", "home").join(bars, "id", "left")
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home")
            .select("shard", "asks", "id", "vector", F.coalesce("bar", lowest).alias("bar")))
    found = near.union(search_shards(placed.union(sent), k)) if shards > 1 else near
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
