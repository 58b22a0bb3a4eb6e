"""Approximate search for the greatest inner products with an inverted multi-index.

The front and the back half of every vector are each put with the nearest of ``k``
centres, so the pairs of centres cut the vectors into ``k * k`` cells with only
``2 * k`` centres to learn.  A query takes the cells in the order of its summed
distance to their two centres, until they hold enough vectors, and
ranks what is in them by the true inner product.

How many vectors are enough depends on the data: clustered vectors need few cells,
evenly spread ones many.  So the depth is measured, not guessed: a bounded sample
of the queries is answered exactly, and the depth is the one at which the
wanted share of these answers is found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import materialize

LEARN_FROM = 16384  # vectors that the centres are learnt from
PROVE_BY = 256  # queries that are answered exactly to measure the depth
MOST_CENTRES = 1024  # per half, so that the cells' counts stay below 8 MB
CHUNK = 8192  # vectors scored by one task at a time
BLOCK = 1024  # queries scored together


def padded(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors as the rows of a matrix, shorter ones filled with zeros."""
    lengths, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return flat.reshape(-1, size).astype(np.float64)
    out = np.zeros((len(vectors), size))
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def learn_centres(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """``k`` centres of the points by Lloyd's rounds; a centre that loses all points keeps its place."""
    centres = points[np.random.default_rng(0).choice(len(points), k, replace=len(points) < k)]
    for _ in range(rounds):
        at = nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, at, points)
        count = np.bincount(at, minlength=k)[:, None]
        centres = np.where(count > 0, sums / np.maximum(count, 1), centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


@dataclass
class MultiIndex:
    """The centres of both halves and how many vectors each pair of them holds."""

    size: int
    front: np.ndarray
    back: np.ndarray
    counts: np.ndarray | None = None

    def cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.front.shape[1]
        return nearest(points[:, :half], self.front), nearest(points[:, half:], self.back)

    def distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far each query is from the centres of both halves: the smaller, the greater the inner product with what lies there."""
        half = self.front.shape[1]
        return -np.einsum("qd,cd->qc", queries[:, :half], self.front), -np.einsum("qd,cd->qc", queries[:, half:], self.back)

    def walk(self, front: np.ndarray, back: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Pairs of centres by growing summed distance.

        The heap holds, for each front centre reached so far, its next untried back centre.
        """
        rows, columns = np.argsort(front, kind="stable").tolist(), np.argsort(back, kind="stable").tolist()
        front, back = front.tolist(), back.tolist()
        waiting = [(front[rows[0]] + back[columns[0]], 0, 0)]
        while waiting:
            far, i, j = waiting[0]
            yield far, rows[i], columns[j]
            if j + 1 < len(columns):
                heapq.heapreplace(waiting, (front[rows[i]] + back[columns[j + 1]], i, j + 1))
            else:
                heapq.heappop(waiting)
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(waiting, (front[rows[i + 1]] + back[columns[0]], i + 1, 0))

    def reach(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Per query the summed distance within which the cells hold ``depth`` vectors."""
        counts, out = self.counts.tolist(), []
        for front, back in zip(*self.distances(queries)):
            held, far = 0, np.inf
            for far, i, j in self.walk(front, back):
                held += counts[i][j]
                if held >= depth:
                    break
            out.append(far)
        return np.array(out)


def learn_index(points: DataFrame, size: int, total: int) -> MultiIndex:
    """Centres learnt from at most ``LEARN_FROM`` vectors, drawn by their hash; their number grows with the vectors."""
    k = int(np.clip(2 ** np.ceil(np.log2(max(total, 1) / 64) / 2), 64, MOST_CENTRES))
    drawn = points.select("vector").orderBy(F.xxhash64("vector")).limit(LEARN_FROM).toArrow()
    sample = padded(drawn.column("vector").combine_chunks(), size)
    half = -(-size // 2)
    return MultiIndex(size, learn_centres(sample[:, :half], k), learn_centres(sample[:, half:], k))


def placed(points: DataFrame, index: MultiIndex) -> DataFrame:
    """``points`` (``id``, ``vector``) with the cell of each, as ``front`` and ``back``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = [pa.array(c.astype(np.int32)) for c in index.cells(padded(batch.column("vector"), index.size))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *cells], [*batch.schema.names, "front", "back"])

    kind = points.schema["vector"].dataType.simpleString()
    return points.select("id", "vector").mapInArrow(run, f"id long, vector {kind}, front int, back int")


class Best:
    """The ``k`` best answers so far of each query; equal scores rank by smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.bar = k, np.full(queries, -np.inf)
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.waiting = 0

    def add(self, asking: np.ndarray, ids: np.ndarray, scores: np.ndarray, *more: np.ndarray) -> None:
        q, e = np.nonzero(scores >= self.bar[asking][:, None])
        self.parts.append((asking[q], ids[e], scores[q, e], *(m[e] for m in more)))
        self.waiting += len(q)
        if self.waiting > 200_000:
            self.settle()

    def settle(self) -> tuple[np.ndarray, ...]:
        if not self.parts:
            return ()
        rows = [np.concatenate(c) for c in zip(*self.parts)]
        order = np.lexsort((rows[1], -rows[2], rows[0]))
        asking = rows[0][order]
        first = np.flatnonzero(np.diff(asking, prepend=-1))
        rank = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
        rows = tuple(c[order][rank < self.k] for c in rows)
        last = rank == self.k - 1
        self.bar[asking[last]] = rows[2][rank[rank < self.k] == self.k - 1]
        self.parts, self.waiting = [rows], 0
        return rows


def exact_answers(points: DataFrame, queries: np.ndarray, k: int, size: int) -> DataFrame:
    """The ``k`` best of all ``points`` for a few queries, with the cells they lie in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries), k)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                ids, front, back = (part.column(c).to_numpy() for c in ("id", "front", "back"))
                best.add(np.arange(len(queries)), ids, queries @ padded(part.column("vector"), size).T, front, back)
        if rows := best.settle():
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows], ["asked", "id", "score", "front", "back"])

    found = points.mapInArrow(run, "asked long, id long, score double, front int, back int")
    rank = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("asked", "front", "back")


def measured_depth(index: MultiIndex, points: DataFrame, asked: DataFrame, k: int, recall: float) -> int:
    """How many vectors a query must look at so that a share ``recall`` of the exact answers is among them."""
    drawn = asked.select("vector").orderBy(F.xxhash64(F.lit(1), "vector")).limit(PROVE_BY).toArrow()
    queries = padded(drawn.column("vector").combine_chunks(), index.size)
    answers: dict[int, dict[tuple[int, int], int]] = {}
    for q, front, back in exact_answers(points, queries, k, index.size).collect():  # at most PROVE_BY * k rows
        cells = answers.setdefault(q, {})
        cells[front, back] = cells.get((front, back), 0) + 1
    counts, needed = index.counts.tolist(), []
    fronts, backs = index.distances(queries)
    for q, cells in answers.items():
        held = 0
        for _, i, j in index.walk(fronts[q], backs[q]):
            held += counts[i][j]
            needed += [held] * cells.pop((i, j), 0)
            if not cells:
                break
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def search_cells(points: DataFrame, asked: DataFrame, index: MultiIndex, depth: int, k: int) -> DataFrame:
    """``a``, ``b`` (the key of an asked vector) with the ``k`` best ``id`` and ``score`` of each bucket it reaches.

    A bucket holds the cells of one front centre; crowded ones are dealt into
    chunks.  In each task a bucket's vectors come first and its queries follow.
    """
    chunks = np.maximum(-(-index.counts.sum(axis=1) // CHUNK), 1).astype(int).tolist()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                queries = padded(part.column("vector"), index.size)
                reach = index.reach(queries, depth)
                fronts, backs = index.distances(queries)
                q, i = np.nonzero(fronts + backs.min(axis=1)[:, None] <= reach[:, None])
                times = np.array(chunks)[i]
                q, i = np.repeat(q, times), np.repeat(i, times)
                piece = np.arange(len(q)) - np.repeat(np.cumsum(times) - times, times)
                taken = part.take(pa.array(q))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(i.astype(np.int32)), pa.array(piece.astype(np.int32)), taken.column("a"), taken.column("b"),
                     taken.column("vector"), pa.array(reach[q])], ["front", "piece", "a", "b", "vector", "reach"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, parts, cells = None, [], None
        for batch in batches:
            front, piece, back = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("front", "piece", "back"))
            asks = back < 0
            cuts = np.flatnonzero((np.diff(front) != 0) | (np.diff(piece) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == stop:
                    continue
                if (front[start], piece[start]) != bucket:
                    bucket, parts, cells = (front[start], piece[start]), [], None
                if not asks[start]:
                    parts.append(batch.slice(start, stop - start))
                    continue
                if cells is None:
                    cells = []
                    if parts:
                        rows = pa.Table.from_batches(parts).combine_chunks()
                        order = np.argsort(rows.column("back").to_numpy(), kind="stable")
                        at = rows.column("back").to_numpy()[order]
                        ids, vectors = rows.column("a").to_numpy()[order], padded(rows.column("vector").combine_chunks(), index.size)[order]
                        edges = np.flatnonzero(np.diff(at, prepend=-1, append=-1)).tolist()
                        cells = [(at[x], ids[x:y], vectors[x:y]) for x, y in zip(edges, edges[1:])]
                    parts = []
                for at in range(start, stop, BLOCK):
                    block = batch.slice(at, min(BLOCK, stop - at))
                    queries = padded(block.column("vector"), index.size)
                    fronts, backs = index.distances(queries)
                    far = fronts[:, bucket[0]][:, None] + backs
                    within = far <= block.column("reach").to_numpy()[:, None]
                    best = Best(len(queries), k)
                    for cell, ids, vectors in cells:
                        asking = np.flatnonzero(within[:, cell])
                        if len(asking):
                            # Summed one pair at a time, so that equal vectors get equal scores.
                            best.add(asking, ids, np.einsum("qd,ed->qe", queries[asking], vectors))
                    if rows := best.settle():
                        keys = block.take(pa.array(rows[0]))
                        yield pa.RecordBatch.from_arrays([keys.column("a"), keys.column("b"), pa.array(rows[1]), pa.array(rows[2])],
                                                         ["a", "b", "id", "score"])

    kind = points.schema["vector"].dataType.simpleString()
    sent = asked.select("a", "b", "vector").mapInArrow(ask, f"front int, piece int, a long, b long, vector {kind}, reach double")
    piece = F.pmod(F.xxhash64("id"), F.element_at(F.array(*map(F.lit, chunks)), F.col("front") + 1)).cast("int")
    held = points.select("front", piece.alias("piece"), "back", F.col("id").alias("a"), F.lit(0).cast("long").alias("b"), "vector",
                         F.lit(0.0).alias("reach"))
    rows = held.union(sent.select("front", "piece", F.lit(-1).alias("back"), "a", "b", "vector", "reach"))
    dealt = rows.repartition("front", "piece").sortWithinPartitions("front", "piece", F.col("back") < 0)
    return dealt.mapInArrow(score, "a long, b long, id long, score double")


def nearest_products(points: DataFrame, asks: Column, k: int = 20, id_column: str = "id", vector_column: str = "vector",
                     recall: float = 0.96) -> DataFrame:
    """About the ``k`` greatest inner products for every row for which ``asks`` holds.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the inner
    product of the vectors as stored, in double precision; equal scores rank by smaller
    id and a query's own id is left out.  ``recall`` is the share of the true answers that the
    depth is set for.  Rows with a NULL id, or whose vector is NULL, all zeros or
    holds a NULL or a value that is not finite, take no part.  Shorter vectors
    count as if filled with zeros.  Rows that repeat count once, and of vectors
    with many copies only the ``k + 1`` smallest ids are searched, as no
    answer can hold more.
    """
    sound = (f"{id_column} is not null and exists({vector_column}, x -> x <> 0) and "
             f"forall({vector_column}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vector = F.col(vector_column)
    keyed = points.where(sound).select(F.col(id_column).cast("bigint").alias("id"), F.xxhash64(vector).alias("a"),
                                       F.xxhash64(F.lit(1), vector).alias("b"), vector.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    rows = materialize(keyed.groupBy("id", "a", "b").agg(F.first("vector").alias("vector"), F.max("asks").alias("asks")), "vectors")
    copy = F.row_number().over(Window.partitionBy("a", "b").orderBy("id"))
    few = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1)
    total, size = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    empty = "query_id long, rank int, id long, score double"
    if not total:
        return points.sparkSession.createDataFrame([], empty)
    index = learn_index(few, size, total)
    held = materialize(placed(few, index), "cells")
    index.counts = np.zeros((len(index.front), len(index.back)), dtype=np.int64)
    for front, back, n in held.groupBy("front", "back").count().collect():  # one row per cell, at most MOST_CENTRES squared
        index.counts[front, back] = n
    asking = rows.where("asks")
    asked = asking.dropDuplicates(["a", "b"])
    depth = measured_depth(index, held, asked, k + 1, recall)
    found = search_cells(held, asked, index, depth, k + 1)
    rank = F.row_number().over(Window.partitionBy("a", "b").orderBy(F.desc("score"), "id"))
    best = (found.withColumn("rank", rank).where(F.col("rank") <= k + 1).groupBy("a", "b")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("answers")))
    own = F.filter("answers", lambda r: r["id"] != F.col("query_id"))
    return (asking.select(F.col("id").alias("query_id"), "a", "b").join(best, ["a", "b"])
            .select("query_id", F.posexplode(F.slice(own, 1, k)).alias("at", "r"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "r.id", "r.score"))
