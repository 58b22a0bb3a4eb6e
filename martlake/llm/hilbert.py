"""Shards along a Hilbert curve over metadata, so that files can be skipped on several columns at once.

Sorting by one column lets a reader skip files on that column alone.  Here
several columns are quantised into levels of about equally many rows, each row
gets its place on a Hilbert curve through the grid of levels, and the rows are
cut into equal runs of the curve.  Neighbours on the curve are neighbours in
every column, so each shard covers narrow value ranges in all of them.

Everything is built-in DataFrame functions; the driver only sees the level
boundaries (``2**bits - 1`` numbers per column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.operators.ordering import dense_sequence, range_buckets

PREFIX_BYTES = 7  # as many bytes of a string as a signed 64-bit number orders


def string_number(value: Column, skip: int) -> Column:
    """A number that orders strings by the ``PREFIX_BYTES`` UTF-8 bytes after the first ``skip``."""
    digits = F.hex(F.substring(F.encode(value, "UTF-8"), skip + 1, PREFIX_BYTES))
    return F.conv(F.rpad(digits, 2 * PREFIX_BYTES, "0"), 16, 10).cast("bigint")


def dimension_numbers(docs: DataFrame, columns: list[str]) -> list[Column]:
    """Each column as a number in its own order; strings are compared after the prefix that all of them share."""
    strings = [c for c in columns if isinstance(docs.schema[c].dataType, T.StringType)]
    ends = docs.agg(*(f(docs[c]).alias(f"{f.__name__}{i}") for i, c in enumerate(strings) for f in (F.min, F.max))).first() \
        if strings else None
    numbers = []
    for c in columns:
        if c in strings:
            i = strings.index(c)
            low, high = ((ends[f"{f}{i}"] or "").encode() for f in ("min", "max"))
            skip = next((k for k, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
            numbers.append(string_number(docs[c], skip))
        else:
            numbers.append(docs[c].cast("double"))
    return numbers


def curve_steps(n: int) -> list[int]:
    """The Hilbert curve through ``n`` dimensions as a state machine.

    A state is the corner at which the curve enters a cell (``n`` bits) and the
    axis along which it leaves.  Entry ``state << n | corner`` holds ``next state << n | rank``,
    where rank is the place of that corner's sub-cell on the curve through the cell.
    """
    corners, mask = 1 << n, (1 << n) - 1

    def turn(x, by):
        by %= n
        return (x << by | x >> (n - by)) & mask

    def trailing_ones(x):
        return (x ^ (x + 1)).bit_length() - 1

    rank_of = {r ^ r >> 1: r for r in range(corners)}
    steps = [0] * (n * corners * corners)
    for axis in range(n):
        for entry in range(corners):
            for corner in range(corners):
                rank = rank_of[turn(corner ^ entry, n - axis - 1)]
                first = (rank - 1) // 2 * 2 if rank else 0
                leaves = 0 if not rank else trailing_ones(rank if rank & 1 else rank - 1) % n
                to = entry ^ turn(first ^ first >> 1, axis + 1)
                state = (axis + leaves + 1) % n * corners + to
                steps[(axis * corners + entry) * corners + corner] = state * corners + rank
    return steps


def curve_index(levels: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a grid cell given by its ``bits``-bit level in each dimension."""
    n = len(levels)
    steps = F.array(*map(F.lit, curve_steps(n)))
    corners = F.array(*(sum((F.shiftright(level.cast("int"), bit).bitwiseAND(1) * (1 << j)
                             for j, level in enumerate(levels)), F.lit(0)) for bit in reversed(range(bits))))

    def step(at: Column, corner: Column) -> Column:
        found = F.get(steps, at["state"] * (1 << n) + corner)
        return F.struct((at["index"] * (1 << n) + found.bitwiseAND((1 << n) - 1)).cast("bigint").alias("index"),
                        F.shiftright(found, n).cast("int").alias("state"))

    start = F.struct(F.lit(0).cast("bigint").alias("index"), F.lit(0).cast("int").alias("state"))
    return F.aggregate(corners, start, step, lambda at: at["index"])


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int, keep: list[str],
                   bits: int = 4) -> DataFrame:
    """Cut the rows into ``shards`` runs of a Hilbert curve over ``dimensions``.

    Returns the ``keep`` columns with ``curve`` (place on the curve), ``shard``
    (0 up to ``shards`` - 1, row counts at most one apart) and ``slot`` (place
    in the shard from 0, no gaps).  Rows in one grid cell follow the order of
    the ``keep`` columns, which should hold a key for repeatable shards; rows
    equal in all of them are interchangeable.  NULL takes the lowest level.
    Kept columns named like a result column are replaced by it.
    """
    keep = [c for c in keep if c not in ("curve", "shard", "slot")]
    numbers = dimension_numbers(docs, dimensions)
    shares = F.array(*(F.lit(k / 2**bits) for k in range(1, 2**bits)))
    cuts = docs.agg(*(F.percentile_approx(x, shares, 1000).alias(f"c{i}") for i, x in enumerate(numbers))).first()
    levels = [F.coalesce(F.size(F.filter(F.array(*map(F.lit, cut)), lambda c, x=x: c < x)), F.lit(0)) if cut else F.lit(0)
              for x, cut in zip(numbers, cuts)]
    levels = [F.when(x.isNull(), 0).otherwise(level) for x, level in zip(numbers, levels)]
    placed = docs.select(*(docs[c].alias(f"_k{i}") for i, c in enumerate(keep)), curve_index(levels, bits).alias("curve"))
    order = ["curve", *(f"_k{i}" for i in range(len(keep)))]
    ranged = range_buckets(placed, [F.col(c) for c in order])
    rank = dense_sequence(ranged, ["_range"], order, "_rank").withColumn("_rank", F.col("_rank") - 1)
    total = ranged.agg(F.count(F.lit(1))).scalar()
    cut_up = rank.withColumn("_n", total).withColumn("shard", F.expr(f"_rank * {shards} div _n"))
    return cut_up.select(*(F.col(f"_k{i}").alias(c) for i, c in enumerate(keep)), "curve",
                         F.col("shard").cast("int").alias("shard"),
                         (F.col("_rank") - F.expr(f"(shard * _n + {shards - 1}) div {shards}")).alias("slot"))
