"""A Merkle manifest of datasets: one root for all rows, and a proof for each that it belongs under it.

Every row is a leaf, the digest of its values.  The rows of a dataset, in the order
of their ids, are hashed up in runs of three until one digest remains, and the
datasets' digests in the same way up to the root.  Whoever has the root can check a single
row with its proof: the digests beside it on the way up.

A dataset of any size is cut into blocks of a few hundred neighbouring nodes.  Each
block is first reduced to its top; the tops form the next, much smaller table and so on.
Going back down, the nodes of each block meet the one row with their top's proof
and finish their own there, so no task holds more than a block.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.operators.ordering import range_buckets
from martlake.session import materialize

RUN = 3  # nodes hashed together
LEVELS = 6  # levels within a block
BLOCK = RUN**LEVELS
STEPS = "array<string>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def counted(value: Column) -> Column:
    """A value with its length before it, so that no two lists of values give the same text."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(values: list[Column]) -> Column:
    return F.sha2(F.concat(*map(counted, values)), 256)


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds each node's place ``pos`` in its ``tree``, from 0, and the tree's size ``n``.

    Places are counted in ranges of the whole order and shifted by what comes before, so a tree may hold any share of the nodes.
    """
    ranged = range_buckets(nodes, [F.col("tree"), *(F.asc_nulls_first(c) for c in order)])
    counts = ranged.groupBy("tree", "_range").agg(F.count(F.lit(1)).alias("in_range"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("tree", "_range", F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("before"), F.sum("in_range").over(tree).alias("n"))
    inside = Window.partitionBy("tree", "_range").orderBy(*(F.asc_nulls_first(c) for c in order))
    return (ranged.withColumn("place", F.row_number().over(inside)).join(counts, ["tree", "_range"])
            .withColumn("pos", F.col("before") + F.col("place") - 1).drop("_range", "before", "place"))


def levels_of(nodes: list[str], tree_size: int) -> list[list[str]]:
    """The levels of a block, from its nodes to its top.  Only a tree that is one block ends as soon as one node remains."""
    levels = [nodes]
    for _ in range(LEVELS):
        below = levels[-1]
        if len(below) == 1 and tree_size <= BLOCK:
            break
        levels.append([digest("".join(below[i:i + RUN])) for i in range(0, len(below), RUN)])
    return levels


def block_top(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("pos")
    size = int(nodes["n"].iloc[0])
    top = levels_of(nodes["hash"].tolist(), size)[-1][0]
    return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "n": [-(-size // BLOCK)], "hash": [top]})


def finish_block(nodes: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
    """The proofs of a block's nodes: their siblings within the block, then those of its top."""
    nodes = nodes.sort_values("pos")
    levels = levels_of(nodes["hash"].tolist(), int(nodes["n"].iloc[0]))[:-1]
    above = top.iloc[0]
    top_before, top_after = list(above["before"]), list(above["after"])
    befores, afters, folded = [], [], []
    for i, (hashed, found) in enumerate(zip(nodes["hash"], nodes["found"])):
        before, after, at = [], [], i
        for level in levels:
            start = at - at % RUN
            before.append("".join(level[start:at]))
            after.append("".join(level[at + 1:start + RUN]))
            at //= RUN
        before += top_before
        after += top_after
        up = found or hashed
        for left, right in zip(before, after):
            up = digest(left + up + right)
        befores.append(before)
        afters.append(after)
        folded.append(up)
    return nodes[["tree", "pos", "id", "hash"]].assign(before=befores, after=afters, subroot=above["subroot"], root=above["root"], folded=folded)


def with_proofs(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """Brings each block of ``nodes`` together with its top's proof."""
    block = F.floor(F.col("pos") / BLOCK).alias("block")
    kind = nodes.schema["id"].dataType.simpleString()
    return nodes.groupBy("tree", block).cogroup(tops.groupBy("tree", "pos")).applyInPandas(
        finish_block, f"tree string, pos long, id {kind}, hash string, before {STEPS}, after {STEPS}, subroot string, root string, folded string")


def block_tops(nodes: DataFrame) -> DataFrame:
    block = F.floor(F.col("pos") / BLOCK).alias("block")
    tops = nodes.select("tree", "pos", "n", "hash").groupBy("tree", block).applyInPandas(block_top, "tree string, pos long, n long, hash string")
    return materialize(tops.select("*", F.lit(None).cast("int").alias("id"), F.lit(None).cast("string").alias("found")), "tops")


def tree_proofs(nodes: DataFrame, largest: int) -> DataFrame:
    """The proof of every node up to its own tree's root, for trees of at most ``largest`` nodes."""
    if largest <= 1:
        none = F.array().cast(STEPS)
        return nodes.select("tree", "pos", none.alias("before"), none.alias("after"), F.col("hash").alias("subroot"), F.col("hash").alias("root"))
    return with_proofs(nodes, tree_proofs(block_tops(nodes), -(-largest // BLOCK)))


def prove_rows(rows: DataFrame, values: list[str], id_column: str = "id", dataset_column: str = "source",
               found: dict[str, Column] | None = None) -> DataFrame:
    """The manifest of ``rows`` over the columns ``values``, with a proof for every row.

    ``found`` gives values as they are now found in storage; the rows are checked with these.

    Returns one row per row: ``id``, ``leaf``, its dataset's ``subroot``, the
    ``root``, the proof as ``before`` and ``after`` (per level the digests that stand
    before and after it in its run, joined), ``folded_root`` (what the found values and the proof
    lead to) and ``verified``, whether that is the root.  Rows come by id, NULL first,
    and rows of equal id by their digest, so copies are leaves of their own and reruns agree.
    NULL values differ from empty ones, and the NULL dataset comes first.  No rows give no result.
    """
    found = found or {}
    leaves = rows.select(
        rows[id_column].alias("id"), F.coalesce(F.concat(F.lit("="), rows[dataset_column].cast("string")), F.lit("")).alias("tree"),
        leaf_digest([rows[c] for c in values]).alias("hash"),
        leaf_digest([found.get(c, rows[c]) for c in values]).alias("found"))
    leaves = numbered(leaves, ["id", "hash"])
    largest = leaves.agg(F.max("n")).first()[0] or 0
    tops = materialize(tree_proofs(block_tops(leaves), -(-largest // BLOCK)), "top-proofs")
    # The datasets' roots are the leaves of one more tree; each block's proof goes on with that of its dataset.
    roots = tops.where("pos = 0").select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("subroot").alias("hash"),
                                         F.lit(None).cast("string").alias("found"))
    roots = numbered(roots, ["id"])
    datasets = roots.agg(F.max("n")).first()[0] or 0
    if datasets > 1:
        onward = with_proofs(roots, tree_proofs(block_tops(roots), -(-datasets // BLOCK)))
    else:
        none = F.array().cast(STEPS)
        onward = roots.select("id", none.alias("before"), none.alias("after"), F.col("hash").alias("root"))
    onward = onward.select(F.col("id").alias("tree"), F.col("before").alias("more_before"), F.col("after").alias("more_after"), F.col("root").alias("top_root"))
    tops = tops.join(onward, "tree").select("tree", "pos", F.concat("before", "more_before").alias("before"), F.concat("after", "more_after").alias("after"),
                                            "subroot", F.col("top_root").alias("root"))
    return with_proofs(leaves, tops).select(
        "id", F.col("hash").alias("leaf"), "subroot", "root", "before", "after", F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"))
