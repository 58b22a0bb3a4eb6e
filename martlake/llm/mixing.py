"""Mix overlapping sources to target sizes with as little repetition as possible.

A document may belong to several sources.  Documents with the same memberships
are interchangeable for the targets, so the choice is made on their totals: a
min-cost flow sends the words of each membership pattern to the quotas of its
sources, and every further copy of a pattern costs more than the one before.
The flow says how many words of each pattern to take.  Which documents supply
them is drawn by a seeded hash: a pattern's documents are taken in hash order
up to one cut, so a mix is a small table of cuts, and a document's copies
follow from its own row without a join on its id.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.flow import FlowGraph

Source = str | None
HASH_BITS = 63
BUCKET_BITS = 12  # hash order is first summed up in 2**12 runs per pattern


def shared_out(total: float, weights: dict[Source, float], most: dict[Source, float]) -> dict[Source, float]:
    """Share ``total`` by weight; what exceeds a source's ``most`` goes to the others by weight until none exceeds it."""
    given, open_ = {}, dict(weights)
    while open_:
        left, weight = total - sum(given.values()), sum(open_.values())
        full = {s: most[s] for s, w in open_.items() if left * w / weight > most[s]}
        if not full:
            return given | {s: left * w / weight for s, w in open_.items()}
        given |= full
        open_ = {s: w for s, w in open_.items() if s not in full}
    return given


def pattern_flow(sizes: dict[str, int], quotas: dict[Source, float], most_copies: int) -> dict[str, int]:
    """Words to take of each membership pattern, copies counted."""
    graph, arcs = FlowGraph(), {}
    for pattern, size in sizes.items():
        arcs[pattern] = [graph.arc("all", ("pattern", pattern), size, cost) for cost in range(most_copies)]
        for source in json.loads(pattern):
            graph.arc(("pattern", pattern), ("source", source), size * most_copies)
    for source, quota in quotas.items():
        graph.arc(("source", source), "mix", round(quota))
    graph.send("all", "mix")
    return {pattern: sum(map(graph.flow, copies)) for pattern, copies in arcs.items()}


def membership(sources: Column) -> Column:
    """The pattern of an array of sources as text, without repeats and in one order; NULL counts as a source."""
    return F.to_json(F.array_sort(F.array_distinct(F.coalesce(sources, F.array(F.lit(None).cast("string"))))))


def draw(id_: Column, seed: int) -> Column:
    """A seeded hash of ``HASH_BITS`` bits with sign, so that the number below the least one is still a long."""
    return F.shiftright(F.xxhash64(F.lit(seed), id_), 64 - HASH_BITS)


def plan_mix(docs: DataFrame, sources: Column, size: Column, id_: Column,
             quotas: Callable[[dict[Source, int]], dict[Source, float]], most_copies: int = 2, seed: int = 7,
             most_patterns: int = 20_000) -> DataFrame:
    """The mix as one row per membership pattern: ``pattern``, ``copies`` for all, one more up to hash ``cut``.

    ``quotas`` gets the sources' total sizes (None stands for NULL) and returns
    the wanted sizes.  Taken sizes miss a pattern's share of the flow by half a
    document at most.  The totals per pattern go to the driver; more than
    ``most_patterns`` patterns raise an error, as such sources should be grouped first.
    NULL sizes count as 0; rows with equal ids are taken alike.
    """
    spark = docs.sparkSession
    rows = docs.select(membership(sources).alias("pattern"), F.coalesce(size, F.lit(0)).alias("size"), draw(id_, seed).alias("at"))
    rows = rows.withColumn("bucket", F.shiftright("at", HASH_BITS - BUCKET_BITS))
    sums = rows.groupBy("pattern").agg(F.sum("size")).limit(most_patterns + 1).collect()
    if len(sums) > most_patterns:
        raise ValueError(f"documents have more than {most_patterns} combinations of sources")
    sizes = {pattern: int(words) for pattern, words in sums}
    totals: dict[Source, int] = {}
    for pattern, words in sizes.items():
        for source in json.loads(pattern):
            totals[source] = totals.get(source, 0) + words
    wanted = pattern_flow(sizes, quotas(totals), most_copies) if sizes else {}
    whole = {p: divmod(words, sizes[p]) if sizes[p] else (0, 0) for p, words in wanted.items()}
    plan = F.broadcast(spark.createDataFrame([(p, *parts) for p, parts in whole.items()], "pattern string, copies int, rest long"))
    # Where in hash order does each pattern's rest end?  First among runs of the order, then among the run's documents.
    before = Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    runs = (rows.groupBy("pattern", "bucket").agg(F.sum("size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))).join(plan, "pattern")
            .where("before <= rest and rest < before + words").select("pattern", "bucket", "before", "rest"))
    inside = Window.partitionBy("pattern").orderBy("at")  # rows of equal hash end together
    last = (rows.join(F.broadcast(runs), ["pattern", "bucket"])
            .withColumn("ends", F.col("before") + F.sum("size").over(inside))
            .groupBy("pattern", "bucket").agg(F.max(F.when(F.expr("ends - size / 2 <= rest"), F.col("at"))).alias("cut")))
    cut = F.coalesce("cut", F.shiftleft("bucket", HASH_BITS - BUCKET_BITS) - 1)
    return plan.join(last.select("pattern", cut.alias("cut")), "pattern", "left").select("pattern", "copies", "cut")


def with_copies(docs: DataFrame, plan: DataFrame, sources: Column, id_: Column, name: str, seed: int = 7) -> DataFrame:
    """The rows with the number of copies that the mix takes of each in column ``name``."""
    extra = F.coalesce(draw(id_, seed) <= F.col("_cut"), F.lit(False)).cast("int")
    plan = plan.select(F.col("pattern").alias("_pattern"), F.col("copies").alias("_copies"), F.col("cut").alias("_cut"))
    joined = docs.withColumn("_member", membership(sources)).join(F.broadcast(plan), F.col("_member") == F.col("_pattern"), "left")
    return joined.select(*(docs[c] for c in docs.columns if c != name), (F.coalesce("_copies", F.lit(0)) + extra).alias(name))
