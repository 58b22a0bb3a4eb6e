"""Mixing: targets, the flow's cost and the documents taken."""

from __future__ import annotations

import json
from itertools import product

import pytest
from pyspark.sql import functions as F

from martlake.llm import mixing


def test_excess_is_shared_again_until_none_is_left():
    assert mixing.shared_out(90, {"a": 1, "b": 1, None: 1}, {"a": 10, "b": 35, None: 100}) == {"a": 10, "b": 35, None: 45}
    assert mixing.shared_out(0, {}, {}) == {}


def cost(taken, sizes):
    return sum(max(0, taken[p] - k * sizes[p]) for p in sizes for k in (1, 2))


@pytest.mark.parametrize("quotas", [(4, 6), (9, 1), (2, 2), (12, 12), (0, 5)])
def test_flow_is_as_cheap_as_the_best_of_all_routes(quotas):
    sizes = {'["a"]': 2, '["b"]': 3, '["a","b"]': 2}
    taken = mixing.pattern_flow(sizes, dict(zip("ab", quotas)), 3)
    routes = []
    for a, b, both_a, both_b in product(range(7), range(10), range(7), range(7)):
        if both_a + both_b <= 6 and a + both_a <= quotas[0] and b + both_b <= quotas[1]:
            plan = dict(zip(sizes, (a, b, both_a + both_b)))
            routes.append((-sum(plan.values()), cost(plan, sizes)))
    assert (-sum(taken.values()), cost(taken, sizes)) == min(routes)


def test_taken_words_come_near_the_quotas(spark):
    rows = [(i, ["a"] if i % 3 else ["b", "a"] if i % 2 else [None], 5 + i * 7 % 40) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    columns = docs["sources"], docs["size"], docs["doc_id"]
    wanted = {"a": 20_000, "b": 15_000, None: 18_000}
    plan = mixing.plan_mix(docs, *columns, lambda sizes: wanted)
    got = mixing.with_copies(docs, plan, docs["sources"], docs["doc_id"], "copies").collect()
    taken = {}
    for r in got:
        taken[json.dumps(r.sources)] = taken.get(json.dumps(r.sources), 0) + r.copies * r["size"]
    assert len(got) == 3000 and max(r.copies for r in got) <= 2
    assert abs(taken["[null]"] - 18_000) < 50
    assert abs(taken['["a"]'] + taken['["b", "a"]'] - 35_000) < 100 and taken['["b", "a"]'] >= 14_900


def test_a_quota_below_the_first_document_takes_none(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.array(F.lit("a")).alias("sources"), F.lit(100).alias("size"))
    plan = mixing.plan_mix(docs, docs["sources"], docs["size"], docs["doc_id"], lambda sizes: {"a": 10})
    assert mixing.with_copies(docs, plan, docs["sources"], docs["doc_id"], "copies").where("copies > 0").count() == 0


def test_nulls_repeats_clashing_columns_and_an_empty_table(spark):
    rows = [(1, None, 4, "x"), (1, None, 4, "x"), (None, "a", 3, "x"), (2, "a", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, copies string")

    def mix(frame):
        sources = F.array(frame["source"])
        plan = mixing.plan_mix(frame, sources, frame["size"], frame["doc_id"], lambda sizes: {s: 2 * n for s, n in sizes.items()})
        return mixing.with_copies(frame, plan, sources, frame["doc_id"], "copies")

    got = mix(docs)
    assert got.columns == docs.columns
    assert sorted((str(r.doc_id), r["size"] or 0, (r["size"] or 0) * r.copies) for r in got.collect()) == [
        ("1", 4, 8), ("1", 4, 8), ("2", 0, 0), ("None", 3, 6)]
    assert mix(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="combinations"):
        mixing.plan_mix(docs, F.array("source"), docs["size"], docs["doc_id"], dict, most_patterns=1)
