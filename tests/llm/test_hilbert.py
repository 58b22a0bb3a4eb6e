"""Hilbert shards: the curve itself, equal cuts and odd rows."""

from __future__ import annotations

from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from martlake.llm import hilbert


@pytest.mark.parametrize("n, bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_in_unit_steps(spark, n, bits):
    names = [f"x{i}" for i in range(n)]
    cells = spark.createDataFrame(list(product(range(2**bits), repeat=n)), ", ".join(f"{c} int" for c in names))
    rows = cells.select(*names, hilbert.curve_index([F.col(c) for c in names], bits).alias("at")).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(2 ** (bits * n)))
    assert all(sum(abs(a[c] - b[c]) for c in names) == 1 for a, b in pairwise(rows))


def test_shards_are_even_gapless_and_narrow(spark, small):
    docs = small("documents")
    rows = hilbert.hilbert_shards(docs, ["lang", "source", "n_chars"], 7, ["doc_id", "lang", "n_chars"]).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    shards = [[r for r in rows if r.shard == s] for s in range(7)]
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards)
    assert sum(len({r.lang for r in s}) for s in shards) < 7 * len({r.lang for r in rows})
    in_order = sorted(rows, key=lambda r: (r.shard, r.slot))
    assert [r.curve for r in in_order] == sorted(r.curve for r in rows)


def test_nulls_repeats_clashing_columns_and_an_empty_table(spark):
    rows = [(1, None, None, 5), (None, "a", 3, 5), (2, "b", 4, 5), (2, "b", 4, 5), (3, "", 0, 5)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, n_chars long, shard long")
    got = hilbert.hilbert_shards(frame, ["lang", "n_chars"], 3, ["doc_id", "shard"])
    assert got.columns == ["doc_id", "curve", "shard", "slot"]
    assert sorted(r.shard for r in got.collect()) == [0, 0, 1, 1, 2]
    assert hilbert.hilbert_shards(frame.limit(0), ["lang", "n_chars"], 3, ["doc_id"]).count() == 0
