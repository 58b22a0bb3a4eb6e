"""The Merkle manifest against a plain tree built in one piece."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from martlake.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root and, for each node, the siblings on its way up."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        up, merged = [], []
        for s in range(0, len(nodes), 3):
            run = nodes[s:s + 3]
            for at in range(len(run)):
                for i in groups[s + at]:
                    proofs[i] += run[:at] + run[at + 1:]
            up.append(h(*run))
            merged.append(sum(groups[s:s + 3], []))
        nodes, groups = up, merged
    return nodes[0], proofs


def plain(rows):
    """doc_id -> leaf, subroot, root and siblings of rows (doc_id, source, text)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    out, subroots = {}, []
    for s in sources:
        own = sorted((r for r in rows if r[1] == s), key=lambda r: r[0])
        subroot, proofs = climb([leaf_of(r) for r in own])
        subroots.append(subroot)
        out |= {r[0]: (leaf_of(r), subroot, p, sources.index(s)) for r, p in zip(own, proofs)}
    root, onward = climb(subroots)
    return {k: (leaf, subroot, root, p + onward[i]) for k, (leaf, subroot, p, i) in out.items()}


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    sizes = {None: 1, "": 3, "a": 4, "b": 30, "é": 10, "z": 2}
    rows = []
    for source, n in sizes.items():
        start = len(rows)
        rows += [(7 * i % 1009, source, [None, "", "line\nbreak", "ünï"][i % 4]) for i in range(start, start + n)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"n": F.lit(1), "tree": F.lit("x"), "hash": F.lit(0)})
    got = manifest.prove_rows(frame, ["doc_id", "source", "text"], "doc_id", found={"text": F.translate("text", "\n", "")}).collect()
    want = plain(rows)
    assert len(got) == len(rows)
    for r in got:
        leaf, subroot, root, siblings = want[r.id]
        assert (r.leaf, r.subroot, r.root) == (leaf, subroot, root)
        assert "".join(b + a for b, a in zip(r.before, r.after)) == "".join(siblings)
        changed = "\n" in (next(t for i, _, t in rows if i == r.id) or "")
        assert r.verified == (not changed) == (r.folded_root == root)


def test_copies_nulls_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, "a", "t"), (1, "a", "t"), (None, "a", None), (2, None, "")], "doc_id long, source string, text string")
    got = manifest.prove_rows(frame, ["doc_id", "source", "text"], "doc_id").collect()
    assert len(got) == 4 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    own = [leaf_of((None, "a", None)), *[leaf_of((1, "a", "t"))] * 2]
    assert got[0].root == h(leaf_of((2, None, "")), h(*own))
    assert manifest.prove_rows(frame.limit(0), ["doc_id", "source", "text"], "doc_id").count() == 0
    single = manifest.prove_rows(frame.where("doc_id = 2"), ["doc_id", "source", "text"], "doc_id").collect()
    assert [(r.leaf == r.subroot == r.root, r.before, r.after) for r in single] == [(True, [], [])]


def test_reruns_and_row_order_change_nothing(spark, small):
    docs = small("documents")
    values = ["doc_id", "source", "lang", "n_chars", "text"]
    runs = [manifest.prove_rows(d, values, "doc_id").select("id", "root", "before").orderBy("id").collect() for d in (docs, docs.orderBy(F.rand(1)))]
    assert runs[0] == runs[1] and len(runs[0]) == docs.count()
