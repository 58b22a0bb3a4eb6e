"""SimHash links and groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from martlake.llm import simhash
from martlake.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i:i + 3] for i in range(len(words) - 2)] if len(words) > 2 else [words] * bool(words)
    hashes = [xxhash.xxh64(" ".join(r).encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, distance):
    root = {c: c for c in codes}

    def top(c):
        while root[c] != c:
            c = root[c]
        return c

    for a in root:
        for b in root:
            if a < b and (a ^ b).bit_count() <= distance and top(a) != top(b):
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {c: top(c) for c in codes}


def test_fingerprints_equal_a_plain_reading(small):
    items = ["", " \n", "One", "one TWO", "a b c", "É é ß a b c d", "x " * 3000] + [r.text for r in small("documents").limit(60).collect()]
    assert simhash.fingerprints(items, 3).tolist() == [plain_fingerprint(t) for t in items]


@pytest.mark.parametrize("n, spread", [(5, 4), (700, 4), (900, 20), (2500, 7)])
def test_links_within_a_cell_give_the_groups_of_brute_force(n, spread):
    rng = random.Random(n)
    base = [rng.getrandbits(64) for _ in range(max(2, n // 40))]
    codes = []
    for _ in range(n):
        code = rng.choice(base)
        for _ in range(rng.randrange(spread)):
            code ^= 1 << rng.randrange(64)
        codes.append(code)
    a, b = simhash.link_cells(np.zeros(n, np.int64), np.array(codes, np.uint64), 3)
    root = dict(zip(a.tolist(), b.tolist()))
    assert {c: root.get(c, c) for c in codes} == plain_groups(codes, 3)


def test_groups_over_a_table_with_a_crowded_band(spark):
    rng = random.Random(9)
    codes = {rng.getrandbits(40) for _ in range(150)}  # all share their upper bits
    while len(codes) < 900:
        code = rng.choice(sorted(codes)) if rng.random() < 0.5 else rng.getrandbits(40)
        codes.add(code ^ 1 << rng.randrange(40) ^ 1 << rng.randrange(40))
    frame = spark.createDataFrame([(c,) for c in codes], "simhash long")
    roots = {r.node: r.root for r in connected_components(simhash.close_links(frame, 3), "a", "b").collect()}
    assert {c: roots.get(c, c) for c in codes} == plain_groups(codes, 3)


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 400)] + [(1, i) for i in range(1000, 1500)] + [(7, 7), (None, 3)]
    rows = connected_components(spark.createDataFrame(chain, "x long, y long"), "x", "y").collect()
    roots = {r.node: r.root for r in rows}
    assert len(rows) == len(roots) == 301 + 501
    assert all(root == (100 if node < 1000 and node != 1 else 1) for node, root in roots.items())


def test_documents_with_nulls_repeats_and_clashing_columns(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(5, None), (4, ""), (9, text), (8, text + " more"), (8, text + " more"), (7, "else entirely here now"), (None, text)]
    frame = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, component long, simhash long")
    got = sorted(((r.doc_id, r.component) for r in simhash.near_duplicates(frame).collect()), key=str)
    assert got == sorted([(5, 4), (4, 4), (9, 8), (8, 8), (8, 8), (7, 7), (None, 8)], key=str)
    assert simhash.near_duplicates(frame.limit(0)).count() == 0
