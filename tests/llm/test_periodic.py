"""Runs of words against their definition, tried on every stretch."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.llm import periodic


def plain(words, least_words=2, least_times=2):
    """Every longest stretch with each smallest period."""
    found = set()
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            part = words[start:start + length]
            smallest = all(any(part[i] != part[i + p] for i in range(length - p)) for p in range(1, q))
            if end > start and length >= max(least_words, least_times * q) and smallest:
                found.add((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_equal_their_definition(letters):
    rng = random.Random(letters)
    for n in [1, 2, 3, 7, 20, 45]:
        for _ in range(40):
            words = [rng.randrange(letters) for _ in range(n)]
            if rng.random() < 0.5:
                words = (words[:rng.randrange(1, n + 1)] * n)[:n]
            assert [tuple(r) for r in periodic.runs_of(np.array(words)).tolist()] == plain(words)


def test_common_extension():
    rng = np.random.default_rng(1)
    text = rng.integers(1, 3, 200).tolist()
    text[100:180] = text[:80]
    extension = periodic.CommonExtension([*text, 0])
    a, b = rng.integers(0, 201, (2, 3000))
    a, b = a[a != b], b[a != b]
    for i, j, n in zip(a, b, extension(a, b)):
        assert text[i:i + n] == text[j:j + n] and text[i + n:i + n + 1] != text[j + n:j + n + 1]


@pytest.mark.parametrize("least_words, least_times", [(6, 4), (2, 2), (10, 3)])
def test_every_run_of_the_texts_is_found(spark, monkeypatch, least_words, least_times):
    rng = random.Random(least_words)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "a " * 50), (5, "\x0bx\x0cy\r" * 9)]
    for i in range(6, 300):
        words = [rng.choice("abcdefgh") for _ in range(rng.randrange(60))]
        at, period = rng.randrange(len(words) + 1), rng.randrange(1, 12)
        words[at:at] = [rng.choice("ABC") for _ in range(period)] * rng.randrange(1, 7)
        rows.append((i, " ".join(words)))
    rows.append((5, "x y " * 9))
    frame = spark.createDataFrame(rows, "id long, text string").withColumns({"runs": F.lit(1), "collapsed": F.lit("c")})
    got = sorted(periodic.find_runs(frame.coalesce(2), least_words=least_words, least_times=least_times).collect(), key=lambda r: (r.id, r.collapsed))
    assert [r.id for r in got] == sorted(i for i, _ in rows)
    given = dict(rows)
    for r in got:
        words = (given[r.id] or "").split()
        runs = plain(words, least_words, least_times)
        assert [tuple(x) for x in r.runs] == runs
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_long_texts(spark):
    rng = random.Random(9)
    line = " ".join(str(rng.randrange(5000)) for _ in range(4000))
    prose = " ".join(str(rng.randrange(300)) for _ in range(200000))
    frame = spark.createDataFrame([(1, "start " + f"{line} " * 5 + "end"), (2, prose)], "id long, text string")
    got = {r.id: r for r in periodic.find_runs(frame).collect()}
    assert [tuple(x) for x in got[1].runs] == [(1, 20000, 4000)] and got[1].collapsed == f"start {line} end"
    assert (got[2].runs, got[2].collapsed) == ([], prose)
    assert periodic.find_runs(frame.limit(0)).count() == 0
