"""Toxicity by compression distance, on made-up prose with made-up abusive words."""

from __future__ import annotations

import random

import pytest

from martlake.llm import toxicity

BAD = ["snorvel", "gribbak", "plonto"]  # made up for the test
PLAIN = ["river", "stone", "garden", "window", "letter", "morning", "market", "silver", "under", "between", "the", "of", "and"]


def document(rng, toxic):
    found = [rng.choice(PLAIN) for _ in range(rng.randrange(40, 160))]
    for _ in range(3 * toxic):
        found.insert(rng.randrange(len(found)), rng.choice(BAD) + rng.choice(["", "s", "ing", "ed"]))
    return " ".join(found)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, document(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (9999, 1), (3, None)], "doc_id long, toxic int")
    return toxicity.learn_toxicity(docs, labels)


def test_held_out_documents_are_told_apart(spark, model):
    rng = random.Random(2)
    rows = [(i, document(rng, i % 2 == 0)) for i in range(300)]
    got = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    right = sum((r.score >= 0.7) == (r.doc_id % 2 == 0) for r in got)
    assert len(got) == 300 and right >= 285


def test_odd_rows_get_a_score_and_clean_ones_stay(spark, model):
    rows = [(1, None, 0.5), (2, "", 0.5), (None, "the river", 0.5), (3, "x" * 100_000, 0.5), (3, "x" * 100_000, 0.5),
            (4, "snorvel and gribbaks of the plonto, snorveled", 0.5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score double")
    scores = toxicity.score_toxicity(frame, model).collect()
    assert len(scores) == 6 and all(0 <= r.score <= 1 for r in scores)
    kept = toxicity.drop_toxic(frame, model, 0.7)
    assert kept.columns == frame.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "3", "3", "None"]


def test_without_labels_or_rows_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in toxicity.score_toxicity(docs, none).collect()] == [0.0]
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0
