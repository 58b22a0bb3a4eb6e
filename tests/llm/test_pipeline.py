"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, small):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = small("documents")
    rows = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        if name != "piece ids":
            assert out.columns == docs.columns
            docs = corpus_pipeline.materialize(out, "test")
        rows[name] = out.collect()
    ids = {name: [r.doc_id for r in found] for name, found in rows.items()}
    assert 150 < len(ids["toxicity"]) <= 200
    assert 100 < len(ids["near duplicates"]) < len(ids["toxicity"])
    assert sorted(ids["secrets"]) == sorted(ids["near duplicates"])
    assert set(ids["source mix"]) <= set(ids["secrets"]) and max(map(ids["source mix"].count, ids["source mix"])) == 2
    assert sorted(ids["piece ids"]) == sorted(ids["source mix"])


def test_near_duplicates_keep_one_row_of_each_group_whatever_the_ids(spark):
    text, other, third = (" ".join(f"{w}{i}" for i in range(100)) for w in ("word", "other", "third"))
    rows = [(3, text), (1, text), (1, text), (2, "something else here"), (None, text), (3, other), (None, third), (None, third)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(1, text), (2, "something else here"), (3, other), (None, third)]
