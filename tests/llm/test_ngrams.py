"""N-gram filter and scores against plain counting."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.llm import ngrams


def plain_tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_token_hashes_tell_words_apart(small):
    items = ["", " \n", "One", "oNE two\x0btwo", "É é ab ba a b", "x" * 90_000, *(r.text for r in small("documents").collect())]
    want = [plain_tokens(t) for t in items]
    hashes, sizes = ngrams.token_hashes(items)
    assert sizes.tolist() == list(map(len, want))
    flat = [w for ws in want for w in ws]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))
    assert ngrams.token_hashes(["", ""])[1].tolist() == [1, 1]


def test_filter_gives_levels_back():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, 40_000, dtype=np.uint64) >> np.uint64(1)
    counts = rng.zipf(1.5, 20_000).clip(1, 10**9)
    content = ngrams.make_slice(keys[:20_000], counts)
    found = ngrams.LEVEL_COUNTS[ngrams.slice_levels(content, keys)]
    right = ngrams.LEVEL_COUNTS[ngrams.level_of(counts)]
    assert (found[:20_000] >= right).all() and (found[:20_000] == right).mean() > 0.97
    assert (found[20_000:] > 0).mean() < 0.03


def test_phrases_seen_once_count(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "one two three four"), (2, "four three two one")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in ngrams.score_texts(asked, *ngrams.learn_ngrams(docs)).collect()}
    assert score[1] > score[2] + 1


def test_base_scores_are_exact_and_the_model_is_better(spark, small, monkeypatch):
    docs = small("documents").select("doc_id", "text")
    train = docs.where(F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    counts = Counter(w for r in train.collect() for w in plain_tokens(r.text))
    n, v = counts.total(), len(counts)
    model, words = ngrams.learn_ngrams(train)
    assert (model.tokens, model.types) == (n, v)
    for chunk in (ngrams.CHUNK, 5000):
        monkeypatch.setattr(ngrams, "CHUNK", chunk)
        got = {r.doc_id: r for r in ngrams.score_texts(docs, model, words).collect()}
        for r in docs.collect():
            tokens = plain_tokens(r.text)
            assert got[r.doc_id].n_tokens == len(tokens)
            assert got[r.doc_id].n_known == sum(counts[w] > 0 for w in tokens)
            assert got[r.doc_id].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens))
    assert all(r.score < 0 for r in got.values())
    held_out = set(got) - {r.doc_id for r in train.collect()}
    assert sum(got[i].score for i in held_out) > sum(got[i].base_score for i in held_out)


def test_scores_equal_plain_interpolation_and_made_up_words_are_worst(spark, small):
    docs = small("documents").select("doc_id", "text")
    train = docs.where(F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    texts = [plain_tokens(r.text) for r in train.collect()]
    words, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip([None, *t], t))
    n, v = words.total(), len(words)

    def chance(before, word):
        base = (words[word] + 1) / (n + v + 1)
        held = int(ngrams.LEVEL_COUNTS[ngrams.level_of(np.array([pairs[before, word]]))][0])
        return 0.25 * held / words[before] + 0.75 * base if words[before] else base

    made_up = spark.createDataFrame([(-1, " ".join(f"qx{i}zv" for i in range(100)))], docs.schema)  # words made up for the test
    model, counts = ngrams.learn_ngrams(train)
    got = {r.doc_id: r for r in ngrams.score_texts(docs.union(made_up), model, counts).collect()}
    off = []
    for r in docs.collect():
        tokens = plain_tokens(r.text)
        want = sum(math.log10(chance(a, b)) for a, b in zip([None, *tokens], tokens))
        assert got[r.doc_id].score >= want - 1e-6  # the filter only ever finds too much
        off.append((got[r.doc_id].score - want) / len(tokens))
    assert sum(off) / len(off) < 0.02
    assert all(got[-1].score / 101 < r.score / r.n_tokens for i, r in got.items() if i != -1)
    for before in (None, *list(words)[:5], "never seen"):
        assert sum(chance(before, w) for w in (*words, "never seen")) <= 1 + 1e-9


def test_repeated_phrases_are_likelier_than_shuffled_ones(spark):
    rows = [(i, "the quick fox jumps over a lazy dog " * 5) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model, words = ngrams.learn_ngrams(docs, weight=0.5)
    asked = spark.createDataFrame([(1, "the quick fox jumps"), (2, "fox the jumps quick")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in ngrams.score_texts(asked, model, words).collect()}
    assert score[1] > score[2] + 1


def test_nulls_repeats_clashing_columns_and_empty_tables(spark):
    rows = [(1, None, 0), (2, "a b", 0), (2, "a b", 0), (None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    model, words = ngrams.learn_ngrams(docs)
    got = ngrams.score_texts(docs, model, words).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known) for r in got) == [("1", 1, 1), ("2", 3, 3), ("2", 3, 3), ("None", 2, 2)]
    model, words = ngrams.learn_ngrams(docs.limit(0))
    assert ngrams.score_texts(docs.limit(0), model, words).count() == 0
    assert {r.base_score for r in ngrams.score_texts(docs, model, words).collect()} == {0.0}
