"""Merkle fingerprints: equality, where edits are and how much is left."""

from __future__ import annotations

import random

import pytest

from martlake.llm import merkle

TEXT = "\n".join(f"Line {i} has words of its own, number {i * 7}." + "\n" * (i % 5 == 4) for i in range(40))


def test_equal_roots_mean_equal_texts(small):
    rng = random.Random(4)
    items = {"", " ", "\n", "\n\n", "a", "a\n", "a\n\n", "a\n\nb", "a\nb", *("".join(rng.choice("ab \n") for _ in range(9)) for _ in range(2000)),
             *(r.text for r in small("documents").collect())}
    assert len({merkle.fingerprint(t).split("/")[0] for t in items}) == len(items)


@pytest.mark.parametrize("line", [0, 17, 46])
def test_an_edit_is_found_in_its_paragraph(line):
    lines = TEXT.split("\n")
    lines[line] = "Something else stands here now."
    old, new = merkle.fingerprint(TEXT), merkle.fingerprint("\n".join(lines))
    assert merkle.changed_paragraphs(old, new) == [line]
    assert 0.9 < merkle.likeness(old, new) < 1


def test_likeness_is_the_share_that_is_left():
    words = [f"w{i}" for i in range(1200)]
    whole = merkle.fingerprint(" ".join(words))
    half = merkle.fingerprint(" ".join([*words[:600], *(f"v{i}" for i in range(600))]))
    assert merkle.likeness(whole, half) == pytest.approx(0.5, abs=0.02) == merkle.likeness(half, whole)
    assert merkle.likeness(whole, merkle.fingerprint("other words")) == 0
    assert merkle.likeness(merkle.fingerprint(""), merkle.fingerprint(" ")) == 0
    assert merkle.likeness(merkle.fingerprint(""), merkle.fingerprint("")) == 1


@pytest.mark.parametrize("words", [[f"w{i * i}" for i in range(400)], ["y"] * 400, ["a", "b"] * 200, ["a", "a", "b"] * 150])
def test_one_word_more_or_less_leaves_a_single_line_alike(words):
    whole = merkle.fingerprint(" ".join(words))
    assert merkle.likeness(whole, merkle.fingerprint(" ".join([*words[:5], "new", *words[5:]]))) > 0.9
    assert merkle.likeness(whole, merkle.fingerprint(" ".join([*words[:5], *words[6:]]))) > 0.9


@pytest.mark.parametrize("every, least, most", [(10, 0.7, 0.9), (5, 0.5, 0.75)])
@pytest.mark.parametrize("n", [60, 300, 3000])
def test_scattered_edits_leave_the_rest_alike(n, every, least, most):
    words = [f"w{i * i}" for i in range(n)]
    edited = [f"v{i}" if i % every == 3 else w for i, w in enumerate(words)]
    assert least < merkle.likeness(merkle.fingerprint(" ".join(words)), merkle.fingerprint(" ".join(edited))) < most


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "".join(map(chr, range(0x4E00, 0x5200)))])
def test_texts_without_blanks(letters):
    rng = random.Random(5)
    text, other = ("".join(rng.choices(letters, k=3000)) for _ in "ab")
    whole = merkle.fingerprint(text)
    assert 0.55 < merkle.likeness(whole, merkle.fingerprint(text[:2000] + other[:1000])) < 0.75
    assert merkle.likeness(whole, merkle.fingerprint("é" + text)) > 0.95
    assert merkle.likeness(whole, merkle.fingerprint(other)) < 0.1


def test_texts_of_different_lengths_are_compared_by_what_both_keep():
    words = [f"w{i * i}" for i in range(900)]
    short, long = merkle.fingerprint(" ".join(words[:120])), merkle.fingerprint(" ".join(words))
    assert merkle.likeness(short, long) == pytest.approx(240 / 1020, abs=0.08)


def test_unrelated_documents_are_not_alike(small):
    prints = [merkle.fingerprint(r.text or "") for r in small("documents").orderBy("doc_id").collect()]
    near = sorted(merkle.likeness(a, b) for a, b in zip(prints, prints[1:]))
    assert near[len(near) * 9 // 10] < 0.1


def test_long_unrelated_texts_are_not_alike():
    one, other = (merkle.fingerprint(" ".join(f"{c}{i}" for i in range(200_000))) for c in "vw")
    assert merkle.likeness(one, other) < 0.001


def test_tables_with_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, None, "x"), (2, "a b", None), (2, "a b", None), (None, "y " * 60_000, "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = merkle.add_fingerprints(frame, {"text": "print"}, ["doc_id", "print"])
    assert got.columns == ["doc_id", "print"]
    assert sorted(r.print for r in got.collect()) == sorted(merkle.fingerprint(r[1] or "") for r in rows)
    scored = got.select(merkle.fingerprint_likeness("print", "print").alias("same"))
    assert [r.same for r in scored.collect()] == [1.0] * 4
    assert merkle.add_fingerprints(frame.limit(0), {"text": "print"}, []).count() == 0
