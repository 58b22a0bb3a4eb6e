"""Piece ids must equal the library's own on whole texts."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from martlake.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  a", "a  b ", "\n", " \n x", "▁a", "a▁b ▁▁", "\x00a", "a　b", "ﬁ x", "<s> </s>", "\t a\tb", "🙂 🙂"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def encoded(frame, **options):
    return {r[0]: r for r in pieces.encode_texts(frame, MODEL, **options).collect()}


def test_ids_and_decoded_text_equal_the_library(spark, small, library):
    rng = random.Random(5)
    made = ["".join(rng.choice(" ▁ab\n\té　🙂<s>") for _ in range(rng.randrange(25))) for _ in range(400)]
    items = ODD + made + ["word " * 60_000] + [r.text for r in small("documents").collect()]
    got = encoded(spark.createDataFrame(list(enumerate(items)), "doc_id long, text string"), decode=True)
    for i, text in enumerate(items):
        ids = library.encode(text, add_eos=True)
        assert got[i].ids == ids
        assert got[i].decoded == library.decode(ids)


def test_nulls_repeated_rows_and_clashing_columns(spark):
    rows = [(1, None, 7, "x"), (None, "a b", 8, "y"), (2, "a b", 9, "z"), (2, "a b", 9, "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids int, _text string")
    got = sorted(pieces.encode_texts(frame, MODEL).collect(), key=str)
    assert len(got) == 4
    assert [r.ids for r in got if r.doc_id == 1] == [[2]]
    assert len({tuple(r.ids) for r in got if r.doc_id != 1}) == 1


def test_empty_table(spark):
    assert pieces.encode_texts(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0


def test_stored_ids_decode_to_the_text(spark):
    frame = spark.createDataFrame([(1, "a  b\nc"), (2, None)], "doc_id long, text string")
    back = pieces.decode_ids(pieces.encode_texts(frame, MODEL), MODEL)
    assert {r.doc_id: r.decoded for r in back.collect()} == {1: "a  b\nc", 2: ""}


def test_a_full_table_is_emptied_without_changing_ids(library):
    table = pieces.PieceTable(open(MODEL, "rb").read(), most_words=3)
    for text in ("one two three four", "five one two", "six"):
        assert table.ids([text])[1].tolist() == library.encode(text, add_eos=True)
