"""SentencePiece encoding and decoding through a table of distinct words.

A SentencePiece model marks white space inside its pieces.  When no piece
continues past a marker that follows other text, merges never cross from one
marked word into the next, so a text's ids are the ids of its marked words in
order.  Natural text repeats most of its words: each task therefore segments
every distinct marked word once, keeps its ids in a table, and puts a text's
ids together by looking up the words' positions in that table.

The table belongs to the task.  One table for the whole corpus would shuffle
every occurrence of every word only to save segmenting a word once per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from martlake.llm.text import text_slices, texts

MARK = "▁"
MARKED_WORD = re.compile(f"[ {MARK}]+[^ {MARK}]*")
# Odd white space, ligatures and combining marks: a model that rewrites any of these
# before segmenting gives other ids for the whole probe than for its words.
PROBE = f" a  b　c d ﬁx é ½\t\n y{MARK}z ​  "


class PieceTable:
    """Ids of the distinct marked words met so far, for one model.

    ``most_words`` bounds the table's memory: a fuller table is emptied before
    the next slice, which changes no id.
    """

    def __init__(self, model: bytes, most_words: int = 400_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.most_words = most_words
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.by_word = all(MARK not in p.lstrip(MARK) for p in pieces)
        self.clear()
        self.by_word = self.by_word and self.ids([PROBE])[1].tolist() == self.whole([PROBE])[1].tolist()
        self.clear()

    def clear(self) -> None:
        self.codes: dict[str, int] = {}
        self.flat = np.array([self.model.eos_id()], np.int32)  # entry 0 is the end of a text
        self.starts = np.array([0, 1], np.int64)

    def whole(self, items: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Row offsets and ids with each text segmented as a whole."""
        rows = self.model.encode(items, num_threads=1, add_eos=True)
        return (np.cumsum([0, *map(len, rows)], dtype=np.int64),
                np.fromiter((i for row in rows for i in row), np.int32))

    def ids(self, items: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Row offsets and ids of the texts, each closed by the end id."""
        if not self.by_word:
            return self.whole(items)
        if len(self.codes) > self.most_words:
            self.clear()
        known, new, row_ends, codes = self.codes, [], [], []
        for item in items:
            if item:  # the library puts a marker before a text unless it is empty
                for word in MARKED_WORD.findall(f" {item}"):
                    code = known.get(word)
                    if code is None:
                        code = known[word] = len(known) + 1
                        new.append(word)
                    codes.append(code)
            codes.append(0)
            row_ends.append(len(codes))
        if new:
            self.add(new)
        codes = np.array(codes, np.int64)
        starts = self.starts[codes]
        sizes = self.starts[codes + 1] - starts
        ends = np.cumsum(sizes)
        at = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])
        return np.concatenate([[0], ends[np.array(row_ends) - 1]]), self.flat[at]

    def add(self, words: list[str]) -> None:
        # The library adds the first marker itself; a lone marker would then be an empty text.
        rows = self.model.encode([w[1:] for w in words], num_threads=1)
        lone = [self.model.piece_to_id(MARK)]
        rows = [row or lone for row in rows]
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        self.flat = np.concatenate([self.flat, np.fromiter((i for r in rows for i in r), np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])


def encode_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text",
                 decode: bool = False) -> DataFrame:
    """Piece ids of every whole text, closed by the end id: ``id_column``, ``ids`` and, if asked, ``decoded``.

    The ids equal the library's ``encode(text, add_eos=True)``; ``decoded`` is
    its ``decode(ids)``.  One row comes back per input row, repeated rows and
    NULL ids included; a NULL text counts as empty and gets the end id alone.
    Other columns are ignored, so their names can't clash.  The driver reads
    the model file once and sends its content with the tasks.
    """
    model = Path(model_path).read_bytes()
    key = docs.schema[id_column]
    fields = [T.StructField(id_column, key.dataType), T.StructField("ids", T.ArrayType(T.IntegerType(), False))]
    fields += [T.StructField("decoded", T.StringType())] * decode

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(model)
        for part in text_slices(batches, "_text"):
            offsets, ids = table.ids(texts(part, "_text"))
            out = [part.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))]
            if decode:
                rows = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
                out.append(pa.array(table.model.decode(rows, num_threads=1), pa.string()))
            yield pa.RecordBatch.from_arrays(out, [f.name for f in fields])

    chosen = docs.select(docs[id_column], docs[text_column].alias("_text"))
    return chosen.mapInArrow(run, T.StructType(fields))


def decode_ids(encoded: DataFrame, model_path: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Texts of stored piece ids: ``id_column`` and ``decoded``; NULL ids give the empty text."""
    model = Path(model_path).read_bytes()
    schema = T.StructType([T.StructField(id_column, encoded.schema[id_column].dataType),
                           T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = [row or [] for row in part.column(1).to_pylist()]
                decoded = pa.array(library.decode(rows, num_threads=1), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), decoded], schema.names)

    return encoded.select(encoded[id_column], encoded[ids_column].alias("_ids")).mapInArrow(run, schema)
