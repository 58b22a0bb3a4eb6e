"""Toxicity by compression distance: which dictionary shortens a text more, the toxic or the ordinary one?

Two zstandard dictionaries are trained, one on ordinary text and one that
adds what toxic texts have in common.  Each pair of neighbouring words is
compressed with both.  Where the toxic dictionary saves several bytes, the pair
repeats something typical of toxic texts, also as part of a longer word.  A
document is scored by how many of its pairs save how much, with thresholds
calibrated on labelled documents.

Toxic texts are mostly made of ordinary words.  The toxic dictionary is
therefore trained on those parts of words that are far commoner in toxic than
in ordinary documents; trained on whole texts it would mostly hold words that say nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.llm.text import text_slices, texts

GRAM = 5  # bytes, blanks around the word included
LEAST_DOCUMENTS = 5  # toxic documents that must share a gram
LEAST_RATIO = 8.0  # times as common in toxic as in ordinary documents
SAVINGS = range(1, 8)  # bytes saved, for which pairs are counted
SETTINGS = {"min_match": 4, "write_content_size": 0, "write_checksum": 0, "write_dict_id": 0,
            "format": zstandard.FORMAT_ZSTD1_MAGICLESS}


def words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def grams(word: bytes) -> list[bytes]:
    padded = b" %b " % word
    return [padded[i:i + GRAM] for i in range(max(1, len(padded) - GRAM + 1))]


def document_counts(items: list[str]) -> Counter[bytes]:
    """In how many texts each gram occurs."""
    counts: Counter[bytes] = Counter()
    for item in items:
        counts.update({g for w in set(words(item)) for g in grams(w)})
    return counts


def telling_parts(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """The parts of words in the toxic texts that are made of grams typical of toxic texts."""
    here, there = document_counts(toxic), document_counts(ordinary)
    typical = {g for g, n in here.items()
               if n >= LEAST_DOCUMENTS and n * len(ordinary) > LEAST_RATIO * (there[g] + 1) * len(toxic)}
    parts = []
    for item in toxic:
        for word in words(item):
            at = [i for i, g in enumerate(grams(word)) if g in typical]
            if at:
                parts.append((b" %b " % word)[at[0]:at[-1] + GRAM])
    return parts


def trained(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of the samples; of too few to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples, k=32, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@dataclass
class ToxicityModel:
    """Both dictionaries and the calibration; small enough to travel with each task."""
    ordinary: bytes
    toxic: bytes
    tail: bytes  # known to both dictionaries; gives short pairs the length that zstandard needs to look for matches
    weights: np.ndarray | None = None

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters.from_level(3, **SETTINGS)
        made = []
        for content in (self.ordinary, self.toxic):
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=raw, compression_params=settings))
        return made

    def features(self, items: list[str], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
        """Per text: shares and logarithms of the numbers of word pairs by bytes saved, and its length."""
        pairs, counts = [], []
        for item in items:
            found = words(item) or [b""]
            pairs += [b" %b %b %b" % (a, b, self.tail) for a, b in zip(found[::2], [*found[1::2], b""])]
            counts.append((len(found) + 1) // 2)
        ends = np.cumsum([len(p) for p in pairs])
        segments = np.stack([np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0)], axis=1).astype(np.uint64)
        frames = zstandard.BufferWithSegments(b"".join(pairs), segments.tobytes())
        plain, toxic = (np.fromiter(map(len, c.multi_compress_to_buffer(frames)), np.int64, len(pairs))
                        for c in compressors)
        starts, sizes = np.cumsum([0, *counts[:-1]]), np.array(counts)
        saved = np.stack([np.add.reduceat((plain - toxic >= k).astype(np.int64), starts) for k in SAVINGS], axis=1)
        return np.concatenate([saved / sizes[:, None], np.log1p(saved), np.log(sizes)[:, None], np.ones((len(items), 1))], axis=1)

    def calibrate(self, features: np.ndarray, labels: np.ndarray, steps: int = 30) -> None:
        """Logistic regression with both classes weighing the same, by Newton steps."""
        scale = np.maximum(np.abs(features).max(axis=0), 1e-9)
        x, w = features / scale, np.zeros(features.shape[1])
        share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (share * (p - labels)) + 1e-5 * w
            w -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-5 * np.eye(len(w)), slope)
        self.weights = w / scale

    def scores(self, parts: Iterable[list[str]]) -> Iterator[np.ndarray]:
        """Scores from 0 to 1 for each list of texts; without a calibration all are 0."""
        compressors = self.compressors()
        for items in parts:
            if self.weights is None:
                yield np.zeros(len(items))
            else:
                yield 1 / (1 + np.exp(-np.clip(self.features(items, compressors) @ self.weights, -30, 30)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", most_toxic: int = 2000, most_ordinary: int = 4000,
                   dictionary_bytes: int = 8192, toxic_bytes: int = 2048) -> ToxicityModel:
    """Train the dictionaries and calibrate the score on at most ``most_toxic`` + ``most_ordinary`` labelled rows.

    The rows are drawn by a hash of their id, the same ones each time.  Labels
    other than 0 and 1 and ids without a document are ignored.  If either label
    is missing, the model scores every text 0.
    """
    drawn = None
    for label, most in ((1, most_toxic), (0, most_ordinary)):
        some = (labels.where((labels[label_column] == label) & labels[id_column].isNotNull())
                .select(labels[id_column].alias("_id"), F.lit(label).alias("_label")).distinct()
                .orderBy(F.xxhash64("_id"), "_id").limit(most))
        drawn = some if drawn is None else drawn.union(some)
    rows = (docs.select(docs[id_column].alias("_id"), F.coalesce(docs[text_column], F.lit("")).alias("_text"))
            .join(F.broadcast(drawn), "_id").select("_id", "_label", "_text").toArrow())  # few rows by their limits
    rows = sorted(zip(*(c.to_pylist() for c in rows.columns)))
    toxic, ordinary = ([text for _, label, text in rows if label == wanted] for wanted in (1, 0))
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"", b"")
    blocks = [b[i:i + 400] for b in (t.encode().lower() for t in ordinary) for i in range(0, len(b), 400)]
    base = trained(blocks, dictionary_bytes)
    parts = telling_parts(toxic, ordinary)
    extra = trained([b"".join(parts[i:i + 16]) for i in range(0, len(parts), 16)], toxic_bytes)
    tail = base[-24:]
    model = ToxicityModel(base + tail, base + extra + tail, tail)
    compressors = model.compressors()
    features = [model.features(group[i:i + 500], compressors) for group in (toxic, ordinary) for i in range(0, len(group), 500)]
    model.calibrate(np.concatenate(features), np.repeat([1, 0], [len(toxic), len(ordinary)]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score`` (0 to 1, higher for likelier toxic) of every whole text; NULL counts as empty.

    Repeated rows each keep their row; other columns are ignored.
    """
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = []

        def parts():
            for part in text_slices(batches, "_text"):
                ids.append(part.column(0))
                yield texts(part, "_text")

        for scores in model.scores(parts()):
            yield pa.RecordBatch.from_arrays([ids.pop(), pa.array(scores)], schema.names)

    return docs.select(docs[id_column], docs[text_column].alias("_text")).mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores below ``threshold``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = []

        def parts():
            for part in text_slices(batches, text_column):
                kept.append(part)
                yield texts(part, text_column)

        for scores in model.scores(parts()):
            yield kept.pop().filter(pa.array(scores < threshold))

    return docs.mapInArrow(run, docs.schema)


def id_share(id_column: Column, of: int) -> Column:
    """Remainder of a checksum of the id's digits: splits rows the same way wherever they are read."""
    return F.crc32(id_column.cast("string")) % of
