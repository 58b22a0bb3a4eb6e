"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

The filter does not store counts.  A count is quantised to a level on a
logarithmic scale, and the n-gram is inserted once for each level up to its own.
Asking for level after level until one is missing gives the count back, never
too low and seldom too high, in about ten bits per level.

Counting, building and asking are distributed: n-grams are hashed to 64 bits and
dealt into buckets by their upper bits.  Each bucket sums its counts and makes its
own slice of the filter, as large as its n-grams need; words keep exact counts.
The slices stay a table.  To score texts, the distinct n-grams of each chunk of
texts go to their buckets and the counts come back, so no task holds the whole filter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.text import text_slices, texts
from martlake.session import materialize

BASE = 1.5  # ratio of neighbouring count levels
PROBES, BITS = 7, 10  # hash functions and bits per inserted level
FLUSH = 2_000_000  # tokens that a task counts before it hands them on
CHUNK = 1_000_000  # tokens whose n-grams are asked for together
END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text, and before the next text's first word


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all bits depend on all (a multiply-xorshift hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def token_hashes(items: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's words and its end, and the number of tokens of each text.

    A word is a run of bytes without ASCII white space, A-Z lower-cased.  Its
    hash adds up its bytes, each times a random number for its place.
    """
    encoded = [t.encode().lower() for t in items]
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    ends = np.cumsum([len(e) + 1 for e in encoded])
    words = np.searchsorted(starts, ends)  # up to the end of each text
    hashes = np.zeros(0, np.uint64)
    if len(starts):
        data, blank, starts = data[starts[0]:], blank[starts[0]:], starts - starts[0]
        place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
        factors = mix(np.arange(1, place.max() + 2, dtype=np.uint64)) | np.uint64(1)
        terms = factors[place] * (data.astype(np.uint64) + np.uint64(1))
        terms[blank] = 0
        hashes = mix(np.add.reduceat(terms, starts))
    return np.insert(hashes, words, END), np.diff(words, prepend=0) + 1


def ngram_keys(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """Keys of the n-grams of each length up to ``order`` that end at each token.

    Texts follow each other, so a text's first word comes after an end.
    """
    keys = [tokens]
    for _ in range(1, order):
        before = np.concatenate([[END], keys[-1][:-1]])
        keys.append(mix(before * np.uint64(0xD6E8FEB86659FD93) + tokens))
    return keys


def level_of(counts: np.ndarray) -> np.ndarray:
    """Levels from 1 for counts from 1: the number of powers of ``BASE`` that a count reaches."""
    return np.searchsorted(LEVEL_STARTS, counts, side="right")


LEVEL_STARTS = np.ceil(BASE ** np.arange(100) - 1e-9)
LEVEL_COUNTS = np.concatenate([[0], LEVEL_STARTS])  # the least count of each level, so that shares of a whole never exceed it


def positions(keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """Bit positions of a level of each key in a slice of the given size, one array per hash function."""
    spread = mix(keys + np.uint64(level * 0xA0761D6478BD642F & 0xFFFFFFFFFFFFFFFF))
    low, high = spread & np.uint64(0xFFFFFFFF), spread >> np.uint64(32) | np.uint64(1)
    for i in range(PROBES):
        yield ((low + np.uint64(i) * high & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)


def make_slice(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Filter bits of one bucket, with room for every key."""
    levels = level_of(counts)
    size = -(-max(1, int(levels.sum()) * BITS) // 8) * 8
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for at in positions(keys[levels >= level], level, size):
            bits[at] = True
    return np.packbits(bits)


def slice_levels(content: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The count level of each key in its bucket's slice; 0 for keys that are not in it."""
    levels, left, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
    while len(left):
        level += 1
        hit = np.ones(len(left), bool)
        for at in positions(keys[left], level, 8 * len(content)):
            hit &= (content[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
        left = left[hit]
        levels[left] = level
    return levels


@dataclass
class NgramModel:
    """Word probabilities with one added to each count, mixed with the relative frequency after the words before.

    One unknown word has its share too, so the probabilities of all words after given ones add up to at most 1,
    but for the few n-grams that the filter takes for others.
    """
    order: int
    weight: float  # of each longer n-gram's relative frequency, where what comes before is known
    bucket_bits: int
    tokens: int  # in the texts learned from
    types: int
    texts: int

    def log_probabilities(self, counts: list[np.ndarray]) -> np.ndarray:
        """log10 of each token's probability, from the counts of the n-grams of each length that end at it."""
        found = counts[0]
        chance = (found + 1.0) / (self.tokens + self.types + 1)
        for longer in counts[1:]:
            history = np.concatenate([[self.texts], found[:-1]])
            found = longer
            share = np.minimum(1.0, found / np.maximum(history, 1))
            weight = np.where(history > 0, self.weight, 0.0)
            chance = weight * share + (1 - weight) * chance
        return np.log10(chance)


def packed(keys: np.ndarray, length: int) -> bytes:
    """Sorted keys byte by byte, highest first, as these repeat and pack well.

    Of n-grams longer than a word the upper 48 bits are kept, which still tells
    all but a few in a million of them apart.
    """
    planes = keys.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, ::-1]
    return planes[:, :8 if length == 1 else 6].T.tobytes()


def unpacked(content: bytes, length: int) -> np.ndarray:
    planes = np.frombuffer(content, np.uint8).reshape(8 if length == 1 else 6, -1)
    keys = np.zeros((planes.shape[1], 8), np.uint8)
    keys[:, :len(planes)] = planes.T
    return np.ascontiguousarray(keys[:, ::-1]).view("<u8").ravel()


def bucket_cuts(keys: np.ndarray, bucket_bits: int) -> tuple[np.ndarray, list[int]]:
    """The buckets of sorted keys, and where each one's keys start, with the end of the last."""
    buckets = (keys >> np.uint64(64 - bucket_bits)).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1), len(keys)]
    return buckets[cuts[:-1]], cuts


def bucketed_counts(docs: DataFrame, text_column: str, order: int, bucket_bits: int) -> DataFrame:
    """Partial counts as packed arrays: ``bucket``, ``length`` of the n-grams, ``keys`` and ``counts``."""
    def count(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for length, keys in enumerate(ngram_keys(np.concatenate(parts), order), 1):
            keys, counts = np.unique(keys, return_counts=True)
            counts = counts.astype(np.uint32)
            buckets, cuts = bucket_cuts(keys, bucket_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets), pa.array(np.full(len(cuts) - 1, length)),
                 pa.array([packed(keys[a:b], length) for a, b in zip(cuts, cuts[1:])]),
                 pa.array([counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])],
                ["bucket", "length", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for part in text_slices(batches, "_text", 1 << 20):
            waiting.append(token_hashes(texts(part, "_text"))[0])
            n += len(waiting[-1])
            if n >= FLUSH:
                yield from count(waiting)
                waiting, n = [], 0
        if waiting:
            yield from count(waiting)

    return docs.select(docs[text_column].alias("_text")).mapInArrow(run, "bucket long, length long, keys binary, counts binary")


def summed_buckets(partial: DataFrame) -> DataFrame:
    """Per bucket its ``slice`` of the filter, its ``words`` in order with exact ``counts``, and sums over the words."""
    names = ["bucket", "slice", "words", "counts", "tokens", "types", "texts"]

    def total(parts: list[tuple[np.ndarray, bytes]]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([k for k, _ in parts])
        counts = np.concatenate([np.frombuffer(c, np.uint32) for _, c in parts]).astype(np.int64)
        by_key = np.argsort(keys)
        keys = keys[by_key]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return keys[starts], np.add.reduceat(counts[by_key], starts)

    def close(bucket: int, parts: dict[int, list[tuple[np.ndarray, bytes]]]) -> Iterator[pa.RecordBatch]:
        sums = {length: total(p) for length, p in parts.items()}
        none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        words, counts = sums.pop(1, none)
        bits = make_slice(*map(np.concatenate, zip(none, *sums.values())))
        row = [bucket, bits.tobytes(), words.tobytes(), counts.tobytes(), int(counts.sum()), len(words),
               int(counts[words == END].sum())]
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, {}
        for batch in batches:
            for bucket, length, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current:
                    if parts:
                        yield from close(current, parts)
                    current, parts = bucket, {}
                parts.setdefault(length, []).append((unpacked(keys, length), counts))
        if parts:
            yield from close(current, parts)

    together = partial.repartition("bucket").sortWithinPartitions("bucket")
    return together.mapInArrow(run, "bucket long, slice binary, words binary, counts binary, tokens long, types long, texts long")


def learn_ngrams(docs: DataFrame, text_column: str = "text", order: int = 2, weight: float = 0.25) -> tuple[NgramModel, DataFrame]:
    """Count all n-grams of whole texts; returns the model and the table of its counts, one row per bucket."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = max(1, math.ceil(math.log2(4 * partitions)))
    slices = materialize(summed_buckets(bucketed_counts(docs, text_column, order, bucket_bits)), "ngrams")
    sums = slices.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "types", "texts"))).first()
    return NgramModel(order, weight, bucket_bits, *sums), slices.select("bucket", "slice", "words", "counts")


def chunked_tokens(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Texts in chunks of about ``CHUNK`` tokens: ids, sizes, the distinct ``words`` and each token's ``places`` there.

    Frequent words come first, so most places are small numbers and pack well.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, waiting, n = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            ids = pa.concat_arrays([i for i, _, _ in waiting])
            words, places, times = np.unique(np.concatenate([t for _, t, _ in waiting]), return_inverse=True, return_counts=True)
            order = np.argsort(-times, kind="stable")
            words, places = words[order], np.argsort(order)[places]
            planes = places.astype("<u4").view(np.uint8).reshape(-1, 4).T  # the upper bytes are mostly 0 and pack well
            return pa.RecordBatch.from_arrays(
                [pa.array([task << 32 | made]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 *(pa.array([x.tobytes()]) for x in (np.concatenate([s for _, _, s in waiting]).astype(np.int64), words, planes))],
                ["chunk", "ids", "sizes", "words", "places"])

        for part in text_slices(batches, "_text", 1 << 20):
            waiting.append((part.column(0), *token_hashes(texts(part, "_text"))))
            n += len(waiting[-1][1])
            if n >= CHUNK:
                yield close()
                made, waiting, n = made + 1, [], 0
        if waiting:
            yield close()

    return docs.select(docs[id_column].alias("id"), docs[text_column].alias("_text")).mapInArrow(
        run, f"chunk long, ids array<{kind}>, sizes binary, words binary, places binary")


def tokens_of(words: bytes, places: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's tokens and their places among its distinct words."""
    at = np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.frombuffer(words, np.uint64)[at], at


def asked_counts(chunks: DataFrame, slices: DataFrame, order: int, bucket_bits: int) -> DataFrame:
    """For each chunk, bucket and n-gram length the ``found`` values of the chunk's distinct n-grams, in the order of their keys.

    Words have exact counts, longer n-grams the levels of their counts.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words, places in zip(*(batch.column(c) for c in ("chunk", "words", "places"))):
                for length, keys in enumerate(ngram_keys(tokens_of(words.as_py(), places.as_py())[0], order), 1):
                    keys = np.unique(keys)
                    buckets, cuts = bucket_cuts(keys, bucket_bits)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(buckets), pa.array(np.full(len(buckets), length)), pa.array(np.full(len(buckets), chunk.as_py())),
                         pa.array([packed(keys[a:b], length) for a, b in zip(cuts, cuts[1:])])], ["bucket", "length", "chunk", "keys"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            out = []
            for bucket, length, chunk, keys, content, words, counts in zip(*batch.columns):
                if not length.as_py():  # the bucket's own row comes first
                    current = bucket.as_py()
                    content, words = np.frombuffer(content.as_py(), np.uint8), np.frombuffer(words.as_py(), np.uint64)
                    kept = content, words, np.frombuffer(counts.as_py(), np.int64)
                    continue
                asked = unpacked(keys.as_py(), length.as_py())
                if current != bucket.as_py():  # nothing was learned in this bucket
                    found = np.zeros(len(asked), np.int64 if length.as_py() == 1 else np.uint8)
                elif length.as_py() > 1:
                    found = slice_levels(kept[0], asked)
                else:
                    found = np.zeros(len(asked), np.int64)
                    _, here, there = np.intersect1d(asked, kept[1], assume_unique=True, return_indices=True)
                    found[here] = kept[2][there]
                out.append((chunk.as_py(), bucket.as_py(), length.as_py(), found.tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["chunk", "bucket", "length", "found"])

    asked = chunks.select("chunk", "words", "places").mapInArrow(ask, "bucket long, length long, chunk long, keys binary")
    both = asked.unionByName(slices.withColumn("length", F.lit(0).cast("bigint")), allowMissingColumns=True)
    together = both.select("bucket", "length", "chunk", "keys", "slice", "words", "counts").repartition("bucket")
    return together.sortWithinPartitions("bucket", "length").mapInArrow(answer, "chunk long, bucket long, length long, found binary")


def score_texts(docs: DataFrame, model: NgramModel, slices: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text under the model, and under exact word counts with one added to each.

    Returns ``id_column``, ``n_tokens``, ``n_known`` (tokens among the counted
    words), ``base_score`` and ``score``, both log10 probabilities.  NULL counts as
    the empty text, which is its end alone; repeated rows keep their rows.
    """
    chunks = materialize(chunked_tokens(docs, id_column, text_column), "tokens")
    fields = vars(model)
    shift = math.log10(model.tokens + model.types + 1)

    def close(chunk: dict, found: dict[int, list[bytes]]) -> pa.RecordBatch:
        model = NgramModel(**fields)
        tokens, places = tokens_of(chunk["words"], chunk["places"])
        by_key = np.argsort(np.argsort(np.frombuffer(chunk["words"], np.uint64)))  # answers come in the order of the keys
        words = np.frombuffer(b"".join(found[1]), np.int64)[by_key[places]]
        counts = [words]
        for length, keys in enumerate(ngram_keys(tokens, model.order)[1:], 2):
            levels = np.frombuffer(b"".join(found[length]), np.uint8)
            counts.append(LEVEL_COUNTS[levels][np.unique(keys, return_inverse=True)[1]])
        sizes = np.frombuffer(chunk["sizes"], np.int64)
        sums = [np.add.reduceat(x, np.cumsum(sizes) - sizes) for x in
                ((words > 0).astype(np.int64), np.log10(words + 1.0) - shift, model.log_probabilities(counts))]
        return pa.RecordBatch.from_arrays([chunk["ids"], *map(pa.array, (sizes, *sums))], ["id", "n_tokens", "n_known", "base_score", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, found = None, {}
        for batch in batches:
            for i, length in enumerate(batch.column("length").to_pylist()):
                if length:
                    found.setdefault(length, []).append(batch.column("found")[i].as_py())
                    continue
                if chunk:
                    yield close(chunk, found)
                chunk = {c: batch.column(c)[i].as_py() for c in ("sizes", "words", "places")} | {"ids": batch.column("ids")[i].values}
                found = {}
        if chunk:
            yield close(chunk, found)

    answers = asked_counts(chunks, slices, model.order, model.bucket_bits)
    both = answers.unionByName(chunks.withColumn("length", F.lit(0).cast("bigint")), allowMissingColumns=True)
    kind = docs.schema[id_column].dataType.simpleString()
    scored = both.repartition("chunk").sortWithinPartitions("chunk", "length", "bucket").mapInArrow(
        run, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumnRenamed("id", id_column)
