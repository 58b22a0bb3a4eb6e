"""Near duplicates by SimHash and a Gray-order hierarchical index.

A fingerprint holds, bit by bit, what most of a text's word shingles hash to,
so texts that share most shingles differ in few bits.  Texts whose fingerprints
differ in at most ``distance`` bits are linked, and links join into groups.

To find the links, the 64 bits are cut into ``distance`` + 1 bands: two close
fingerprints agree in at least one band whole, so only those with an equal band
have to meet.  Where they meet they are sorted by Gray rank, which puts
fingerprints with long common bit patterns side by side.  An index over this
order keeps in each node the bits that all fingerprints below it share.  Two
nodes whose shared bits already differ too often are passed over with
everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from martlake.llm.components import connected_components
from martlake.llm.text import text_slices, texts
from martlake.session import materialize

SEED = 42
FAN = 8  # children of an index node
PAIRS = 1 << 14  # node pairs opened at once


def shingles(text: str, size: int) -> list[bytes]:
    """Runs of ``size`` lower-cased words joined by a blank; a shorter text is one shingle, an empty one none."""
    words = text.encode().lower().split()
    if len(words) < size:
        return [b" ".join(words)] if words else []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - size + 1]
    return [joined[a:b] for a, b in zip(starts.tolist(), (ends[size - 1:] - 1).tolist())]


def fingerprints(items: list[str], size: int) -> np.ndarray:
    """One unsigned 64-bit SimHash per text; 0 for a text without words."""
    hashes, counts = [], []
    for item in items:
        found = shingles(item, size)
        hashes.extend(map(xxh64_intdigest, found, repeat(SEED)))
        counts.append(len(found))
    sizes = np.array(counts, np.int64)
    out, some = np.zeros(len(items), ">u8"), sizes > 0
    if some.any():
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        starts = np.cumsum(sizes[some]) - sizes[some]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        out[some] = np.packbits(2 * ones > sizes[some][:, None], axis=1).view(">u8").ravel()
    return out.astype(np.uint64)


def document_fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``id_column`` and ``simhash`` (the 64 bits as a signed number) of every whole text; NULL counts as empty."""
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("simhash", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text", 2 << 20):
            found = fingerprints(texts(part, "_text"), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], schema.names)

    return docs.select(docs[id_column], docs[text_column].alias("_text")).mapInArrow(run, schema)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the sequence of Gray codes."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Groups:
    """Sets of items that merge; an item's set is named by its smallest index."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, items: np.ndarray) -> np.ndarray:
        found = self.parent[items]
        while (found != (above := self.parent[found])).any():
            found = above
        self.parent[items] = found
        return found

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def link_cells(cells: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all codes of equal cell within ``distance`` bits: at most one per code, to its group's first."""
    distinct, item = np.unique(codes, return_inverse=True)
    order = np.lexsort((gray_rank(codes), cells))
    item, codes, cells = item[order], codes[order], cells[order]
    # Per level: bits set in all codes below a node, bits set in any, first and last cell.
    levels = [(codes, codes, cells, cells)]
    while len(levels[-1][0]) > FAN * FAN:
        every, some, first, last = levels[-1]
        starts = np.arange(0, len(every), FAN)
        levels.append((np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts), first[starts],
                       last[np.minimum(starts + FAN, len(last)) - 1]))
    groups = Groups(len(distinct))
    a, b = np.triu_indices(len(levels[-1][0]))
    work = [(len(levels) - 1, a[i:i + PAIRS], b[i:i + PAIRS]) for i in range(0, len(a), PAIRS)]
    while work:
        level, a, b = work.pop()
        every, some, first, last = levels[level]
        near = first[b] <= last[a]  # the order is by cell, so b never ends before a starts
        a, b = a[near], b[near]
        shared = ~(every[a] ^ some[a]) & ~(every[b] ^ some[b])
        near = np.bitwise_count((every[a] ^ every[b]) & shared) <= distance
        a, b = a[near], b[near]
        if not level:
            groups.merge(item[a], item[b])
            continue
        inner = np.arange(FAN)
        low = np.repeat(a * FAN, FAN * FAN) + np.tile(np.repeat(inner, FAN), len(a))
        high = np.repeat(b * FAN, FAN * FAN) + np.tile(np.tile(inner, FAN), len(b))
        fits = (low <= high - (level == 1)) & (high < len(levels[level - 1][0]))
        low, high = low[fits], high[fits]
        work += [(level - 1, low[i:i + PAIRS], high[i:i + PAIRS]) for i in range(0, len(low), PAIRS)]
    roots = groups.roots(np.arange(len(distinct)))
    linked = roots != np.arange(len(distinct))
    return distinct[linked], distinct[roots[linked]]


def close_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct 64-bit ``simhash`` values within ``distance`` bits.

    Values meet in a cell per band and band value.  A cell with more than an
    even share of the rows is cut into parts, and every two parts meet in a
    cell of their own, so that no task gets a crowded band value alone.
    """
    spark, bands = codes.sparkSession, distance + 1
    edges = [64 * i // bands for i in range(bands + 1)]
    keys = [F.shiftrightunsigned("simhash", low).bitwiseAND((1 << high - low) - 1) for low, high in zip(edges, edges[1:])]
    banded = codes.select("simhash", F.posexplode(F.array(*keys)).alias("band", "key"))
    share = max(2, bands * codes.count() // int(spark.conf.get("spark.sql.shuffle.partitions")))
    # At most one crowded value per even share of rows: no more than there are partitions.
    crowded = (banded.groupBy("band", "key").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > share)
               .select("band", "key", F.ceil(2 * F.col("_rows") / share).cast("int").alias("parts")))
    split = banded.join(F.broadcast(crowded), ["band", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    split = split.withColumn("part", F.pmod(F.xxhash64("simhash"), F.col("parts")).cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                         lambda o: F.struct(F.least(o, "part").alias("i"), F.greatest(o, "part").alias("j")))
    met = split.select("simhash", "band", "key", F.explode(others).alias("pair"))
    met = met.select(F.xxhash64("band", "key", "pair").alias("cell"), "simhash").repartition("cell")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is not None and rows.num_rows:
            cells, found = (rows.column(c).to_numpy() for c in ("cell", "simhash"))
            a, b = link_cells(cells, found.view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return met.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``id_column``, ``simhash`` and ``component``: the smallest id that links of close fingerprints lead to.

    Words are split at ASCII white space and A-Z lower-cased; repeated shingles
    count each time.  Texts without words, NULL included, have fingerprint 0 and
    are linked like any other.  Repeated rows keep their rows; a NULL id never
    names a component unless the component has no other id.
    """
    marked = materialize(document_fingerprints(docs, shingle_words, id_column, text_column), "simhash")
    codes = materialize(marked.groupBy("simhash").agg(F.min(id_column).alias("_least")), "simhash")
    roots = connected_components(close_links(codes, distance), "a", "b")
    placed = codes.join(roots, codes["simhash"] == roots["node"], "left").select(
        "simhash", "_least", F.coalesce("root", "simhash").alias("_root"))
    least = placed.groupBy("_root").agg(F.min("_least").alias("component"))
    return marked.join(placed.join(least, "_root").select("simhash", "component"), "simhash").select(
        id_column, "simhash", "component")
