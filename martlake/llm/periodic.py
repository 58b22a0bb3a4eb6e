"""Stretches of a text in which the same words come again and again, such as a line printed a hundred times.

A *run* is a stretch of words that repeats itself with some period and cannot be
made longer.  By the runs theorem every run holds, under one of the two orders of the words (the
given one or its reverse), a Lyndon word of one period's length that is the longest
to start where it does.  So one candidate per word and order is enough: it is stretched as far as the
text repeats to the right and to the left.

How far two places of a text agree is answered in constant time: it is the depth of
their lowest common ancestor in the text's suffix tree, which is the smallest
depth on the Euler tour between their leaves.  The tree of the reversed text answers
the same to the left.

Most texts hardly repeat, so trees are only grown over stretches that can hold a run:
those where every few words in a row have just been there before.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martlake.llm.text import text_slices, texts

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that each word changes the hash of a group


def suffix_tree(symbols: list[int]) -> tuple[list[dict[int, int]], list[int], dict[int, int]]:
    """Ukkonen's suffix tree, read from left to right; the last symbol must occur once.

    Returns each node's children by first symbol, each inner node's depth and each leaf's suffix.
    """
    size = len(symbols)
    children, starts, ends, links, depths, suffixes = [{}], [0], [0], [0], [0], {}
    node = edge = along = pending = 0
    for i, symbol in enumerate(symbols):
        pending += 1
        unlinked = 0
        while pending:
            if not along:
                edge = i
            first = symbols[edge]
            child = children[node].get(first)
            if child is not None:
                length = min(ends[child], i + 1) - starts[child]
                if along >= length:
                    edge, along, node = edge + length, along - length, child
                    continue
                if symbols[starts[child] + along] == symbol:
                    along += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                middle = len(starts)
                starts.append(starts[child])
                ends.append(starts[child] + along)
                depths.append(depths[node] + along)
                links.append(0)
                starts[child] += along
                children.append({symbols[starts[child]]: child})
                children[node][first] = middle
                parent, linked = middle, middle
            else:
                parent, linked = node, node
            leaf = len(starts)
            starts.append(i)
            ends.append(size)
            depths.append(0)
            links.append(0)
            children.append(None)
            children[parent][symbol] = leaf
            suffixes[leaf] = i - pending + 1
            if unlinked:
                links[unlinked] = linked
            unlinked = parent if child is not None else 0
            pending -= 1
            if node:
                node = links[node]
            elif along:
                along -= 1
                edge = i - pending + 1
    return children, depths, suffixes


class CommonExtension:
    """How many symbols from two places on agree, for many pairs of places at once."""

    def __init__(self, symbols: list[int]):
        children, depths, suffixes = suffix_tree(symbols)
        order, lows, low = [], [], 0
        tour = [(0, 0)]  # a node and its parent's depth
        while tour:
            node, above = tour.pop()
            low = min(low, above)
            if children[node] is None:
                order.append(suffixes[node])
                lows.append(low)
                low = len(symbols)
            else:
                depth, below = depths[node], children[node]
                tour.extend((below[s], depth) for s in sorted(below, reverse=True))
        self.rank = np.empty(len(symbols), dtype=np.int64)
        self.rank[order] = np.arange(len(order))
        self.lowest = [np.array(lows, dtype=np.int32)]  # by the power of two of the leaves that a minimum spans
        while len(self.lowest[-1]) > 1 << (len(self.lowest) - 1):
            last, step = self.lowest[-1], 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.rank[a], self.rank[b]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        power = np.frexp(b - a)[1] - 1
        out = np.empty(len(a), dtype=np.int64)
        for p in np.unique(power):
            at = np.flatnonzero(power == p)
            table = self.lowest[p]
            out[at] = np.minimum(table[a[at]], table[b[at] - (1 << int(p))])
        return out


def next_smaller(ranks: list[int]) -> np.ndarray:
    """For every place the next one with a smaller rank, or the end: where the longest Lyndon word that starts there stops."""
    out, open_places = [len(ranks)] * len(ranks), []
    for i, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            out[open_places.pop()] = i
        open_places.append(i)
    return np.array(out)


def runs_of(words: np.ndarray, least_words: int = 2, least_times: int = 2) -> np.ndarray:
    """Start, length and period of every run in a list of word numbers, by start and period."""
    n = len(words)
    symbols = (np.unique(words, return_inverse=True)[1] + 1).tolist()
    right, left = CommonExtension([*symbols, 0]), CommonExtension([*symbols[::-1], 0])
    ranks = right.rank
    at, stop = np.tile(np.arange(n), 2), np.concatenate([next_smaller(r.tolist())[:n] for r in (ranks, -ranks)])
    inside = stop <= n
    at, stop = at[inside], stop[inside]
    before = left(n - at, n - stop)
    found = np.stack([at - before, before + stop - at + right(at, stop), stop - at], axis=1)
    found = np.unique(found[found[:, 1] >= np.maximum(least_words, least_times * found[:, 2])], axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def promising(words: np.ndarray, ends: np.ndarray, least_words: int, least_times: int) -> Iterator[tuple[int, int]]:
    """Stretches that hold every run of the texts, which stop at ``ends``.

    In a run of period q and length n, each of the last n - q words, and each group of words among them,
    was there at most q words before.  So a run leaves n - q - g + 1 groups of g words in a row that
    came before, one of them at most (n - q) / (``least_times`` - 1) words away.
    """
    group = max(1, min(4, int(least_words * (1 - 1 / least_times))))
    if len(words) < group:
        return
    hashed = words.astype(np.uint64)
    groups = np.zeros(len(words) - group + 1, dtype=np.uint64)
    for k in range(group):
        groups = groups * HASH_STEP + hashed[k:len(groups) + k] + np.uint64(1)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    order = np.argsort(groups, kind="stable")
    same = (groups[order[1:]] == groups[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    later, earlier = order[1:][same], order[:-1][same]
    inside = text[later + group - 1] == text[later]  # the group doesn't reach into the next text
    away = np.zeros(len(groups) + 1, dtype=np.int64)
    away[later[inside]] = (later - earlier)[inside]
    known = away > 0
    edges = np.flatnonzero(np.diff(known, prepend=False))
    edges = np.append(edges, len(known)) if len(edges) % 2 else edges
    # A text's first word was never there before, so no stretch goes from one text into the next.
    begin, stop = edges[::2], edges[1::2]
    if not len(begin):
        return
    reach = (stop - begin + group - 1) // (least_times - 1)
    kept = np.minimum.reduceat(away, np.stack([begin, stop], axis=1).ravel())[::2] <= reach
    begin, stop, reach = begin[kept], stop[kept], reach[kept]
    starts_at = ends - np.diff(ends, prepend=0)
    low = np.maximum(begin - reach, starts_at[text[begin]]).tolist()
    high = np.minimum(stop + group - 1, ends[text[stop - 1]]).tolist()
    waiting = None
    for a, b in sorted(zip(low, high)):
        if waiting and a < waiting[1]:
            waiting = (waiting[0], max(b, waiting[1]))
        else:
            if waiting:
                yield waiting
            waiting = (a, b)
    if waiting:
        yield waiting


def find_runs(docs: DataFrame, id_column: str = "id", text_column: str = "text", least_words: int = 6, least_times: int = 4) -> DataFrame:
    """Every run of words in each text, and the text with each run cut to its first period.

    Words lie between ASCII white space and are numbered from 0.  A run counts
    from ``least_words`` words and ``least_times`` (2 or more) periods on.  Returns one row per row:
    ``id``, ``runs`` (an array of ``start``, ``length`` and ``period``, by start and period)
    and ``collapsed``, the kept words joined by blanks.  NULL and empty texts have
    no runs and collapse to the empty text; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            split = [t.encode().split() for t in texts(batch, "text")]
            ends = np.cumsum([len(words) for words in split])
            number = defaultdict(count().__next__)
            numbers = np.fromiter((number[w] for words in split for w in words), dtype=np.int64, count=int(ends[-1]))
            found, dropped = [], {}
            for a, b in promising(numbers, ends, least_words, least_times):
                runs = runs_of(numbers[a:b], least_words, least_times)
                if len(runs):
                    doc = int(np.searchsorted(ends, a, side="right"))
                    first = int(ends[doc]) - len(split[doc])
                    runs[:, 0] += a - first
                    found.append(np.column_stack([np.full(len(runs), doc), runs]))
                    kept = dropped.setdefault(doc, np.ones(len(split[doc]), dtype=bool))
                    for start, length, period in runs.tolist():
                        kept[start + period:start + length] = False
            rows = np.concatenate(found) if found else np.empty((0, 4), dtype=np.int64)
            offsets = np.searchsorted(rows[:, 0], np.arange(len(split) + 1)).astype(np.int32)
            runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in (1, 2, 3)], fields=list(RUN_TYPE)))
            for doc, kept in dropped.items():
                split[doc] = [w for w, keep in zip(split[doc], kept.tolist()) if keep]
            collapsed = pa.array([b" ".join(words).decode() for words in split], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), runs, collapsed], ["id", "runs", "collapsed"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
