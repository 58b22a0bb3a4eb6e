"""Document fingerprints as Merkle trees over paragraphs and sections.

A paragraph is a line, a section a run of lines up to a blank one.  A
paragraph's digest covers its bytes, a section's the digests of its
paragraphs, and the root those of all sections: equal roots mean equal texts.
Where roots differ, so do the branches that lead to an edit, and whatever hangs
below equal branches need not be looked at.  Marks of neighbouring words in each
paragraph tell how much of a changed paragraph is still the same.  Long texts keep
every second or fourth mark, chosen by its value, so that equal words keep equal marks.

A fingerprint is text: the root's digest in hexadecimal digits, a ``:`` and which share of the
marks is kept (one in 1, 2 or 4), then per section a ``/`` with its digest and per
paragraph a ``,`` with its digest and its marks, four bytes each in URL-safe base 64.
"""

from __future__ import annotations

import math
import re
from array import array
from base64 import urlsafe_b64decode, urlsafe_b64encode
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from itertools import chain
from operator import itemgetter
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.llm.text import text_slices, texts

LINE = re.compile(rb"[^\n]*\n|[^\n]+")
DIGEST = 8  # hexadecimal digits of a branch's digest
KEPT_OF = ((1_000, 1), (4_000, 2), (math.inf, 4))  # up to so many bytes of text, one in so many marks is kept
LONGEST = 32  # bytes of a word; a longer run without blanks is cut into parts
# A part ends with a byte that is a multiple of five, so parts line up again after an edit.
ENDS = b"".join(rb"\x%02x" % b for b in range(0, 256, 5))
PART = re.compile(rb"[^%b]{0,%d}[%b]|[^%b]{1,%d}" % (ENDS, LONGEST, ENDS, ENDS, LONGEST))


def marks_of(words: list[bytes], one_in: int) -> array:
    """Marks of each word with the one before it: one changed word changes two.

    A pair that repeats gets another mark each time.  At least one mark is kept.
    """
    if max(map(len, words), default=0) > LONGEST:
        words = [part for word in words for part in (PART.findall(word) if len(word) > LONGEST else (word,))]
    seen: dict[int, int] = {}
    marks = []
    for pair in map(crc32, words, chain((1,), map(crc32, words))):
        times = seen[pair] = seen.get(pair, 0) + 1
        marks.append(pair if times == 1 else crc32(b"%d" % times, pair))
    return array("I", [m for m in marks if not m % one_in] or marks and [min(marks)])


def fingerprint(text: str) -> str:
    root, section, out, lines = blake2b(digest_size=16), blake2b(digest_size=16), [], []

    def close() -> None:
        nonlocal section, lines
        digest = section.digest()
        root.update(digest)
        out.append(f"/{digest.hex()[:DIGEST]}{''.join(lines)}")
        section, lines = blake2b(digest_size=16), []

    data = text.encode()
    one_in = next(n for most, n in KEPT_OF if len(data) <= most)
    for line in LINE.findall(data):
        digest, words = blake2b(line, digest_size=16).digest(), line.split()
        section.update(digest)
        lines.append(f",{digest.hex()[:DIGEST]}{urlsafe_b64encode(marks_of(words, one_in).tobytes()).decode()}")
        if not words:
            close()
    if lines:
        close()
    return f"{root.hexdigest()}:{one_in}{''.join(out)}"


def branches(print_: str) -> list[tuple[str, list[tuple[int, str]]]]:
    """Per section its digest and its paragraphs, numbered through the text."""
    sections, at = [], 0
    for section in print_.split("/")[1:]:
        digest, *paragraphs = section.split(",")
        sections.append((digest, list(enumerate(paragraphs, at))))
        at += len(paragraphs)
    return sections


def without_match(items: list, others: list, key: Callable) -> list:
    """The items that no other has the same key as; each of the others matches one item."""
    spare, rest = Counter(map(key, others)), []
    for item in items:
        if spare[key(item)]:
            spare[key(item)] -= 1
        else:
            rest.append(item)
    return rest


def unmatched(left: str, right: str) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
    """Numbered paragraphs of each side that the other lacks, looked for only below sections that differ."""
    a, b = branches(left), branches(right)
    by_digest, by_content = itemgetter(0), itemgetter(1)
    a, b = ([p for _, paragraphs in without_match(x, y, by_digest) for p in paragraphs] for x, y in ((a, b), (b, a)))
    return without_match(a, b, by_content), without_match(b, a, by_content)


def changed_paragraphs(old: str, new: str) -> list[int]:
    """Numbers, from 0, of the paragraphs of ``new`` that ``old`` lacks: where an edit took place."""
    return [] if old.split("/")[0] == new.split("/")[0] else [i for i, _ in unmatched(old, new)[1]]


def marks_in(paragraphs: Iterable[str], one_in: int) -> Counter:
    """The marks of paragraphs, thinned out to one in ``one_in`` where others are."""
    marks = array("I", b"".join(urlsafe_b64decode(p[DIGEST:]) for p in paragraphs))
    return Counter(m for m in marks if not m % one_in) if one_in > 1 else Counter(marks)


def likeness(left: str, right: str) -> float:
    """Share of both texts' marks that the other text has as well: 1 for equal texts, 0 for nothing in common."""
    heads = [side.split("/", 1)[0] for side in (left, right)]
    if heads[0] == heads[1]:
        return 1.0
    kept = [int(head.split(":")[1]) for head in heads]
    one_in = 1 if kept[0] == kept[1] else max(kept)
    counts = [marks_in((p for _, p in side), one_in) for side in unmatched(left, right)]
    total = sum(marks_in((p for _, paragraphs in branches(side) for _, p in paragraphs), one_in).total() for side in (left, right))
    apart = counts[0].total() + counts[1].total() - 2 * (counts[0] & counts[1]).total()
    return 1.0 - apart / total if total else 0.0


def add_fingerprints(docs: DataFrame, texts_to: dict[str, str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns, and for each text column of ``texts_to`` a fingerprint column of the given name.

    Whole texts are read; NULL counts as empty.  One row comes back per row.
    A kept column named like a fingerprint column is replaced by it.
    """
    keep = [c for c in keep if c not in texts_to.values()]
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(name, T.StringType()) for name in texts_to.values()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_t0"):
            made = [pa.array([fingerprint(t) for t in texts(part, f"_t{i}")], pa.string()) for i in range(len(texts_to))]
            yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *made], schema.names)

    chosen = docs.select(*(docs[c].alias(f"_k{i}") for i, c in enumerate(keep)),
                         *(docs[c].alias(f"_t{i}") for i, c in enumerate(texts_to)))
    return chosen.mapInArrow(run, schema)


@F.pandas_udf(T.DoubleType())
def fingerprint_likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """``likeness`` of two fingerprint columns; NULL if either is."""
    return pd.Series([None if a is None or b is None else likeness(a, b) for a, b in zip(left, right)], dtype="float64")
