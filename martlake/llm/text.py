"""Helpers that the text operators share: bounded Arrow slices and ASCII rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
# bytes.split() without arguments splits at exactly these.
BLANKS = r"\x20\x09-\x0D"
WORD = rf"[^{BLANKS}]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, as ``bytes.lower()`` does."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``most_bytes`` of text, and at least one row.

    A batch of long documents can be hundreds of MB; what an operator builds
    from the text is a multiple of that, so it works on one slice at a time.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's strings, NULL as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]
