"""Human-readable labels computed as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units of the size label, in steps of 1024; plain bytes have an empty unit.
SIZE_UNITS = ["", "KB", "MB", "GB", "TB"]


def size_label(col: str | Column) -> Column:
    """Format a byte count as ``'<value with 2 decimals> <unit>'`` in base 1024.

    The value is divided by 1024 while it is at least 1024, up to TB, so 512
    gives ``'512.00 '`` and 1536 gives ``'1.50 KB'``.  The two decimals are
    rounded half to even on the exact quotient, as Python's format does.
    """
    b = (F.col(col) if isinstance(col, str) else col).cast("double")
    label = None
    for power in range(len(SIZE_UNITS) - 1, -1, -1):
        scaled = b / F.lit(float(1024**power))
        # format_number rounds the exact binary value half to even; drop its grouping commas.
        digits = F.regexp_replace(F.format_number(scaled, 2), ",", "")
        text = F.concat(digits, F.lit(" " + SIZE_UNITS[power]))
        if label is None:
            label = text
        elif power == 0:
            label = F.when(b < F.lit(1024.0), text).otherwise(label)
        else:
            label = F.when(b < F.lit(float(1024 ** (power + 1))), text).otherwise(label)
    return label
