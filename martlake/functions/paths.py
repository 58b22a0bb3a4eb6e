"""Expressions over stored file paths, for the lake's file audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_absolute_path(col: str | Column) -> Column:
    """True when a path starts with ``/`` or has ``:`` as its second character.

    That covers POSIX paths and Windows drive paths (``C:\\...``).  A URI such
    as ``file:/x`` has ``:`` in fifth place and is therefore relative, as is
    ``main/train/...``.  NULL stays NULL.
    """
    p = _col(col)
    return p.startswith("/") | (F.substring(p, 2, 1) == F.lit(":"))


def file_extension(col: str | Column) -> Column:
    """``.`` plus the text after the last ``.`` of the whole path.

    A path without a dot gives ``.`` plus the whole path, so such files still
    form a group of their own.
    """
    return F.concat(F.lit("."), F.substring_index(_col(col), ".", -1))
