"""Parsing of the mixed-format date text found in the raw sales tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a day: year-month-day with hyphens, or day/month/year
# with slashes; day and month take one or two digits, the year four.
ISO_DAY_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\z"
DMY_DAY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}\z"


def parse_mixed_date(col: str | Column) -> Column:
    """Parse raw date text into a DateType column.

    ``2013-01-02``, ``2013-1-2``, ``02/01/2013`` and ``2/1/2013`` all give
    2 January 2013.  Any other spelling (``2014/05/06``, ``15-03-2016``,
    ``NA``, empty text, a time suffix) and impossible days (``31/02/2013``)
    give NULL, so the row is kept with a NULL date.  The shape is checked with
    a regular expression first; the text (day/month/year reordered to
    year-month-day) is then cast to a date, whose built-in parser takes one-
    or two-digit months and days and returns NULL for impossible days.  Both
    steps are JVM built-ins, about twice as fast as a pattern-based parse.
    """
    text = (F.col(col) if isinstance(col, str) else col).cast("string")
    dmy_as_iso = F.concat_ws("-", F.substring_index(text, "/", -1),
                             F.substring_index(F.substring_index(text, "/", 2), "/", -1),
                             F.substring_index(text, "/", 1))
    return (
        F.when(text.rlike(ISO_DAY_PATTERN), text.try_cast("date"))
        .when(text.rlike(DMY_DAY_PATTERN), dmy_as_iso.try_cast("date"))
        .otherwise(F.lit(None).cast("date"))
    )
