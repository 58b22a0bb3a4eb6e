"""The date rule against a plain Python version of it, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from compare import spark_rows
from martlake.functions import parse_mixed_date


def expected_day(text: str | None) -> dt.date | None:
    """Year-month-day with hyphens or day/month/year with slashes; 1-2 digit day and month, 4-digit year."""
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
    if m:
        y, mo, d = (int(g) for g in m.groups())
    else:
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
        if not m:
            return None
        d, mo, y = (int(g) for g in m.groups())
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def _digits(lo: int, hi: int):
    return st.text(alphabet="0123456789", min_size=lo, max_size=hi)


years = st.integers(1, 9999).map(lambda y: f"{y:04d}")
date_like = st.one_of(
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", years, _digits(1, 3), _digits(1, 3)),
    st.builds(lambda d, m, y: f"{d}/{m}/{y}", _digits(1, 3), _digits(1, 3), years),
    st.builds(lambda a, b, c, sep: f"{a}{sep}{b}{sep}{c}", _digits(0, 5), _digits(0, 3), _digits(0, 5),
              st.sampled_from(["-", "/", ".", " "])),
    st.text(alphabet="0123456789-/ T:aN", max_size=12),
    st.none(),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(date_like, min_size=1, max_size=60))
def test_parse_matches_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, d string")
    got = {r[0]: r[1] for r in spark_rows(df.select("i", parse_mixed_date("d")))}
    assert got == {i: expected_day(t) for i, t in enumerate(texts)}
