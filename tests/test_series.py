"""Sales over time on hand-made rows, and the pruned search for levels against the unpruned one."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

import numpy as np
import pytest
from compare import spark_rows

from martlake.operators import series
from martlake.plans import marts as mart_jobs
from martlake.session import materialize

DAY = dt.date(2015, 3, 2)


def days(n):
    return DAY + dt.timedelta(days=n)


def test_asof_join_takes_the_last_row_of_its_own_group(spark):
    left = spark.createDataFrame([("a", 1), ("a", 5), ("a", 5), ("b", 5), ("c", 5)], "g string, t int")
    right = spark.createDataFrame([("a", 2, 20), ("a", 5, 50), ("b", 1, None), ("c", 6, 60)], "g string, t int, v int")
    got = sorted(spark_rows(series.asof_join(left, right, "t", ("g",))), key=str)
    assert got == [("a", 1, None, None), ("a", 5, 5, 50), ("a", 5, 5, 50), ("b", 5, 1, None), ("c", 5, None, None)]


def test_closed_days_are_never_missed(spark):
    # Item 1 sells daily but for days 10 to 16; the store is closed on days 20 to 40.
    sold = [(1, 1, days(d), 2.0) for d in range(60) if not 10 <= d <= 16 and not 20 <= d <= 40]
    other = [(1, 2, days(d), 1.0) for d in range(60) if not 20 <= d <= 40]
    frame = spark.createDataFrame([*sold, *sold[:3], *other, (1, 1, days(12), -1.0), (1, 3, days(4), 1.0)], "store_nbr long, item_nbr long, date date, unit_sales double")
    rows = spark_rows(series.sales_gaps(frame))
    assert [r[:5] for r in rows] == [(1, 1, days(9), days(17), 7)] and rows[0][5] == pytest.approx(38 / 31)


def plain_levels(values, least):
    """The cheapest of all cuttings."""
    n = len(values)
    extra = 3 * (np.diff(values) ** 2).mean() / 2 * np.log(n)
    found = []
    for k in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                parts = [values[a:b] for a, b in zip(edges, edges[1:])]
                found.append((round(sum(((p - p.mean()) ** 2).sum() + extra for p in parts), 9), k, [0, *cuts]))
    return min(found)[2]


def test_levels_equal_the_cheapest_of_all_cuttings():
    rng = np.random.default_rng(4)
    for n in (8, 17, 24):
        for _ in range(15):
            values = np.repeat(rng.normal(0, 3, n), rng.integers(1, 9, n))[:n] + rng.normal(0, 0.3, n)
            assert series.cut_levels(values, 4) == plain_levels(values, 4)
    for _ in range(5):
        values = np.repeat(rng.normal(0, 1, 9), 80) + rng.normal(0, 0.4, 720)
        assert series.cut_levels(values) == series.cut_levels(values, prune=False)
    assert series.cut_levels(np.ones(200)) == [0] == series.cut_levels(np.ones(1))


def test_planted_shifts_are_found_and_levels_cover_every_day(spark, sf0001):
    rows = [(7, days(d), float(20 + d % 3 + 300 * (100 <= d < 180))) for d in range(300)]
    frame = spark.createDataFrame([*rows, (8, DAY, None)], "store_nbr long, date date, unit_sales double")
    got = sorted(spark_rows(series.sales_level_shifts(frame)))
    assert [r[1:5] for r in got if r[0] == 7] == [(1, DAY, days(99), 100), (2, days(100), days(179), 80), (3, days(180), days(299), 120)]
    assert got[-1] == (8, 1, DAY, DAY, 1, 0.0)
    found = mart_jobs.sales_level_shifts_job(spark, sf0001).toPandas().sort_values(["store_nbr", "level_nbr"])
    assert (found.groupby("store_nbr")["last_date"].shift() < found["first_date"]).sum() == len(found) - found["store_nbr"].nunique()
