"""Sales seen over time: the last known price, missing items, holidays, lasting shifts, and the table a forecast learns from.

All take the lake's tables (dates parsed).  The sales fact is reduced to store-days or
item-days before anything is joined or ordered, so what is ordered per store or item is at most a row per day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.operators.marts import as_units, holiday_rows, unit_total
from martlake.session import materialize

COMPARED_WEEKS = (-4, -3, -2, -1, 1, 2, 3, 4)


def asof_join(left: DataFrame, right: DataFrame, on: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``left`` with the columns of the last ``right`` row whose ``on`` is not later, or NULLs; ``right`` holds each ``on`` once.

    Both are sorted together once instead of comparing pairs.  Without ``by`` all rows meet in one
    task, so both sides should hold a row per day or similar.
    """
    values = [c for c in right.columns if c not in by]
    known = right.select(*by, on, F.lit(0).alias("_asks"), F.struct(*values).alias("_known"))
    both = left.withColumn("_asks", F.lit(1)).unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy(*by).orderBy(on, "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_last", F.last("_known", ignorenulls=True).over(so_far)).where("_asks = 1")
    return found.select(*left.columns, *(F.col(f"_last.{v}").alias(f"known_{v}") for v in values))


def daily_price(oil: DataFrame) -> DataFrame:
    """The mean known oil price of each day that has one."""
    return oil.where("date is not null and dcoilwtico is not null").groupBy("date").agg(F.avg("dcoilwtico").alias("price"))


def oil_price_asof(train: DataFrame, oil: DataFrame) -> DataFrame:
    """Units of each sales day with the oil price last known on that day, its date and its age in days."""
    days = train.where("date is not null").groupBy("date").agg(as_units(unit_total()).alias("total_units"))
    return asof_join(days, daily_price(oil), "date").select(
        "date", "total_units", F.col("known_date").alias("price_date"), F.col("known_price").alias("oil_price"),
        F.datediff("date", "known_date").cast("bigint").alias("age_days"))


def sales_gaps(train: DataFrame, factor: int = 5) -> DataFrame:
    """Stretches in which an item was missing from a store for more than ``factor`` times its usual distance between sold days.

    Distances count the store's open days (those with any sale), so closed days are never missed.
    """
    dated = train.where("date is not null")
    days = dated.select("store_nbr", "date").distinct()
    numbered = days.withColumn("day", F.row_number().over(Window.partitionBy("store_nbr").orderBy("date")))
    sold = dated.where("unit_sales > 0").select("store_nbr", "item_nbr", "date").distinct().join(numbered, ["store_nbr", "date"])
    item = Window.partitionBy("store_nbr", "item_nbr")
    steps = (sold.withColumn("before", F.lag(F.struct("date", "day")).over(item.orderBy("date")))
             .withColumns({"span": F.max("day").over(item) - F.min("day").over(item), "times": F.count(F.lit(1)).over(item) - 1}))
    distance = F.col("day") - F.col("before.day")
    return steps.where(distance * F.col("times") > factor * F.col("span")).select(
        "store_nbr", "item_nbr", F.col("before.date").alias("last_sold"), F.col("date").alias("sold_again"),
        (distance - 1).cast("bigint").alias("missed_days"), (F.col("span") / F.col("times")).alias("mean_distance"))


def mark_holidays(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """``days`` (with ``date`` and ``city``) and whether each is a ``holiday`` there: a national one, or a local one of exactly that city."""
    rows = holiday_rows(holidays)
    national = rows.where("locale = 'National'").select("date").distinct().withColumn("_national", F.lit(True))
    local = rows.where("locale = 'Local'").select("date", F.col("locale_name").alias("city")).distinct().withColumn("_local", F.lit(True))
    marked = days.join(national, "date", "left").join(local, ["date", "city"], "left")
    return marked.withColumn("holiday", F.coalesce("_national", "_local", F.lit(False))).drop("_national", "_local")


def holiday_effect(train: DataFrame, stores: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per holiday the median, over stores and years, of a day's units against the same weekday in the four weeks before and after.

    Days that are a holiday for the store are nobody's comparison.
    """
    units = train.where("date is not null").groupBy("store_nbr", "date").agg(as_units(unit_total()).alias("units")).where("units is not null")
    days = materialize(mark_holidays(units.join(stores.select("store_nbr", "city"), "store_nbr"), holidays), "store-days")
    rows = holiday_rows(holidays)
    names = [rows.where("locale = 'National'").select("date", "description").distinct(),
             rows.where("locale = 'Local'").select("date", F.col("locale_name").alias("city"), "description").distinct()]
    found = days.where("holiday").join(names[0], "date").unionByName(days.where("holiday").join(names[1], ["date", "city"])).drop("city", "holiday").distinct()
    like = found.withColumn("like", F.explode(F.array(*(F.date_add("date", 7 * w) for w in COMPARED_WEEKS))))
    ordinary = days.where("not holiday").select("store_nbr", F.col("date").alias("like"), F.col("units").alias("like_units"))
    usual = like.join(ordinary, ["store_nbr", "like"]).groupBy("description", "store_nbr", "date").agg(F.first("units").alias("units"), F.median("like_units").alias("usual"))
    return usual.where("usual > 0").groupBy("description").agg(F.count(F.lit(1)).alias("store_days"), F.median(F.col("units") / F.col("usual")).alias("effect_ratio"))


def cut_levels(values: np.ndarray, least: int = 28, penalty: float = 3.0, prune: bool = True) -> list[int]:
    """Where each level of a series starts, by the least squared distance to the levels' means plus a cost per level.

    The best cutting of the first t values goes on from the best cutting up to its last cut.  A last cut
    that is already dearer than cutting again at t can't become best from t + ``least`` on, so it is dropped.
    Of cuttings that cost the same (up to rounding), fewer levels win, then earlier cuts.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(c)]) for c in (centred, centred**2))
    extra = penalty * (np.diff(values) ** 2).mean() / 2 * np.log(n)
    equal = 1e-9 * (squares[-1] + extra + 1e-300)
    best, cuts = np.full(n + 1, np.inf), {0: []}
    best[0] = 0.0
    open_cuts, leaving = np.array([0]), {}
    for t in range(least, n + 1):
        if t - least in cuts and t > least:
            open_cuts = np.append(open_cuts, t - least)
        if prune and t in leaving:
            open_cuts = open_cuts[~np.isin(open_cuts, leaving.pop(t))]
        spread = squares[t] - squares[open_cuts] - (sums[t] - sums[open_cuts]) ** 2 / (t - open_cuts)
        cost = best[open_cuts] + np.maximum(spread, 0.0)
        best[t] = cost.min() + extra
        cuts[t] = min(([*cuts[s], s] for s in open_cuts[cost <= cost.min() + equal].tolist()), key=lambda c: (len(c), c))
        late = open_cuts[cost > best[t] + equal]
        if len(late):
            leaving[t + least] = late
    return cuts[n]


def sales_level_shifts(train: DataFrame, least_days: int = 28) -> DataFrame:
    """The lasting levels of each store's daily units, on the scale ln(1 + units); one task holds one store's days."""
    days = train.where("date is not null").groupBy("store_nbr", "date").agg(as_units(unit_total()).alias("units"))
    days = days.select("store_nbr", "date", F.log1p(F.greatest(F.coalesce("units", F.lit(0.0)), F.lit(0.0))).alias("value"))

    def levels(store: pd.DataFrame) -> pd.DataFrame:
        store = store.sort_values("date")
        values = store["value"].to_numpy()
        starts = np.array(cut_levels(values, least_days))
        stops = np.append(starts[1:], len(values))
        dates = store["date"].to_numpy()
        return pd.DataFrame({"store_nbr": store["store_nbr"].iloc[0], "level_nbr": np.arange(1, len(starts) + 1), "first_date": dates[starts],
                             "last_date": dates[stops - 1], "days": stops - starts,
                             "typical_units": [np.expm1(values[a:b].mean()) for a, b in zip(starts, stops)]})

    # A stated number of partitions, as the search takes longer than these few rows suggest.
    spread = days.repartition(int(days.sparkSession.conf.get("spark.sql.shuffle.partitions")), "store_nbr")
    return spread.groupBy("store_nbr").applyInPandas(levels, "store_nbr bigint, level_nbr bigint, first_date date, last_date date, days bigint, typical_units double")


def says(flag: str, *words: str) -> Column:
    return F.coalesce(F.lower(flag).isin(*words), F.lit(False))


def forecast_features(train: DataFrame, items: DataFrame, stores: DataFrame, transactions: DataFrame, oil: DataFrame, holidays: DataFrame) -> DataFrame:
    """Units per store, open day and family the store ever sells, beside promotions, transactions, oil price and holidays.

    A day without sales of a family has 0 units.  Promotions are NULL on days when no row of the store says whether there was one.
    """
    known = train.where("date is not null").join(items.select("item_nbr", "family"), "item_nbr").join(stores.select("store_nbr"), "store_nbr", "left_semi")
    sold = materialize(known.groupBy("store_nbr", "date", "family").agg(
        as_units(unit_total()).alias("units"), F.count_if(says("onpromotion", "true")).alias("promoted"),
        F.count_if(says("onpromotion", "true", "false")).alias("told")), "family-days")
    days = sold.groupBy("store_nbr", "date").agg((F.sum("told") > 0).alias("told")).join(stores.select("store_nbr", "city"), "store_nbr")
    tickets = transactions.groupBy("store_nbr", "date").agg(F.avg("transactions").alias("transactions"))
    prices = asof_join(days.select("date").distinct(), daily_price(oil), "date").select("date", F.col("known_price").alias("oil_price"))
    days = mark_holidays(days, holidays).join(tickets, ["store_nbr", "date"], "left").join(prices, "date")
    grid = days.join(sold.select("store_nbr", "family").distinct(), "store_nbr")  # a row per family of the store and day
    return grid.join(sold.drop("told"), ["store_nbr", "date", "family"], "left").select(
        "store_nbr", "date", "family", F.coalesce("units", F.lit(0.0)).alias("units"),
        F.when(F.col("told"), F.coalesce("promoted", F.lit(0))).alias("promoted_rows"), "transactions", "oil_price", "holiday")
