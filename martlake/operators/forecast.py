"""Daily demand per store and product family, forecast from the weeks before.

Everything is measured on the scale ln(1 + units), where a day of double sales
weighs the same for a small and a large store.  A series' forecast is its mean over
the last eight weeks plus how its family sells on that weekday, averaged over
all stores: a single series has only eight such days, too few to tell a weekday's
effect from chance.  Even so the effect is shrunk by how much of it chance explains, so where
weekdays don't matter the forecast is the mean.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.operators.marts import as_units, unit_total

WINDOW_DAYS = 56  # eight of each weekday
HORIZON_DAYS = 16


def scaled(units: Column) -> Column:
    return F.log1p(F.greatest(units, F.lit(0.0)))


def daily_units(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Units per store, family and day with sales rows; unknown items and dates are left out."""
    known = sales.where(F.col("date").isNotNull()).join(items.select("item_nbr", "family"), "item_nbr")
    return known.groupBy("store_nbr", "family", "date").agg(as_units(F.coalesce(unit_total(), F.lit(0.0))).alias("units"))


def forecast_units(daily: DataFrame, start: dt.date, days: int = HORIZON_DAYS) -> DataFrame:
    """``baseline_units`` and ``forecast_units`` for ``days`` days from ``start`` on, learnt from earlier days only.

    One row per series with a sales row before ``start`` and day.  Days without
    sales count as 0; the baseline is the series' mean alone.
    """
    known = daily.where(F.col("date") < F.lit(start))
    recent = F.col("date") >= F.date_sub(F.lit(start), WINDOW_DAYS)
    per_weekday = [F.coalesce(F.sum(F.when(recent & (F.weekday("date") == d), scaled(F.col("units")))), F.lit(0.0)) for d in range(7)]
    series = known.groupBy("store_nbr", "family").agg(F.array(*per_weekday).alias("sums"))
    mean = F.aggregate("sums", F.lit(0.0), lambda a, x: a + x) / F.lit(float(WINDOW_DAYS))
    means = series.select("store_nbr", "family", mean.alias("mean"), F.posexplode("sums").alias("weekday", "sum"))
    apart = F.col("sum") * F.lit(7.0 / WINDOW_DAYS) - F.col("mean")
    effects = means.groupBy("family", "weekday").agg(F.avg(apart).alias("effect"), (F.var_pop(apart) / F.count(F.lit(1))).alias("chance"))
    kept = F.greatest(F.lit(0.0), 1 - F.try_divide("chance", F.col("effect") ** 2))
    effects = effects.select("family", "weekday", (F.col("effect") * F.coalesce(kept, F.lit(0.0))).alias("effect"))
    coming = F.explode(F.sequence(F.lit(start), F.date_add(F.lit(start), days - 1)))
    rows = series.select("store_nbr", "family", mean.alias("mean"), coming.alias("date")).withColumn("weekday", F.weekday("date"))
    return rows.join(effects, ["family", "weekday"]).select(
        "store_nbr", "family", "date", F.expm1("mean").alias("baseline_units"),
        F.expm1(F.greatest(F.col("mean") + F.col("effect"), F.lit(0.0))).alias("forecast_units"))


def proven_forecast(daily: DataFrame, last_day: dt.date, days: int = HORIZON_DAYS) -> DataFrame:
    """The forecast for the last ``days`` known days, made without them, beside what was sold."""
    made = forecast_units(daily, last_day - dt.timedelta(days=days - 1), days)
    return made.join(daily, ["store_nbr", "family", "date"], "left").select(
        "store_nbr", "family", "date", F.coalesce("units", F.lit(0.0)).alias("actual_units"), "baseline_units", "forecast_units")
