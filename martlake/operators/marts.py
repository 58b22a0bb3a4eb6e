"""The eight business marts and the sales intermediates they share.

Every mart takes a *sales* DataFrame with some of the columns ``store_nbr``,
``item_nbr``, ``date``, ``year`` and ``unit_sales``.  It may be the lake's
``train`` (one row per stored sale) or a pre-aggregate of it at a coarser grain
whose ``unit_sales`` holds partial sums: every mart only sums units, so both
give the same answer.  The publishing job uses that to scan the fact twice
instead of eight times.

Each mart first reduces the fact to the keys it joins on (partial aggregation
happens before any shuffle), then joins the small dimensions, so the heavy
part of the plan is a map-side aggregate whatever the dimension sizes.
Rankings use unrounded values; only outputs are rounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions.numbers import round_half_away
from martlake.operators.ordering import running_total_desc
from martlake.session import materialize
from martlake.sources.lake import parse_transferred

# Labels of the two Pareto groups.
PARETO_CORE = "Top 80% (Core Revenue)"
PARETO_TAIL = "Bottom 20% (Dead Stock / Long Tail)"

# Labels of the geographic cube: placeholders for a rolled-up state or city, and the levels.
ALL_STATES = "Grand Total"
ALL_CITIES = "All Cities"
CITY_LEVEL, STATE_LEVEL, NATIONAL_LEVEL = "City Level", "State Level", "National Level"

MONTHS = list(range(1, 13))

# Units mostly carry three decimals (weighed goods to the gram).  Their whole milli-units
# are summed in 64-bit integers, and what is left of each value beside them as a double.
# Without further decimals nothing is left: totals then do not depend on the order of
# addition (partitioning, pre-aggregation), ties in rankings are real ties, and an exact
# half rounds the same way every run.  Totals are doubles in milli-units, which hold whole
# numbers exactly and so can be summed on, and are turned back into units for output.
UNIT_SCALE = 1000
WHOLE_UP_TO = 1e9  # units; larger values and NaN are summed as doubles alone


def unit_total(col: str = "unit_sales"):
    """The sum of a units column in milli-units, as a double; NULL if every value is."""
    value = F.col(col)
    fits = F.abs(value) < F.lit(WHOLE_UP_TO)
    whole = F.when(fits, F.rint(value * F.lit(float(UNIT_SCALE))).cast("long")).when(value.isNotNull(), F.lit(0).cast("long"))
    rest = F.when(fits, value - whole / F.lit(float(UNIT_SCALE))).otherwise(value)
    return F.sum(whole).cast("double") + F.sum(rest) * F.lit(float(UNIT_SCALE))


def as_units(milli):
    """A milli-unit total back in units, as a double."""
    return (F.col(milli) if isinstance(milli, str) else milli) / F.lit(float(UNIT_SCALE))


def _d(col: str):
    return as_units(col)


def _sales_year(sales: DataFrame):
    return F.col("year").cast("bigint") if "year" in sales.columns else F.year("date").cast("bigint")


# ---------------------------------------------------------------- shared grains

def store_day_grain(train: DataFrame) -> DataFrame:
    """Units and row counts per store and parsed date, the NULL date included as a group."""
    return train.groupBy("store_nbr", "date").agg(
        as_units(unit_total()).alias("unit_sales"), F.count(F.lit(1)).alias("row_count"))


def store_item_year_grain(train: DataFrame) -> DataFrame:
    """Units per store, item and calendar year (NULL year for unparseable dates)."""
    return train.groupBy("store_nbr", "item_nbr", _sales_year(train).alias("year")).agg(
        as_units(unit_total()).alias("unit_sales"))


def store_day_sales(train: DataFrame) -> DataFrame:
    """Total units per store and day: the shared intermediate of the day-level marts.

    One row per store and parsed date with sales rows; ``total_units`` is NULL
    when every unit value is NULL, ``row_count`` counts rows (NULL units too).
    Rows with an unparseable date are left out; unknown stores and items stay.
    """
    return (store_day_grain(train.where(F.col("date").isNotNull()))
            .select("store_nbr", "date", F.col("unit_sales").alias("total_units"), "row_count"))


# ---------------------------------------------------------------- Q1

def item_totals(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Milli-units and family per catalog item with sales."""
    return (sales.groupBy("item_nbr").agg(unit_total().alias("total_sales"))
            .join(items.select("item_nbr", "family"), "item_nbr"))


def pareto_analysis(sales: DataFrame, items: DataFrame, threshold: float = 0.80) -> DataFrame:
    """Split items into the core that makes ``threshold`` of all units and the long tail.

    Per catalog item with sales: ``total_sales`` (unrounded units, returns
    included), ``cumulative_pct`` = 100 x (units of items selling at least as
    much) / (all units), so tied items share one value, and ``pareto_group``.
    The item whose running share crosses the threshold belongs to the tail.
    An item whose units are all NULL sorts last with the full running total.
    The running sum is computed per value range (no single-task window).  The
    totals, one row per catalog item, are written once, so the sales are read once.
    """
    totals = materialize(item_totals(sales, items), "item-totals")
    ranked = running_total_desc(totals, "total_sales")
    running = F.coalesce(F.col("running"), F.col("grand")).cast("double")
    grand = F.col("grand").cast("double")
    share = F.try_divide(running, grand)
    return (ranked.select(
        "item_nbr", "family", _d("total_sales").alias("total_sales"),
        round_half_away(F.try_divide(running * F.lit(100.0), grand), 2).alias("cumulative_pct"),
        F.when(share <= F.lit(threshold), F.lit(PARETO_CORE)).otherwise(F.lit(PARETO_TAIL)).alias("pareto_group"))
        .orderBy(F.desc_nulls_last("total_sales"), "item_nbr"))


def pareto_concentration_by_family(q1: DataFrame) -> DataFrame:
    """Per family of the Pareto mart: items, items in the chain-wide core, and the core share."""
    from martlake.operators.insights import concentration_columns
    grouped = q1.groupBy("family").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.count_if(F.col("pareto_group").startswith("Top")).alias("core_items"))
    return grouped.select("family", *concentration_columns()).orderBy("family")


# ---------------------------------------------------------------- Q2

def perishable_growth_all_years(sales: DataFrame, items: DataFrame, stores: DataFrame,
                                max_year: int | None = None) -> DataFrame:
    """Year-over-year growth of perishable units for every store and year.

    ``previous`` is the store's latest *earlier year with perishable rows*,
    which need not be the year before.  Only rows with a non-NULL previous are
    kept.  ``growth_pct`` is NULL when the previous total is 0.  With
    ``max_year`` later years are not read (the lag only looks backwards).
    """
    year = _sales_year(sales)
    s = sales.where(year.isNotNull()).withColumn("sales_year", year)
    if max_year is not None:
        s = s.where(F.col("sales_year") <= F.lit(max_year))
    perishable = items.where(F.col("perishable") == 1).select("item_nbr")
    # Reduce to one row per store, item and year before meeting the catalog.
    per_item = s.groupBy("store_nbr", "item_nbr", "sales_year").agg(unit_total().alias("u"))
    per_year = (per_item.join(perishable, "item_nbr", "left_semi")
                .groupBy("store_nbr", "sales_year").agg(F.sum("u").alias("s")))
    by_store = Window.partitionBy("store_nbr").orderBy("sales_year")
    grown = (per_year.join(stores.select("store_nbr", "city"), "store_nbr")
             .withColumn("prev", F.lag("s").over(by_store))
             .where(F.col("prev").isNotNull()))
    # Both totals are in milli-units, so the scale cancels in the ratio.
    change = F.try_divide(F.lit(100.0) * (F.col("s") - F.col("prev")).cast("double"),
                          F.col("prev").cast("double"))
    return grown.select(
        "store_nbr", "city", "sales_year",
        round_half_away(_d("s"), 0).alias("current_sales"),
        round_half_away(_d("prev"), 0).alias("previous_sales"),
        round_half_away(change, 2).alias("growth_pct"),
        F.col("s").alias("_s"))


def perishable_growth(sales: DataFrame, items: DataFrame, stores: DataFrame,
                      year: int = 2016, n: int = 20) -> DataFrame:
    """Growth of perishable units for the ``n`` stores with the most such units in ``year``.

    Stores are picked by sales (not by growth), ties by the smaller store
    number; the store number is then dropped, so a city may repeat.
    """
    rows = perishable_growth_all_years(sales, items, stores, max_year=year)
    return (rows.where(F.col("sales_year") == F.lit(year))
            .orderBy(F.desc_nulls_last("_s"), "store_nbr")
            .limit(n)
            .select("city", "sales_year", "current_sales", "previous_sales", "growth_pct"))


# ---------------------------------------------------------------- Q3

def top_products_city(sales: DataFrame, items: DataFrame, stores: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling families per city, keeping ties (competition rank)."""
    per_store_item = sales.groupBy("store_nbr", "item_nbr").agg(unit_total().alias("u"))
    totals = (per_store_item
              .join(items.select("item_nbr", "family"), "item_nbr")
              .join(stores.select("store_nbr", "city"), "store_nbr")
              .groupBy("city", "family").agg(F.sum("u").alias("total")))
    in_city = Window.partitionBy("city").orderBy(F.desc("total"))
    return (totals.withColumn("rank_in_city", F.rank().over(in_city).cast("bigint"))
            .where(F.col("rank_in_city") <= F.lit(k))
            .select("city", "family", round_half_away(_d("total"), 2).alias("total_sold"), "rank_in_city")
            .orderBy("city", "rank_in_city", "family"))


# ---------------------------------------------------------------- Q4

def basket_size_analysis(sales: DataFrame, transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Units per customer transaction by city, ranked from the largest basket.

    Units are summed per store and day *before* the join, so a day's
    transaction count is not repeated per item.  A store-day missing on
    either side drops out of both sums; a repeated transactions row joins
    twice.  The rank is a dense rank of the unrounded ratio.
    """
    days = (sales.where(F.col("date").isNotNull())
            .groupBy("store_nbr", "date").agg(unit_total().alias("day_units")))
    tx = transactions.where(F.col("date").isNotNull()).select("store_nbr", "date", "transactions")
    per_city = (days.join(tx, ["store_nbr", "date"])
                .join(stores.select("store_nbr", "city"), "store_nbr")
                .groupBy("city").agg(F.sum("day_units").alias("total_items_sold"),
                                     F.sum("transactions").cast("bigint").alias("total_transactions")))
    ratio = F.try_divide(_d("total_items_sold"), F.col("total_transactions").cast("double"))
    # One row per city: the global window sees a bounded, already aggregated table.
    by_ratio = Window.orderBy(F.desc_nulls_last("_ratio"))
    return (per_city.withColumn("_ratio", ratio)
            .withColumn("city_rank", F.dense_rank().over(by_ratio).cast("bigint"))
            .select("city", _d("total_items_sold").alias("total_items_sold"), "total_transactions",
                    round_half_away("_ratio", 2).alias("avg_basket_size"), "city_rank")
            .orderBy("city_rank", "city"))


# ---------------------------------------------------------------- Q5

def holiday_rows(holidays: DataFrame) -> DataFrame:
    transferred = F.col("transferred")
    if not isinstance(holidays.schema["transferred"].dataType, T.BooleanType):
        transferred = parse_transferred("transferred")
    return holidays.where((F.col("type") == "Holiday") & (transferred == F.lit(False)))


def holiday_impact(sales: DataFrame, stores: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per city, the best city-day of units on a local holiday against the best on a national one.

    Only ``Holiday`` rows that were not transferred count.  A national holiday
    counts for every city, a local one where its name equals the city exactly,
    a regional one never.  Both values are maxima (the ``_avg`` names are
    kept for the report).  Cities without a local value are left out; the
    winner is Local only when strictly greater.  The fact is first cut to
    holiday dates, so only those days are aggregated.
    """
    hol = holiday_rows(holidays)
    national = hol.where(F.col("locale") == "National").select("date").distinct().withColumn("_nat", F.lit(True))
    local = (hol.where(F.col("locale") == "Local")
             .select(F.col("locale_name").alias("city"), "date").distinct().withColumn("_loc", F.lit(True)))
    holiday_dates = national.select("date").unionByName(local.select("date")).distinct()
    city_days = (sales.join(holiday_dates, "date", "left_semi")
                 .groupBy("store_nbr", "date").agg(unit_total().alias("u"))
                 .join(stores.select("store_nbr", "city"), "store_nbr")
                 .groupBy("city", "date").agg(F.sum("u").alias("units")))
    flagged = (city_days.join(national, "date", "left")
               .join(local, ["city", "date"], "left"))
    per_city = (flagged.groupBy("city").agg(
        F.max(F.when(F.col("_nat"), F.col("units"))).alias("nat"),
        F.max(F.when(F.col("_loc"), F.col("units"))).alias("loc"))
        .where(F.col("loc").isNotNull()))
    by_local = Window.orderBy(F.desc("loc"))
    return (per_city.select(
        "city",
        round_half_away(_d("nat"), 2).alias("national_holiday_avg"),
        round_half_away(_d("loc"), 2).alias("local_holiday_avg"),
        F.when(F.col("loc") > F.col("nat"), F.lit("Local")).otherwise(F.lit("National")).alias("winner_type"),
        F.rank().over(by_local).cast("bigint").alias("local_holiday_rank"))
        .orderBy("local_holiday_rank", "city"))


# ---------------------------------------------------------------- Q6

def geo_cube(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Units for every grouping set of the full cube over state and city.

    (state, city) and (city) rows are both 'City Level', so each city appears
    twice; (state) is 'State Level' and () 'National Level'.  The cube runs
    over per-store totals, never over fact rows.  The national row exists even
    when nothing joins (with a NULL total).
    """
    per_store = (sales.groupBy("store_nbr").agg(unit_total().alias("u"))
                 .join(stores.select("store_nbr", "state", "city"), "store_nbr"))
    cube = (per_store.cube("state", "city")
            .agg(F.sum("u").alias("t"), F.grouping_id().alias("g"))
            .where(F.col("g") != 3))
    national = per_store.agg(F.sum("u").alias("t")).select(
        F.lit(None).cast("string").alias("state"), F.lit(None).cast("string").alias("city"), "t",
        F.lit(3).cast(cube.schema["g"].dataType).alias("g"))
    g = F.col("g")
    return (cube.unionByName(national).select(
        F.when((g == 2) | (g == 3), F.lit(ALL_STATES)).otherwise(F.col("state")).alias("state"),
        F.when((g == 1) | (g == 3), F.lit(ALL_CITIES)).otherwise(F.col("city")).alias("city"),
        round_half_away(_d("t"), 2).alias("total_sales"),
        F.when(g == 3, F.lit(NATIONAL_LEVEL)).when(g == 1, F.lit(STATE_LEVEL))
         .otherwise(F.lit(CITY_LEVEL)).alias("aggregation_level"))
        .orderBy(F.desc_nulls_last("total_sales"), "state", "city"))


# ---------------------------------------------------------------- Q7

def sales_monthly_pivot(sales: DataFrame) -> DataFrame:
    """Year x month cross-table of units; a month without rows is NULL, never 0.

    Unparseable dates form a NULL-year row whose cells are all NULL.  The
    twelve pivot values are given, so no extra job discovers them.
    """
    monthly = (sales.groupBy(F.year("date").cast("bigint").alias("year"), F.month("date").alias("month"))
               .agg(unit_total().alias("unit_sales")))
    pivot = monthly.groupBy("year").pivot("month", MONTHS).agg(F.sum("unit_sales"))
    return (pivot.select("year", *[round_half_away(as_units(F.col(f"`{m}`")), 2).alias(str(m))
                                   for m in MONTHS])
            .orderBy(F.asc_nulls_last("year")))


# ---------------------------------------------------------------- Q8

def oil_sales(sales: DataFrame, oil: DataFrame) -> DataFrame:
    """Monthly units beside the month's mean oil price (NULL prices skipped, nothing filled)."""
    monthly = (sales.where(F.col("date").isNotNull())
               .groupBy(F.trunc("date", "month").alias("month"))
               .agg(as_units(unit_total()).alias("total_sales")))
    price = (oil.where(F.col("date").isNotNull())
             .groupBy(F.trunc("date", "month").alias("month"))
             .agg(F.avg("dcoilwtico").alias("avg_oil_price")))
    return monthly.join(price, "month").select("month", "total_sales", "avg_oil_price").orderBy("month")


# ---------------------------------------------------------------- city days and promotions

def city_day_sales(sales: DataFrame, transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Units and transactions per city and day, from which basket sizes and holiday sales follow.

    ``total_units`` are all units sold.  ``basket_units`` and ``transactions``
    cover only store-days with transactions; a repeated transactions row counts
    again in both, as in the basket mart.
    """
    days = (sales.where(F.col("date").isNotNull()).groupBy("store_nbr", "date").agg(unit_total().alias("u"))
            .join(stores.select("store_nbr", "city"), "store_nbr"))
    tickets = (transactions.where(F.col("date").isNotNull()).groupBy("store_nbr", "date")
               .agg(F.count(F.lit(1)).alias("times"), F.sum("transactions").alias("tickets")))
    return (days.join(tickets, ["store_nbr", "date"], "left").groupBy("city", "date").agg(
        as_units(F.sum("u")).alias("total_units"), as_units(F.sum(F.col("u") * F.col("times"))).alias("basket_units"),
        F.sum("tickets").cast("bigint").alias("transactions")))


def promotion_lift(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Per item sold both ways, how much more a sales row holds on promotion than without, in percent.

    Rows without a recorded promotion flag or without units are left out; NULL
    when regular rows sell 0 on average.
    """
    flag = F.lower("onpromotion")
    kinds = sales.where(F.col("unit_sales").isNotNull()).select(
        "item_nbr", F.when(flag == "true", F.col("unit_sales")).alias("promo"), F.when(flag == "false", F.col("unit_sales")).alias("regular"))
    per_item = kinds.groupBy("item_nbr").agg(
        F.count("promo").alias("promo_rows"), F.count("regular").alias("regular_rows"),
        as_units(unit_total("promo")).alias("_promo"), as_units(unit_total("regular")).alias("_regular"))
    means = (per_item.where("promo_rows > 0 and regular_rows > 0").join(items.select("item_nbr", "family"), "item_nbr")
             .select("item_nbr", "family", "promo_rows", "regular_rows", (F.col("_promo") / F.col("promo_rows")).alias("promo_mean_units"),
                     (F.col("_regular") / F.col("regular_rows")).alias("regular_mean_units")))
    more = F.col("promo_mean_units") - F.col("regular_mean_units")
    return means.withColumn("lift_pct", F.try_divide(F.lit(100.0) * more, F.col("regular_mean_units")))


# ---------------------------------------------------------------- assortment

def approx_items_per_store_month(train: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct items sold per store and month (HyperLogLog++ sketches).

    Sketches merge map-side, so a store holding a large share of the rows
    costs one small sketch per task, not a set of its items.  With
    ``rsd=0.01`` an estimate stays well within 5% of the exact count, and
    small counts are near exact.
    """
    return (train.where(F.col("date").isNotNull())
            .groupBy("store_nbr", F.trunc("date", "month").alias("month"))
            .agg(F.approx_count_distinct("item_nbr", rsd).cast("bigint").alias("approx_items")))
