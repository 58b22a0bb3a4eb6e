"""Report-level analytics over the published marts: KPIs, drill-downs and slices.

Each function takes a mart DataFrame (as published) and returns a small
DataFrame; widget choices of the reporting tool become parameters, with
``None`` standing for "all".  Marts are small, so global windows here only
ever see an aggregated or limited result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.operators.marts import CITY_LEVEL, MONTHS, NATIONAL_LEVEL, STATE_LEVEL

# Concentration thresholds of the Pareto core share, in percent.
EXTREME_BELOW, FLAT_ABOVE = 20.0, 40.0
SHAPE_EXTREME, SHAPE_FLAT, SHAPE_TYPICAL = "extreme concentration", "flatter than typical", "typical"

# Strength labels of the oil-price correlation.
STRONG_POSITIVE, STRONG_NEGATIVE, WEAK = "strong positive", "strong negative", "weak"


def _eq_filter(df: DataFrame, column: str, value) -> DataFrame:
    return df if value is None else df.where(F.col(column) == F.lit(value))


def _numbered(df: DataFrame, order: list[Column], n: int | None) -> DataFrame:
    """Sort, keep the first ``n`` and number them from 1 (``n=None`` keeps all rows)."""
    kept = df.orderBy(*order)
    if n is not None:
        kept = kept.limit(n)
    return kept.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """How many marts (names starting with ``q``) and samples (``sample_``) gold holds, and all their rows."""
    return inventory.agg(
        F.count_if(F.col("table_name").startswith("q")).cast("bigint").alias("mart_tables"),
        F.count_if(F.col("table_name").startswith("sample_")).cast("bigint").alias("sample_tables"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("total_rows"))


def concentration_columns() -> list[Column]:
    """``total_items``, ``core_items``, ``core_pct`` (0 without items) and the shape label."""
    pct = F.coalesce(F.try_divide(F.col("core_items") * F.lit(100.0), F.col("total_items")), F.lit(0.0))
    return [
        F.col("total_items").cast("bigint").alias("total_items"),
        F.col("core_items").cast("bigint").alias("core_items"),
        pct.alias("core_pct"),
        F.when(pct < F.lit(EXTREME_BELOW), F.lit(SHAPE_EXTREME))
         .when(pct > F.lit(FLAT_ABOVE), F.lit(SHAPE_FLAT))
         .otherwise(F.lit(SHAPE_TYPICAL)).alias("shape"),
    ]


def pareto_concentration(q1: DataFrame, family: str | None = None) -> DataFrame:
    """Items, core items and core share of the Pareto mart, overall or for one family."""
    counts = _eq_filter(q1, "family", family).agg(
        F.count(F.lit(1)).alias("total_items"),
        F.count_if(F.col("pareto_group").startswith("Top")).alias("core_items"))
    return counts.select(*concentration_columns())


def pareto_curve(q1: DataFrame, family: str | None = None, n: int = 500) -> DataFrame:
    """The top ``n`` items (after the family filter) numbered from 1; shares stay chain-wide."""
    order = [F.desc_nulls_last("total_sales"), F.asc("item_nbr")]
    return _numbered(_eq_filter(q1, "family", family), order, n).select(
        "position", "item_nbr", "family", "total_sales", "cumulative_pct", "pareto_group")


def growth_kpis(q2: DataFrame) -> DataFrame:
    """Mean growth over rows with a growth value, and the fastest-growing row's city and rate.

    Ties on growth go to the larger current sales, then the first city.
    """
    rows = q2.where(F.col("growth_pct").isNotNull())
    key = F.struct(-F.col("growth_pct"), F.coalesce(-F.col("current_sales"), F.lit(float("inf"))), F.col("city"))
    best = F.min_by(F.struct("city", "growth_pct"), key)
    return rows.agg(F.avg("growth_pct").alias("avg_growth"), best.alias("b")).select(
        "avg_growth", F.col("b.city").alias("best_city"), F.col("b.growth_pct").alias("best_growth"))


def growth_leaders(q2: DataFrame, city: str | None = None, n: int = 10) -> DataFrame:
    """The perishables mart for one city or all, top ``n`` rows by growth (NULLs last)."""
    order = [F.desc_nulls_last("growth_pct"), F.desc_nulls_last("current_sales"), F.asc("city")]
    return _numbered(_eq_filter(q2, "city", city), order, n).select(
        "position", "city", "sales_year", "current_sales", "previous_sales", "growth_pct")


def family_weights(q3: DataFrame, city: str | None = None) -> DataFrame:
    """Units per family over the top-families mart for one city or all (word-cloud weights)."""
    return (_eq_filter(q3, "city", city).groupBy("family")
            .agg(F.sum("total_sold").alias("weight")).orderBy(F.desc("weight"), "family"))


def basket_top_cities(q4: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` cities by basket rank (ties by name; a tie may be cut)."""
    return q4.orderBy("city_rank", "city").limit(n)


def holiday_winners(q5: DataFrame, winner: str | None = None) -> DataFrame:
    """Holiday-impact cities with a given winner, plus the value range of both measures."""
    kept = _eq_filter(q5, "winner_type", winner)
    everywhere = Window.partitionBy()
    return kept.select(
        "*",
        F.least(F.min("national_holiday_avg").over(everywhere),
                F.min("local_holiday_avg").over(everywhere)).alias("min_value"),
        F.greatest(F.max("national_holiday_avg").over(everywhere),
                   F.max("local_holiday_avg").over(everywhere)).alias("max_value"))


def geo_drilldown(q6: DataFrame, level: str = "state", state: str | None = None, n: int | None = None) -> DataFrame:
    """The national total, the states by sales, or one state's cities (never a city twice)."""
    if level == "national":
        rows = q6.where(F.col("aggregation_level") == NATIONAL_LEVEL)
    elif level == "state":
        rows = q6.where(F.col("aggregation_level") == STATE_LEVEL)
    elif level == "city":
        rows = q6.where((F.col("aggregation_level") == CITY_LEVEL) & (F.col("state") == F.lit(state)))
    else:
        raise ValueError(f"unknown level {level!r}; use 'national', 'state' or 'city'")
    order = [F.desc_nulls_last("total_sales"), F.asc("state"), F.asc("city")]
    return _numbered(rows, order, n).select("position", "state", "city", "total_sales", "aggregation_level")


def seasonality_profile(q7: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Each month's mean of the cross-table cells over the chosen years, skipping NULL cells."""
    rows = q7.where(F.col("year").isNotNull())
    if years is not None:
        rows = rows.where(F.col("year").isin(list(years)))
    cells = rows.unpivot("year", [str(m) for m in MONTHS], "month", "units")
    means = cells.groupBy(F.col("month").cast("bigint").alias("month")).agg(F.avg("units").alias("avg_units"))
    months = q7.sparkSession.range(1, 13).select(F.col("id").alias("month"))
    return months.join(means, "month", "left").select("month", "avg_units").orderBy("month")


def pearson(y: str, x: str) -> Column:
    """Pearson r over rows where both are non-NULL; NULL with < 2 pairs or no variance."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def oil_correlation(q8: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """Correlation of monthly units with the mean oil price, with a strength label."""
    both = F.col("total_sales").isNotNull() & F.col("avg_oil_price").isNotNull()
    out = q8.agg(F.count_if(both).cast("bigint").alias("pairs"),
                 pearson("total_sales", "avg_oil_price").alias("correlation"))
    r = F.col("correlation")
    return out.select("pairs", "correlation",
                      F.when(r > F.lit(cutoff), F.lit(STRONG_POSITIVE))
                      .when(r < F.lit(-cutoff), F.lit(STRONG_NEGATIVE))
                      .otherwise(F.lit(WEAK)).alias("strength"))


def filter_options(q1: DataFrame, q2: DataFrame, q3: DataFrame, q6: DataFrame, q7: DataFrame) -> DataFrame:
    """The sorted distinct choices of each report filter: families, cities, states and years."""
    def opts(df: DataFrame, name: str, col: Column, numeric: bool = False) -> DataFrame:
        return (df.where(col.isNotNull())
                .select(F.lit(name).alias("filter"), col.cast("string").alias("value"),
                        (col.cast("bigint") if numeric else F.lit(None).cast("bigint")).alias("_num"))
                .distinct())
    states = q6.where(F.col("aggregation_level") == STATE_LEVEL)
    parts = [opts(q1, "family", F.col("family")), opts(q2, "growth_city", F.col("city")),
             opts(q3, "top_city", F.col("city")), opts(states, "state", F.col("state")),
             opts(q7, "year", F.col("year"), numeric=True)]
    allopts = parts[0]
    for p in parts[1:]:
        allopts = allopts.unionByName(p)
    per_filter = Window.partitionBy("filter").orderBy("_num", "value")
    return (allopts.withColumn("position", F.row_number().over(per_filter).cast("bigint"))
            .select("filter", "value", "position").orderBy("filter", "position"))


def _formatted(col: str, kind: str) -> Column:
    c = F.col(col)
    if kind == "month":
        return F.date_format(c, "yyyy-MM")
    if kind == "thousands":
        return F.format_number(c, 0)
    if kind == "thousands2":
        return F.format_number(c, 2)
    if kind == "currency":
        return F.when(c.isNotNull(), F.concat(F.lit("$"), F.regexp_replace(F.format_number(c, 2), ",", "")))
    raise ValueError(f"unknown format {kind!r}")


def heading(column: str) -> str:
    """A column's name as a report heading: ``total_sold`` becomes ``Total sold``."""
    return column.replace("_", " ").strip().capitalize()


def report_view(df: DataFrame, where: Column | None = None, formats: dict[str, str] | None = None,
                labels: dict[str, str] | None = None) -> DataFrame:
    """Slice a mart for a report: filter, format values, then relabel columns.

    ``formats`` maps a column to ``month`` (``yyyy-MM``), ``thousands``
    (grouped, no decimals), ``thousands2`` or ``currency`` (``$`` and two
    decimals).  Columns get headings made from their names, unless ``labels``
    gives another.  Labels and formats of absent columns are ignored.
    """
    if where is not None:
        df = df.where(where)
    formats = {c: k for c, k in (formats or {}).items() if c in df.columns}
    if formats:
        df = df.withColumns({c: _formatted(c, k) for c, k in formats.items()})
    return df.withColumnsRenamed({c: (labels or {}).get(c, heading(c)) for c in df.columns})


def sample_table_choices(inventory: DataFrame) -> DataFrame:
    """The published sample tables in name order, with their shape: what a page of raw data offers."""
    samples = inventory.where(F.col("table_name").startswith("sample_"))
    return samples.select(F.row_number().over(Window.orderBy("table_name")).cast("bigint").alias("position"),  # a few rows
                          "table_name", "row_count", "col_count")


def filter_values(df: DataFrame, column: str, where: Column | None = None) -> DataFrame:
    """Sorted distinct non-NULL values of one column (one filter's choices)."""
    if where is not None:
        df = df.where(where)
    return df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column)

