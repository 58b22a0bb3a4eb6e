"""Profiling of lake tables: counts, NULLs, schemas, averages, ranges, yearly spread, previews.

``tables`` maps a lake table name to its DataFrame.  Every statistic of a
table is computed in one aggregation (one scan per table), and results of
several tables are stacked with ``unionByName``.  Schemas come from the
DataFrames themselves, so any table can be profiled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions.dates import parse_mixed_date
from martlake.functions.numbers import percent_decimal, round_half_away
from martlake.session import materialize

IDS_PER_TASK = 2_000_000  # that one task counts the distinct ones of, about


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, with the total over all tables and the number of tables."""
    counts = _stack([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
                     for t, df in tables.items()])
    everything = Window.partitionBy()
    return counts.select("table_name", "row_count",
                         F.sum("row_count").over(everything).cast("bigint").alias("total_rows"),
                         F.count(F.lit(1)).over(everything).cast("bigint").alias("table_count"))


def _null_counts(name: str, df: DataFrame) -> DataFrame:
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[(F.count(F.lit(1)) - F.count(F.col(f"`{c}`"))).alias(f"n{i}") for i, c in enumerate(cols)])
    stacked = F.stack(F.lit(len(cols)), *[x for i, c in enumerate(cols) for x in (F.lit(c), F.col(f"n{i}"))])
    return wide.select(F.lit(name).alias("table_name"), "_rows",
                       stacked.alias("column_name", "null_count"))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count and share (percent, 2 places; 0 for an empty table) of every column.

    Empty text is not NULL.
    """
    parts = _stack([_null_counts(t, df) for t, df in tables.items()])
    pct = F.coalesce(round_half_away(F.try_divide(F.col("null_count") * F.lit(100.0), F.col("_rows")), 2),
                     F.lit(0.0))
    return parts.select("table_name", "column_name", F.col("null_count").cast("bigint"), pct.alias("null_pct"))


def schema_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """A data dictionary: position, type and column count of every column, with its NULL count."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for t, df in tables.items():
        cols = df.columns
        for pos, c in enumerate(cols, start=1):
            rows.append((t, c, pos, df.schema[c].dataType.simpleString(), len(cols)))
    dictionary = spark.createDataFrame(
        rows, "table_name string, column_name string, position bigint, data_type string, column_count bigint")
    nulls = null_profile(tables).select("table_name", "column_name", "null_count")
    return dictionary.join(nulls, ["table_name", "column_name"], "left").orderBy("table_name", "position")


def column_averages(train: DataFrame, transactions: DataFrame, oil: DataFrame) -> DataFrame:
    """Mean units per sales row, mean transactions per store-day row and mean oil price (NULLs skipped)."""
    units = train.agg(F.avg("unit_sales").alias("avg_unit_sales"))
    tx = transactions.agg(F.avg("transactions").alias("avg_transactions"))
    price = oil.agg(F.avg("dcoilwtico").alias("avg_oil_price"))
    return units.select("avg_unit_sales", tx.scalar().alias("avg_transactions"), price.scalar().alias("avg_oil_price"))


def date_ranges(tables: dict[str, DataFrame], date_col: str = "date") -> DataFrame:
    """First and last non-NULL date of each dated table."""
    return _stack([df.agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"))
                   .select(F.lit(t).alias("table_name"), "min_date", "max_date") for t, df in tables.items()])


def distinct_counts(stores: DataFrame, items: DataFrame) -> DataFrame:
    """Exact numbers of distinct cities, states and product families, compared as stored."""
    families = items.agg(F.count_distinct("family").cast("bigint")).scalar()
    return stores.agg(F.count_distinct("city").cast("bigint").alias("n_cities"),
                      F.count_distinct("state").cast("bigint").alias("n_states")).select(
        "n_cities", "n_states", families.alias("n_families"))


def extreme_values(train: DataFrame, oil: DataFrame) -> DataFrame:
    """The largest single sale and the lowest and highest oil price."""
    lo = oil.agg(F.min("dcoilwtico")).scalar()
    hi = oil.agg(F.max("dcoilwtico")).scalar()
    return train.agg(F.max("unit_sales").alias("max_unit_sales")).select(
        "max_unit_sales", lo.alias("min_oil_price"), hi.alias("max_oil_price"))


def yearly_distribution(train: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows per calendar year (NULL year for unparseable dates) and each year's exact share."""
    per_year = train.groupBy(F.year(date_col).cast("bigint").alias("year")).agg(
        F.count(F.lit(1)).alias("row_count"))
    # One row per year: the global window sees a handful of rows.
    total = F.sum("row_count").over(Window.partitionBy())
    return (per_year.select("year", "row_count", percent_decimal(F.col("row_count"), total).alias("pct"))
            .orderBy(F.asc_nulls_last("year")))


def table_preview(tables: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """Up to ``n`` rows of each table, values as text in column order (dates as yyyy-MM-dd)."""
    return _stack([df.limit(n).select(
        F.lit(t).alias("table_name"),
        F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns]).alias("row_values"))
        for t, df in tables.items()])


def sales_quality_audit(raw_sales: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Count the raw sales table's defects before loading.

    One row: stored rows, rows with an unparseable date, NULL units, returns
    (negative units), rows naming unknown items or stores, re-sent copies
    (rows minus distinct ids) and rows without a promotion flag.  Unknown
    keys are found on per-key row counts, so a very popular item or store is
    one aggregated row in the anti-join, not a skewed join partition.  Ids are dealt
    out before the distinct ones are counted, to as many tasks as their number
    needs, so no task holds more than its share of them, however large the files.
    """
    pairs = raw_sales.groupBy("item_nbr", "store_nbr").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(parse_mixed_date("date").isNull()).alias("bad_dates"),
        F.count_if(F.col("unit_sales").isNull()).alias("null_units"),
        F.count_if(F.col("unit_sales") < 0).alias("negative_units"),
        F.count_if(F.col("onpromotion").isNull()).alias("unrecorded_promotion"))
    known = (pairs.join(items.select("item_nbr", F.lit(True).alias("item")).distinct(), "item_nbr", "left")
             .join(stores.select("store_nbr", F.lit(True).alias("store")).distinct(), "store_nbr", "left"))

    def total(count) -> Column:
        return F.coalesce(F.sum(count), F.lit(0)).cast("bigint")

    tasks = math.ceil(raw_sales.count() / IDS_PER_TASK) or 1
    distinct_ids = raw_sales.select("id").repartition(tasks, "id").distinct().agg(F.count(F.lit(1))).scalar()
    return known.agg(
        *(total(c).alias(c) for c in ("total_rows", "bad_dates", "null_units", "negative_units")),
        total(F.when(F.col("item").isNull(), F.col("total_rows"))).alias("unknown_items"),
        total(F.when(F.col("store").isNull(), F.col("total_rows"))).alias("unknown_stores"),
        total("unrecorded_promotion").alias("unrecorded_promotion")).select(
        "total_rows", "bad_dates", "null_units", "negative_units", "unknown_items", "unknown_stores",
        (F.col("total_rows") - distinct_ids).cast("bigint").alias("repeated_rows"), "unrecorded_promotion")


def column_figures(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, year of ``date`` and column, from one aggregation per table.

    ``rows`` and ``filled`` count all and non-NULL values, ``total`` sums numbers,
    ``low`` and ``high`` are the least and greatest value as text.
    """
    parts = []
    for name, df in tables.items():
        year = F.year("date") if "date" in df.columns else F.lit(None).cast("int")
        columns = []
        for position, field in enumerate(df.schema.fields, start=1):
            c = F.col(f"`{field.name}`")
            number = isinstance(field.dataType, T.NumericType)
            columns.append(F.struct(
                F.lit(position).cast("bigint").alias("position"), F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"), F.count(c).alias("filled"),
                (F.sum(c.cast("double")) if number else F.lit(None).cast("double")).alias("total"),
                F.min(c).cast("string").alias("low"), F.max(c).cast("string").alias("high")))
        grouped = df.groupBy(year.alias("year")).agg(F.count(F.lit(1)).alias("rows"), F.array(*columns).alias("c"))
        parts.append(grouped.select(F.lit(name).alias("table_name"), "year", "rows", F.inline("c")))
    return materialize(_stack(parts), "figures")


def lake_profile(tables: dict[str, DataFrame], preview_rows: int = 10) -> DataFrame:
    """All table-level profile figures in one long table: section, table, column, metric, value (text).

    Every table is read once for its figures, and a few rows more for its preview.
    """
    figures = column_figures(tables)

    def long(df: DataFrame, section: str, metrics: list[str], column: str = "column_name") -> DataFrame:
        stacked = F.stack(F.lit(len(metrics)), *[x for m in metrics for x in (F.lit(m), F.col(m).cast("string"))])
        named = F.col(column) if column in df.columns else F.lit(None)
        return df.select(F.lit(section).alias("section"), "table_name", named.cast("string").alias("column_name"),
                         stacked.alias("metric", "value"))

    everything = Window.partitionBy()  # a handful of rows: one per table or year
    per_table = figures.where("position = 1").groupBy("table_name").agg(F.sum("rows").alias("row_count")).select(
        "table_name", "row_count", F.sum("row_count").over(everything).alias("total_rows"),
        F.count(F.lit(1)).over(everything).alias("table_count"))
    per_column = figures.groupBy("table_name", "column_name", "position", "data_type").agg(
        F.sum("rows").alias("rows"), F.sum("filled").alias("filled"), F.sum("total").alias("total"),
        F.min("low").alias("min_date"), F.max("high").alias("max_date"))
    nulls = F.col("rows") - F.col("filled")
    pct = F.coalesce(round_half_away(F.try_divide(nulls * F.lit(100.0), F.col("rows")), 2), F.lit(0.0))
    averaged = F.col("column_name").isin("unit_sales", "transactions", "dcoilwtico")
    yearly = figures.where("position = 1 and table_name = 'train'").select(
        "table_name", "year", F.col("rows").alias("row_count"),
        percent_decimal(F.col("rows"), F.sum("rows").over(everything)).alias("pct"))
    previews = table_preview(tables, preview_rows).select("table_name", F.to_json("row_values").alias("row"))
    return _stack([
        long(per_table, "row_counts", ["row_count", "total_rows", "table_count"]),
        long(per_column.withColumns({"null_count": nulls, "null_pct": pct}), "nulls", ["null_count", "null_pct"]),
        long(per_column, "schema", ["position", "data_type"]),
        long(per_column.where(averaged).withColumn("average", F.try_divide("total", "filled")), "averages", ["average"]),
        long(per_column.where("data_type = 'date'"), "date_ranges", ["min_date", "max_date"]),
        long(yearly, "yearly", ["row_count", "pct"], "year"),
        long(previews, "previews", ["row"]),
    ])
