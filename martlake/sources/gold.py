"""The gold layer: published marts, raw samples, an inventory and the feedback log.

Gold is a table store (``martlake.sources.store``): publishing writes every
table as a new version and switches them together, leaving tables it does
not publish (the feedback log) untouched.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import marts
from martlake.schemas import DATED_TABLES, LAKE_TABLES
from martlake.sources import compaction, store
from martlake.sources.lake import PARTITION_COLUMNS, fixed_sample, lake_table, lake_tables

SAMPLED_TABLES = ("train", "items", "stores", "transactions", "oil", "holidays_events")
INVENTORY = "gold_inventory"

# The order in which a report shows each mart (stored files need not keep it): column, direction.
SERVING_ORDER = {
    "q1_pareto_analysis": [("total_sales", "desc"), ("item_nbr", "asc")],
    "q2_perishable_growth": [("current_sales", "desc"), ("city", "asc")],
    "q3_top_products_city": [("city", "asc"), ("rank_in_city", "asc"), ("family", "asc")],
    "q4_basket_size_analysis": [("city_rank", "asc"), ("city", "asc")],
    "q5_holiday_impact": [("local_holiday_rank", "asc"), ("city", "asc")],
    "q6_geo_cube": [("total_sales", "desc"), ("state", "asc"), ("city", "asc")],
    "q7_sales_monthly_pivot": [("year", "asc")],
    "q8_oil_sales": [("month", "asc")],
    INVENTORY: [("table_name", "asc")],
}
INVENTORY_PREFIXES = ("q", "sample_")


def sales_grains(train: DataFrame) -> dict[str, DataFrame]:
    """Units per store, item and year (for the item marts) and per store and day (for the day marts).

    Both only hold sums, so the grains of several sets of sales rows add up to
    the grains of all of them.
    """
    return {"item_grain": marts.store_item_year_grain(train), "day_grain": marts.store_day_grain(train).drop("row_count")}


def build_marts(grains: dict[str, DataFrame], tables: dict[str, DataFrame], growth_year: int = 2016,
                growth_stores: int = 20) -> dict[str, DataFrame]:
    """The eight marts from written sales grains and the lake's small tables."""
    item_grain, day_grain, items, stores = grains["item_grain"], grains["day_grain"], tables["items"], tables["stores"]
    return {
        "q1_pareto_analysis": marts.pareto_analysis(item_grain, items),
        "q2_perishable_growth": marts.perishable_growth(item_grain, items, stores, growth_year, growth_stores),
        "q3_top_products_city": marts.top_products_city(item_grain, items, stores),
        "q4_basket_size_analysis": marts.basket_size_analysis(day_grain, tables["transactions"], stores),
        "q5_holiday_impact": marts.holiday_impact(day_grain, stores, tables["holidays_events"]),
        "q6_geo_cube": marts.geo_cube(day_grain, stores),
        "q7_sales_monthly_pivot": marts.sales_monthly_pivot(day_grain),
        "q8_oil_sales": marts.oil_sales(day_grain, tables["oil"]),
    }


def build_samples(tables: dict[str, DataFrame], n: int = 300, seed: int = 42) -> dict[str, DataFrame]:
    """``min(n, rows)`` random rows of each lake table, as ``sample_<table>``."""
    return {f"sample_{t}": fixed_sample(tables[t], n, seed + i, len(PARTITION_COLUMNS) if t in DATED_TABLES else 0)
            for i, t in enumerate(SAMPLED_TABLES)}


def gold_inventory(tables: dict[str, DataFrame], prefixes=INVENTORY_PREFIXES) -> DataFrame:
    """``(table_name, row_count, col_count)`` of every table whose name starts with a prefix."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("bigint").alias("col_count"))
             for name, df in tables.items() if name.startswith(tuple(prefixes)) and name != INVENTORY]
    return reduce(lambda a, b: a.unionByName(b), parts)


def read_gold(spark: SparkSession, gold_dir: str, names=None) -> dict[str, DataFrame]:
    versions = store.current_versions(spark, gold_dir)
    names = names or sorted(versions)
    return {n: store.read_table(spark, gold_dir, n, versions=versions) for n in names}


def gold_publish(spark: SparkSession, gold_dir: str, tables: dict[str, DataFrame]) -> dict[str, store.TableVersion]:
    """Publish tables to gold, replacing their earlier versions in one switch."""
    return store.publish(spark, gold_dir, tables)


# Beside the published tables, gold keeps the grains that its marts were made from and the
# number of the lake's commit that these cover, as a store of its own that no report lists.
GRAINS = "_grains"
COVERED = "covered_commit"

# The units that each mart reports, to compare builds by.
MART_UNITS = {
    "q1_pareto_analysis": ["total_sales"], "q2_perishable_growth": ["current_sales"], "q3_top_products_city": ["total_sold"],
    "q4_basket_size_analysis": ["total_items_sold"], "q5_holiday_impact": ["local_holiday_avg"], "q6_geo_cube": ["total_sales"],
    "q7_sales_monthly_pivot": [str(m) for m in marts.MONTHS], "q8_oil_sales": ["total_sales"],
}


# The grain and the lake tables that each mart is computed from.
MART_INPUTS = {
    "q1_pareto_analysis": ("item_grain", "items"), "q2_perishable_growth": ("item_grain", "items", "stores"),
    "q3_top_products_city": ("item_grain", "items", "stores"), "q4_basket_size_analysis": ("day_grain", "transactions", "stores"),
    "q5_holiday_impact": ("day_grain", "stores", "holidays_events"), "q6_geo_cube": ("day_grain", "stores"),
    "q7_sales_monthly_pivot": ("day_grain",), "q8_oil_sales": ("day_grain", "oil"),
}


def mart_totals(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``table_name``, ``row_count`` and ``units_total`` of each mart, as one row per frame."""
    out = {}
    for name, columns in MART_UNITS.items():
        units = sum((F.coalesce(F.col(f"`{c}`"), F.lit(0.0)) for c in columns), F.lit(0.0))
        totals = tables[name].agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(units), F.lit(0.0)).alias("units_total"))
        out[name] = totals.select(F.lit(name).alias("table_name"), "row_count", "units_total")
    return out


def publish_with_inventory(spark: SparkSession, gold_dir: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Publish tables and an inventory that counts them, in one commit; returns the inventory.

    Inventory rows of other tables stay as they were.
    """
    commit_id = store.new_commit_id()
    written = store.write_segments(gold_dir, commit_id, tables)
    stored = {name: spark.read.schema(tables[name].schema).parquet(*segments) for name, (segments, _) in written.items()}
    inventory = gold_inventory(stored)
    try:
        before = store.read_table(spark, gold_dir, INVENTORY)
        inventory = inventory.unionByName(before.where(~F.col("table_name").isin(*tables)))
    except store.TableNotFoundError:
        pass
    written |= store.write_segments(gold_dir, commit_id, {INVENTORY: inventory})
    store.commit(spark, gold_dir, written, commit_id)
    return spark.read.parquet(*written[INVENTORY][0])


def gold_build(spark: SparkSession, lake_dir: str, gold_dir: str, sample_rows: int = 300, seed: int = 42,
               growth_year: int = 2016) -> DataFrame:
    """Build the marts and samples from the lake, publish them with their inventory.

    The inventory is counted from the written tables before the switch, so it
    describes what gold holds, and both become visible in one commit.  The sales
    are read twice for the marts, once for each grain.  Returns the inventory.
    """
    versions = store.current_versions(spark, lake_dir)
    tables = lake_tables(spark, lake_dir, versions=versions)
    state, commit_id = f"{gold_dir.rstrip('/')}/{GRAINS}", store.new_commit_id()
    covered = spark.createDataFrame([(versions["train"].number,)], "number bigint")
    written = store.write_segments(state, commit_id, {**sales_grains(tables["train"]), COVERED: covered})
    grains = {name: spark.read.parquet(*written[name][0]) for name in ("item_grain", "day_grain")}
    inventory = publish_with_inventory(
        spark, gold_dir, {**build_marts(grains, tables, growth_year), **build_samples(tables, sample_rows, seed)})
    store.commit(spark, state, written, commit_id)
    return inventory


def small_tables(spark: SparkSession, lake_dir: str, versions: dict[str, store.TableVersion] | None = None) -> dict[str, DataFrame]:
    """The lake's tables but for the sales, whose folders need not even be listed when grains stand for them."""
    versions = versions or store.current_versions(spark, lake_dir)
    return {t: lake_table(spark, lake_dir, t, versions=versions) for t in LAKE_TABLES if t != "train"}


def gold_refresh(spark: SparkSession, lake_dir: str, gold_dir: str, growth_year: int = 2016) -> DataFrame:
    """Bring the marts up to date with sales appended to the lake since gold was built or refreshed.

    Only the new segments of the sales fact are read.  Their grains are added
    to the stored ones, and the marts whose input months they touch are made
    anew from these: the growth mart depends on months up to its year, the others
    on every month.  What the grains cover is recorded last, so a refresh that
    stops midway is simply run again, and merging the lake's files changes nothing for it.  Without new sales nothing is published; after
    a rebuild of the lake, build gold anew (``ValueError``).

    One row per mart: ``table_name``, ``republished``, ``row_count`` and ``units_total``.
    """
    state = f"{gold_dir.rstrip('/')}/{GRAINS}"
    seen = store.last_commit(spark, state)
    known = store.current_versions(spark, state, seen)
    covered = store.read_table(spark, state, COVERED, versions=known).first()[0]
    versions = store.current_versions(spark, lake_dir)
    fresh = store.appended_since(spark, lake_dir, "train", covered)
    if fresh is None:
        raise ValueError("the lake's sales were replaced since gold was built: build gold anew")
    changed: list[str] = []
    if fresh:
        tables = small_tables(spark, lake_dir, versions)
        delivered = lake_table(spark, lake_dir, "train", versions={
            "train": replace(versions["train"], segments=tuple(fresh))})
        commit_id = store.new_commit_id()
        added = store.write_segments(state, commit_id, sales_grains(delivered))
        grains = {name: spark.read.parquet(*known[name].segments, *segments) for name, (segments, _) in added.items()}
        first = spark.read.parquet(*added["day_grain"][0]).agg(F.min(F.year("date"))).first()[0]
        rebuilt = build_marts(grains, tables, growth_year)
        if first is None or first > growth_year:
            del rebuilt["q2_perishable_growth"]
        changed = list(rebuilt)
        publish_with_inventory(spark, gold_dir, rebuilt)
        now = spark.createDataFrame([(versions["train"].number,)], "number bigint")
        mark = store.write_segments(state, commit_id, {COVERED: now})

        def covering(at: int) -> dict[str, tuple[list[str], tuple]]:
            # The grains may have been merged meanwhile; if another refresh was faster, this one would count its sales twice.
            current = store.current_versions(spark, state, at)
            if current[COVERED] != known[COVERED]:
                raise store.CommitConflictError(f"{gold_dir} was refreshed by another job")
            return {name: ([*current[name].segments, *segments], parts) for name, (segments, parts) in added.items()} | mark

        store.update(spark, state, covering)
    totals = mart_totals(read_gold(spark, gold_dir, list(MART_UNITS)))
    parts = [df.select("table_name", F.lit(name in changed).alias("republished"), "row_count", "units_total") for name, df in totals.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def gold_compact(spark: SparkSession, lake_dir: str, gold_dir: str, target_bytes: int = compaction.TARGET_BYTES, growth_year: int = 2016) -> DataFrame:
    """Merge the small files of the grains that refreshes left, then compute every mart anew from the merged ones.

    One row per mart: ``table_name``, ``row_count``, ``units_total``, and how many files computing it reads before and after.
    The published marts don't change, and refreshes that end meanwhile are kept.
    """
    state, tables = f"{gold_dir.rstrip('/')}/{GRAINS}", small_tables(spark, lake_dir)
    small = {name: len(df.inputFiles()) for name, df in tables.items()}
    merged = {name: compaction.merge_files(spark, state, name, target_bytes).first() for name in ("item_grain", "day_grain")}
    grains = {name: store.read_table(spark, state, name) for name in merged}
    parts = []
    for name, df in mart_totals(build_marts(grains, tables, growth_year)).items():
        grain, *others = MART_INPUTS[name]
        more = sum(small[t] for t in others)
        parts.append(df.withColumns({"files_before": F.lit(merged[grain].files_before + more), "files_after": F.lit(merged[grain].files_after + more)}))
    return reduce(lambda a, b: a.unionByName(b), parts)


def gold_catalog(spark: SparkSession, gold_dir: str, preview_rows: int = 5) -> DataFrame:
    """Every stored gold table: name, row count, column count and a JSON preview of a few rows."""
    parts = []
    for name, df in read_gold(spark, gold_dir).items():
        count = df.agg(F.count(F.lit(1))).scalar()
        preview = df.limit(preview_rows).agg(
            F.to_json(F.collect_list(F.struct(*[F.col(f"`{c}`") for c in df.columns])),
                      {"ignoreNullFields": "false"}).alias("preview"))
        parts.append(preview.select(F.lit(name).alias("table_name"), count.cast("bigint").alias("row_count"),
                                    F.lit(len(df.columns)).cast("bigint").alias("col_count"),
                                    F.coalesce("preview", F.lit("[]")).alias("preview")))
    return reduce(lambda a, b: a.unionByName(b), parts).orderBy("table_name")


def load_mart(spark: SparkSession, gold_dir: str, name: str, cache: bool = False) -> DataFrame:
    """A published table in its report order; ``cache`` keeps it in memory for repeated slicing.

    After a new publish, load again: a cached frame keeps showing the version
    it was loaded from.
    """
    df = store.read_table(spark, gold_dir, name)
    if name in SERVING_ORDER:
        df = df.orderBy(*[F.desc_nulls_last(c) if d == "desc" else F.asc_nulls_last(c)
                          for c, d in SERVING_ORDER[name]])
    return df.cache() if cache else df


def gold_query(spark: SparkSession, gold_dir: str, sql: str, params: dict | None = None) -> DataFrame:
    """Run a parameterized SQL query over the current gold tables, registered as views.

    Parameters are bound by name (``:name``), never pasted into the text;
    a table can be chosen with ``IDENTIFIER(:table)``.
    """
    for name, df in read_gold(spark, gold_dir).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=params or {})
