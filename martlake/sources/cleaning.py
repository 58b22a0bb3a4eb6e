"""A clean sales fact, with unusable sales set aside together with their reasons."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.dates import parse_mixed_date
from martlake.schemas import LAKE_SCHEMAS, RAW_SCHEMAS
from martlake.session import materialize
from martlake.sources import store
from martlake.sources.lake import PARTITION_COLUMNS, with_partition_columns

CLEAN, QUARANTINE = "clean_sales", "quarantined_sales"
RANGE_ROWS = 1_000_000  # rows in a range of ids, about: a task can sort so many in memory
DEALT = 200  # partitions to which Spark deals rows straight away; for more, a task first gathers all its rows and may have to spill them


def flag_sales(raw: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Every row with the parsed date as ``day`` and all ``reasons`` against it."""
    known_items = items.select("item_nbr", F.lit(True).alias("_item")).distinct()
    known_stores = stores.select("store_nbr", F.lit(True).alias("_store")).distinct()
    flagged = raw.withColumn("day", parse_mixed_date("date")).join(known_items, "item_nbr", "left").join(known_stores, "store_nbr", "left")
    reasons = {"date": "day", "units": "unit_sales", "item": "_item", "store": "_store"}
    found = F.array_compact(F.array(*(F.when(F.col(c).isNull(), F.lit(f"{'unknown' if c[0] == '_' else 'no valid'} {why}"))
                                      for why, c in reasons.items())))
    return flagged.select(*raw.columns, "day", found.alias("reasons"))


def id_ranges(raw: DataFrame) -> int:
    """How many ranges of ids to deal the rows out to."""
    return max(1, math.ceil(raw.count() / RANGE_ROWS))


def in_ranges(rows: DataFrame, ranges: int) -> DataFrame:
    """Rows dealt out to about so many ranges of ids; to very many in two steps, so that no task gathers more than a coarse range."""
    if ranges <= 2 * DEALT:
        return rows.repartitionByRange(min(ranges, DEALT), "id")
    # Counting the rows in between keeps Spark from taking both steps for one.
    return rows.repartitionByRange(DEALT, "id").observe("dealt", F.count("*")).repartitionByRange(ranges, "id")


def each_once(rows: DataFrame, rejected: Column, ranges: int | None = None) -> DataFrame:
    """One row per id, a rejected one if there is any; rows without an id are no copies and all stay.

    So the rejected sales are the same whether all rows are looked at or only the rejected ones.
    Rows move once, to ranges of ids.  Ids follow arrival, so a range holds few months.
    Give the number of ``ranges`` for many rows: Spark would choose it by bytes moved, and rows
    take so much more room while they are sorted that tasks would have to spill them.
    """
    others = [c for c in rows.columns if c != "id"]
    known = rows.where("id is not null")
    copies = (in_ranges(known, ranges) if ranges else known.repartitionByRange("id")).groupBy("id")
    one = copies.agg(F.max(F.struct(rejected.alias("_rejected"), *others)).alias("_sale"))
    return one.select("id", *(F.col("_sale")[c].alias(c) for c in others)).unionByName(rows.where("id is null"))


def check_sales(raw: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Each sale once (rows of equal id are copies, rows without an id are not), with the parsed date as ``day`` and all ``reasons`` against it."""
    return each_once(flag_sales(raw, items, stores), F.size("reasons") > 0, id_ranges(raw)).select(*raw.columns, "day", "reasons")


def clean_parts(checked: DataFrame) -> dict[str, DataFrame]:
    """Checked sales as rows of the clean fact and of the quarantine."""
    usable = F.size("reasons") == 0
    clean = checked.where(usable).select("id", F.col("day").alias("date"), "store_nbr", "item_nbr", "unit_sales", "onpromotion")
    return {CLEAN: with_partition_columns(clean).hint("rebalance", *PARTITION_COLUMNS), QUARANTINE: checked.where(~usable).drop("day")}


def clean_load(spark: SparkSession, root: str, raw: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Write the clean fact (by year and month) and the quarantine, replacing both in one commit; returns the clean fact.

    The clean fact is written from the ranges of ids in which copies meet, without moving the rows again.
    """
    flagged = flag_sales(raw, items, stores)
    rejected = F.size("reasons") > 0
    narrow = flagged.select("id", F.col("day").alias("date"), "store_nbr", "item_nbr", "unit_sales", "onpromotion", rejected.alias("rejected"))
    clean = each_once(narrow, F.col("rejected"), id_ranges(raw)).where("not rejected").drop("rejected")
    held = each_once(flagged.where(rejected), F.lit(True)).select(*raw.columns, "reasons")
    return clean_sales(spark, root, store.publish(spark, root, {CLEAN: with_partition_columns(clean), QUARANTINE: held}, {CLEAN: PARTITION_COLUMNS}))


def clean_sales(spark: SparkSession, root: str, versions: dict[str, store.TableVersion] | None = None) -> DataFrame:
    return store.read_table(spark, root, CLEAN, LAKE_SCHEMAS["train"], versions=versions)


def add_clean_sales(spark: SparkSession, root: str, raw: DataFrame, items: DataFrame, stores: DataFrame, name: str) -> None:
    """Add sales to the clean fact and the quarantine, but for copies of what either holds already, however old.

    ``name`` tells this set of sales from others: added once, it is not added again.
    Stored ids are read only within the range of the new ones, which Parquet's statistics narrow to few files, as ids follow arrival.
    """
    checked = materialize(check_sales(raw.select(*RAW_SCHEMAS["store_item_sales"].fieldNames()), items, stores), "checked-sales")
    low, high = checked.agg(F.min("id"), F.max("id")).first()

    def added(seen: int) -> dict[str, tuple[list[str], tuple[str, ...]]]:
        if store.commit_log(spark, root).where(F.col("commit_id") == name).count():
            return {}
        now = store.current_versions(spark, root, seen)
        fresh = checked
        for table in (CLEAN, QUARANTINE):
            ids = store.read_table(spark, root, table, RAW_SCHEMAS["store_item_sales"], versions=now) if table == QUARANTINE else clean_sales(spark, root, now)
            fresh = fresh.join(ids.where(F.col("id").between(low, high)).select("id"), "id", "left_anti")
        new = store.write_segments(root, store.new_commit_id(), clean_parts(fresh.select(checked.columns)), {CLEAN: PARTITION_COLUMNS})
        return {table: ([*now[table].segments, *segments], parts) for table, (segments, parts) in new.items()}

    store.update(spark, root, added, commit_id=name)
