"""Typical and extreme units per item, from sketches that each delivery continues.

A sketch keeps about ``SKETCH_SIZE`` values per item however many sales there were, and sketches of
parts merge into one of the whole.  So stored sales are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.sources import store

SKETCHES, TAKEN = "unit_sketches", "taken_in"
SKETCH_SIZE = 1600  # ranks are then off by 0.2% of an item's rows in 99 of 100 cases, and an item with fewer rows is exact


def take_in(spark: SparkSession, root: str, sales: DataFrame, name: str) -> None:
    """Continue the stored sketches with more sales.  ``name`` tells the delivery: taken in once, it is not taken in again."""
    new = sales.where("unit_sales is not null").groupBy("item_nbr").agg(F.kll_sketch_agg_double("unit_sales", SKETCH_SIZE).alias("sketch"))

    def continued(seen: int) -> dict[str, tuple[list[str], tuple[str, ...]]]:
        sketches, taken, before = new, spark.createDataFrame([(name,)], "name string"), ()
        if seen:
            now = store.current_versions(spark, root, seen)
            if store.read_table(spark, root, TAKEN, versions=now).where(F.col("name") == name).count():
                return {}
            before = now[TAKEN].segments
            known = store.read_table(spark, root, SKETCHES, versions=now)
            sketches = known.unionByName(new).groupBy("item_nbr").agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
        written = store.write_segments(root, store.new_commit_id(), {SKETCHES: sketches, TAKEN: taken})
        written[TAKEN] = ([*before, *written[TAKEN][0]], ())
        return written

    store.update(spark, root, continued)


def unit_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Rows, median and 99th percentile of the units of every item taken in so far."""
    return store.read_table(spark, root, SKETCHES).select(
        "item_nbr", F.kll_sketch_get_n_double("sketch").alias("n_rows"), F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_units"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.99)).alias("p99_units"))
