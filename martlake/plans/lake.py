"""Ready-to-run jobs for loading, profiling, publishing, auditing, feedback and streams.

Each job takes a SparkSession and the folder of raw inputs.  Jobs that write
(a lake, gold, a feedback log, stream state) do so in a new folder below the
session's shared checkpoint folder (``spark.checkpoint.dir``) and return what
they read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import audit, feedback, forecast, insights, marts, profiling, quantiles
from martlake.schemas import DATED_TABLES, LAKE_TABLES
from martlake.session import materialize, scratch_dir
from martlake.sources import cleaning, gold, lake, store
from martlake.sources.raw import read_raw
from martlake.streaming import sales as streams

SAMPLE_FRACTION = 0.01
SEED = 42


# ------------------------------------------------------------- loading

def dimension_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.dimension_load(spark, source_dir, scratch_dir(spark, "lake"))


def date_normalize_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.date_normalize(read_raw(spark, source_dir, "store_transactions"))


def partitioned_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    train = lake.lake_frames(spark, source_dir, ("train",))["train"]
    return lake.partitioned_load(spark, train, scratch_dir(spark, "lake"))


def bernoulli_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.bernoulli_sample(read_raw(spark, source_dir, "store_item_sales"), SAMPLE_FRACTION, SEED)


def lake_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.lake_build(spark, source_dir, scratch_dir(spark, "lake"))


def lake_build_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.lake_build(spark, source_dir, scratch_dir(spark, "sample-lake"), sample_fraction=SAMPLE_FRACTION,
                           seed=SEED)


def lake_table_read_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One table of an existing lake; only that table is loaded into it first."""
    lake_dir = scratch_dir(spark, "lake")
    lake.write_lake(spark, lake_dir, lake.lake_frames(spark, source_dir, ("oil",)))
    return lake.lake_table(spark, lake_dir, "oil")


def fixed_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    train = lake.lake_frames(spark, source_dir, ("train",))["train"]
    return lake.fixed_sample(train, 300, SEED)


def lake_verify_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake.lake_verify(lake.lake_frames(spark, source_dir, ("train",))["train"])


def sales_clean_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each usable sale once; unusable ones go to a quarantine table with their reasons."""
    raw, items, stores = (read_raw(spark, source_dir, t) for t in ("store_item_sales", "item_catalog", "store_list"))
    return cleaning.clean_load(spark, scratch_dir(spark, "clean"), raw, items, stores)


def lake_compact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append each delivery to the lake on its own, then merge the small files that this left."""
    lake_dir, deliveries = scratch_dir(spark, "lake"), read_raw(spark, source_dir, "sales_deliveries")
    lake.write_lake(spark, lake_dir, lake.lake_frames(spark, source_dir, ("train",)))
    for (number,) in deliveries.select("batch_nbr").distinct().orderBy("batch_nbr").collect():  # one row per delivery
        lake.append_sales(spark, lake_dir, deliveries.where(F.col("batch_nbr") == number))
    return lake.compact_sales(spark, lake_dir)


def lake_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed between the lake with its first delivery and the lake with every delivery but that one."""
    lake_dir, first = scratch_dir(spark, "lake"), None
    lake.write_lake(spark, lake_dir, lake.lake_frames(spark, source_dir, ("train",)))
    deliveries = read_raw(spark, source_dir, "sales_deliveries")
    before = store.last_commit(spark, lake_dir)
    for (number,) in deliveries.select("batch_nbr").distinct().orderBy("batch_nbr").collect():  # one row per delivery
        segment = lake.append_sales(spark, lake_dir, deliveries.where(F.col("batch_nbr") == number))
        if first is None:
            first, before = segment, store.last_commit(spark, lake_dir)
            lake.withdraw_sales(spark, lake_dir, first)
    return lake.sales_changes(spark, lake_dir, before, store.last_commit(spark, lake_dir))


def lake_restore_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries replaced the sales fact instead of being added to it; the version before that is made current again."""
    lake_dir = scratch_dir(spark, "lake")
    lake.write_lake(spark, lake_dir, lake.lake_frames(spark, source_dir))
    sound = store.last_commit(spark, lake_dir)
    deliveries = read_raw(spark, source_dir, "sales_deliveries")
    lake.write_lake(spark, lake_dir, {"train": lake.shape_lake_table("train", deliveries)})
    replaced = lake.lake_restore(spark, lake_dir, sound).select("table_name", "rows_before")
    return lake.lake_row_counts(spark, lake_dir).join(replaced, "table_name", "left").select(
        "table_name", F.coalesce("rows_before", "row_count").alias("rows_before"), "row_count")


def unit_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimates over the first sales, then continued with each delivery."""
    root, deliveries = scratch_dir(spark, "quantiles"), read_raw(spark, source_dir, "sales_deliveries")
    quantiles.take_in(spark, root, read_raw(spark, source_dir, "store_item_sales"), "first sales")
    for (number,) in deliveries.select("batch_nbr").distinct().orderBy("batch_nbr").collect():  # one row per delivery
        quantiles.take_in(spark, root, deliveries.where(F.col("batch_nbr") == number), f"delivery {number}")
    return quantiles.unit_quantiles(spark, root)


# ------------------------------------------------------------- profiling

def _tables(spark: SparkSession, source_dir: str, names=LAKE_TABLES) -> dict[str, DataFrame]:
    return lake.lake_frames(spark, source_dir, names)


def row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.row_counts(_tables(spark, source_dir))


def null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.null_profile(_tables(spark, source_dir))


def schema_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.schema_profile(_tables(spark, source_dir))


def column_averages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir, ("train", "transactions", "oil"))
    return profiling.column_averages(t["train"], t["transactions"], t["oil"])


def date_ranges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.date_ranges(_tables(spark, source_dir, DATED_TABLES))


def distinct_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir, ("stores", "items"))
    return profiling.distinct_counts(t["stores"], t["items"])


def extreme_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir, ("train", "oil"))
    return profiling.extreme_values(t["train"], t["oil"])


def yearly_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.yearly_distribution(_tables(spark, source_dir, ("train",))["train"])


def table_preview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.table_preview(_tables(spark, source_dir))


def sales_quality_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.sales_quality_audit(read_raw(spark, source_dir, "store_item_sales"),
                                         read_raw(spark, source_dir, "item_catalog"),
                                         read_raw(spark, source_dir, "store_list"))


def parquet_volume_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake_dir = scratch_dir(spark, "lake")
    lake.lake_build(spark, source_dir, lake_dir)
    return audit.parquet_volume(spark, lake_dir)


def lake_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full profile of a freshly built lake, plus its file counts and data volume."""
    lake_dir = scratch_dir(spark, "lake")
    lake.lake_build(spark, source_dir, lake_dir)
    tables = lake.lake_tables(spark, lake_dir)
    files = audit.lake_file_listing(spark, lake_dir, "*.parquet")
    by_type = audit.file_type_counts(files).select(
        F.lit("files").alias("section"), F.lit(None).cast("string").alias("table_name"),
        F.col("ext").alias("column_name"), F.lit("file_count").alias("metric"),
        F.col("file_count").cast("string").alias("value"))
    volume = audit.parquet_volume(spark, lake_dir).select(
        F.lit("volume").alias("section"), F.lit(None).cast("string").alias("table_name"),
        F.lit(None).cast("string").alias("column_name"), F.lit("total_bytes").alias("metric"),
        F.concat_ws(" / ", F.col("total_bytes").cast("string"), "size_label").alias("value"))
    return profiling.lake_profile(tables).unionByName(by_type).unionByName(volume)


# ------------------------------------------------------------- file audits

def file_type_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.file_type_counts(read_raw(spark, source_dir, "lake_files"))


def file_manifest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.file_manifest(read_raw(spark, source_dir, "lake_files"))


def path_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.path_audit(read_raw(spark, source_dir, "lake_files"))


def lake_path_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Path audit of what a fresh lake's commit log stores: a path there must be relative, or a copied lake breaks."""
    lake_dir = scratch_dir(spark, "lake")
    lake.lake_build(spark, source_dir, lake_dir)
    return audit.path_audit(audit.stored_paths(spark, lake_dir))


# ------------------------------------------------------------- gold

def _built_gold(spark: SparkSession, source_dir: str, sample_fraction: float | None = None):
    lake_dir, gold_dir = scratch_dir(spark, "lake"), scratch_dir(spark, "gold")
    lake.lake_build(spark, source_dir, lake_dir, sample_fraction=sample_fraction, seed=SEED)
    inventory = gold.gold_build(spark, lake_dir, gold_dir, seed=SEED)
    return gold_dir, inventory


def gold_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built_gold(spark, source_dir)[1]


def gold_build_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built_gold(spark, source_dir, SAMPLE_FRACTION)[1]


def gold_build_incremental_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold over the first sales, then brought up to date with the later deliveries."""
    lake_dir, gold_dir = scratch_dir(spark, "lake"), scratch_dir(spark, "gold")
    lake.lake_build(spark, source_dir, lake_dir)
    gold.gold_build(spark, lake_dir, gold_dir, seed=SEED)
    lake.append_sales(spark, lake_dir, read_raw(spark, source_dir, "sales_deliveries"))
    return gold.gold_refresh(spark, lake_dir, gold_dir)


def gold_compact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh gold after each delivery on its own, then merge the pieces that this left."""
    lake_dir, gold_dir = scratch_dir(spark, "lake"), scratch_dir(spark, "gold")
    lake.lake_build(spark, source_dir, lake_dir)
    gold.gold_build(spark, lake_dir, gold_dir, seed=SEED)
    deliveries = read_raw(spark, source_dir, "sales_deliveries")
    for (number,) in deliveries.select("batch_nbr").distinct().orderBy("batch_nbr").collect():  # one row per delivery
        lake.append_sales(spark, lake_dir, deliveries.where(F.col("batch_nbr") == number))
        gold.gold_refresh(spark, lake_dir, gold_dir)
    return gold.gold_compact(spark, lake_dir, gold_dir)


def store_day_sales_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """City-day units and transactions, published as a table and read back."""
    t, root = _tables(spark, source_dir, ("train", "transactions", "stores")), scratch_dir(spark, "gold")
    store.publish(spark, root, {"city_day_sales": marts.city_day_sales(t["train"], t["transactions"], t["stores"])})
    return store.read_table(spark, root, "city_day_sales")


def demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the forecast for the days after the last sale; returns the one for the last known days, to prove it by."""
    t, root = _tables(spark, source_dir, ("train", "items")), scratch_dir(spark, "gold")
    daily = materialize(forecast.daily_units(t["train"], t["items"]), "daily-units")
    last = daily.agg(F.max("date")).first()[0]
    if last is None:  # no sales to learn from
        last = dt.date.min + dt.timedelta(days=100)
    store.publish(spark, root, {"demand_forecast": forecast.forecast_units(daily, last + dt.timedelta(days=1))})
    return forecast.proven_forecast(daily, last)


def sample_table_choices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.sample_table_choices(gold_build_job(spark, source_dir))


def inventory_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.inventory_summary(gold_build_job(spark, source_dir))


def gold_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold after a build, with the dashboard's feedback log loaded as its ``feedback`` table."""
    gold_dir, _ = _built_gold(spark, source_dir)
    feedback.import_log(spark, gold_dir, read_raw(spark, source_dir, "feedback_log"))
    return gold.gold_catalog(spark, gold_dir)


# The report query: best family per city, with the table and the cut bound as parameters.
CITY_LEADERS_SQL = ("SELECT city, family, total_sold, rank_in_city FROM IDENTIFIER(:mart) "
                    "WHERE rank_in_city <= :max_rank ORDER BY city, rank_in_city, family")


def gold_query_job(spark: SparkSession, source_dir: str) -> DataFrame:
    gold_dir, _ = _built_gold(spark, source_dir)
    return gold.gold_query(spark, gold_dir, CITY_LEADERS_SQL, {"mart": "q3_top_products_city", "max_rank": 1})


# ------------------------------------------------------------- feedback

def feedback_recent_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return feedback.feedback_recent(read_raw(spark, source_dir, "feedback_log"))


def feedback_resequence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_dir(spark, "feedback")
    feedback.import_log(spark, root, read_raw(spark, source_dir, "feedback_log"))
    return feedback.replace_log(spark, root, feedback.feedback_resequence)


# ------------------------------------------------------------- streams

def sales_stream_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the sales files into a partitioned fact, attach it as the lake's train, read it back."""
    lake_dir = scratch_dir(spark, "lake")
    table_dir, state = f"{lake_dir}/train/streamed", scratch_dir(spark, "stream-state")
    streams.ingest_sales(streams.sales_stream(spark, source_dir), table_dir, state)
    streams.attach_to_lake(spark, table_dir, lake_dir)
    return lake.lake_table(spark, lake_dir, "train")


def stream_store_day_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out_dir, state = scratch_dir(spark, "stream-store-day"), scratch_dir(spark, "stream-state")
    streams.stream_store_day_totals(streams.sales_stream(spark, source_dir), out_dir, state)
    return streams.read_store_day_totals(spark, out_dir)


def stream_monthly_units_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out_dir, state = scratch_dir(spark, "stream-month"), scratch_dir(spark, "stream-state")
    streams.stream_monthly_units(streams.sales_stream(spark, source_dir), out_dir, state)
    return streams.read_monthly_units(spark, out_dir)


def stream_month_revisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the deliveries and report how each one changed the months' totals."""
    out_dir, state = scratch_dir(spark, "stream-revisions"), scratch_dir(spark, "stream-state")
    streams.stream_delivered_units(streams.sales_stream(spark, source_dir, "sales_deliveries"), out_dir, state)
    return streams.read_month_revisions(spark, out_dir, _tables(spark, source_dir, ("train",))["train"])


def sales_stream_clean_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean load of the first sales, continued with the deliveries as a stream."""
    root, state = scratch_dir(spark, "clean"), scratch_dir(spark, "stream-state")
    raw, items, stores = (read_raw(spark, source_dir, t) for t in ("store_item_sales", "item_catalog", "store_list"))
    cleaning.clean_load(spark, root, raw, items, stores)
    streams.stream_clean_sales(streams.sales_stream(spark, source_dir, "sales_deliveries"), root, items, stores, state)
    return cleaning.clean_sales(spark, root)
