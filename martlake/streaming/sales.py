"""Structured Streaming over arriving sales files.

Sales rows arrive as Parquet files in a folder.  Three jobs follow them:

* ``ingest_sales`` appends every row to a partitioned fact table with Spark's
  file sink, whose commit log makes the output exactly-once across restarts.
* ``stream_store_day_totals`` and ``stream_monthly_units`` keep running
  totals in Spark's state store (no watermark: a late row updates its old
  day or month, however late).  Each micro-batch writes only the keys it
  changed, tagged with its batch id; a reader takes the newest row per key.
  A batch replayed after a crash writes the same values again, so the result
  stays exact without deleting anything.

All three keep their progress in a checkpoint folder; run them again with
the same folders to continue where they stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.functions.dates import parse_mixed_date
from martlake.operators.marts import as_units, unit_total
from martlake.schemas import LAKE_SCHEMAS, RAW_SCHEMAS
from martlake.sources import cleaning, store


def sales_stream(spark: SparkSession, folder: str, table: str = "store_item_sales",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows as a stream over ``<folder>/<table>.parquet``, a file or a folder in which part files arrive."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The brackets make a single file's path a pattern too, which a stream needs to accept it.
    return reader.parquet(f"{folder.rstrip('/')}/{table}.parque[t]")


def _parsed(raw: DataFrame) -> DataFrame:
    return raw.select("id", parse_mixed_date("date").alias("date"), "store_nbr", "item_nbr", "unit_sales",
                      "onpromotion")


def _run(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def ingest_sales(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                 start: bool = True):
    """Append arriving sales rows, dates parsed, to a table partitioned by year and month.

    NULL dates are kept (in the NULL partition).  The file sink records each
    committed batch, so a restart neither loses nor repeats rows.
    """
    rows = _parsed(stream).withColumns({"year": F.year("date"), "month": F.month("date")})
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).partitionBy("year", "month"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start(table_dir)
    if start and available_now:
        _run(query)
    return query


def attach_to_lake(spark: SparkSession, table_dir: str, lake_dir: str, table: str = "train") -> None:
    """Make the ingested folder the lake's ``table``, in one commit.

    The file sink's folder is itself a consistent table: readers of it see
    exactly the committed micro-batches.  Once attached, every batch the
    stream commits later is visible through ``lake_table`` without another
    switch, with year/month pruning as for a built lake.
    """
    store.commit(spark, lake_dir, {table: ([table_dir], ("year", "month"))}, store.new_commit_id())


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested fact as committed by the file sink, without partition columns."""
    schema = LAKE_SCHEMAS["train"]
    return spark.read.parquet(table_dir).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def stream_clean_sales(stream: DataFrame, root: str, items: DataFrame, stores: DataFrame, checkpoint_dir: str,
                       available_now: bool = True, start: bool = True):
    """Add arriving sales to the clean fact and the quarantine below ``root``, each sale once.

    A batch that runs again after a stop is known by its name and changes nothing.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        cleaning.add_clean_sales(batch.sparkSession, root, batch, items, stores, f"{checkpoint_dir}#{batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if start and available_now:
        _run(query)
    return query


def _updates_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out_dir)
    return write


def _keep_totals(totals: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool, start: bool):
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_updates_writer(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if start and available_now:
        _run(query)
    return query


def stream_store_day_totals(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                            start: bool = True):
    """Running units and row counts per store and parsed day (NULL dates left out)."""
    totals = (_parsed(stream).where(F.col("date").isNotNull()).groupBy("store_nbr", "date")
              .agg(as_units(unit_total()).alias("total_units"), F.count(F.lit(1)).alias("row_count")))
    return _keep_totals(totals, out_dir, checkpoint_dir, available_now, start)


def stream_monthly_units(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                         start: bool = True):
    """Running units and row counts per month (first day of the month of the parsed date)."""
    totals = (_parsed(stream).where(F.col("date").isNotNull())
              .groupBy(F.trunc("date", "month").alias("month"))
              .agg(as_units(unit_total()).alias("total_sales"), F.count(F.lit(1)).alias("row_count")))
    return _keep_totals(totals, out_dir, checkpoint_dir, available_now, start)


def latest_totals(spark: SparkSession, out_dir: str, keys: list[str], values: list[str],
                  schema: str) -> DataFrame:
    """The newest written row per key across all micro-batches (replayed batches carry equal values)."""
    updates = spark.read.schema(schema + ", batch_id bigint").parquet(out_dir)
    newest = F.max_by(F.struct(*values), F.col("batch_id"))
    return updates.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_store_day_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_totals(spark, out_dir, ["store_nbr", "date"], ["total_units", "row_count"],
                         "store_nbr bigint, date date, total_units double, row_count bigint")


def read_monthly_units(spark: SparkSession, out_dir: str) -> DataFrame:
    return (latest_totals(spark, out_dir, ["month"], ["total_sales", "row_count"],
                          "month date, total_sales double, row_count bigint")
            .orderBy("month"))


def stream_delivered_units(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                           start: bool = True):
    """Running units and row counts per delivery and month, from a stream of ``sales_deliveries``."""
    rows = stream.select("batch_nbr", parse_mixed_date("date").alias("date"), "unit_sales").where(F.col("date").isNotNull())
    totals = (rows.groupBy("batch_nbr", F.trunc("date", "month").alias("month"))
              .agg(unit_total().alias("added"), F.count(F.lit(1)).alias("added_rows")))
    return _keep_totals(totals, out_dir, checkpoint_dir, available_now, start)


def read_month_revisions(spark: SparkSession, out_dir: str, first_sales: DataFrame) -> DataFrame:
    """How each delivery changed each month's units, on top of ``first_sales`` (with parsed dates).

    The order of deliveries is their number, whatever order or pieces they were
    streamed in, so the earlier total follows from the kept totals alone.  Totals are added up in
    milli-units and a delivery starts from exactly what the one before it ended with.
    """
    added = latest_totals(spark, out_dir, ["batch_nbr", "month"], ["added_rows", "added"],
                          "batch_nbr bigint, month date, added double, added_rows bigint").fillna(0.0, ["added"])
    known = first_sales.groupBy(F.trunc("date", "month").alias("month")).agg(unit_total().alias("known"))
    in_order = Window.partitionBy("month").orderBy("batch_nbr")  # a row per delivery
    first = F.coalesce("known", F.lit(0.0))
    after = first + F.sum("added").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = added.join(known, "month", "left").withColumn("after", after).withColumn("before", F.coalesce(F.lag("after").over(in_order), first))
    return rows.select("batch_nbr", "month", "added_rows", as_units("added").alias("added_units"), as_units("before").alias("units_before"),
                       as_units("after").alias("units_after"))
