"""Global running sums and dense numbering without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Both helpers instead cut the ordered key into ranges (all rows of a range sort
before or after all rows of another), run the window inside each range in
parallel, and add an offset per range computed from the range totals.  The
ranges come from Spark's range partitioner, whose boundaries are sampled from
the key, so they stay balanced even when values crowd together; their number
is the shuffle partition count, so the offset table is small and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import materialize


def range_buckets(df: DataFrame, order: list[Column], bucket_col: str = "_range") -> DataFrame:
    """Tag rows with the number of their key range under ``order`` (equal keys share a range).

    The tagged rows are written once to the shared checkpoint folder, so every
    later use sees the same ranges.
    """
    return materialize(df.repartitionByRange(*order).withColumn(bucket_col, F.spark_partition_id()), "ranges")


def running_total_desc(df: DataFrame, value_col: str, running_col: str = "running",
                       grand_col: str = "grand") -> DataFrame:
    """Add the sum of ``value_col`` over all rows whose value is at least this row's.

    This is ``SUM(v) OVER (ORDER BY v DESC RANGE UNBOUNDED PRECEDING)``: tied
    values share one running value.  Rows are first collapsed to one row per
    distinct value, so a value shared by many rows costs one row.  Rows with a
    NULL value get NULL (callers decide what NULL means); ``grand_col``
    carries the sum of all values on every row, from a scalar subquery.
    """
    v = F.col(value_col)
    values = df.where(v.isNotNull()).groupBy(value_col).agg(F.sum(value_col).alias("_w"))
    ranged = range_buckets(values, [F.desc(value_col)])
    totals = ranged.groupBy("_range").agg(F.sum("_w").alias("_rw"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_rw").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_range").orderBy(F.desc(value_col)).rangeBetween(Window.unboundedPreceding, 0)
    running = (ranged.join(F.broadcast(offsets), "_range")
               .select(value_col, (F.col("_off") + F.sum("_w").over(inside)).alias(running_col)))
    grand = totals.agg(F.sum("_rw")).scalar()
    return df.join(running, value_col, "left").withColumn(grand_col, grand)


def dense_sequence(df: DataFrame, bucket_cols: list[str], order_cols: list[str],
                   seq_col: str = "seq") -> DataFrame:
    """Number rows 1..N in the order of ``order_cols`` (which must be unique).

    ``bucket_cols`` must be a coarsening of the order: sorting by them never
    contradicts sorting by ``order_cols`` (for example the hour of a
    timestamp and a block of ids).  Rows are numbered inside each bucket in
    parallel, then shifted by the number of rows in earlier buckets.
    """
    counts = df.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*bucket_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*bucket_cols).orderBy(*order_cols)
    return (df.join(F.broadcast(offsets), bucket_cols)
            .withColumn(seq_col, (F.col("_off") + F.row_number().over(inside)).cast("bigint"))
            .drop("_off"))
