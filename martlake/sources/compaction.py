"""Merging the small files that many small writes leave in a stored table.

Only small files are read and written again; large ones stay where they are and the
new version of the table names them one by one.  The merged rows become visible in one
commit.  Until then, and if the job stops, readers use the old files, and
rows that other writers append meanwhile stay.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.session import materialize
from martlake.sources import store

TARGET_BYTES = 128 << 20


class TableReplacedError(RuntimeError):
    """Raised when the files to merge no longer belong to the table: another job replaced or merged them."""


def stored_files(spark: SparkSession, version: store.TableVersion, schema: T.StructType | None = None) -> DataFrame:
    """One row per data file: its ``segment``, ``path`` below it, ``size``, ``row_count`` and partition values.

    Rows are counted without reading a column.
    """
    place = F.substring_index("_metadata.file_path", "/", -1 - len(version.partition_by)).alias("path")
    parts = [df.groupBy(*version.partition_by, place, F.col("_metadata.file_size").alias("size")).agg(F.count(F.lit(1)).alias("row_count"))
             .withColumn("segment", F.lit(segment)) for segment, df in store.read_segments(spark, version, schema).items()]
    return materialize(reduce(DataFrame.unionByName, parts), "files")


def merge_plan(files: DataFrame, partition_by: tuple[str, ...], target_bytes: int) -> DataFrame:
    """The files to merge, with the number of the new ``file`` that each goes to.

    Small are files below half the target, and all files of a partition that fits
    the target as a whole.  Neighbours are merged until the target is reached; a partition is left
    alone if that doesn't lower its number of files.
    """
    partition = Window.partitionBy(*partition_by)
    sized = files.withColumn("small", (F.sum("size").over(partition) <= target_bytes) | (F.col("size") < target_bytes / 2)).where("small")
    before = F.coalesce(F.sum("size").over(partition.orderBy("segment", "path").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slotted = sized.withColumn("slot", F.floor(before / target_bytes))
    gained = slotted.withColumn("fewer", F.count(F.lit(1)).over(partition) - F.max("slot").over(partition) - 1).where("fewer > 0")
    numbers = gained.select(*partition_by, "slot").distinct().withColumn("file", F.row_number().over(Window.orderBy(*partition_by, "slot")) - 1)
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"n.{c}")) for c in (*partition_by, "slot")]
    return materialize(gained.alias("f").join(numbers.alias("n"), same).select("f.segment", "f.path", "n.file"), "merge-plan")


def remaining_parts(files: DataFrame, plan: DataFrame) -> dict[str, list[str]]:
    """What stays of each segment that loses files: whole partition folders where possible, else single files."""
    marked = files.join(plan.withColumn("gone", F.lit(True)), ["segment", "path"], "left").join(plan.select("segment").distinct(), "segment", "left_semi")
    folder = F.when(F.instr("path", "/") > 0, F.regexp_extract("path", "^(.*)/", 1))
    touched = F.max(F.coalesce("gone", F.lit(False))).over(Window.partitionBy("segment", "folder"))
    rows = marked.withColumn("folder", folder).withColumn("touched", touched | F.col("folder").isNull()).where("gone is null")
    kept = rows.select("segment", F.when(F.col("touched"), F.col("path")).otherwise(F.col("folder")).alias("part")).distinct()
    out = {r[0]: [] for r in plan.select("segment").distinct().collect()}
    for segment, part in kept.orderBy("segment", "part").collect():  # names for the commit record, no data
        out[segment].append(f"{segment}/{part}")
    return out


def write_merged(spark: SparkSession, root: str, version: store.TableVersion, plan: DataFrame, schema: T.StructType | None,
                 parallel: int = 16) -> str:
    """Write the planned files as a new segment and return its path.

    Each new file is written by one task from the files that it replaces, so rows don't move between tasks.
    The partitions are written as concurrent jobs, each into its own folder of the segment.
    """
    commit_id, folders = store.new_commit_id(), {}
    for row in plan.orderBy("file", "segment", "path").collect():  # names of files, no data
        folder = row["path"].rpartition("/")[0]
        folders.setdefault(folder, {}).setdefault(row["file"], []).append(f"{row['segment']}/{row['path']}")
    reader = spark.read if schema is None else spark.read.schema(T.StructType([f for f in schema.fields if f.name not in version.partition_by]))

    def write(folder: str) -> None:
        merged = [reader.parquet(*paths).coalesce(1) for paths in folders[folder].values()]
        store.write_segment(reduce(DataFrame.unionByName, merged), root, version.table, f"{commit_id}/{folder}".rstrip("/"))

    with ThreadPoolExecutor(max_workers=min(parallel, len(folders))) as pool:
        list(pool.map(write, folders))
    return store.segment_path(root, version.table, commit_id)


def merge_once(spark: SparkSession, root: str, version: store.TableVersion, files: DataFrame, target_bytes: int,
               schema: T.StructType | None) -> bool:
    """Merge what is worth merging and commit it; false if nothing is."""
    plan = merge_plan(files, version.partition_by, target_bytes)
    if plan.isEmpty():
        return False
    new = write_merged(spark, root, version, plan, schema)
    remaining, planned = remaining_parts(files, plan), store.by_segment(version.segments)

    def switched(seen: int) -> dict[str, tuple[list[str], tuple[str, ...]]]:
        now = store.by_segment(store.current_versions(spark, root, seen)[version.table].segments)
        if any(now.get(segment) != planned[segment] for segment in remaining):
            raise TableReplacedError(f"{version.table} in {root} was replaced while its files were merged")
        kept = [part for segment, parts in now.items() for part in remaining.get(segment, parts)]
        return {version.table: ([*kept, new], version.partition_by)}

    store.update(spark, root, switched, merged=True)
    return True


def merge_files(spark: SparkSession, root: str, table: str, target_bytes: int = TARGET_BYTES,
                schema: T.StructType | None = None) -> DataFrame:
    """Merge the table's small files within each partition, up to files of about ``target_bytes``.

    Returns per partition ``row_count``, ``files_before`` and ``files_after``.  The
    table holds the same rows as before, and merging again changes nothing: merged files may come
    out smaller than their parts, so merging goes on until no partition gains by it.
    """
    before = None
    while True:
        version = store.current_versions(spark, root)[table]
        files = stored_files(spark, version, schema)
        before = files if before is None else before
        if not merge_once(spark, root, version, files, target_bytes, schema):
            break
    counts = [F.lit(int(after)).alias("after") for after in (False, True)]
    both = reduce(DataFrame.unionByName, (f.select(*version.partition_by, "row_count", c) for f, c in zip((before, files), counts)))
    return both.groupBy(*version.partition_by).agg(
        F.sum(F.col("row_count") * F.col("after")).alias("row_count"), F.count_if(F.col("after") == 0).alias("files_before"), F.sum("after").alias("files_after"))
