"""Audits of a lake's file catalog: extensions, manifests, relative vs absolute paths, volume.

The input is a file listing with ``table_name``, ``data_file`` and
``delete_file`` (the latter usually NULL), as a lake catalog exports it or as
``lake_file_listing`` builds it from the folders of a lake.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions.labels import size_label
from martlake.functions.paths import file_extension, is_absolute_path
from martlake.sources import store

# Extensions of this many characters or more (with the dot) are labeled 'Other'.
LONG_EXTENSION = 10


def _present(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


def file_paths(files: DataFrame, skip_empty_data: bool = False) -> DataFrame:
    """One row per stored path: ``(table_name, path, kind)`` with kind 'data' or 'delete'.

    Delete paths count only when non-NULL and non-empty; data paths always,
    unless ``skip_empty_data``.
    """
    data = files.select("table_name", F.col("data_file").alias("path"), F.lit("data").alias("kind"))
    if skip_empty_data:
        data = data.where(_present("path"))
    deletes = (files.where(_present("delete_file"))
               .select("table_name", F.col("delete_file").alias("path"), F.lit("delete").alias("kind")))
    return data.unionByName(deletes)


def file_type_counts(files: DataFrame) -> DataFrame:
    """Files per extension, most common first, with a short label and the total number of files."""
    paths = file_paths(files)
    total = paths.agg(F.count(F.lit(1))).scalar()
    per_ext = paths.groupBy(file_extension("path").alias("ext")).agg(F.count(F.lit(1)).alias("file_count"))
    return (per_ext.select(
        "ext",
        F.when(F.length("ext") < LONG_EXTENSION, F.col("ext")).otherwise(F.lit("Other")).alias("label"),
        F.col("file_count").cast("bigint"),
        total.cast("bigint").alias("total_files"))
        .orderBy(F.desc("file_count"), "ext"))


def file_manifest(files: DataFrame, limit: int = 20) -> DataFrame:
    """Per table, up to ``limit`` distinct stored paths with their kind and whether each is relative.

    The per-table cut is a window limit, which Spark applies inside each task
    before the shuffle, so a table with millions of files sends only
    ``limit`` rows per task.
    """
    paths = file_paths(files).distinct()
    per_table = Window.partitionBy("table_name").orderBy("kind", "path")
    return (paths.withColumn("_n", F.row_number().over(per_table))
            .where(F.col("_n") <= F.lit(limit))
            .select("table_name", "path", "kind", (~is_absolute_path("path")).alias("is_relative")))


def path_audit(files: DataFrame) -> DataFrame:
    """Per table: data and delete paths, absolute and relative ones, and whether any is absolute."""
    paths = file_paths(files, skip_empty_data=True).withColumn("_abs", is_absolute_path("path"))
    return (paths.groupBy("table_name").agg(
        F.count_if(F.col("kind") == "data").cast("bigint").alias("data_paths"),
        F.count_if(F.col("kind") == "delete").cast("bigint").alias("delete_paths"),
        F.count_if(F.col("_abs")).cast("bigint").alias("absolute_paths"),
        F.count_if(~F.col("_abs")).cast("bigint").alias("relative_paths"))
        .withColumn("has_absolute", F.col("absolute_paths") > 0)
        .orderBy("table_name"))


def stored_paths(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The segments that the current versions of a lake's tables name, just as the commit log stores them."""
    log = store.commit_log(spark, lake_dir)
    newest = log.groupBy("table").agg(F.max_by("segments", "number").alias("segments"))
    return newest.select(F.explode("segments").alias("data_file"), F.col("table").alias("table_name"),
                         F.lit(None).cast("string").alias("delete_file"))


def lake_file_listing(spark: SparkSession, lake_dir: str, pattern: str = "*") -> DataFrame:
    """The files of the lake's current tables: ``table_name``, ``data_file``, size, ``delete_file``.

    Paths are relative to the lake folder.  The listing runs as a Spark read
    of file metadata only (file contents are never loaded).
    """
    versions = store.current_versions(spark, lake_dir)
    parts = []
    for table, v in versions.items():
        listing = (spark.read.format("binaryFile")
                   .option("recursiveFileLookup", "true")
                   .option("pathGlobFilter", pattern)
                   .load(*v.segments)
                   .select("path", "length"))
        parts.append(listing.select(F.lit(table).alias("table_name"), "path", "length"))
    listed = parts[0]
    for p in parts[1:]:
        listed = listed.unionByName(p)
    root = lake_dir.rstrip("/").split(":", 1)[-1].lstrip("/")
    relative = F.regexp_replace(F.col("path"), r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*" + re.escape(root) + "/?", "")
    return listed.select(relative.alias("data_file"), "table_name",
                         F.col("length").cast("bigint").alias("data_file_size_bytes"),
                         F.lit(None).cast("string").alias("delete_file"))


def _footer_reader():
    """A task function summing compressed column-chunk sizes from each file's Parquet footer.

    Built as a closure that imports what it needs itself, so it is shipped to
    the executors by value and does not need this package installed there.
    """
    def read_footers(batches):
        import re

        import pandas
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for batch in batches:
            sizes = []
            for path in batch["path"]:
                uri = "file://" + path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path
                uri = re.sub("^s3[an]:", "s3:", uri)  # the names that Hadoop gives to the same store
                fs, inner = pafs.FileSystem.from_uri(uri)
                with fs.open_input_file(inner) as handle:
                    meta = pq.ParquetFile(handle).metadata
                sizes.append(sum(meta.row_group(g).column(c).total_compressed_size
                                 for g in range(meta.num_row_groups) for c in range(meta.num_columns)))
            yield pandas.DataFrame({"path": batch["path"], "compressed_bytes": pandas.Series(sizes, dtype="int64")})
    return read_footers


def parquet_volume(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compressed data volume of the lake's current Parquet files, with a base-1024 size label.

    Footers are read on the executors (each task opens only its share of the
    files); the driver receives a single sum.  0 when the lake has no files.
    """
    versions = store.current_versions(spark, lake_dir)
    parts = [spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(*v.segments).select("path")
             for v in versions.values()]
    listed = parts[0]
    for p in parts[1:]:
        listed = listed.unionByName(p)
    per_file = listed.mapInPandas(_footer_reader(), "path string, compressed_bytes long")
    total = per_file.agg(F.coalesce(F.sum("compressed_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))
    return total.select("total_bytes", size_label("total_bytes").alias("size_label"))
