"""The sales lake: raw tables shaped into lake tables, written partitioned, read back.

Lake tables mirror the raw inputs with parsed dates: ``train`` (the sales
fact), ``items``, ``stores``, ``oil``, ``transactions`` and
``holidays_events``.  The four dated tables are partitioned by year and month
of their date (rows with an unparseable date land in a NULL partition and are
kept); the two dimensions are written whole.  A build switches all six tables
in one commit, after every input has been found.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.dates import parse_mixed_date
from martlake.schemas import DATED_TABLES, LAKE_SCHEMAS, LAKE_SOURCES, LAKE_TABLES
from martlake.sources import compaction, store
from martlake.sources.raw import missing_inputs, read_raw

# Largest sample lake still considered small enough to hand around.
SAMPLE_ROW_LIMIT = 2_000_000
PARTITION_COLUMNS = ("year", "month")


def parse_transferred(col: str | Column) -> Column:
    """``True``/``False`` text as a boolean, letter case ignored; other text gives NULL."""
    low = F.lower(F.col(col) if isinstance(col, str) else col)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def date_normalize(df: DataFrame, col: str = "date", move_last: bool = True) -> DataFrame:
    """Replace a mixed-format date text column by a DateType column, keeping every row.

    With ``move_last`` the date becomes the last column, as in the lake's
    time-series tables.
    """
    others = [c for c in df.columns if c != col]
    parsed = parse_mixed_date(col).alias(col)
    if move_last:
        return df.select(*others, parsed)
    return df.select(*[parsed if c == col else F.col(c) for c in df.columns])


def shape_lake_table(table: str, raw: DataFrame) -> DataFrame:
    """Turn one raw input into the lake table ``table`` (types and column order of LAKE_SCHEMAS)."""
    schema = LAKE_SCHEMAS[table]
    if table == "train":
        df = raw.select("id", parse_mixed_date("date").alias("date"), "store_nbr", "item_nbr",
                        "unit_sales", "onpromotion")
    elif table == "holidays_events":
        df = date_normalize(raw.withColumn("transferred", parse_transferred("transferred")))
    elif table in DATED_TABLES:
        df = date_normalize(raw)
    else:
        df = raw
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def lake_frames(spark: SparkSession, source_dir: str, tables=LAKE_TABLES, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Lake-shaped DataFrames computed straight from the raw inputs (nothing written)."""
    return {t: shape_lake_table(t, read_raw(spark, source_dir, LAKE_SOURCES[t], fmt)) for t in tables}


def with_partition_columns(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumns({"year": F.year(date_col).cast("bigint"), "month": F.month(date_col).cast("bigint")})


def _spread_for_write(df: DataFrame, rebalance: bool = True) -> DataFrame:
    """Lay out rows for a write partitioned by (year, month).

    With ``rebalance`` (the default) rows of a month meet in the same tasks,
    so each month gets a few large files whatever the input order.  Adaptive
    execution sizes those tasks from the actual shuffle output: a month holding
    a large share of the rows is split across several tasks, small months are
    packed together, and no sampling pass is needed.

    Without ``rebalance`` nothing is shuffled: each scan task sorts its rows by
    month and writes them.  That is the cheaper plan when the input already
    arrives in date order (each task then holds one or two months); on
    shuffled input it would write one small file per task and month.
    """
    return df.hint("rebalance", "year", "month") if rebalance else df.sortWithinPartitions("year", "month")


def write_lake(spark: SparkSession, lake_dir: str, frames: dict[str, DataFrame],
               max_records_per_file: int = 5_000_000, rebalance: bool = True) -> str:
    """Write lake tables (dated ones partitioned by year and month) and commit them together.

    ``rebalance=False`` writes the fact straight from its scan tasks (see
    ``_spread_for_write``); the small dated tables are always rebalanced.
    """
    prepared, partition_by = {}, {}
    for table, df in frames.items():
        if table in DATED_TABLES:
            prepared[table] = _spread_for_write(with_partition_columns(df), rebalance or table != "train")
            partition_by[table] = PARTITION_COLUMNS
        else:
            prepared[table] = df
    commit_id = store.new_commit_id()
    versions = store.write_segments(lake_dir, commit_id, prepared, partition_by, max_records_per_file)
    store.commit(spark, lake_dir, versions, commit_id)
    return commit_id


def lake_table(spark: SparkSession, lake_dir: str, table: str, keep_partition_columns: bool = False,
               versions=None) -> DataFrame:
    """Open the existing lake and return ``table`` with its declared schema.

    Raises ``TableNotFoundError`` when the lake or the table is missing.
    Keep the partition columns to let year/month filters prune folders.
    """
    if table not in LAKE_SCHEMAS:
        raise store.TableNotFoundError(f"{table!r} is not a lake table")
    return store.read_table(spark, lake_dir, table, LAKE_SCHEMAS[table],
                            keep_partition_columns=keep_partition_columns, versions=versions)


def append_sales(spark: SparkSession, lake_dir: str, raw: DataFrame) -> str:
    """Add raw sales rows to the lake's sales fact; the rows already there are not rewritten.  Returns the new segment."""
    rows = _spread_for_write(with_partition_columns(shape_lake_table("train", raw)))
    path = store.write_segment(rows, lake_dir, "train", store.new_commit_id(), PARTITION_COLUMNS)

    def added(seen: int) -> dict[str, tuple[list[str], tuple[str, ...]]]:
        return {"train": ([*store.current_versions(spark, lake_dir, seen)["train"].segments, path], PARTITION_COLUMNS)}

    store.update(spark, lake_dir, added)
    return path


def withdraw_sales(spark: SparkSession, lake_dir: str, segment: str) -> None:
    """Take an appended segment out of the sales fact again; no other row is touched and earlier versions keep it.

    ``ValueError`` if the fact has no such segment of its own any more.
    """
    def without(seen: int) -> dict[str, tuple[list[str], tuple[str, ...]]]:
        segments = store.current_versions(spark, lake_dir, seen)["train"].segments
        if segment not in segments:
            raise ValueError(f"{segment} is not a segment of the sales fact")
        return {"train": ([s for s in segments if s != segment], PARTITION_COLUMNS)}

    store.update(spark, lake_dir, without)


def sales_changes(spark: SparkSession, lake_dir: str, before: int, after: int) -> DataFrame:
    """Sales rows that two versions of the lake (commit numbers) hold in different numbers, with both numbers of copies.

    Segments that both versions share are not read.  Rows are equal if all columns are, NULL being equal to NULL.
    """
    versions = [store.current_versions(spark, lake_dir, number)["train"] for number in (before, after)]
    shared = set(versions[0].segments) & set(versions[1].segments)
    columns, counts = LAKE_SCHEMAS["train"].fieldNames(), ("copies_before", "copies_after")
    parts = [spark.createDataFrame([], LAKE_SCHEMAS["train"]).withColumns({c: F.lit(0) for c in counts})]
    for name, version in zip(counts, versions):
        own = tuple(s for s in version.segments if s not in shared)
        if own:
            rows = lake_table(spark, lake_dir, "train", versions={"train": replace(version, segments=own)})
            parts.append(rows.withColumns({c: F.lit(int(c == name)) for c in counts}))
    both = reduce(DataFrame.unionByName, parts).groupBy(*columns).agg(*(F.sum(c).alias(c) for c in counts))
    return both.where("copies_before <> copies_after")


def lake_versions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The lake's versions, one row per commit: its number, when it was made, and the tables it changed."""
    log = store.commit_log(spark, lake_dir).select("number", "table", F.col("_metadata.file_modification_time").alias("at"))
    return log.groupBy("number").agg(F.max("at").alias("committed_at"), F.sort_array(F.collect_set("table")).alias("tables")).orderBy("number")


def lake_restore(spark: SparkSession, lake_dir: str, number: int) -> DataFrame:
    """Make every table what it was as of commit ``number`` again, after a faulty load, without copying a file.

    The restored version is a new commit, so the faulty one can be restored as well, and gold built on it is
    rebuilt by its next refresh.  Tables that did not exist at ``number`` stay as they are.  If another writer
    commits meanwhile, or files of the old version are gone, an error is raised and nothing changes.  Returns per restored
    lake table ``(table_name, rows_before, row_count)``; restoring the current version changes nothing.
    """
    seen = store.last_commit(spark, lake_dir)
    if not 1 <= number <= seen:
        raise ValueError(f"{lake_dir} has versions 1 to {seen}, not {number}")
    now, old = (store.current_versions(spark, lake_dir, n) for n in (seen, number))
    back = {t: v for t, v in old.items() if v.segments != now[t].segments}
    counts = [lake_table(spark, lake_dir, t, versions=versions).agg(F.count(F.lit(1)).alias("n")).select(
                  F.lit(t).alias("table_name"), *(F.when(F.lit(versions is side), F.col("n")).alias(c) for c, side in (("rows_before", now), ("row_count", old))))
              for t in back for versions in (now, old)]  # opening the old files also shows that they are all there
    if back:
        store.commit(spark, lake_dir, {t: (list(v.segments), v.partition_by) for t, v in back.items()}, store.new_commit_id(), after=seen)
    none = spark.createDataFrame([], "table_name string, rows_before bigint, row_count bigint")
    return reduce(DataFrame.unionByName, counts, none).groupBy("table_name").agg(*(F.max(c).alias(c) for c in ("rows_before", "row_count")))


def compact_sales(spark: SparkSession, lake_dir: str, target_bytes: int = compaction.TARGET_BYTES) -> DataFrame:
    """Merge the small files of the sales fact; returns per year and month its rows and its files before and after."""
    return compaction.merge_files(spark, lake_dir, "train", target_bytes, LAKE_SCHEMAS["train"])


def lake_tables(spark: SparkSession, lake_dir: str, keep_partition_columns: bool = False,
                versions=None) -> dict[str, DataFrame]:
    versions = versions or store.current_versions(spark, lake_dir)
    return {t: lake_table(spark, lake_dir, t, keep_partition_columns, versions) for t in LAKE_TABLES}


def between_dates(df: DataFrame, start, end, date_col: str = "date") -> DataFrame:
    """Rows whose date lies in ``[start, end]``, reading only the partitions that can hold them.

    A filter on the date column alone prunes no folder, because the table is
    partitioned by year and month, not by date.  When the partition columns
    are present (``lake_table(..., keep_partition_columns=True)``) this adds
    the matching year/month predicates so whole folders are skipped.
    """
    start, end = F.lit(start).cast("date"), F.lit(end).cast("date")
    rows = df.where(F.col(date_col).between(start, end))
    if "year" in df.columns and "month" in df.columns:
        ym = F.col("year") * 100 + F.col("month")
        rows = rows.where(ym.between(F.year(start) * 100 + F.month(start), F.year(end) * 100 + F.month(end)))
    return rows


def seeded_draw(df: DataFrame, seed: int, folders: int = 0) -> Column | None:
    """A number from 0 to 1 per row that depends on the seed and on the row's place in its file only.

    Splitting the files otherwise, running on more cores or copying the table elsewhere changes nothing, and
    copies of a row get numbers of their own.  Only Parquet files number their
    rows; for other frames there is no such draw (None).  ``folders`` is the number of
    partition columns of the files: files of one write repeat their names in each partition's folder, so
    these folders count as part of the name.
    """
    name = F.substring_index("_metadata.file_path", "/", -1 - folders)
    place = F.xxhash64(F.lit(seed), name, F.col("_metadata.row_index"))
    try:
        df.select(place)
    except AnalysisException:
        return None
    return F.shiftrightunsigned(place, 11) / F.lit(float(2**53))


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42, folders: int = 0) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Over Parquet files the same seed keeps the same rows, however the files are
    split.  Frames that don't come from such files use Spark's own sampler, which
    repeats for equal partitions.  For partitioned files give the number of
    partition columns as ``folders``.
    """
    draw = seeded_draw(df, seed, folders)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed) if draw is None else df.where(draw < F.lit(fraction))


def dimension_load(spark: SparkSession, source_dir: str, lake_dir: str) -> DataFrame:
    """Load the product catalog and the store list whole and unchanged as ``items`` and ``stores``.

    Both are written unpartitioned and replace earlier versions; returns
    ``items`` as read back from the lake.
    """
    write_lake(spark, lake_dir, lake_frames(spark, source_dir, ("items", "stores")))
    return lake_table(spark, lake_dir, "items")


def partitioned_load(spark: SparkSession, df: DataFrame, lake_dir: str, table: str = "train") -> DataFrame:
    """Write a lake table partitioned by year and month of ``date``, replacing the previous one.

    Returns one row per partition written, ``(year, month, row_count)``, read
    back from the new version; NULL-date rows form the (NULL, NULL) partition.
    """
    write_lake(spark, lake_dir, {table: df})
    stored = lake_table(spark, lake_dir, table, keep_partition_columns=True)
    return stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))


def lake_build(spark: SparkSession, source_dir: str, lake_dir: str, sample_fraction: float | None = None,
               seed: int = 42, max_rows: int | None = None,
               rebalance: bool = True, source_format: str = "parquet") -> DataFrame:
    """Load the six raw tables into the lake, replacing the previous lake as a whole.

    Every input is checked before anything is written; a missing one raises
    ``FileNotFoundError`` and leaves the old lake untouched.  With
    ``sample_fraction`` only the sales fact is Bernoulli-sampled (the small
    lake) and the result gains ``over_limit``, true when the sampled fact has
    more than ``max_rows`` (default 2,000,000) rows.  ``source_format="csv"``
    reads ``<table>.csv`` inputs with a header row instead of Parquet.  Returns
    ``(table_name, row_count[, over_limit])`` counted from the written lake.
    """
    needed = [LAKE_SOURCES[t] for t in LAKE_TABLES]
    missing = missing_inputs(spark, source_dir, needed, source_format)
    if missing:
        raise FileNotFoundError(f"missing raw inputs in {source_dir}: {', '.join(missing)}")
    frames = lake_frames(spark, source_dir, fmt=source_format)
    if sample_fraction is not None:
        frames["train"] = bernoulli_sample(frames["train"], sample_fraction, seed)
    write_lake(spark, lake_dir, frames, rebalance=rebalance)
    counts = lake_row_counts(spark, lake_dir)
    if sample_fraction is not None:
        limit = SAMPLE_ROW_LIMIT if max_rows is None else max_rows
        counts = counts.withColumn(
            "over_limit", (F.col("table_name") == "train") & (F.col("row_count") > F.lit(limit)))
    return counts


def lake_row_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    tables = lake_tables(spark, lake_dir)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
             for t, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lake_verify(train: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Row count and date span of the loaded fact; flags a sample lake over ``max_rows``."""
    over = F.lit(False) if max_rows is None else F.count(F.lit(1)) > F.lit(max_rows)
    return train.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        over.alias("over_limit"),
    )


def fixed_sample(df: DataFrame, n: int = 300, seed: int = 42, folders: int = 0) -> DataFrame:
    """``min(n, rows)`` rows drawn uniformly without replacement, repeatable from the seed as in ``bernoulli_sample``.

    Ordering by the draw and keeping ``n`` runs as a top-k: each task keeps its
    best ``n`` rows and only those reach the final merge.
    """
    draw = seeded_draw(df, seed, folders)
    return df.orderBy(F.rand(seed) if draw is None else draw).limit(n)
