"""The dashboard's feedback log as set-based operations on a table of any size.

The log lives as table ``feedback`` in a table store (see
``martlake.sources.store``): appends add a new segment next to the existing
ones (old entries are never rewritten); deletes and renumbering write a
complete new version and then switch to it, so the log is never empty or half
written.  Pure DataFrame versions of each step are exposed as well.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.ordering import dense_sequence, range_buckets
from martlake.schemas import FEEDBACK_SCHEMA
from martlake.sources import store

FEEDBACK_TABLE = "feedback"
FEEDBACK_COLUMNS = [f.name for f in FEEDBACK_SCHEMA.fields]
ENTRY_COLUMNS = ["user_name", "page", "rating", "comment"]
CREATED_AT_FORMAT = "%Y-%m-%d %H:%M:%S"


def utc_now_text() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime(CREATED_AT_FORMAT)


def feedback_recent(log: DataFrame) -> DataFrame:
    """All entries, newest id first."""
    return log.select(*FEEDBACK_COLUMNS).orderBy(F.desc("id"))


def feedback_delete(log: DataFrame, ids: DataFrame) -> DataFrame:
    """Every entry whose id is not in ``ids`` (a one-column DataFrame named ``id``)."""
    return log.join(ids.select("id").distinct(), "id", "left_anti").select(*FEEDBACK_COLUMNS)


def _ranged(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Rows tagged with their range of the order; a burst of entries in one second is still split."""
    return range_buckets(df, [F.col(c) for c in order_cols])


def feedback_resequence(log: DataFrame) -> DataFrame:
    """Renumber ids 1..N by ``created_at`` (text order is time order), ties by the old id."""
    ranged = _ranged(log.select(*FEEDBACK_COLUMNS), ["created_at", "id"])
    numbered = dense_sequence(ranged, ["_range"], ["created_at", "id"], "_new_id")
    return numbered.select(F.col("_new_id").alias("id"), *FEEDBACK_COLUMNS[1:])


def feedback_new_entries(log: DataFrame, batch: DataFrame, order_by: list[str], now: str | None = None) -> DataFrame:
    """Ids and times for a batch of new entries: the k-th (in ``order_by`` order) gets max(id) + k.

    ``created_at`` is the run's UTC time as ``yyyy-MM-dd HH:mm:ss``.  Values
    are stored as given: the entry form limits ratings and pages, the log
    does not.
    """
    now = now or utc_now_text()
    top = log.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    ranged = _ranged(batch.select(*ENTRY_COLUMNS, *[c for c in order_by if c not in ENTRY_COLUMNS]), order_by)
    numbered = dense_sequence(ranged, ["_range"], order_by, "_k")
    return numbered.select((top + F.col("_k")).alias("id"), F.lit(now).alias("created_at"), *ENTRY_COLUMNS)


# ------------------------------------------------------------- the stored log

def read_log(spark: SparkSession, root: str, create: bool = True, until: int | None = None) -> DataFrame:
    """The current feedback log under ``root`` (or as of commit ``until``); an empty log when none exists yet."""
    try:
        return store.read_table(spark, root, FEEDBACK_TABLE, FEEDBACK_SCHEMA, versions=store.current_versions(spark, root, until))
    except store.TableNotFoundError:
        if not create:
            raise
        return spark.createDataFrame([], FEEDBACK_SCHEMA)


def change_log(spark: SparkSession, root: str, change: Callable[[int], dict[str, tuple[list[str], tuple]]]) -> DataFrame:
    """Commit what ``change`` makes of the log as of a commit; if another writer was faster, make it again.

    So no entry is lost when submissions, deletions and renumberings overlap.
    """
    store.update(spark, root, change)
    return read_log(spark, root)


def written(root: str, entries: DataFrame) -> str:
    return store.write_segment(entries.select(*FEEDBACK_COLUMNS), root, FEEDBACK_TABLE, store.new_commit_id())


def replace_log(spark: SparkSession, root: str, change: Callable[[DataFrame], DataFrame], create: bool = True) -> DataFrame:
    """Write what ``change`` makes of the log as a complete new version, then switch to it."""
    return change_log(spark, root, lambda seen: {
        FEEDBACK_TABLE: ([written(root, change(read_log(spark, root, create, seen)))], ())})


def submit_entries(spark: SparkSession, root: str, batch: DataFrame, order_by: list[str],
                   now: str | None = None) -> DataFrame:
    """Append a batch to the log (creating it if absent) without rewriting existing entries."""
    def add(seen: int) -> dict[str, tuple[list[str], tuple]]:
        try:
            current = store.current_versions(spark, root, seen).get(FEEDBACK_TABLE)
        except store.TableNotFoundError:
            current = None
        new = written(root, feedback_new_entries(read_log(spark, root, until=seen), batch, order_by, now))
        return {FEEDBACK_TABLE: ([*(current.segments if current else ()), new], ())}

    return change_log(spark, root, add)


def delete_and_resequence(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """The admin action: delete entries, then renumber the rest 1..N by creation time.

    Both steps are computed first and written as one new version, so the log
    is switched once; the next appended entry then gets N + 1.
    """
    return replace_log(spark, root, lambda log: feedback_resequence(feedback_delete(log, ids)), create=False)


def import_log(spark: SparkSession, root: str, entries: DataFrame) -> DataFrame:
    """Load an existing feedback log (for example an export) as the stored log."""
    return replace_log(spark, root, lambda log: entries)
