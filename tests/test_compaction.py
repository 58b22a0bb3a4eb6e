"""Merged files hold the same rows, whatever else happens to the table meanwhile."""

from __future__ import annotations

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from martlake.plans import lake as lake_jobs
from martlake.session import scratch_dir
from martlake.sources import compaction, lake
from martlake.sources.raw import read_raw


@pytest.fixture
def delivered(spark, sf0001):
    """A lake whose sales came in four pieces."""
    root = scratch_dir(spark, "lake")
    lake.write_lake(spark, root, lake.lake_frames(spark, sf0001, ("train",)))
    rows = read_raw(spark, sf0001, "sales_deliveries")
    for batch in (1, 2, 3):
        lake.append_sales(spark, root, rows.where(F.col("batch_nbr") == batch))
    return root


def sales(spark, root):
    return sorted(spark_rows(lake.lake_table(spark, root, "train")), key=str)


def merged(spark, root, target=compaction.TARGET_BYTES):
    return {(r.year, r.month): r for r in lake.compact_sales(spark, root, target).collect()}


def test_the_job_counts_every_row(spark, sf0001):
    rows = lake_jobs.lake_compact_job(spark, sf0001).collect()
    both = sum(read_raw(spark, sf0001, t).count() for t in ("store_item_sales", "sales_deliveries"))
    assert sum(r.row_count for r in rows) == both and max(r.files_before for r in rows) >= 11
