"""Behaviour that must hold whatever the files' layout, the values' precision and other writers do."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import pytest
from compare import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from martlake.operators import feedback, marts, profiling
from martlake.schemas import RAW_SCHEMAS
from martlake.session import scratch_dir
from martlake.sources import lake
from martlake.sources.raw import csv_ingest, read_raw
from martlake.streaming import sales as streams


def local(path: str) -> str:
    return path.replace("file://", "")


def test_streams_read_a_table_that_is_a_folder_of_part_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    raw = read_raw(spark, sf0001, "store_item_sales")
    raw.repartition(5).write.parquet(f"{folder}/store_item_sales.parquet")
    train = lake.lake_frames(spark, sf0001, ("train",))["train"]

    out, state = scratch_dir(spark, "days"), scratch_dir(spark, "state")
    calls = []

    def stop_once(batch, batch_id, write=streams._updates_writer(out)):
        write(batch, batch_id)  # written, but the batch is not recorded as done
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("stopped within a batch")

    stream = streams.sales_stream(spark, folder, max_files_per_trigger=2)
    keep = streams._updates_writer
    streams._updates_writer = lambda out_dir: stop_once
    try:
        with pytest.raises(Exception, match="stopped within a batch"):
            streams.stream_store_day_totals(stream, out, state)
    finally:
        streams._updates_writer = keep
    streams.stream_store_day_totals(stream, out, state)
    assert_same_rows(spark_rows(streams.read_store_day_totals(spark, out)), spark_rows(marts.store_day_sales(train)), abs_tol=1e-9)

    table, state = scratch_dir(spark, "ingested"), scratch_dir(spark, "state")
    streams.ingest_sales(streams.sales_stream(spark, folder), table, state)
    assert streams.read_ingested(spark, table).exceptAll(train).count() == 0
    assert streams.read_ingested(spark, table).count() == raw.count()


def test_units_are_summed_before_they_are_rounded(spark):
    def total(*values):
        frame = spark.createDataFrame([(v,) for v in values], "unit_sales double")
        return frame.agg(marts.as_units(marts.unit_total())).first()[0]

    assert total(*[0.0004] * 10) == pytest.approx(0.004)
    assert total(0.1, 0.2, None) == 0.3
    assert math.isnan(total(1.0, float("nan")))
    assert total(1e17, 2.5) == pytest.approx(1e17)
    assert total(None) is None


def submission(spark, comment):
    return spark.createDataFrame([("u", "p", 5, comment)], "user_name string, page string, rating bigint, comment string")


def test_overlapping_submissions_both_survive(spark, monkeypatch):
    root = scratch_dir(spark, "feedback")
    feedback.submit_entries(spark, root, submission(spark, "first"), ["comment"])
    written, other = feedback.written, []

    def late(*args):
        if not other:  # another writer is faster
            other.append(1)
            feedback.submit_entries(spark, root, submission(spark, "other"), ["comment"])
        return written(*args)

    monkeypatch.setattr(feedback, "written", late)
    log = feedback.submit_entries(spark, root, submission(spark, "mine"), ["comment"])
    assert sorted((r.id, r.comment) for r in log.collect()) == [(1, "first"), (2, "other"), (3, "mine")]


def test_samples_do_not_depend_on_where_the_lake_lies(spark, sf0001):
    root = scratch_dir(spark, "lake")
    lake.lake_build(spark, sf0001, root)
    moved = tempfile.mkdtemp(prefix="copied-") + "/k=1/lake"
    shutil.copytree(local(root), moved)
    drawn = [sorted(spark_rows(lake.fixed_sample(lake.lake_table(spark, d, "train"), 50, 3, folders=2)), key=str) for d in (root, moved)]
    assert drawn[0] == drawn[1] and len(drawn[0]) == 50


def test_csv_keeps_quotes_commas_and_line_breaks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "item_catalog.csv")
    with open(path, "w") as out:
        out.write('item_nbr,family,class,perishable\n1,"A ""big"", red\nbox",7,0\n2,B,8,1\n')
    rows = csv_ingest(spark, path, RAW_SCHEMAS["item_catalog"]).collect()
    assert [tuple(r) for r in rows] == [(1, 'A "big", red\nbox', 7, 0), (2, "B", 8, 1)]
    with pytest.raises(ValueError, match="dcoilwtico"):
        csv_ingest(spark, path, RAW_SCHEMAS["oil_prices"])


def test_a_seed_keeps_its_rows_under_any_split(spark, sf0001):
    def drawn():
        raw = read_raw(spark, sf0001, "store_item_sales")
        return [sorted(spark_rows(d), key=str) for d in (lake.bernoulli_sample(raw, 0.1, 5), lake.fixed_sample(raw, 100, 5))]

    before = drawn()
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
        assert drawn() == before
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    copies = tempfile.mkdtemp(prefix="copies-") + "/t.parquet"
    spark.range(2000).select(F.lit(1).alias("same")).write.parquet(copies)
    assert 100 < lake.bernoulli_sample(spark.read.parquet(copies), 0.1, 5).count() < 300


def test_profile_agrees_with_the_single_reports(spark, sf0001):
    tables = lake.lake_frames(spark, sf0001)
    tables["stores"] = tables["stores"].withColumn("year", F.lit(None).cast("int"))  # an ordinary column of that name
    got = {(r.section, r.table_name, r.column_name, r.metric): r.value for r in profiling.lake_profile(tables).where("section <> 'previews'").collect()}
    for r in profiling.row_counts(tables).collect():
        assert got["row_counts", r.table_name, None, "row_count"] == str(r.row_count)
    for r in profiling.null_profile(tables).collect():
        assert got["nulls", r.table_name, r.column_name, "null_count"] == str(r.null_count)
        assert got["nulls", r.table_name, r.column_name, "null_pct"] == str(r.null_pct)
    assert got["nulls", "stores", "year", "null_count"] == "54"
    means = profiling.column_averages(tables["train"], tables["transactions"], tables["oil"]).first()
    assert float(got["averages", "train", "unit_sales", "average"]) == pytest.approx(means.avg_unit_sales)
    for r in profiling.yearly_distribution(tables["train"]).collect():
        year = None if r.year is None else str(r.year)
        assert got["yearly", "train", year, "row_count"] == str(r.row_count)
    for r in profiling.date_ranges({t: tables[t] for t in ("train", "oil")}).collect():
        assert got["date_ranges", r.table_name, "date", "min_date"] == str(r.min_date)
    previews = profiling.lake_profile(tables).where("section = 'previews'").groupBy("table_name").count()
    assert {tuple(r) for r in previews.collect()} == {(t, 10) for t in tables}
