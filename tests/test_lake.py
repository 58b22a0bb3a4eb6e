"""Loading and reading the lake: round trips, atomic replacement, samples and file audits."""

from __future__ import annotations

import collections
import json
import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from martlake.operators import audit, marts, profiling
from martlake.schemas import RAW_SCHEMAS
from martlake.session import scratch_dir
from martlake.sources import lake
from martlake.sources.raw import csv_ingest, read_raw


def _fresh(spark, name):
    return scratch_dir(spark, name)


def test_lake_round_trip_keeps_every_row(spark, odd):
    lake_dir = _fresh(spark, "lake")
    counts = dict(spark_rows(lake.lake_build(spark, odd, lake_dir)))
    raw = {t: read_raw(spark, odd, s).count() for t, s in
           [("train", "store_item_sales"), ("items", "item_catalog"), ("stores", "store_list"),
            ("oil", "oil_prices"), ("transactions", "store_transactions"), ("holidays_events", "holiday_events")]}
    assert counts == raw
    train = lake.lake_table(spark, lake_dir, "train")
    assert train.columns == ["id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"]
    expected = lake.lake_frames(spark, odd, ("train",))["train"]
    assert train.exceptAll(expected).count() == 0 and expected.exceptAll(train).count() == 0
    hol = lake.lake_table(spark, lake_dir, "holidays_events")
    assert dict(hol.schema.fields[4].jsonValue())["type"] == "boolean"
    assert hol.columns[-1] == "date"


def test_missing_input_raises_and_keeps_old_lake(spark, sf0001):
    lake_dir = _fresh(spark, "lake")
    lake.lake_build(spark, sf0001, lake_dir)
    before = lake.lake_table(spark, lake_dir, "oil").count()
    broken = tempfile.mkdtemp(prefix="partial-inputs-")
    for name in ["store_item_sales", "item_catalog", "store_list", "oil_prices", "holiday_events"]:
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(broken, f"{name}.parquet"))
    with pytest.raises(FileNotFoundError, match="store_transactions"):
        lake.lake_build(spark, broken, lake_dir)
    assert lake.lake_table(spark, lake_dir, "oil").count() == before


def test_rebuild_replaces_lake_as_a_whole(spark, sf0001, sf001):
    lake_dir = _fresh(spark, "lake")
    lake.lake_build(spark, sf001, lake_dir)
    first = dict(spark_rows(lake.lake_row_counts(spark, lake_dir)))
    lake.lake_build(spark, sf0001, lake_dir)
    second = dict(spark_rows(lake.lake_row_counts(spark, lake_dir)))
    assert second["train"] == read_raw(spark, sf0001, "store_item_sales").count()
    assert first["train"] != second["train"]


def test_dimension_load_is_byte_for_byte(spark, odd):
    items = lake.dimension_load(spark, odd, _fresh(spark, "lake"))
    raw = read_raw(spark, odd, "item_catalog")
    assert items.exceptAll(raw).count() == 0 and raw.exceptAll(items).count() == 0


def test_bernoulli_sample_bounds_and_repeatability(spark, sf001):
    raw = read_raw(spark, sf001, "store_item_sales")
    n = raw.count()
    a = lake.bernoulli_sample(raw, 0.01, 7)
    b = lake.bernoulli_sample(raw, 0.01, 7)
    count = a.count()
    assert abs(count - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))
    assert a.exceptAll(raw).count() == 0  # a multiset subset of the stored rows


def test_sample_lake_flags_size(spark, sf001):
    out = {r[0]: (r[1], r[2]) for r in spark_rows(
        lake.lake_build(spark, sf001, _fresh(spark, "lake"), sample_fraction=0.01, max_rows=10))}
    assert out["train"][1] is True and out["items"] == (4100, False)


def test_fixed_sample(spark, sf0001):
    frames = lake.lake_frames(spark, sf0001, ("stores", "train"))
    assert frames["stores"].count() == 54 and lake.fixed_sample(frames["stores"], 300, 1).count() == 54
    s1, s2 = lake.fixed_sample(frames["train"], 300, 1), lake.fixed_sample(frames["train"], 300, 1)
    assert s1.count() == 300
    assert sorted(spark_rows(s1)) == sorted(spark_rows(s2))
    assert s1.exceptAll(frames["train"]).count() == 0


def test_csv_ingest_casts_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "stores.csv")
    with open(path, "w") as fh:  # made-up rows, columns out of order
        fh.write("city,store_nbr,cluster,state,type\nQuito,1,13,Pichincha,D\nManta,2,x,Manabi,A\n")
    df = csv_ingest(spark, path, RAW_SCHEMAS["store_list"])
    assert df.columns == ["store_nbr", "city", "state", "type", "cluster"]
    assert spark_rows(df.orderBy("store_nbr")) == [(1, "Quito", "Pichincha", "D", 13), (2, "Manta", "Manabi", "A", None)]


def test_null_profile_of_empty_table(spark):
    empty = spark.createDataFrame([], "a long, b string")
    out = spark_rows(profiling.null_profile({"t": empty}))
    assert sorted(out) == [("t", "a", 0, 0.0), ("t", "b", 0, 0.0)]
    one = spark.createDataFrame([(1,), (None,), (None,), (4,)], "a long")
    assert spark_rows(profiling.null_profile({"t": one})) == [("t", "a", 2, 50.0)]


def test_table_preview_rows_are_stored_rows(spark, sf0001):
    tables = lake.lake_frames(spark, sf0001)
    out = spark_rows(profiling.table_preview(tables, 10))
    per_table = collections.Counter(r[0] for r in out)
    assert all(per_table[t] == min(10, df.count()) for t, df in tables.items())
    stored = {tuple(None if v is None else str(v) for v in r) for r in tables["items"].collect()}
    assert all(tuple(r[1]) in stored for r in out if r[0] == "items")


def test_file_manifest_lists_each_tables_paths_up_to_limit(spark, sf001):
    files = read_raw(spark, sf001, "lake_files")
    out = spark_rows(audit.file_manifest(files, limit=20))
    paths = spark_rows(audit.file_paths(files).distinct())
    available = collections.Counter(r[0] for r in paths)
    listed = collections.Counter(r[0] for r in out)
    assert all(listed[t] == min(20, n) for t, n in available.items())
    assert {(r[0], r[1], r[2]) for r in out} <= set(paths)
    for r in out:
        assert r[3] == (not (r[1].startswith("/") or r[1][1:2] == ":"))


def test_lake_file_listing_is_relative(spark, sf0001):
    lake_dir = _fresh(spark, "lake")
    lake.lake_build(spark, sf0001, lake_dir)
    listing = audit.lake_file_listing(spark, lake_dir, "*.parquet")
    audit_rows = spark_rows(audit.path_audit(listing))
    assert audit_rows and all(r[3] == 0 and r[5] is False for r in audit_rows)


def test_approx_items_within_bound(spark, sf001):
    train = lake.lake_frames(spark, sf001, ("train",))["train"]
    approx = marts.approx_items_per_store_month(train)
    exact = (train.where(F.col("date").isNotNull())
             .groupBy("store_nbr", F.trunc("date", "month").alias("month"))
             .agg(F.count_distinct("item_nbr").alias("exact")))
    joined = spark_rows(approx.join(exact, ["store_nbr", "month"], "full"))
    assert joined
    for _, _, a, e in joined:
        assert a is not None and e is not None
        assert abs(a - e) <= (1 if e < 20 else 0.05 * e)


def test_lake_from_csv_inputs_equals_lake_from_parquet(spark, odd):
    csv_dir = tempfile.mkdtemp(prefix="csv-inputs-")
    for name in ["store_item_sales", "item_catalog", "store_list", "oil_prices", "holiday_events",
                 "store_transactions"]:
        (read_raw(spark, odd, name).write.option("header", "true")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(os.path.join(csv_dir, f"{name}.csv")))
    from_csv, from_parquet = _fresh(spark, "lake"), _fresh(spark, "lake")
    lake.lake_build(spark, csv_dir, from_csv, source_format="csv")
    lake.lake_build(spark, odd, from_parquet)
    for table in ["train", "items", "stores", "oil", "transactions", "holidays_events"]:
        a, b = lake.lake_table(spark, from_csv, table), lake.lake_table(spark, from_parquet, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table
    with pytest.raises(FileNotFoundError):
        lake.lake_build(spark, odd, _fresh(spark, "lake"), source_format="csv")


def test_lake_verify_flags_only_in_sample_mode(spark, odd):
    train = lake.lake_frames(spark, odd, ("train",))["train"]
    full = spark_rows(lake.lake_verify(train))[0]
    assert full[0] == train.count() and full[3] is False
    assert full[1] <= full[2]
    assert spark_rows(lake.lake_verify(train, max_rows=10))[0][3] is True
    assert spark_rows(lake.lake_verify(train, max_rows=10 ** 9))[0][3] is False
