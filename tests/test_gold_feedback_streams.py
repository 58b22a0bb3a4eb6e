"""Gold publishing, the feedback log and the sales streams."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from martlake.operators import feedback, insights, marts
from martlake.schemas import FEEDBACK_SCHEMA
from martlake.session import scratch_dir
from martlake.sources import gold, lake
from martlake.sources.raw import read_raw
from martlake.streaming import sales as streams

MART_COLUMNS = {"q1_pareto_analysis": 5, "q2_perishable_growth": 5, "q3_top_products_city": 4,
                "q4_basket_size_analysis": 5, "q5_holiday_impact": 5, "q6_geo_cube": 4,
                "q7_sales_monthly_pivot": 13, "q8_oil_sales": 3}
SAMPLE_COLUMNS = {"sample_train": 6, "sample_items": 4, "sample_stores": 5, "sample_transactions": 3,
                  "sample_oil": 2, "sample_holidays_events": 6}


@pytest.fixture(scope="module")
def built_gold(spark, sf001):
    lake_dir, gold_dir = scratch_dir(spark, "lake"), scratch_dir(spark, "gold")
    lake.lake_build(spark, sf001, lake_dir)
    inventory = spark_rows(gold.gold_build(spark, lake_dir, gold_dir))
    return lake_dir, gold_dir, inventory


def test_inventory_lists_marts_and_samples(built_gold):
    _, _, inventory = built_gold
    cols = {r[0]: r[2] for r in inventory}
    assert cols == {**MART_COLUMNS, **SAMPLE_COLUMNS}
    rows = {r[0]: r[1] for r in inventory}
    assert all(rows[s] == 300 for s in ["sample_train", "sample_items", "sample_transactions", "sample_oil"])
    assert rows["sample_stores"] == 54


def test_gold_marts_equal_the_standalone_marts(spark, sf001, built_gold):
    _, gold_dir, _ = built_gold
    t = lake.lake_frames(spark, sf001)
    published = gold.read_gold(spark, gold_dir)
    pairs = {
        "q1_pareto_analysis": marts.pareto_analysis(t["train"], t["items"]),
        "q3_top_products_city": marts.top_products_city(t["train"], t["items"], t["stores"]),
        "q5_holiday_impact": marts.holiday_impact(t["train"], t["stores"], t["holidays_events"]),
        "q7_sales_monthly_pivot": marts.sales_monthly_pivot(t["train"]),
        "q8_oil_sales": marts.oil_sales(t["train"], t["oil"]),
    }
    for name, direct in pairs.items():
        assert_same_rows(spark_rows(published[name]), spark_rows(direct), abs_tol=0.011)


def test_publishing_twice_keeps_feedback_and_counts(spark, built_gold, sf0001):
    lake_dir, gold_dir, inventory = built_gold
    feedback.import_log(spark, gold_dir, read_raw(spark, sf0001, "feedback_log"))
    again = spark_rows(gold.gold_build(spark, lake_dir, gold_dir))
    assert sorted(r[:3] for r in again if r[0].startswith("q")) == sorted(r[:3] for r in inventory if r[0].startswith("q"))
    assert feedback.read_log(spark, gold_dir).count() == read_raw(spark, sf0001, "feedback_log").count()
    summary = spark_rows(insights.inventory_summary(gold.read_gold(spark, gold_dir, ["gold_inventory"])["gold_inventory"]))
    assert summary[0][:2] == (8, 6)


def test_gold_catalog_previews_stored_rows(spark, built_gold):
    _, gold_dir, _ = built_gold
    rows = {r[0]: r for r in spark_rows(gold.gold_catalog(spark, gold_dir))}
    assert rows["gold_inventory"][2] == 3
    stores = gold.read_gold(spark, gold_dir, ["q6_geo_cube"])["q6_geo_cube"]
    preview = json.loads(rows["q6_geo_cube"][3])
    assert 1 <= len(preview) <= 5
    stored = {tuple(r) for r in stores.collect()}
    assert all((p["state"], p["city"], p["total_sales"], p["aggregation_level"]) in stored for p in preview)


def test_gold_query_binds_parameters(spark, built_gold):
    _, gold_dir, _ = built_gold
    df = gold.gold_query(spark, gold_dir, "SELECT city, rank_in_city FROM IDENTIFIER(:t) WHERE rank_in_city <= :r",
                         {"t": "q3_top_products_city", "r": 1})
    assert df.count() > 0 and all(r[1] == 1 for r in df.collect())


# ------------------------------------------------------------- feedback

def _log(spark, rows):
    """Made-up feedback entries: (id, created_at, rating)."""
    return spark.createDataFrame([(i, t, "user", "Overview", r, "made-up comment") for i, t, r in rows], FEEDBACK_SCHEMA)


def test_delete_renumber_append(spark):
    root = scratch_dir(spark, "feedback")
    feedback.import_log(spark, root, _log(spark, [(1, "2026-01-01 10:00:00", 5), (2, "2026-01-02 10:00:00", 4),
                                                   (3, "2026-01-03 10:00:00", 3)]))
    ids = spark.createDataFrame([(2,)], "id long")
    after = spark_rows(feedback.delete_and_resequence(spark, root, ids).orderBy("id"))
    assert [(r[0], r[1]) for r in after] == [(1, "2026-01-01 10:00:00"), (2, "2026-01-03 10:00:00")]
    batch = spark.createDataFrame([("new", "General", 5, "made-up", 1)],
                                  "user_name string, page string, rating long, comment string, pos long")
    log = spark_rows(feedback.submit_entries(spark, root, batch, ["pos"], now="2026-02-01 00:00:00").orderBy("id"))
    assert [r[0] for r in log] == [1, 2, 3] and log[2][1] == "2026-02-01 00:00:00"


def test_submit_creates_log_and_keeps_values(spark):
    root = scratch_dir(spark, "feedback")
    batch = spark.createDataFrame([(None, "", 9, "line one\nline two", 2), ("  Åsa ", None, None, None, 1)],
                                  "user_name string, page string, rating long, comment string, pos long")
    log = spark_rows(feedback.submit_entries(spark, root, batch, ["pos"]).orderBy("id"))
    assert [r[0] for r in log] == [1, 2]
    assert log[0][2:] == ("  Åsa ", None, None, None) and log[1][2:] == (None, "", 9, "line one\nline two")


def test_resequence_orders_by_time_then_id_and_delete_absent_is_noop(spark):
    log = _log(spark, [(10, "2026-01-02 00:00:00", 1), (4, "2026-01-02 00:00:00", 2), (7, "2026-01-01 00:00:00", 3)])
    out = spark_rows(feedback.feedback_resequence(log).orderBy("id"))
    assert [(r[0], r[4]) for r in out] == [(1, 3), (2, 2), (3, 1)]
    kept = feedback.feedback_delete(log, spark.createDataFrame([(99,)], "id long"))
    assert kept.count() == 3


# ------------------------------------------------------------- streams

def _deliver(df, folder, name):
    """Put the rows as one more part file into the folder's sales table."""
    tmp = tempfile.mkdtemp(prefix="arrival-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    arrivals = os.path.join(folder, "store_item_sales.parquet")
    os.makedirs(arrivals, exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(arrivals, f"{name}.parquet"))


def _write_arrivals(spark, source, folder, splits):
    """Copy the raw sales rows into several arrival files, split by id ranges, oldest first."""
    raw = read_raw(spark, source, "store_item_sales")
    for lo, hi in splits:
        _deliver(raw.where((F.col("id") >= lo) & (F.col("id") < hi)), folder, f"{lo:09d}")


def test_store_day_stream_survives_restart_and_late_rows(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    out_dir, state = scratch_dir(spark, "sd-out"), scratch_dir(spark, "sd-state")
    top = read_raw(spark, sf0001, "store_item_sales").agg(F.max("id")).first()[0] + 1
    _write_arrivals(spark, sf0001, folder, [(0, top // 3), (top // 3, 2 * top // 3)])
    streams.stream_store_day_totals(streams.sales_stream(spark, folder), out_dir, state)
    _write_arrivals(spark, sf0001, folder, [(2 * top // 3, top)])
    streams.stream_store_day_totals(streams.sales_stream(spark, folder), out_dir, state)
    got = streams.read_store_day_totals(spark, out_dir)
    expected = marts.store_day_sales(lake.lake_frames(spark, sf0001, ("train",))["train"])
    assert_same_rows(spark_rows(got), spark_rows(expected), abs_tol=1e-6)


def test_ingest_stream_is_exactly_once_across_restarts(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    table, state = scratch_dir(spark, "ingest"), scratch_dir(spark, "ingest-state")
    top = read_raw(spark, sf0001, "store_item_sales").agg(F.max("id")).first()[0] + 1
    _write_arrivals(spark, sf0001, folder, [(0, top // 2)])
    streams.ingest_sales(streams.sales_stream(spark, folder), table, state)
    streams.ingest_sales(streams.sales_stream(spark, folder), table, state)  # nothing new: no repeats
    _write_arrivals(spark, sf0001, folder, [(top // 2, top)])
    streams.ingest_sales(streams.sales_stream(spark, folder), table, state)
    got = streams.read_ingested(spark, table)
    expected = lake.lake_frames(spark, sf0001, ("train",))["train"]
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    lake_dir = scratch_dir(spark, "lake")
    streams.attach_to_lake(spark, table, lake_dir)
    attached = lake.lake_table(spark, lake_dir, "train")
    assert attached.columns == expected.columns and attached.exceptAll(expected).count() == 0
    assert expected.exceptAll(attached).count() == 0


def test_monthly_stream_counts_late_rows_in_their_month(spark):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    out_dir, state = scratch_dir(spark, "m-out"), scratch_dir(spark, "m-state")
    schema = "id long, date string, store_nbr long, item_nbr long, unit_sales double, onpromotion string"
    first = spark.createDataFrame([(1, "2014-01-05", 1, 1, 2.0, "False"), (2, "2014-02-05", 1, 1, None, "True")], schema)
    late = spark.createDataFrame([(3, "05/01/2014", 1, 1, 3.0, None), (4, "NA", 1, 1, 1.0, None)], schema)
    _deliver(first, folder, "0")
    streams.stream_monthly_units(streams.sales_stream(spark, folder), out_dir, state)
    _deliver(late, folder, "9")
    streams.stream_monthly_units(streams.sales_stream(spark, folder), out_dir, state)
    late.write.parquet(f"{folder}/store_item_sales_backup.parquet")  # another table with a similar name
    streams.stream_monthly_units(streams.sales_stream(spark, folder), out_dir, state)
    got = spark_rows(streams.read_monthly_units(spark, out_dir))
    assert got == [(dt.date(2014, 1, 1), 5.0, 2), (dt.date(2014, 2, 1), None, 1)]


def test_load_mart_in_serving_order(spark, built_gold):
    _, gold_dir, _ = built_gold
    q4 = spark_rows(gold.load_mart(spark, gold_dir, "q4_basket_size_analysis"))
    assert [r[4] for r in q4] == sorted(r[4] for r in q4)


def test_gold_over_the_sample_lake(spark, sf001):
    lake_dir, gold_dir = scratch_dir(spark, "sample-lake"), scratch_dir(spark, "sample-gold")
    counts = {r[0]: r[1] for r in spark_rows(lake.lake_build(spark, sf001, lake_dir, sample_fraction=0.01, seed=3))}
    inventory = {r[0]: (r[1], r[2]) for r in spark_rows(gold.gold_build(spark, lake_dir, gold_dir))}
    assert set(inventory) == set(MART_COLUMNS) | set(SAMPLE_COLUMNS)
    assert inventory["sample_train"][0] == min(300, counts["train"])
    assert inventory["sample_stores"] == (54, 5)
    q1_items = spark_rows(gold.read_gold(spark, gold_dir, ["q1_pareto_analysis"])["q1_pareto_analysis"]
                          .agg(F.count(F.lit(1))))[0][0]
    assert inventory["q1_pareto_analysis"][0] == q1_items <= 4100
