"""Gold refreshed after deliveries, the clean load, and the marts on city days and promotions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from compare import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from martlake.operators import forecast, marts
from martlake.plans import lake as lake_jobs
from martlake.session import scratch_dir
from martlake.sources import cleaning, gold, lake
from martlake.sources.raw import read_raw


@pytest.fixture(scope="module")
def built(spark, sf0001):
    lake_dir, gold_dir = scratch_dir(spark, "lake"), scratch_dir(spark, "gold")
    lake.lake_build(spark, sf0001, lake_dir)
    gold.gold_build(spark, lake_dir, gold_dir)
    return lake_dir, gold_dir


def gold_rows(spark, folder):
    return {name: sorted(spark_rows(df), key=str) for name, df in gold.read_gold(spark, folder).items() if name.startswith("q")}


def test_a_refresh_reads_only_the_new_segment(spark, sf0001, built, monkeypatch):
    lake_dir, gold_dir = built
    old = read_raw(spark, sf0001, "sales_deliveries").limit(50).withColumn("date", F.lit("2015-03-02"))
    lake.append_sales(spark, lake_dir, old)
    read = []
    grains = gold.sales_grains
    monkeypatch.setattr(gold, "sales_grains", lambda train: read.append(train.count()) or grains(train))
    assert all(r.republished for r in gold.gold_refresh(spark, lake_dir, gold_dir).collect())
    assert read == [50]
    lake.lake_build(spark, sf0001, lake_dir)
    with pytest.raises(ValueError, match="build gold anew"):
        gold.gold_refresh(spark, lake_dir, gold_dir)


def test_sales_without_an_id_are_not_copies_of_each_other(spark):
    rows = [(None, "2014-3-7", 1, 10, 2.0), (None, "2014-3-8", 1, 10, 3.0), (None, "NA", 1, 10, 1.0), (4, "2014-3-7", 1, 10, 2.0), (4, "2014-3-7", 1, 10, 2.0)]
    raw = spark.createDataFrame(rows, "id long, date string, store_nbr long, item_nbr long, unit_sales double")
    items, stores = spark.createDataFrame([(10,)], "item_nbr long"), spark.createDataFrame([(1,)], "store_nbr long")
    checked = cleaning.check_sales(raw, items, stores).collect()
    assert sorted(((r.id, r.date) for r in checked), key=str) == [(4, "2014-3-7"), (None, "2014-3-7"), (None, "2014-3-8"), (None, "NA")]


def test_no_task_sorts_more_sales_than_fit_its_memory(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "RANGE_ROWS", 100)
    raw = spark.range(1200).selectExpr("id", "'2014-3-7' date", "1L store_nbr", "10L item_nbr", "1D unit_sales", "'True' onpromotion")
    items, stores = spark.createDataFrame([(10,)], "item_nbr long"), spark.createDataFrame([(1,)], "store_nbr long")
    sizes = [r["count"] for r in cleaning.check_sales(raw, items, stores).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1200 and max(sizes) <= 200


def test_very_many_ranges_are_dealt_in_steps_that_tasks_need_not_gather_rows_for(spark, monkeypatch):
    rows = spark.range(1200).selectExpr("id % 1000 id", "1D unit_sales")
    assert cleaning.in_ranges(rows, 300).rdd.getNumPartitions() <= 200
    monkeypatch.setattr(cleaning, "DEALT", 3)
    once = cleaning.each_once(rows, F.lit(False), 12)
    assert sorted(r.id for r in once.collect()) == [*range(1000)]
    sizes = [r["count"] for r in once.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 3 and max(sizes) <= 200
    assert once._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 2


def test_city_days_add_up_to_the_basket_mart(spark, sf001):
    days = lake_jobs.store_day_sales_by_city_job(spark, sf001)
    frames = lake.lake_frames(spark, sf001, ("train", "transactions", "stores"))
    basket = marts.basket_size_analysis(frames["train"], frames["transactions"], frames["stores"]).select(
        "city", "total_items_sold", "total_transactions")
    summed = days.groupBy("city").agg(F.sum("basket_units"), F.sum("transactions")).where("`sum(transactions)` is not null")
    assert_same_rows(sorted(spark_rows(summed)), sorted(spark_rows(basket)), abs_tol=1e-6)
    total = frames["train"].where("date is not null").join(frames["stores"], "store_nbr").agg(F.sum("unit_sales")).first()[0]
    assert days.agg(F.sum("total_units")).first()[0] == pytest.approx(total)


def test_promotion_lift(spark):
    rows = [(1, 3.0, "True"), (1, 5.0, "TRUE"), (1, 2.0, "False"), (1, 9.0, None), (1, None, "True"), (2, 1.0, "True"),
            (3, 1.0, "True"), (3, 0.0, "False"), (4, 1.0, "True"), (4, 1.0, "False")]
    sales = spark.createDataFrame(rows, "item_nbr long, unit_sales double, onpromotion string")
    items = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "item_nbr long, family string")
    assert sorted(spark_rows(marts.promotion_lift(sales, items))) == [(1, "A", 2, 1, 4.0, 2.0, 100.0), (3, "C", 1, 1, 1.0, 0.0, None)]


def test_sample_choices_come_from_the_inventory(spark, sf0001):
    rows = lake_jobs.sample_table_choices_job(spark, sf0001).collect()
    assert [r.position for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r.table_name for r in rows] == sorted(r.table_name for r in rows)


def test_month_revisions_follow_the_deliveries(spark, sf001):
    got = {(r.batch_nbr, r.month): r for r in lake_jobs.stream_month_revisions_job(spark, sf001).collect()}
    first = lake.lake_frames(spark, sf001, ("train",))["train"]
    later = lake.date_normalize(read_raw(spark, sf001, "sales_deliveries"))
    months = {r[0]: r[1] or 0 for r in first.groupBy(F.trunc("date", "month")).agg(F.sum("unit_sales")).collect()}
    rows = later.where("date is not null").groupBy("batch_nbr", F.trunc("date", "month").alias("month")).agg(
        F.count("id").alias("n"), F.sum("unit_sales").alias("u")).orderBy("batch_nbr").collect()
    assert len(got) == len(rows)
    for r in rows:
        found, before = got[r.batch_nbr, r.month], months.get(r.month, 0)
        months[r.month] = before + (r.u or 0)
        assert found.added_rows == r.n
        assert (found.units_before, found.units_after) == pytest.approx((before, months[r.month]))
    last = {}
    for (_, month), r in sorted(got.items()):
        assert r.units_before == last.get(month, r.units_before)  # to the last digit
        last[month] = r.units_after


def test_forecast_is_no_worse_than_the_mean_and_ignores_test_days(spark, sf001):
    rows = lake_jobs.demand_forecast_job(spark, sf001).toPandas()

    def error(column):
        return ((np.log1p(rows[column]) - np.log1p(rows["actual_units"].clip(lower=0))) ** 2).mean() ** 0.5

    assert len(rows) == len(rows.drop_duplicates(["store_nbr", "family", "date"])) and rows["date"].nunique() == 16
    assert (rows["forecast_units"] >= 0).all() and error("forecast_units") <= 1.02 * error("baseline_units")
    day = dt.date(2017, 1, 31)
    daily = spark.createDataFrame([(1, "A", day - dt.timedelta(days=i), float(i % 7)) for i in range(80)], "store_nbr long, family string, date date, units double")
    changed = daily.withColumn("units", F.when(F.col("date") > F.lit(day - dt.timedelta(days=16)), 1e6).otherwise(F.col("units")))
    made = [sorted(spark_rows(forecast.proven_forecast(d, day).drop("actual_units"))) for d in (daily, changed)]
    assert made[0] == made[1] and len(made[0]) == 16
