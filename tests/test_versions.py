"""Differences of lake versions, the clean fact under a stream, and quantiles that deliveries continue."""

from __future__ import annotations

import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.operators import quantiles
from martlake.plans import lake as lake_jobs
from martlake.session import scratch_dir
from martlake.sources import lake
from martlake.sources.raw import read_raw


def delivered(spark, folder, *batches):
    return read_raw(spark, folder, "sales_deliveries").where(F.col("batch_nbr").isin(*batches))


def test_quantiles_stay_within_their_error(spark, sf001):
    root, rng = scratch_dir(spark, "quantiles"), np.random.default_rng(2)
    values = {1: rng.lognormal(1, 2, 40000).round(3), 2: np.repeat([5.0, -1.0], [9000, 100]), 3: np.array([7.0]), 4: np.array([1.0, 2.0, 3.0])}
    rows = [(item, float(v)) for item, vs in values.items() for v in vs]
    frame = spark.createDataFrame([*rows, (3, None), (9, None)], "item_nbr long, unit_sales double").withColumn("part", F.floor(F.rand(3) * 6)).cache()
    for part in range(6):
        for _ in range(1 + (part == 2)):  # one delivery comes twice
            quantiles.take_in(spark, root, frame.where(F.col("part") == part), str(part))
    got = {r.item_nbr: r for r in quantiles.unit_quantiles(spark, root).collect()}
    assert {i: r.n_rows for i, r in got.items()} == {i: len(v) for i, v in values.items()}
    check_error(got, values)
    job = {r.item_nbr: r for r in lake_jobs.unit_quantiles_job(spark, sf001).collect()}
    both = read_raw(spark, sf001, "store_item_sales").select("item_nbr", "unit_sales").union(
        read_raw(spark, sf001, "sales_deliveries").select("item_nbr", "unit_sales")).dropna(subset=["unit_sales"]).toPandas()
    groups = {item: g.to_numpy() for item, g in both.groupby("item_nbr")["unit_sales"]}
    assert {i: r.n_rows for i, r in job.items()} == {i: len(v) for i, v in groups.items()}
    check_error(job, groups)


def check_error(got, values, error=0.005):
    for item, v in values.items():
        for q, estimate in ((0.5, got[item].median_units), (0.99, got[item].p99_units)):
            assert (v < estimate).sum() <= (q + error) * len(v) and (v <= estimate).sum() >= (q - error) * len(v)
            assert v.min() <= estimate <= v.max()
