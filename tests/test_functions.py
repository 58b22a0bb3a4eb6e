"""Column helpers and the ordering primitives, against hand-worked values and brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from martlake.functions import (file_extension, is_absolute_path, parse_mixed_date, percent_decimal,
                                round_half_away, size_label)
from martlake.operators.ordering import dense_sequence, running_total_desc


def test_parse_mixed_date(spark):
    texts = ["2013-01-02", "02/01/2013", "2013-1-2", "2/1/2013", "31/02/2013", "15-03-2016", "NA", "",
             "2016-02-30", "2014/05/06", "2017-08-15T00:00", "00/00/0000", "12345-01-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    out = [r[0] for r in spark_rows(df.select(parse_mixed_date("d")))]
    jan2 = dt.date(2013, 1, 2)
    assert out == [jan2, jan2, jan2, jan2] + [None] * 10


def test_round_half_away_rounds_the_stored_double(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.5,), (0.125,), (None,)], "x double")
    out = [r[0] for r in spark_rows(df.select(round_half_away("x", 2)))]
    assert out == [1.0, 2.68, -1.5, 0.13, None]
    assert [r[0] for r in spark_rows(df.select(round_half_away("x", 0)))][2] == -2.0


def test_percent_decimal_is_exact(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 0)], "p long, w long")
    out = [r[0] for r in spark_rows(df.select(percent_decimal("p", "w")))]
    assert [None if v is None else str(v) for v in out] == ["33.33", "66.67", "12.50", None]


def test_size_label(spark):
    df = spark.createDataFrame([(0,), (512,), (1023,), (1024,), (1536,), (1048576 * 5,), (1024 ** 4 * 3,)], "b long")
    out = [r[0] for r in spark_rows(df.select(size_label("b")))]
    assert out == ["0.00 ", "512.00 ", "1023.00 ", "1.00 KB", "1.50 KB", "5.00 MB", "3.00 TB"]


def test_path_rules(spark):
    paths = ["/a", "C:\\a", "a/b", "file:/x/y.parquet", "main/t/f.parquet", "noext"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    out = spark_rows(df.select(is_absolute_path("p"), file_extension("p")))
    assert [r[0] for r in out] == [True, True, False, False, False, False]
    assert [r[1] for r in out] == ["./a", ".C:\\a", ".a/b", ".parquet", ".parquet", ".noext"]


def test_running_total_matches_brute_force(spark):
    rng = random.Random(7)
    values = [rng.choice([rng.randint(-50, 50), rng.randint(0, 5), round(rng.random() * 1e5, 3)]) for _ in range(400)]
    values += [None, None, 0.0, 1024.0, 1024.0, 2048.0]
    df = spark.createDataFrame([(i, float(v) if v is not None else None) for i, v in enumerate(values)],
                               "k long, v double")
    out = {r["k"]: (r["running"], r["grand"]) for r in running_total_desc(df, "v").collect()}
    present = [v for v in values if v is not None]
    grand = sum(present)
    for k, v in enumerate(values):
        running, g = out[k]
        assert g == pytest.approx(grand, rel=1e-12, abs=1e-6)
        if v is None:
            assert running is None
        else:
            assert running == pytest.approx(sum(w for w in present if w >= v), rel=1e-12, abs=1e-6)


def test_dense_sequence_matches_sort(spark):
    rng = random.Random(3)
    rows = [(i, f"2026-0{rng.randint(1, 3)}-1{rng.randint(0, 9)} 10:00:0{rng.randint(0, 2)}") for i in range(300)]
    df = spark.createDataFrame(rows, "id long, created_at string")
    ranged = df.repartitionByRange(5, "created_at", "id").withColumn("_range", F.spark_partition_id()).checkpoint()
    out = {r["id"]: r["seq"] for r in dense_sequence(ranged, ["_range"], ["created_at", "id"]).collect()}
    expected = {row[0]: n for n, row in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), start=1)}
    assert out == expected
