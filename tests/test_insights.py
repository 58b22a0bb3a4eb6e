"""Report analytics over small made-up marts: edge cases the full tables do not show."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import spark_rows
from martlake.operators import insights

Q7_COLUMNS = "year bigint, " + ", ".join(f"`{m}` double" for m in range(1, 13))


def _q7(spark, rows):
    return spark.createDataFrame([(y, *cells, *([None] * (12 - len(cells)))) for y, cells in rows], Q7_COLUMNS)


def test_seasonality_skips_missing_months(spark):
    q7 = _q7(spark, [(2014, [10.0, 4.0]), (2015, [20.0, None]), (None, [])])
    out = spark_rows(insights.seasonality_profile(q7))
    assert len(out) == 12 and out[0] == (1, 15.0) and out[1] == (2, 4.0) and out[2] == (3, None)
    only_2015 = spark_rows(insights.seasonality_profile(q7, years=[2015]))
    assert only_2015[0] == (1, 20.0) and only_2015[1] == (2, None)
    assert len(spark_rows(insights.seasonality_profile(q7, years=[1999]))) == 12


def _q8(spark, pairs):
    return spark.createDataFrame([(dt.date(2014, i + 1, 1), s, p) for i, (s, p) in enumerate(pairs)],
                                 "month date, total_sales double, avg_oil_price double")


def test_correlation_uses_complete_pairs_only(spark):
    out = spark_rows(insights.oil_correlation(_q8(spark, [(2.0, 1.0), (4.0, 2.0), (6.0, 3.0), (None, 9.0)])))
    assert out[0][0] == 3 and out[0][1] == pytest.approx(1.0) and out[0][2] == "strong positive"


def test_correlation_undefined_for_constant_price_or_one_pair(spark):
    constant = spark_rows(insights.oil_correlation(_q8(spark, [(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)])))
    assert constant == [(3, None, "weak")]
    single = spark_rows(insights.oil_correlation(_q8(spark, [(1.0, 5.0)])))
    assert single == [(1, None, "weak")]
    negative = spark_rows(insights.oil_correlation(_q8(spark, [(1.0, 3.0), (2.0, 2.0), (3.0, 1.0)])))
    assert negative[0][2] == "strong negative"


def _q1(spark, rows):
    return spark.createDataFrame(rows, "item_nbr long, family string, total_sales double, cumulative_pct double, "
                                       "pareto_group string")


def test_concentration_shapes_and_empty_family(spark):
    core, tail = "Top 80% (Core Revenue)", "Bottom 20% (Dead Stock / Long Tail)"
    q1 = _q1(spark, [(1, "A", 9.0, 50.0, core), (2, "A", 5.0, 90.0, tail), (3, "B", 1.0, 100.0, tail)])
    assert spark_rows(insights.pareto_concentration(q1)) == [(3, 1, 100 / 3, "typical")]
    assert spark_rows(insights.pareto_concentration(q1, "A")) == [(2, 1, 50.0, "flatter than typical")]
    assert spark_rows(insights.pareto_concentration(q1, "nothing")) == [(0, 0, 0.0, "extreme concentration")]
    curve = spark_rows(insights.pareto_curve(q1, "A", n=1))
    assert curve == [(1, 1, "A", 9.0, 50.0, core)]


def _q2(spark, rows):
    return spark.createDataFrame(rows, "city string, sales_year bigint, current_sales double, previous_sales double, "
                                       "growth_pct double")


def test_growth_kpis_ties_and_all_null(spark):
    q2 = _q2(spark, [("B", 2016, 10.0, 5.0, 100.0), ("A", 2016, 10.0, 5.0, 100.0), ("C", 2016, 30.0, 10.0, 200.0 - 100.0),
                     ("D", 2016, 1.0, 0.0, None)])
    assert spark_rows(insights.growth_kpis(q2)) == [(100.0, "C", 100.0)]
    assert spark_rows(insights.growth_kpis(_q2(spark, [("D", 2016, 1.0, 0.0, None)]))) == [(None, None, None)]
    leaders = spark_rows(insights.growth_leaders(q2, n=10))
    assert [r[1] for r in leaders] == ["C", "A", "B", "D"] and [r[0] for r in leaders] == [1, 2, 3, 4]


def test_holiday_winner_filter_and_shared_range(spark):
    q5 = spark.createDataFrame([("A", 30.0, 25.0, "National", 1), ("B", None, 7.0, "National", 2),
                                ("C", 5.0, 9.0, "Local", 3)],
                               "city string, national_holiday_avg double, local_holiday_avg double, "
                               "winner_type string, local_holiday_rank bigint")
    national = spark_rows(insights.holiday_winners(q5, "National"))
    assert {r[0] for r in national} == {"A", "B"} and all(r[5:] == (7.0, 30.0) for r in national)
    assert all(r[5:] == (5.0, 30.0) for r in spark_rows(insights.holiday_winners(q5)))


def test_geo_drilldown_levels(spark):
    q6 = spark.createDataFrame([("S", "X", 10.0, "City Level"), ("S", "Y", 20.0, "City Level"),
                                ("Grand Total", "X", 10.0, "City Level"), ("Grand Total", "Y", 20.0, "City Level"),
                                ("S", "All Cities", 30.0, "State Level"),
                                ("Grand Total", "All Cities", 30.0, "National Level")],
                               "state string, city string, total_sales double, aggregation_level string")
    assert spark_rows(insights.geo_drilldown(q6, "national")) == [(1, "Grand Total", "All Cities", 30.0, "National Level")]
    cities = spark_rows(insights.geo_drilldown(q6, "city", state="S"))
    assert [(r[0], r[2]) for r in cities] == [(1, "Y"), (2, "X")]
    with pytest.raises(ValueError):
        insights.geo_drilldown(q6, "county")


def test_report_view_formats_and_ignores_absent_columns(spark):
    q8 = _q8(spark, [(1234567.0, 95.5), (None, None)])
    out = insights.report_view(q8, labels={"avg_oil_price": "Oil price", "not_there": "Ignored"},
                               formats={"month": "month", "total_sales": "thousands",
                                        "avg_oil_price": "currency", "not_there": "month"})
    assert out.columns == ["Month", "Total sales", "Oil price"]
    assert spark_rows(out)[0] == ("2014-01", "1,234,567", "$95.50")
    assert spark_rows(out)[1][1:] == (None, None)


def test_filter_options_orders_years_numerically(spark):
    core = "Top 80% (Core Revenue)"
    q1 = _q1(spark, [(1, "b", 1.0, 1.0, core), (2, "B", 1.0, 1.0, core), (3, "á", 1.0, 1.0, core)])
    q2 = _q2(spark, [("Z", 2016, 1.0, 1.0, 0.0)])
    q3 = spark.createDataFrame([("Z", "b", 1.0, 1)], "city string, family string, total_sold double, rank_in_city bigint")
    q6 = spark.createDataFrame([("S", "All Cities", 1.0, "State Level")],
                               "state string, city string, total_sales double, aggregation_level string")
    q7 = _q7(spark, [(999, []), (2014, []), (None, [])])
    out = spark_rows(insights.filter_options(q1, q2, q3, q6, q7))
    assert [r[1] for r in out if r[0] == "family"] == ["B", "b", "á"]
    assert [r[1] for r in out if r[0] == "year"] == ["999", "2014"]


def test_filter_values_sorted_distinct_non_null(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), (None, 3), ("b", 4), ("c", 5)], "family string, n long")
    assert spark_rows(insights.filter_values(df, "family")) == [("a",), ("b",), ("c",)]
    assert spark_rows(insights.filter_values(df, "family", df.n > 3)) == [("b",), ("c",)]
