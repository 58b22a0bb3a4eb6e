"""Every mart and the log operations on empty inputs: no errors, and the documented shapes."""

from __future__ import annotations

from compare import spark_rows
from martlake.operators import feedback, insights, marts
from martlake.schemas import FEEDBACK_SCHEMA, LAKE_SCHEMAS
from martlake.session import scratch_dir


def _empty(spark, table):
    return spark.createDataFrame([], LAKE_SCHEMAS[table])


def test_marts_on_empty_tables(spark):
    t = {name: _empty(spark, name) for name in LAKE_SCHEMAS}
    train, items, stores = t["train"], t["items"], t["stores"]
    assert spark_rows(marts.pareto_analysis(train, items)) == []
    assert spark_rows(marts.perishable_growth(train, items, stores)) == []
    assert spark_rows(marts.top_products_city(train, items, stores)) == []
    assert spark_rows(marts.basket_size_analysis(train, t["transactions"], stores)) == []
    assert spark_rows(marts.holiday_impact(train, stores, t["holidays_events"])) == []
    assert spark_rows(marts.geo_cube(train, stores)) == [("Grand Total", "All Cities", None, "National Level")]
    assert spark_rows(marts.sales_monthly_pivot(train)) == []
    assert spark_rows(marts.oil_sales(train, t["oil"])) == []
    assert spark_rows(marts.store_day_sales(train)) == []
    assert spark_rows(marts.approx_items_per_store_month(train)) == []
    q1 = marts.pareto_analysis(train, items)
    assert spark_rows(insights.pareto_concentration(q1)) == [(0, 0, 0.0, "extreme concentration")]
    assert spark_rows(insights.oil_correlation(marts.oil_sales(train, t["oil"]))) == [(0, None, "weak")]
    assert len(spark_rows(insights.seasonality_profile(marts.sales_monthly_pivot(train)))) == 12


def test_feedback_on_empty_log_and_empty_batch(spark):
    root = scratch_dir(spark, "feedback")
    empty_batch = spark.createDataFrame([], "user_name string, page string, rating long, comment string, pos long")
    assert spark_rows(feedback.submit_entries(spark, root, empty_batch, ["pos"])) == []
    empty_log = spark.createDataFrame([], FEEDBACK_SCHEMA)
    assert spark_rows(feedback.feedback_resequence(empty_log)) == []
    one = spark.createDataFrame([("a", "General", 5, "made-up", 1)],
                                "user_name string, page string, rating long, comment string, pos long")
    assert [r[0] for r in spark_rows(feedback.submit_entries(spark, root, one, ["pos"]))] == [1]
