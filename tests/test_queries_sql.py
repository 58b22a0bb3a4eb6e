"""Jobs whose results plain SQL can state, compared with DuckDB over the same raw tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from compare import duck_rows
from martlake import operators, plans, sources, streaming
from martlake.plans import lake as lake_jobs
from martlake.plans import marts as mart_jobs

# (expected-result SQL, package holding it, job, rows compared in order)
CASES = {
    "row_counts": (operators, lake_jobs.row_counts_job, False),
    "null_profile": (operators, lake_jobs.null_profile_job, False),
    "schema_profile": (operators, lake_jobs.schema_profile_job, True),
    "column_averages": (operators, lake_jobs.column_averages_job, False),
    "date_ranges": (operators, lake_jobs.date_ranges_job, False),
    "distinct_counts": (operators, lake_jobs.distinct_counts_job, False),
    "extreme_values": (operators, lake_jobs.extreme_values_job, False),
    "yearly_distribution": (operators, lake_jobs.yearly_distribution_job, True),
    "sales_quality_audit": (operators, lake_jobs.sales_quality_audit_job, False),
    "pareto_concentration": (operators, mart_jobs.pareto_concentration_job, False),
    "pareto_concentration_by_family": (operators, mart_jobs.pareto_concentration_by_family_job, True),
    "pareto_curve": (operators, mart_jobs.pareto_curve_job, True),
    "growth_kpis": (operators, mart_jobs.growth_kpis_job, False),
    "growth_leaders": (operators, mart_jobs.growth_leaders_job, True),
    "family_weights": (operators, mart_jobs.family_weights_job, False),
    "basket_top_cities": (operators, mart_jobs.basket_top_cities_job, True),
    "holiday_winners": (operators, mart_jobs.holiday_winners_job, False),
    "geo_drilldown": (operators, mart_jobs.geo_drilldown_job, True),
    "seasonality_profile": (operators, mart_jobs.seasonality_profile_job, True),
    "oil_correlation": (operators, mart_jobs.oil_correlation_job, False),
    "filter_options": (operators, mart_jobs.filter_options_job, True),
    "file_type_counts": (operators, lake_jobs.file_type_counts_job, False),
    "path_audit": (operators, lake_jobs.path_audit_job, True),
    "feedback_recent": (operators, lake_jobs.feedback_recent_job, True),
    "feedback_resequence": (operators, lake_jobs.feedback_resequence_job, False),
    "oil_price_asof": (operators, mart_jobs.oil_price_asof_job, False),
    "sales_gaps": (operators, mart_jobs.sales_gaps_job, False),
    "holiday_effect": (operators, mart_jobs.holiday_effect_job, False),
    "date_normalize": (sources, lake_jobs.date_normalize_job, False),
    "lake_verify": (sources, lake_jobs.lake_verify_job, False),
    "lake_row_counts": (sources, lake_jobs.lake_build_job, False),
    "partition_row_counts": (sources, lake_jobs.partitioned_load_job, False),
    "lake_oil": (sources, lake_jobs.lake_table_read_job, False),
    "restored_rows": (sources, lake_jobs.lake_restore_job, False),
    "lake_items": (sources, lake_jobs.dimension_load_job, False),
    "gold_inventory": (sources, lake_jobs.gold_build_job, False),
    "inventory_summary": (operators, lake_jobs.inventory_summary_job, False),
    "city_leaders": (plans, lake_jobs.gold_query_job, True),
    "ingested_sales": (streaming, lake_jobs.sales_stream_ingest_job, False),
    "monthly_units": (streaming, lake_jobs.stream_monthly_units_job, True),
    "store_day_totals": (streaming, lake_jobs.stream_store_day_totals_job, False),
}


def test_forecast_features_match_sql(spark, odd):
    """Millions of rows even for small tables, so both sides meet in DuckDB instead of being fetched."""
    path = tempfile.mkdtemp(prefix="features-") + "/got"
    mart_jobs.forecast_features_job(spark, odd).write.parquet(path)
    wrong = f"""
        WITH want AS ({operators.sql_text("forecast_features")}), got AS (SELECT * FROM read_parquet('{path}/*.parquet'))
        SELECT count(*), count(*) FILTER (g.units IS NULL OR w.units IS NULL OR abs(g.units - w.units) > 1e-6
            OR abs(coalesce(g.transactions, -1) - coalesce(w.transactions, -1)) > 1e-6 OR abs(coalesce(g.oil_price, -1) - coalesce(w.oil_price, -1)) > 1e-9
            OR g.promoted_rows IS DISTINCT FROM w.promoted_rows OR g.holiday IS DISTINCT FROM w.holiday)
        FROM want w FULL JOIN got g USING (store_nbr, date, family)"""
    _, [(rows, differing)] = duck_rows(odd, wrong)
    assert rows == spark.read.parquet(path).count() > 0 and differing == 0
