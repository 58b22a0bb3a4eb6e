"""Physical-plan checks: pruning reaches the scan, top-k per group is limited early, no global window on items."""

from __future__ import annotations

import contextlib
import io

import pytest

from martlake.operators import audit, marts
from martlake.session import scratch_dir
from martlake.sources import lake
from martlake.sources.raw import read_raw


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_year_bounded_growth_prunes_lake_partitions(spark, sf0001):
    lake_dir = scratch_dir(spark, "lake")
    lake.lake_build(spark, sf0001, lake_dir)
    t = lake.lake_tables(spark, lake_dir, keep_partition_columns=True)
    plan = _plan(marts.perishable_growth(t["train"], t["items"], t["stores"], 2015, 20))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "<= 2015" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    t = lake.lake_frames(spark, sf0001, ("train", "stores"))
    plan = _plan(marts.geo_cube(t["train"], t["stores"]))
    assert "ReadSchema: struct<store_nbr:bigint,unit_sales:double>" in plan


def test_top_k_per_city_uses_window_group_limit(spark, sf0001):
    t = lake.lake_frames(spark, sf0001, ("train", "items", "stores"))
    assert "WindowGroupLimit" in _plan(marts.top_products_city(t["train"], t["items"], t["stores"]))


def test_manifest_limit_per_table_is_applied_before_the_shuffle(spark, sf0001):
    plan = _plan(audit.file_manifest(read_raw(spark, sf0001, "lake_files")))
    assert plan.count("WindowGroupLimit") >= 2  # a partial limit per task, then the final one


def test_pareto_running_sum_is_windowed_per_bucket(spark, sf0001):
    t = lake.lake_frames(spark, sf0001, ("train", "items"))
    plan = _plan(marts.pareto_analysis(t["train"], t["items"]), "simple")
    item_windows = [line for line in plan.splitlines() if "Window [" in line and "total_sales" in line]
    assert item_windows and all("_range" in line for line in item_windows)
    assert "BroadcastHashJoin" in plan


def test_date_range_read_prunes_month_folders(spark, sf0001):
    lake_dir = scratch_dir(spark, "lake")
    lake.lake_build(spark, sf0001, lake_dir)
    train = lake.lake_table(spark, lake_dir, "train", keep_partition_columns=True)
    window = lake.between_dates(train, "2015-03-10", "2015-05-02")
    assert "PartitionFilters: [isnotnull(year" in _plan(window)
    expected = train.where(train.date.between("2015-03-10", "2015-05-02")).count()
    assert window.count() == expected > 0


def _ancestors(lines: list[str], index: int) -> list[str]:
    """Operator lines on the path from plan line ``index`` up to the root."""
    def depth(line: str) -> int:
        stripped = line.lstrip(" :|")
        return len(line) - len(stripped)
    out, level = [], depth(lines[index])
    for line in reversed(lines[:index]):
        if line.strip() and depth(line) < level:
            out.append(line.lstrip(" :|+-").strip())
            level = depth(line)
    return out


@pytest.mark.parametrize("name", ["q1_pareto_analysis", "q2_perishable_growth", "q3_top_products_city",
                                  "q4_basket_size_analysis", "q5_holiday_impact", "q6_geo_cube",
                                  "q7_sales_monthly_pivot", "q8_oil_sales", "store_day_sales",
                                  "approx_items_per_store_month"])
def test_fact_is_aggregated_before_any_shuffle(spark, sf0001, name):
    from martlake.plans import marts as jobs


    def item_totals(spark, folder):
        assert "store_item_sales" not in _plan(jobs.pareto_analysis_job(spark, folder), "simple")  # read once, for the totals
        frames = lake.lake_frames(spark, folder, ("train", "items"))
        return marts.item_totals(frames["train"], frames["items"])

    job = {"q1_pareto_analysis": item_totals, "q2_perishable_growth": jobs.perishable_growth_job,
           "q3_top_products_city": jobs.top_products_city_job, "q4_basket_size_analysis": jobs.basket_size_analysis_job,
           "q5_holiday_impact": jobs.holiday_impact_job, "q6_geo_cube": jobs.geo_cube_job,
           "q7_sales_monthly_pivot": jobs.sales_monthly_pivot_job, "q8_oil_sales": jobs.oil_sales_job,
           "store_day_sales": jobs.store_day_sales_job,
           "approx_items_per_store_month": jobs.approx_items_per_store_month_job}[name]
    lines = _plan(job(spark, sf0001), "simple").splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "store_item_sales" in line]
    assert scans
    for i in scans:
        path = _ancestors(lines, i)
        first_exchange = next(k for k, op in enumerate(path) if op.startswith("Exchange"))
        below = path[:first_exchange]
        assert any(op.startswith(("HashAggregate", "ObjectHashAggregate", "SortAggregate"))
                   and "partial_" in op for op in below), "\n".join(reversed(path))
        assert not any("SortMergeJoin" in op or "ShuffledHashJoin" in op for op in below)
