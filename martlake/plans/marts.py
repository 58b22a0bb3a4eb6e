"""Ready-to-run jobs for the marts and report analytics.

Each job takes a SparkSession and the folder holding the raw input tables,
shapes the inputs as the lake does (dates parsed, flags typed) and returns the
result DataFrame without collecting it.  The same operators run over a built
lake in the publishing job (see ``martlake.sources.gold``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import insights, marts, promotions, series
from martlake.session import materialize, scratch_dir
from martlake.sources import store
from martlake.sources.lake import lake_frames

# The year whose perishable growth the report shows, and its store count.
GROWTH_YEAR = 2016
GROWTH_STORES = 20


def _lake(spark: SparkSession, source_dir: str, *tables: str) -> dict[str, DataFrame]:
    return lake_frames(spark, source_dir, tables)


def store_day_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.store_day_sales(_lake(spark, source_dir, "train")["train"])


def pareto_analysis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _lake(spark, source_dir, "train", "items")
    return marts.pareto_analysis(t["train"], t["items"])


def perishable_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _lake(spark, source_dir, "train", "items", "stores")
    return marts.perishable_growth(t["train"], t["items"], t["stores"], GROWTH_YEAR, GROWTH_STORES)


def perishable_growth_all_years_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _lake(spark, source_dir, "train", "items", "stores")
    return (marts.perishable_growth_all_years(t["train"], t["items"], t["stores"])
            .drop("_s").orderBy("store_nbr", "sales_year"))


def top_products_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _lake(spark, source_dir, "train", "items", "stores")
    return marts.top_products_city(t["train"], t["items"], t["stores"])


def basket_size_analysis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _lake(spark, source_dir, "train", "transactions", "stores")
    return marts.basket_size_analysis(t["train"], t["transactions"], t["stores"])


def holiday_impact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _lake(spark, source_dir, "train", "stores", "holidays_events")
    return marts.holiday_impact(t["train"], t["stores"], t["holidays_events"])


def geo_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _lake(spark, source_dir, "train", "stores")
    return marts.geo_cube(t["train"], t["stores"])


def sales_monthly_pivot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.sales_monthly_pivot(_lake(spark, source_dir, "train")["train"])


def oil_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _lake(spark, source_dir, "train", "oil")
    return marts.oil_sales(t["train"], t["oil"])


def approx_items_per_store_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.approx_items_per_store_month(_lake(spark, source_dir, "train")["train"])


def pareto_concentration_by_family_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.pareto_concentration_by_family(pareto_analysis_job(spark, source_dir))


# ------------------------------------------------------------- report analytics

def pareto_concentration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.pareto_concentration(pareto_analysis_job(spark, source_dir))


def pareto_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.pareto_curve(pareto_analysis_job(spark, source_dir))


def growth_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.growth_kpis(perishable_growth_job(spark, source_dir))


def growth_leaders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.growth_leaders(perishable_growth_job(spark, source_dir))


def family_weights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.family_weights(top_products_city_job(spark, source_dir))


def basket_top_cities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.basket_top_cities(basket_size_analysis_job(spark, source_dir))


def holiday_winners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.holiday_winners(holiday_impact_job(spark, source_dir))


def geo_drilldown_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.geo_drilldown(geo_cube_job(spark, source_dir))


def seasonality_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.seasonality_profile(sales_monthly_pivot_job(spark, source_dir))


def oil_correlation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.oil_correlation(oil_sales_job(spark, source_dir))


def promotion_lift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _lake(spark, source_dir, "train", "items")
    return marts.promotion_lift(t["train"], t["items"])


def filter_options_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The filter choices, all from one pass over the sales: units per store, item and year."""
    t = _lake(spark, source_dir, "train", "items", "stores")
    sales, items, stores = materialize(marts.store_item_year_grain(t["train"]), "grain"), t["items"], t["stores"]
    return insights.filter_options(
        sales.select("item_nbr").distinct().join(items, "item_nbr"),
        marts.perishable_growth(sales, items, stores, GROWTH_YEAR, GROWTH_STORES),
        marts.top_products_city(sales, items, stores),
        marts.geo_cube(sales, stores),
        sales.select("year").distinct())


def report_view_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The oil-price mart from 2015 on as a report: months, units in thousands groups, prices as currency."""
    return insights.report_view(oil_sales_job(spark, source_dir), F.year("month") >= 2015,
                                {"month": "month", "total_sales": "thousands", "avg_oil_price": "currency"})


# ------------------------------------------------------------- sales over time

def oil_price_asof_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _lake(spark, source_dir, "train", "oil")
    return series.oil_price_asof(t["train"], t["oil"])


def sales_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.sales_gaps(_lake(spark, source_dir, "train")["train"])


def holiday_effect_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _lake(spark, source_dir, "train", "stores", "holidays_events")
    return series.holiday_effect(t["train"], t["stores"], t["holidays_events"])


def promoted_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return promotions.promoted_together(_lake(spark, source_dir, "train")["train"])


def sales_level_shifts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.sales_level_shifts(_lake(spark, source_dir, "train")["train"])


def forecast_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The features, published as a table and read back."""
    t = _lake(spark, source_dir, "train", "items", "stores", "transactions", "oil", "holidays_events")
    root = scratch_dir(spark, "gold")
    store.publish(spark, root, {"forecast_features": series.forecast_features(
        t["train"], t["items"], t["stores"], t["transactions"], t["oil"], t["holidays_events"])})
    return store.read_table(spark, root, "forecast_features")
