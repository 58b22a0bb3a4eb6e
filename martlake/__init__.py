"""martlake: a Spark-native sales lake for a grocery chain.

Raw sales tables are loaded into a date-partitioned Parquet lake, profiled and
audited, and turned into business marts (Pareto split, year-over-year growth,
top families per city, basket size, holiday impact, geographic cube, monthly
cross-table, oil-price comparison) plus the KPIs, drill-downs and feedback log
that a reporting tool needs.  Every operator takes and returns DataFrames.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
