"""Command line: run the main jobs with ``spark-submit -m martlake`` or ``python -m martlake``.

    python -m martlake lake-build  RAW_DIR LAKE_DIR [--sample 0.01] [--seed 42] [--no-rebalance] [--csv]
    python -m martlake gold-build  LAKE_DIR GOLD_DIR [--sample-rows 300] [--growth-year 2016]
    python -m martlake profile     LAKE_DIR [--out DIR]
    python -m martlake audit-raw   RAW_DIR  [--out DIR]
    python -m martlake catalog     GOLD_DIR

Results are small tables; they are printed, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame


def _emit(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.mode("errorifexists").parquet(out)
    else:
        df = df.cache()
        df.show(df.count(), truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("lake-build", help="load the six raw tables into a lake")
    p.add_argument("raw_dir")
    p.add_argument("lake_dir")
    p.add_argument("--sample", type=float, default=None, help="keep this fraction of the sales fact")
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--no-rebalance", action="store_true", help="write the fact from its scan tasks")
    p.add_argument("--csv", action="store_true", help="read <table>.csv inputs with a header row")
    p = sub.add_parser("gold-build", help="publish the marts, samples and inventory")
    p.add_argument("lake_dir")
    p.add_argument("gold_dir")
    p.add_argument("--sample-rows", type=int, default=300)
    p.add_argument("--growth-year", type=int, default=2016)
    p = sub.add_parser("profile", help="profile every lake table")
    p.add_argument("lake_dir")
    p.add_argument("--out")
    p = sub.add_parser("audit-raw", help="count defects of the raw sales table")
    p.add_argument("raw_dir")
    p.add_argument("--out")
    p = sub.add_parser("catalog", help="list what gold holds")
    p.add_argument("gold_dir")
    p = sub.add_parser("lake-versions", help="list the versions of a lake")
    p.add_argument("lake_dir")
    p = sub.add_parser("lake-restore", help="make an earlier version of a lake current again")
    p.add_argument("lake_dir")
    p.add_argument("number", type=int, help="number of the version")
    args = parser.parse_args(argv)

    from martlake.operators import profiling
    from martlake.session import build_session
    from martlake.sources import gold, lake
    from martlake.sources.raw import read_raw

    spark = build_session("martlake-" + args.command)
    if args.command == "lake-build":
        _emit(lake.lake_build(spark, args.raw_dir, args.lake_dir, sample_fraction=args.sample, seed=args.seed,
                              rebalance=not args.no_rebalance,
                              source_format="csv" if args.csv else "parquet"), None)
    elif args.command == "gold-build":
        _emit(gold.gold_build(spark, args.lake_dir, args.gold_dir, sample_rows=args.sample_rows,
                              growth_year=args.growth_year), None)
    elif args.command == "profile":
        _emit(profiling.lake_profile(lake.lake_tables(spark, args.lake_dir)), args.out)
    elif args.command == "audit-raw":
        _emit(profiling.sales_quality_audit(read_raw(spark, args.raw_dir, "store_item_sales"),
                                            read_raw(spark, args.raw_dir, "item_catalog"),
                                            read_raw(spark, args.raw_dir, "store_list")), args.out)
    elif args.command == "catalog":
        _emit(gold.gold_catalog(spark, args.gold_dir), None)
    elif args.command == "lake-versions":
        _emit(lake.lake_versions(spark, args.lake_dir), None)
    elif args.command == "lake-restore":
        _emit(lake.lake_restore(spark, args.lake_dir, args.number), None)
    return 0


if __name__ == "__main__":
    sys.exit(main())
