"""The command line runs the main jobs end to end."""

from __future__ import annotations

from martlake.__main__ import main
from martlake.session import scratch_dir
from martlake.sources import gold, lake


def test_cli_builds_lake_and_gold(spark, sf0001, capsys):
    lake_dir, gold_dir = scratch_dir(spark, "cli-lake"), scratch_dir(spark, "cli-gold")
    assert main(["lake-build", sf0001, lake_dir]) == 0
    assert main(["gold-build", lake_dir, gold_dir]) == 0
    assert main(["audit-raw", sf0001]) == 0
    printed = capsys.readouterr().out
    assert "holidays_events" in printed and "q8_oil_sales" in printed and "repeated_rows" in printed
    assert lake.lake_table(spark, lake_dir, "stores").count() == 54
    assert "gold_inventory" in gold.read_gold(spark, gold_dir)


def test_cli_restores_an_earlier_version(spark, sf0001, capsys):
    lake_dir = scratch_dir(spark, "cli-lake")
    lake.dimension_load(spark, sf0001, lake_dir)
    lake.write_lake(spark, lake_dir, {"stores": lake.lake_table(spark, lake_dir, "stores").limit(3)})
    assert main(["lake-restore", lake_dir, "1"]) == 0
    assert main(["lake-versions", lake_dir]) == 0
    assert "[items, stores]" in capsys.readouterr().out
    assert lake.lake_table(spark, lake_dir, "stores").count() == 54
