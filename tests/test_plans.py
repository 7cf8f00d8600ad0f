"""Physical plans: no Python row UDFs, no Cartesian products, pruned scans."""

import os

import pytest

from paddock import lake as lk
from paddock import runs

QUERIES = ["dominant_drivers", "all_time_driver_ranking", "top_team_trend", "lap_time_stats",
           "fastest_lap_per_race", "stint_analysis", "pit_stop_summary", "race_winners",
           "championship_progression", "teammate_head_to_head", "referential_integrity_report",
           "duplicate_rows_report", "late_rows_report", "fastest_pit_stops", "driver_season_summary"]


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", QUERIES)
def test_no_row_udfs_or_cartesian_products(spark, data_dir, capsys, name):
    plan = plan_text(getattr(runs, name)(spark, os.path.join(data_dir, "sf0.001")), capsys)
    for forbidden in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir, capsys):
    plan = plan_text(runs.dominant_drivers(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(race_year), GreaterThanOrEqual(race_year,2011)" in plan
    assert "ReadSchema: struct<race_year:int,driver_name:string,calculated_points:int>" in plan


def test_upsert_target_read_is_pruned_by_partition(spark, data_dir, capsys):
    lake = runs.loaded_lakehouse(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(lake.read_partitions(lk.SILVER_RESULTS, [0]), capsys)
    assert "PartitionFilters: [isnotnull(race_bucket" in plan
