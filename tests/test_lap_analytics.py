"""Lap and results analytics against hand-computed answers."""

import statistics

from conftest import rows_of
from paddock.plans import laps, seasons

LAPS_DDL = "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, milliseconds INT"
STOPS_DDL = ("race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
             "milliseconds INT")


def lap_rows(spark):
    rows = [(1, 1, 1, 3, "", 90000), (1, 1, 2, 2, "", 80000), (1, 1, 3, 1, "", 81000),
            (1, 1, 4, 1, "", None), (1, 1, 6, 2, "", 79000), (1, 1, 7, None, "", 95000),
            (1, 2, 1, 1, "", 91000), (1, 2, 2, 3, "", 82000)]
    return spark.createDataFrame(rows, LAPS_DDL)


def test_lap_time_stats_median_is_lower_middle(spark):
    got = {r["driver_id"]: r for r in laps.lap_time_stats(lap_rows(spark)).collect()}
    ms = [90000, 80000, 81000, 79000, 95000]
    assert got[1]["laps"] == 6 and got[1]["best_ms"] == 79000
    assert got[1]["median_ms"] == sorted(ms)[2]
    assert abs(got[1]["stddev_ms"] - statistics.stdev(ms)) < 1e-6
    assert got[2]["median_ms"] == 82000


def test_position_changes_need_consecutive_laps(spark):
    got = rows_of(laps.position_changes(lap_rows(spark)))
    # Driver 1: 3->2 (+1), 2->1 (+1), 1->1 (0); lap 6 has no lap 5; lap 7 position NULL.
    assert got == [(1, 1, 2, 0, 2), (1, 2, 0, 2, 1)]


def test_stints_split_after_pit_laps(spark):
    stops = spark.createDataFrame([(1, 1, "1", 2, "", "", 22000), (1, 1, "2", 2, "", "", 22000),
                                   (1, 1, "3", 6, "", "", 22000)], STOPS_DDL)
    got = rows_of(laps.stint_analysis(lap_rows(spark), stops), "driver_id", "stint", "first_lap",
                  "last_lap", "laps")
    assert got == [(1, 1, 1, 2, 2), (1, 2, 3, 6, 3), (1, 3, 7, 7, 1), (2, 1, 1, 2, 2)]


def test_fastest_lap_per_race_keeps_ties(spark):
    df = spark.createDataFrame([(1, 1, 1, 1, "a", 80000), (1, 2, 3, 2, "b", 80000),
                                (1, 3, 2, 3, "c", 81000), (2, 1, 1, 1, "d", None)], LAPS_DDL)
    assert rows_of(laps.fastest_lap_per_race(df), "race_id", "driver_id", "lap") == [(1, 1, 1), (1, 2, 3)]


def test_championship_progression_carries_drivers_forward(spark):
    races = spark.createDataFrame([(1, 2020), (2, 2020), (3, 2020)], "race_id BIGINT, race_year INT")
    res = spark.createDataFrame(
        [(1, 1, 1, 10, 1, 25.0), (2, 1, 2, 10, 2, 18.0), (3, 2, 3, 10, 1, 25.0),
         (4, 3, 2, 10, 1, None)],
        "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, position INT, points FLOAT")
    got = rows_of(seasons.championship_progression(res, races), "race_id", "driver_id", "cum_points", "standing")
    assert got == [(1, 1, 25.0, 1), (1, 2, 18.0, 2), (2, 1, 25.0, 1), (2, 2, 18.0, 3), (2, 3, 25.0, 1),
                   (3, 1, 25.0, 1), (3, 2, 18.0, 3), (3, 3, 25.0, 1)]


def test_driver_team_history_splits_returning_spells(spark):
    res = spark.createDataFrame(
        [(1, 1, 7, 10), (2, 2, 7, 10), (3, 3, 7, 11), (4, 4, 7, 10), (5, 4, 7, 12)],
        "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT")
    got = rows_of(seasons.driver_team_history(res))
    assert got == [(7, 10, 1, 2, 2), (7, 10, 4, 4, 1), (7, 11, 3, 3, 1)]
