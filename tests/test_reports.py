"""Dominance reports: minimum row counts, rank ties, trends."""

from pyspark.sql import functions as F

from conftest import rows_of
from paddock.plans import reports

SCORED_DDL = "race_year INT, team STRING, driver_name STRING, calculated_points INT"


def scored(spark, counts, year=2015, points=5):
    rows = []
    for name, n in counts.items():
        rows += [(year, f"T{name}", name, points) for _ in range(n)]
    return spark.createDataFrame(rows, SCORED_DDL)


def test_minimums_differ_between_dominance_and_ranking(spark):
    df = scored(spark, {"a": 49, "b": 50, "c": 51})
    assert [r[0] for r in rows_of(reports.dominance(df, "driver_name", 2011, 2020, 51), "driver_name")] == ["c"]
    ranking = reports.all_time_ranking(df, "driver_name", 50, "driver_rank")
    assert rows_of(ranking, "driver_name", "driver_rank") == [("b", 1), ("c", 1)]


def test_best_mean_below_minimum_takes_no_rank(spark):
    rows = [(2015, "T", "star", 10)] * 3 + [(2015, "T", "steady", 8)] * 60 + [(2015, "T", "slow", 2)] * 60
    df = spark.createDataFrame(rows, SCORED_DDL)
    ranking = reports.all_time_ranking(df, "driver_name", 50, "driver_rank")
    assert rows_of(ranking, "driver_name", "driver_rank") == [("slow", 2), ("steady", 1)]


def test_ties_at_rank_ten_give_eleven_drivers_in_trend(spark):
    counts = {f"d{i:02d}": 50 for i in range(12)}
    rows = []
    for i, name in enumerate(counts):
        pts = 10 - min(i, 9)  # d09, d10 and d11 all score 1
        rows += [(2015 + (j % 2), "T", name, pts) for j in range(50)]
    df = spark.createDataFrame(rows, SCORED_DDL)
    ranking = reports.all_time_ranking(df, "driver_name", 50, "driver_rank")
    trend = reports.trend(df, ranking, "driver_name", "driver_rank", 10)
    assert trend.select("driver_name").distinct().count() == 12
    got = trend.collect()
    keys = [(r["race_year"], -r["avg_points"], -r["total_points"]) for r in got]
    assert keys == sorted(keys)


def test_dominance_orders_by_mean_and_filters_years(spark):
    rows = [(2005, "T", "old", 10)] * 60 + [(2012, "T", "a", 4)] * 60 + [(2012, "T", "b", 6)] * 60
    df = spark.createDataFrame(rows, SCORED_DDL)
    got = reports.dominance(df, "driver_name", 2011, 2020, 51).collect()
    assert [(r["driver_name"], r["total_races"], r["total_points"]) for r in got] == [
        ("b", 60, 360), ("a", 60, 240)]
