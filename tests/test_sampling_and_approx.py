"""Queries without one exact answer: samples, robust scores and approximations."""

import os
import random
import statistics

import pandas as pd
from pyspark.sql import functions as F

from conftest import rows_of
from paddock import lake as lk
from paddock import runs
from paddock.plans import laps

LAPS_DDL = "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, milliseconds INT"
STOPS_DDL = ("race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
             "milliseconds INT")


def test_lap_sample_is_bounded_repeatable_and_covers_every_race(spark):
    rnd = random.Random(2)
    rows = [(race, d, lap, 1, "", rnd.randint(80000, 90000))
            for race in range(1, 6) for d in range(1, 4) for lap in range(1, 3 + race * 4)]
    df = spark.createDataFrame(rows, LAPS_DDL)
    first = rows_of(laps.lap_sample_per_race(df, per_race=5))
    again = rows_of(laps.lap_sample_per_race(df, per_race=5))
    assert first == again
    per_race = pd.Series([r[0] for r in first]).value_counts()
    assert set(per_race.index) == set(range(1, 6)) and per_race.max() == 5
    assert {r[:6] for r in first} <= set(rows)


def test_pit_stop_scores_match_median_and_mad(spark):
    stops = [(1, d, "1", 10, "", "", ms) for d, ms in enumerate([22000, 23000, 24000, 25000, 90000], 1)]
    stops += [(2, 1, "1", 5, "", "", 30000)]
    races = spark.createDataFrame([(1, 7), (2, 8)], "race_id BIGINT, circuit_id BIGINT")
    got = {r["driver_id"]: r for r in laps.pit_stop_anomalies(
        spark.createDataFrame(stops, STOPS_DDL), races).where("circuit_id = 7").collect()}
    ms = [22000, 23000, 24000, 25000, 90000]
    med = statistics.median(ms)
    mad = statistics.median([abs(x - med) for x in ms])
    for d, x in enumerate(ms, 1):
        assert abs(got[d]["robust_z"] - 0.6745 * (x - med) / mad) < 1e-9
    assert [d for d in got if got[d]["is_outlier"]] == [5]


def test_approximations_stay_within_their_error(spark, data_dir):
    raw_dir = os.path.join(data_dir, "sf0.01")
    lake = runs.loaded_lakehouse(spark, raw_dir)
    res, races, lap_rows = (lake.read(lk.SILVER_RESULTS), lake.read(lk.SILVER_RACES),
                            lake.read(lk.SILVER_LAP_TIMES))
    exact = {r[0]: r[1] for r in res.join(races, "race_id").groupBy("circuit_id")
             .agg(F.countDistinct("driver_id")).collect()}
    for r in runs.approx_distinct_drivers_per_circuit(spark, raw_dir).collect():
        assert r["drivers_est"] >= 1
        assert abs(r["drivers_est"] - exact[r["circuit_id"]]) <= 0.05 * exact[r["circuit_id"]]
    timed = lap_rows.where(F.col("milliseconds").isNotNull()).join(races, "race_id") \
        .select("circuit_id", "milliseconds").toPandas()
    for r in runs.approx_lap_time_percentiles(spark, raw_dir).collect():
        values = sorted(timed[timed.circuit_id == r["circuit_id"]].milliseconds)
        assert r["laps"] == len(values)
        for q, v in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= max(1, 0.01 * len(values))
