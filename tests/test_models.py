"""Held-out quality of the top-ten classifier and the lap forecast.

The grid alone ranks the held-out results of the given tables little better than
chance (AUC 0.54 to 0.58); how many start in the race says more.
"""

import os

import pytest
from pyspark.sql import functions as F

from paddock import feeds as fd
from paddock import lake as lk
from paddock import runs
from paddock.plans.ingest import fact_rows, results_batch, settled_results
from paddock.plans.models import top10_features, top10_finish_classifier
from paddock.sources.raw import RawTables
from rawdata import D1, race, result, write_raw


def auc(pairs):
    """Area under the ROC curve from (score, label) pairs (rank statistic)."""
    pairs = sorted(pairs)
    pos = sum(1 for _, y in pairs if y)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        rank_sum += sum(1 for k in range(i, j) if pairs[k][1]) * (i + j + 1) / 2.0
        i = j
    return (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg)


def test_classifier_ranks_top_ten_finishes_on_held_out_seasons(spark, data_dir):
    raw_dir = os.path.join(data_dir, "sf0.01")
    scored = runs.top10_finish_classifier(spark, raw_dir)
    results = runs.loaded_lakehouse(spark, raw_dir).read(lk.SILVER_RESULTS)
    races = runs.loaded_lakehouse(spark, raw_dir).read(lk.SILVER_RACES)
    labelled = (scored.join(results.select("result_id", "race_id", "position"), ["result_id", "race_id"])
                .join(races.select("race_id", "race_year"), "race_id"))
    rows = labelled.collect()
    assert rows and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    # Only the held-out seasons are scored, and every result of them is.
    assert {r["race_year"] for r in rows} <= {2019, 2020}
    held_out = (results.join(races.where(F.col("race_year").isin(2019, 2020)), "race_id")
                .select("race_id", "driver_id").distinct().count())
    assert len(rows) == held_out
    # Calibrated: the mean predicted chance is close to the observed rate.
    labels = [r["position"] is not None and r["position"] <= 10 for r in rows]
    mean_p = sum(r["probability"] for r in rows) / len(rows)
    assert abs(mean_p - sum(labels) / len(labels)) < 0.1


@pytest.mark.parametrize("tables, least", [("sf0.01", 0.0), ("sf0.1", 0.6)])
def test_classifier_does_better_than_the_grid_alone(spark, data_dir, tmp_path, tables, least):
    raw = RawTables(spark, os.path.join(data_dir, tables))
    rows = fact_rows(fd.RESULTS, raw.table(fd.RESULTS).withColumn("delivery", F.col("file_date")), "feed",
                     F.col("delivery"), None).where("result_id IS NOT NULL AND race_id IS NOT NULL")
    results = settled_results(rows.drop("delivery"))
    races = raw.table(fd.RACES).select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year")).distinct()
    qualifying = raw.table(fd.QUALIFYING).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "position")
    scored = top10_finish_classifier(results, races, qualifying, str(tmp_path / "model"))
    held_out = [(r["probability"], -(r["grid"] or 30), r["position"] is not None and r["position"] <= 10)
                for r in scored.join(results, ["result_id", "race_id"]).collect()]
    assert auc([(p, y) for p, _, y in held_out]) >= max(least, auc([(g, y) for _, g, y in held_out]))


def test_team_form_leaves_out_the_race_itself(spark, tmp_path):
    def features(teammate_points):
        rows = [result(1, 1, 1, 10, 1, 25.0), result(2, 1, 2, 10, 2, 18.0),
                result(3, 2, 1, 10, 5, teammate_points), result(4, 2, 2, 10, 6, 8.0)]
        raw = write_raw(spark, str(tmp_path / str(teammate_points)), results=rows,
                        races=[race(1, 2020, 1, 1), race(2, 2020, 2, 1)])
        silver = results_batch(raw, D1, "feed")
        races = raw.table(fd.RACES).select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"))
        none = spark.createDataFrame([], "race_id BIGINT, driver_id BIGINT, position INT")
        return {r["result_id"]: r["team_form_points"] for r in top10_features(silver, races, none).collect()}

    assert features(10.0) == features(0.0) == {1: 0.0, 2: 0.0, 3: 21.5, 4: 21.5}


def test_lap_forecast_beats_the_race_mean(spark, data_dir):
    raw_dir = os.path.join(data_dir, "sf0.01")
    fc = runs.lap_time_forecast(spark, raw_dir).where(F.col("predicted_ms").isNotNull())
    mean = fc.groupBy("race_id", "driver_id").agg(F.avg("actual_ms").alias("_m"))
    err = fc.join(mean, ["race_id", "driver_id"]).agg(
        F.avg(F.abs(F.col("actual_ms") - F.col("predicted_ms"))).alias("model"),
        F.avg(F.abs(F.col("actual_ms") - F.col("_m"))).alias("naive")).first()
    assert err["model"] < err["naive"]
