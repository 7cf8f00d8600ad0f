"""Learned models: the chance of a top-ten finish.

Features are built with windows over earlier races only (``race_id`` strictly
smaller), so no result's own outcome or the future leaks into its features.
The model is Spark ML's logistic regression, trained where the data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import points_as_double
from paddock.operators.sequence import number_within, trailing_aggregate
from paddock.plans.laps import first_result_per_driver

FEATURES = ("grid_slot", "pit_lane_start", "quali_position", "quali_missing", "places_share",
            "form_points", "form_top10", "form_races", "team_form_points")
#: The fit converges within some 20 iterations; reaching this many is an error.
MAX_ITERATIONS = 200


def top10_features(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per result (lowest result_id per race and driver) with label and features.

    Results without a driver count too, one per race. A race with several rows has
    the smallest of their years.
    """
    r = first_result_per_driver(results, ["result_id", "grid", "position", "points", "constructor_id"])
    starters = r.groupBy("race_id").agg(F.count(F.lit(1)).alias("_starters"))
    years = races.groupBy("race_id").agg(F.min("race_year").alias("race_year"))
    r = r.join(years, "race_id").join(starters, "race_id")
    quali = (qualifying.where(F.col("driver_id").isNotNull() & F.col("race_id").isNotNull())
             .groupBy("race_id", "driver_id").agg(F.min("position").alias("_qpos")))
    r = r.join(quali, ["race_id", "driver_id"], "left")
    top10 = F.when(F.col("position") <= 10, 1.0).otherwise(0.0)
    r = (r.withColumn("label", top10)
         .withColumn("_pts", F.coalesce(points_as_double("points"), F.lit(0.0))))
    # Driver form: the driver's previous five results; team form: all the team's
    # entries in its previous five races, never a teammate's in the same race.
    # Built from per-group sequence numbers, so a driver or team with many
    # results is not gathered in one task.
    r = number_within(r, ["driver_id"], ["race_id"], "_seq_d")
    r = trailing_aggregate(r, ["driver_id"], "_seq_d", 1, 5, {
        "form_points": F.avg("_pts"), "form_top10": F.avg("label"),
        "form_races": F.count(F.lit(1)).cast("double")})
    team = r.groupBy("constructor_id", "race_id").agg(F.sum("_pts").alias("_sum"),
                                                      F.count(F.lit(1)).alias("_entries"))
    team = number_within(team, ["constructor_id"], ["race_id"], "_seq_t")
    team = trailing_aggregate(team, ["constructor_id"], "_seq_t", 1, 5, {
        "team_form_points": F.sum("_sum") / F.sum("_entries")}).select(
        F.col("constructor_id").alias("_team"), F.col("race_id").alias("_race"), "team_form_points")
    r = r.join(team, F.col("constructor_id").eqNullSafe(F.col("_team"))
               & (F.col("race_id") == F.col("_race")), "left")
    r = r.fillna(0.0, ["form_points", "form_top10", "form_races", "team_form_points"])
    grid = F.col("grid")
    return r.select(
        "result_id", "race_id", "race_year", "label",
        F.when(grid > 0, grid.cast("double")).otherwise(F.lit(30.0)).alias("grid_slot"),
        F.when(grid == 0, 1.0).otherwise(0.0).alias("pit_lane_start"),
        F.coalesce(F.col("_qpos").cast("double"), F.lit(30.0)).alias("quali_position"),
        F.when(F.col("_qpos").isNull(), 1.0).otherwise(0.0).alias("quali_missing"),
        F.least(F.lit(10) / F.col("_starters"), F.lit(1.0)).alias("places_share"),
        "form_points", "form_top10", "form_races", "team_form_points")


def top10_finish_classifier(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                            model_dir: str, train_until: int = 2018,
                            score_seasons=(2019, 2020)) -> DataFrame:
    """Probability of a top-ten finish for every result of ``score_seasons``,
    from a model trained on seasons up to ``train_until``.

    The fitted model is saved to ``model_dir`` (a shared folder) and scored
    from the saved copy, which carries no training summary.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    data = top10_features(results, races, qualifying).checkpoint(eager=True)
    train = data.where(F.col("race_year") <= train_until)
    score = data.where(F.col("race_year").isin(list(score_seasons)))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=MAX_ITERATIONS,
                           regParam=0.001),
    ]).fit(train)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the classifier did not converge in {MAX_ITERATIONS} iterations")
    model.write().overwrite().save(model_dir)
    from pyspark.ml.functions import vector_to_array
    scored = PipelineModel.load(model_dir).transform(score)
    return scored.select("result_id", "race_id",
                         vector_to_array("probability")[1].alias("probability"))
