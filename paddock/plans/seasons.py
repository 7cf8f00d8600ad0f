"""Season and career summaries over silver ``results`` joined to ``races``.

All are grouped aggregations (partial aggregation before the shuffle). Where a
per-race fact is needed first (one-two finishes, winners), it is computed by
a first aggregation keyed by race, then rolled up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import points_as_double
from paddock.operators.ranking import rank_within
from paddock.operators.sequence import number_within, trailing_aggregate
from paddock.plans.laps import first_result_per_driver


def _with_season(results: DataFrame, races: DataFrame) -> DataFrame:
    return results.join(races.select("race_id", "race_year"), "race_id")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def dnf_rates(results: DataFrame, races: DataFrame) -> DataFrame:
    """Retirements (``R``) and disqualifications (``D``) per team and season."""
    r = _with_season(results, races).where(F.col("constructor_id").isNotNull())
    return (r.groupBy("race_year", "constructor_id")
            .agg(F.count(F.lit(1)).alias("entries"),
                 _count_if(F.col("position_text") == "R").alias("retirements"),
                 _count_if(F.col("position_text") == "D").alias("disqualified"))
            .withColumn("dnf_rate", F.col("retirements") / F.col("entries")))


def circuit_usage(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """How often and over which seasons each circuit id used by a race hosted one."""
    names = circuits.groupBy("circuit_id").agg(F.min("name").alias("circuit_name"))
    used = (races.where(F.col("circuit_id").isNotNull()).groupBy("circuit_id")
            .agg(F.countDistinct("race_id").alias("races"),
                 F.countDistinct("race_year").alias("seasons"),
                 F.min("race_year").alias("first_year"), F.max("race_year").alias("last_year")))
    return used.join(names, "circuit_id", "left").select(
        "circuit_id", "circuit_name", "races", "seasons", "first_year", "last_year")


# Points for positions 1 to 6 under the fixed alternative scale.
ALT_SCALE = (10, 6, 4, 3, 2, 1)


def standings_alternative_scoring(results: DataFrame, races: DataFrame,
                                  scale=ALT_SCALE) -> DataFrame:
    """Season driver standings under a fixed points scale (never halved)."""
    firsts = first_result_per_driver(results.where(F.col("driver_id").isNotNull()), ["position"])
    score = F.lit(0)
    for pos in range(len(scale), 0, -1):
        score = F.when(F.col("position") == pos, F.lit(scale[pos - 1])).otherwise(score)
    r = _with_season(firsts, races).withColumn("_score", score)
    totals = r.groupBy("race_year", "driver_id").agg(F.sum("_score").cast("bigint").alias("alt_points"))
    return rank_within(totals, ["race_year"], [F.desc("alt_points")], "alt_rank")


def grid_finish_correlation(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, Pearson correlation of grid slot and finishing position."""
    r = _with_season(results, races).where((F.col("grid") > 0) & F.col("position").isNotNull())
    agg = r.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("n"), F.corr("grid", "position").alias("_corr"),
        F.var_samp("grid").alias("_vg"), F.var_samp("position").alias("_vp"))
    ok = (F.col("n") >= 2) & (F.col("_vg") > 0) & (F.col("_vp") > 0)
    return agg.select("race_year", "n", F.when(ok, F.col("_corr")).alias("corr"))


def race_winners(results: DataFrame, races: DataFrame) -> DataFrame:
    """Winner of every race (lowest result_id at position 1) and margin to second."""
    r = _with_season(results, races)
    # A race id listed twice in the calendar takes its smallest season.
    row = F.struct("result_id", "race_year", "driver_id", "constructor_id", "time", "milliseconds")
    per_race = r.groupBy("race_id").agg(
        F.min(F.when(F.col("position") == 1, row)).alias("_w"),
        F.min(F.when(F.col("position") == 2, F.struct("result_id", "milliseconds"))).alias("_s"))
    return (per_race.where(F.col("_w").isNotNull())
            .select("race_id", F.col("_w.race_year").alias("race_year"),
                    F.col("_w.driver_id").alias("driver_id"),
                    F.col("_w.constructor_id").alias("constructor_id"),
                    F.col("_w.time").alias("time"), F.col("_w.milliseconds").alias("milliseconds"),
                    (F.col("_s.milliseconds") - F.col("_w.milliseconds")).alias("margin_ms")))


def points_by_grid(results: DataFrame) -> DataFrame:
    """Expected points, win rate and podium rate per starting grid slot."""
    r = results.where(F.col("grid").isNotNull())
    win = F.when(F.col("position") == 1, 1.0).otherwise(0.0)
    podium = F.when(F.col("position") <= 3, 1.0).otherwise(0.0)
    return (r.groupBy("grid")
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.avg(F.coalesce(points_as_double("points"), F.lit(0.0))).alias("mean_points"),
                 F.avg(win).alias("win_rate"), F.avg(podium).alias("podium_rate")))


def driver_season_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    r = _with_season(results, races).where(F.col("driver_id").isNotNull())
    return (r.groupBy("race_year", "driver_id")
            .agg(F.count(F.lit(1)).alias("starts"),
                 _count_if(F.col("position") == 1).alias("wins"),
                 _count_if(F.col("position") <= 3).alias("podiums"),
                 _count_if(F.col("grid") == 1).alias("poles"),
                 F.sum(points_as_double("points")).alias("points"),
                 _count_if(F.col("position").isNull()).alias("retirements"),
                 F.avg(F.when(F.col("grid") > 0, F.col("grid"))).alias("avg_grid"),
                 F.avg("position").alias("avg_finish")))


def constructor_season_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    r = _with_season(results, races).where(F.col("constructor_id").isNotNull())
    per_race = (r.groupBy("race_year", "race_id", "constructor_id")
                .agg(F.count(F.lit(1)).alias("entries"),
                     _count_if(F.col("position") == 1).alias("wins"),
                     _count_if(F.col("position") <= 3).alias("podiums"),
                     F.sum(points_as_double("points")).alias("points"),
                     _count_if(F.col("position").isNull()).alias("retirements"),
                     F.max(F.col("position") == 1).alias("_p1"),
                     F.max(F.col("position") == 2).alias("_p2")))
    return (per_race.groupBy("race_year", "constructor_id")
            .agg(F.sum("entries").cast("bigint").alias("entries"),
                 F.sum("wins").cast("bigint").alias("wins"),
                 F.sum("podiums").cast("bigint").alias("podiums"),
                 _count_if(F.col("_p1") & F.col("_p2")).alias("one_twos"),
                 F.sum("points").alias("points"),
                 F.sum("retirements").cast("bigint").alias("retirements")))


def driver_career_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    r = _with_season(results, races).where(F.col("driver_id").isNotNull())
    return (r.groupBy("driver_id")
            .agg(F.min("race_year").alias("first_season"), F.max("race_year").alias("last_season"),
                 F.count(F.lit(1)).alias("starts"),
                 _count_if(F.col("position") == 1).alias("wins"),
                 F.sum(points_as_double("points")).alias("points"),
                 F.countDistinct("constructor_id").alias("teams")))


def championship_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Cumulative points and standing of every driver after each race of a season.

    A driver enters the table at their first race of the season and stays
    for every later race of it. The per-race grid is an equi-join on season
    (adaptive execution splits a skewed season) followed by running sums per
    driver and a rank per race.
    """
    r = _with_season(results, races).where(F.col("driver_id").isNotNull())
    per_race = r.groupBy("race_year", "race_id", "driver_id").agg(
        F.sum(F.coalesce(points_as_double("points"), F.lit(0.0))).alias("_pts"))
    entry = per_race.groupBy("race_year", "driver_id").agg(F.min("race_id").alias("_first"))
    season_races = races.where(F.col("race_id").isNotNull()) \
        .select("race_year", "race_id").distinct()
    grid = (entry.join(season_races, "race_year")
            .where(F.col("race_id") >= F.col("_first")).drop("_first"))
    full = grid.join(per_race, ["race_year", "race_id", "driver_id"], "left")
    w = (Window.partitionBy("race_year", "driver_id").orderBy("race_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = full.withColumn("cum_points", F.sum(F.coalesce("_pts", F.lit(0.0))).over(w))
    ranked = rank_within(cum, ["race_year", "race_id"], [F.desc("cum_points")], "standing")
    return ranked.select("race_year", "race_id", "driver_id", "cum_points", "standing")


def driver_form(results: DataFrame, span: int = 5) -> DataFrame:
    """Each result with the driver's mean points over their last ``span`` races.

    Results are numbered per driver in race order and each one is copied to
    the ``span`` positions it counts towards, so a driver with a large share
    of all results is never gathered in one task.
    """
    firsts = first_result_per_driver(results.where(F.col("driver_id").isNotNull()),
                                     ["result_id", "points"])
    seq = number_within(firsts, ["driver_id"], ["race_id"], "_seq") \
        .withColumn("_pts", F.coalesce(points_as_double("points"), F.lit(0.0)))
    formed = trailing_aggregate(seq, ["driver_id"], "_seq", 0, span - 1,
                                {"form": F.avg("_pts"),
                                 "races_in_form": F.count(F.lit(1)).cast("int")})
    return formed.select("result_id", "race_id", "driver_id", "points", "form", "races_in_form")


def driver_team_history(results: DataFrame) -> DataFrame:
    """Spells of consecutive races of one driver with one team (gaps and islands).

    A driver's races and the driver's races with each team are numbered in
    race order; within a spell both numbers rise together, so their
    difference identifies the spell.
    """
    r = results.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
    firsts = first_result_per_driver(r, ["constructor_id"])
    by_driver = number_within(firsts, ["driver_id"], ["race_id"], "_n_driver")
    both = number_within(by_driver, ["driver_id", "constructor_id"], ["race_id"], "_n_team")
    islands = both.withColumn("_island", F.col("_n_driver") - F.col("_n_team"))
    return (islands.groupBy("driver_id", "constructor_id", "_island")
            .agg(F.min("race_id").alias("first_race_id"), F.max("race_id").alias("last_race_id"),
                 F.count(F.lit(1)).alias("races"))
            .drop("_island"))


def grid_vs_finish(results: DataFrame) -> DataFrame:
    r = results.where((F.col("grid") > 0) & F.col("position").isNotNull())
    return r.select("result_id", "race_id", "driver_id", "grid", "position",
                    (F.col("grid") - F.col("position")).alias("gained"))


def results_lap_reconciliation(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Results whose lap count differs from the timed laps delivered."""
    timed = laps.groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("timed_laps"))
    j = results.join(timed, ["race_id", "driver_id"], "left") \
        .withColumn("timed_laps", F.coalesce("timed_laps", F.lit(0)).cast("bigint"))
    bad = F.col("laps").isNull() | (F.col("laps") != F.col("timed_laps"))
    return j.where(bad).select("result_id", "race_id", "driver_id",
                               F.col("laps").alias("result_laps"), "timed_laps")


def pit_stop_lap_reconciliation(stops: DataFrame, results: DataFrame) -> DataFrame:
    """Pit stops no result explains: no result, or a stop lap beyond the laps completed."""
    res = first_result_per_driver(results, ["laps"]).withColumn("_has", F.lit(True))
    j = stops.join(res, ["race_id", "driver_id"], "left")
    bad = (F.col("_has").isNull() | F.col("lap").isNull()
           | F.coalesce(F.col("lap") > F.col("laps"), F.lit(False)))
    return j.where(bad).select("race_id", "driver_id", "stop", "lap",
                               F.col("laps").alias("result_laps"))


def fastest_lap_consistency(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Each declared fastest lap checked against the timing feed."""
    timed = laps.where(F.col("milliseconds").isNotNull())
    best = timed.groupBy("race_id", "driver_id").agg(
        F.min(F.struct("milliseconds", "lap")).alias("_b"))
    declared = results.where(F.col("fastest_lap").isNotNull()) \
        .select("result_id", "race_id", "driver_id", "fastest_lap")
    at_lap = laps.select("race_id", "driver_id", F.col("lap").alias("fastest_lap"),
                         F.col("milliseconds").alias("_ms_at"))
    j = (declared.join(best, ["race_id", "driver_id"], "left")
         .join(at_lap, ["race_id", "driver_id", "fastest_lap"], "left"))
    return j.select(
        "result_id", "race_id", "driver_id", "fastest_lap",
        F.col("_b.lap").alias("timed_best_lap"), F.col("_b.milliseconds").alias("timed_best_ms"),
        F.coalesce(F.col("_ms_at") == F.col("_b.milliseconds"), F.lit(False)).alias("matches"))


# Answer SQL (DuckDB), each the final SELECT over the silver relations of
# ingest.SILVER_TABLES_SQL.
DNF_RATES_SQL = """
SELECT ra.race_year, r.constructor_id, count(*) AS entries,
       count(CASE WHEN r.position_text = 'R' THEN 1 END) AS retirements,
       count(CASE WHEN r.position_text = 'D' THEN 1 END) AS disqualified,
       count(CASE WHEN r.position_text = 'R' THEN 1 END) / count(*) AS dnf_rate
FROM silver_results r JOIN silver_races ra ON ra.race_id = r.race_id
WHERE r.constructor_id IS NOT NULL GROUP BY ra.race_year, r.constructor_id
"""
POINTS_BY_GRID_SQL = """
SELECT grid, count(*) AS starts, avg(coalesce(CAST(points AS DOUBLE), 0.0)) AS mean_points,
       avg(CASE WHEN position = 1 THEN 1.0 ELSE 0.0 END) AS win_rate,
       avg(CASE WHEN position <= 3 THEN 1.0 ELSE 0.0 END) AS podium_rate
FROM silver_results WHERE grid IS NOT NULL GROUP BY grid
"""
DRIVER_CAREER_SUMMARY_SQL = """
SELECT r.driver_id, min(ra.race_year) AS first_season, max(ra.race_year) AS last_season,
       count(*) AS starts, count(CASE WHEN r.position = 1 THEN 1 END) AS wins,
       sum(CAST(r.points AS DOUBLE)) AS points, count(DISTINCT r.constructor_id) AS teams
FROM silver_results r JOIN silver_races ra ON ra.race_id = r.race_id
WHERE r.driver_id IS NOT NULL GROUP BY r.driver_id
"""
DRIVER_SEASON_SUMMARY_SQL = """
SELECT ra.race_year, r.driver_id, count(*) AS starts,
       count(CASE WHEN r.position = 1 THEN 1 END) AS wins,
       count(CASE WHEN r.position <= 3 THEN 1 END) AS podiums,
       count(CASE WHEN r.grid = 1 THEN 1 END) AS poles,
       sum(CAST(r.points AS DOUBLE)) AS points,
       count(CASE WHEN r.position IS NULL THEN 1 END) AS retirements,
       avg(CASE WHEN r.grid > 0 THEN r.grid END) AS avg_grid, avg(r.position) AS avg_finish
FROM silver_results r JOIN silver_races ra ON ra.race_id = r.race_id
WHERE r.driver_id IS NOT NULL GROUP BY ra.race_year, r.driver_id
"""
CONSTRUCTOR_SEASON_SUMMARY_SQL = """
WITH per_race AS (
  SELECT ra.race_year, r.race_id, r.constructor_id, count(*) AS entries,
         count(CASE WHEN r.position = 1 THEN 1 END) AS wins,
         count(CASE WHEN r.position <= 3 THEN 1 END) AS podiums,
         sum(CAST(r.points AS DOUBLE)) AS points,
         count(CASE WHEN r.position IS NULL THEN 1 END) AS retirements,
         bool_or(r.position = 1) AND bool_or(r.position = 2) AS one_two
  FROM silver_results r JOIN silver_races ra ON ra.race_id = r.race_id
  WHERE r.constructor_id IS NOT NULL GROUP BY ra.race_year, r.race_id, r.constructor_id)
SELECT race_year, constructor_id, CAST(sum(entries) AS BIGINT) AS entries,
       CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(podiums) AS BIGINT) AS podiums,
       count(CASE WHEN one_two THEN 1 END) AS one_twos, sum(points) AS points,
       CAST(sum(retirements) AS BIGINT) AS retirements
FROM per_race GROUP BY race_year, constructor_id
"""
RACE_WINNERS_SQL = """
WITH joined AS (SELECT r.*, ra.race_year FROM silver_results r
                JOIN silver_races ra ON ra.race_id = r.race_id),
w AS (SELECT * FROM joined WHERE position = 1
      QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY result_id, race_year NULLS FIRST) = 1),
s AS (SELECT * FROM joined WHERE position = 2
      QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY result_id) = 1)
SELECT w.race_id, w.race_year, w.driver_id, w.constructor_id, w.time, w.milliseconds,
       s.milliseconds - w.milliseconds AS margin_ms
FROM w LEFT JOIN s ON s.race_id = w.race_id
"""
GRID_VS_FINISH_SQL = """
SELECT result_id, race_id, driver_id, grid, position, grid - position AS gained
FROM silver_results WHERE grid > 0 AND position IS NOT NULL
"""
RESULTS_LAP_RECONCILIATION_SQL = """
WITH timed AS (SELECT race_id, driver_id, count(*) AS n FROM silver_lap_times
               GROUP BY race_id, driver_id)
SELECT r.result_id, r.race_id, r.driver_id, r.laps AS result_laps,
       CAST(coalesce(t.n, 0) AS BIGINT) AS timed_laps
FROM silver_results r LEFT JOIN timed t ON t.race_id = r.race_id AND t.driver_id = r.driver_id
WHERE r.laps IS NULL OR r.laps <> coalesce(t.n, 0)
"""
STANDINGS_ALTERNATIVE_SCORING_SQL = """
WITH firsts AS (
  SELECT race_id, driver_id, arg_min(struct_pack(v := position), result_id).v AS position
  FROM silver_results WHERE driver_id IS NOT NULL GROUP BY race_id, driver_id),
totals AS (
  SELECT ra.race_year, f.driver_id,
         CAST(sum(CASE f.position WHEN 1 THEN 10 WHEN 2 THEN 6 WHEN 3 THEN 4 WHEN 4 THEN 3
                                  WHEN 5 THEN 2 WHEN 6 THEN 1 ELSE 0 END) AS BIGINT) AS alt_points
  FROM firsts f JOIN silver_races ra ON ra.race_id = f.race_id GROUP BY ra.race_year, f.driver_id)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY alt_points DESC) AS INTEGER) AS alt_rank
FROM totals
"""
DRIVER_FORM_SQL = """
WITH firsts AS (
  SELECT race_id, driver_id, min(result_id) AS result_id, arg_min(struct_pack(v := points), result_id).v AS points
  FROM silver_results WHERE driver_id IS NOT NULL GROUP BY race_id, driver_id)
SELECT result_id, race_id, driver_id, points,
       avg(coalesce(CAST(points AS DOUBLE), 0.0)) OVER w AS form,
       CAST(count(*) OVER w AS INTEGER) AS races_in_form
FROM firsts
WINDOW w AS (PARTITION BY driver_id ORDER BY race_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""
CIRCUIT_USAGE_SQL = """
SELECT r.circuit_id, (SELECT min(name) FROM silver_circuits c WHERE c.circuit_id = r.circuit_id)
         AS circuit_name,
       count(DISTINCT r.race_id) AS races, count(DISTINCT r.race_year) AS seasons,
       min(r.race_year) AS first_year, max(r.race_year) AS last_year
FROM silver_races r WHERE r.circuit_id IS NOT NULL GROUP BY r.circuit_id
"""
CHAMPIONSHIP_PROGRESSION_SQL = """
WITH pts AS (
  SELECT ra.race_year, r.race_id, r.driver_id, sum(coalesce(CAST(r.points AS DOUBLE), 0.0)) AS p
  FROM silver_results r JOIN silver_races ra ON ra.race_id = r.race_id
  WHERE r.driver_id IS NOT NULL GROUP BY ra.race_year, r.race_id, r.driver_id),
entry AS (SELECT race_year, driver_id, min(race_id) AS first_race FROM pts GROUP BY race_year, driver_id),
season_races AS (SELECT DISTINCT race_year, race_id FROM silver_races WHERE race_id IS NOT NULL),
grid AS (SELECT e.race_year, s.race_id, e.driver_id FROM entry e
         JOIN season_races s ON s.race_year = e.race_year AND s.race_id >= e.first_race),
cum AS (SELECT g.race_year, g.race_id, g.driver_id,
               (SELECT coalesce(sum(p), 0.0) FROM pts q WHERE q.race_year = g.race_year
                AND q.driver_id = g.driver_id AND q.race_id <= g.race_id) AS cum_points
        FROM grid g)
SELECT race_year, race_id, driver_id, cum_points,
       CAST(rank() OVER (PARTITION BY race_year, race_id ORDER BY cum_points DESC) AS INTEGER) AS standing
FROM cum
"""
DRIVER_TEAM_HISTORY_SQL = """
WITH firsts AS (
  SELECT race_id, driver_id, arg_min(struct_pack(v := constructor_id), result_id).v AS constructor_id
  FROM silver_results WHERE driver_id IS NOT NULL AND constructor_id IS NOT NULL
  GROUP BY race_id, driver_id),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY race_id)
            - row_number() OVER (PARTITION BY driver_id, constructor_id ORDER BY race_id) AS island
  FROM firsts)
SELECT driver_id, constructor_id, min(race_id) AS first_race_id, max(race_id) AS last_race_id,
       count(*) AS races
FROM islands GROUP BY driver_id, constructor_id, island
"""
PIT_STOP_LAP_RECONCILIATION_SQL = """
WITH res AS (SELECT race_id, driver_id, arg_min(struct_pack(v := laps), result_id).v AS laps
             FROM silver_results GROUP BY race_id, driver_id)
SELECT s.race_id, s.driver_id, s.stop, s.lap, r.laps AS result_laps
FROM silver_pitstops s LEFT JOIN res r ON r.race_id = s.race_id AND r.driver_id = s.driver_id
WHERE r.race_id IS NULL OR s.lap IS NULL OR s.lap > r.laps
"""
FASTEST_LAP_CONSISTENCY_SQL = """
WITH best AS (
  SELECT race_id, driver_id, min(milliseconds) AS ms FROM silver_lap_times
  WHERE milliseconds IS NOT NULL GROUP BY race_id, driver_id),
best_lap AS (
  SELECT b.race_id, b.driver_id, b.ms, min(l.lap) AS lap FROM best b
  JOIN silver_lap_times l ON l.race_id = b.race_id AND l.driver_id = b.driver_id
   AND l.milliseconds = b.ms GROUP BY b.race_id, b.driver_id, b.ms)
SELECT r.result_id, r.race_id, r.driver_id, r.fastest_lap, b.lap AS timed_best_lap,
       b.ms AS timed_best_ms, coalesce(l.milliseconds = b.ms, false) AS matches
FROM silver_results r
LEFT JOIN best_lap b ON b.race_id = r.race_id AND b.driver_id = r.driver_id
LEFT JOIN silver_lap_times l ON l.race_id = r.race_id AND l.driver_id = r.driver_id
 AND l.lap = r.fastest_lap
WHERE r.fastest_lap IS NOT NULL
"""
