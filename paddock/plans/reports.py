"""Reports over the gold tables: dominance, all-time rankings, trends, audits.

Dominance measures come from gold ``calculated_race_results`` (top-ten
finishes scored 10 down to 1): ``total_races`` counts scored rows (a team
with two scoring cars counts a race twice), ``total_points`` sums the scores
and ``avg_points`` is their mean. Each function takes the entity column
(``driver_name`` or ``team``) so drivers and teams share one implementation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import points_as_double
from paddock.operators.ranking import global_rank, rank_within


def dominance_measures(scored: DataFrame, keys) -> DataFrame:
    return (scored.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total_races"),
                 F.sum("calculated_points").cast("bigint").alias("total_points"),
                 F.avg("calculated_points").alias("avg_points")))


def dominance(scored: DataFrame, entity: str, first_year: int, last_year: int,
              min_rows: int) -> DataFrame:
    """Entities of seasons ``first_year``..``last_year`` with at least ``min_rows``
    scored rows, best mean score first."""
    rows = scored.where(F.col("race_year").between(first_year, last_year))
    m = dominance_measures(rows, [entity])
    return m.where(F.col("total_races") >= min_rows).orderBy(F.desc("avg_points"))


def all_time_ranking(scored: DataFrame, entity: str, min_rows: int, rank_col: str) -> DataFrame:
    """All seasons; entities with at least ``min_rows`` rows, ranked by mean score.

    Only entities that pass the minimum take a rank.
    """
    m = dominance_measures(scored, [entity]).where(F.col("total_races") >= min_rows)
    return global_rank(m, [F.desc("avg_points")], rank_col)


def trend(scored: DataFrame, ranking: DataFrame, entity: str, rank_col: str, k: int) -> DataFrame:
    """Season-by-season measures of the entities ranked ``k`` or better (ties included)."""
    top = ranking.where(F.col(rank_col) <= k).select(entity)
    rows = scored.join(top, scored[entity].eqNullSafe(top[entity]), "left_semi")
    m = dominance_measures(rows, ["race_year", entity])
    return m.orderBy(F.asc("race_year"), F.desc("avg_points"), F.desc("total_points"))


def race_row_counts(results: DataFrame) -> DataFrame:
    """Stored result rows per race, highest race id first (a load audit)."""
    return (results.groupBy("race_id").agg(F.count(F.lit(1)).alias("result_rows"))
            .orderBy(F.desc("race_id")))


def season_driver_totals(race_results: DataFrame, season: int = 2020) -> DataFrame:
    """One season: races (non-NULL race names) and points per driver, number,
    nationality and team."""
    rows = race_results.where(F.col("race_year") == season)
    return (rows.groupBy("driver_name", "driver_number", "driver_nationality", "team")
            .agg(F.count("race_name").alias("races"),
                 F.sum(points_as_double("points")).alias("total_points")))


def rank_by_points(race_results: DataFrame, seasons=(2019, 2020)) -> DataFrame:
    """Drivers ranked by points alone within each listed season."""
    rows = race_results.where(F.col("race_year").isin(list(seasons)))
    totals = rows.groupBy("race_year", "driver_name") \
        .agg(F.sum(points_as_double("points")).alias("total_points"))
    return rank_within(totals, ["race_year"], [F.desc("total_points")], "rank")


def results_with_race_totals(race_results: DataFrame, lap_times: DataFrame, pitstops: DataFrame,
                             qualifying: DataFrame) -> DataFrame:
    """Each race result with what was timed in its race: laps, pit stops and qualifying entries.

    Counts are 0 and sums NULL where a race has none. The facts are summed per
    race first, so the join sees one row of each.
    """
    def per_race(facts: DataFrame, count: str, total: str | None = None) -> DataFrame:
        sums = [F.sum(F.col("milliseconds").cast("long")).alias(total)] if total else []
        return facts.groupBy("race_id").agg(F.count(F.lit(1)).alias(count), *sums)

    found = race_results.select("race_id", "driver_name", "race_name", "race_date", "circuit_location", "team",
                                "position", "points")
    for totals in (per_race(lap_times, "timed_laps", "lap_ms"), per_race(pitstops, "stops", "stop_ms"),
                   per_race(qualifying, "qualifiers")):
        found = found.join(totals, "race_id", "left")
    return found.fillna(0, ["timed_laps", "stops", "qualifiers"])


def race_classification(race_results: DataFrame, season: int = 2020) -> DataFrame:
    """Every race of one season, each listed by points, highest first."""
    return (race_results.where(F.col("race_year") == season)
            .select("race_id", "race_name", "driver_name", "team", "grid", "position", "points")
            .orderBy(F.asc("race_id"), F.desc("points")))


def world_champions(driver_standings: DataFrame, constructor_standings: DataFrame) -> DataFrame:
    """Each season's rank-1 driver(s) and team(s) from the stored standings."""
    d = driver_standings.where(F.col("rank") == 1).select(
        "race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"),
        "total_points", "wins")
    t = constructor_standings.where(F.col("rank") == 1).select(
        "race_year", F.lit("team").alias("kind"), F.col("team").alias("name"),
        "total_points", "wins")
    return d.unionByName(t)


def _dominance_sql(entity: str, where: str, having: str) -> str:
    return f"""
SELECT {entity}, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calculated_race_results {where}
GROUP BY {entity} HAVING {having}
ORDER BY avg_points DESC
"""


def _ranking_sql(entity: str, min_rows: int, rank_col: str) -> str:
    return f"""
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_col} FROM (
  SELECT {entity}, CAST(count(*) AS BIGINT) AS total_races,
         CAST(sum(calculated_points) AS BIGINT) AS total_points,
         avg(calculated_points) AS avg_points
  FROM calculated_race_results GROUP BY {entity} HAVING count(*) >= {min_rows})
"""


# Answer SQL (DuckDB) of the dominance reports, written against a
# ``calculated_race_results`` relation (see gold.CALCULATED_RACE_RESULTS_SQL).
DOMINANT_DRIVERS_SQL = _dominance_sql(
    "driver_name", "WHERE race_year BETWEEN 2011 AND 2020", "count(*) > 50")
DOMINANT_DRIVERS_2001_2010_SQL = _dominance_sql(
    "driver_name", "WHERE race_year BETWEEN 2001 AND 2010", "count(*) > 50")
DOMINANT_TEAMS_SQL = _dominance_sql("team", "WHERE race_year BETWEEN 2011 AND 2020",
                                    "count(*) >= 100")
DOMINANT_TEAMS_2001_2010_SQL = _dominance_sql("team", "WHERE race_year BETWEEN 2001 AND 2010",
                                              "count(*) >= 100")
ALL_TIME_DRIVER_RANKING_SQL = _ranking_sql("driver_name", 50, "driver_rank")
ALL_TIME_TEAM_RANKING_SQL = _ranking_sql("team", 100, "team_rank")
TOP_DRIVER_TREND_SQL = f"""
SELECT race_year, driver_name, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM calculated_race_results c
WHERE EXISTS (SELECT 1 FROM ({ALL_TIME_DRIVER_RANKING_SQL}) t
              WHERE t.driver_rank <= 10 AND t.driver_name IS NOT DISTINCT FROM c.driver_name)
GROUP BY race_year, driver_name
ORDER BY race_year, avg_points DESC, total_points DESC
"""
TOP_TEAM_TREND_SQL = f"""
SELECT race_year, team, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM calculated_race_results c
WHERE EXISTS (SELECT 1 FROM ({ALL_TIME_TEAM_RANKING_SQL}) t
              WHERE t.team_rank <= 5 AND t.team IS NOT DISTINCT FROM c.team)
GROUP BY race_year, team
ORDER BY race_year, avg_points DESC, total_points DESC
"""

# Answer SQL (DuckDB) of the reports over gold race results and standings
# (relations gold_race_results, gold_driver_standings, gold_constructor_standings).
DRIVER_STANDINGS_SQL = """
SELECT race_year, driver_name, driver_nationality, total_points, wins, rank
FROM gold_driver_standings
"""
CONSTRUCTOR_STANDINGS_SQL = """
SELECT race_year, team, total_points, wins, rank FROM gold_constructor_standings
"""
WORLD_CHAMPIONS_SQL = """
SELECT race_year, 'driver' AS kind, driver_name AS name, total_points, wins
FROM gold_driver_standings WHERE rank = 1
UNION ALL
SELECT race_year, 'team' AS kind, team AS name, total_points, wins
FROM gold_constructor_standings WHERE rank = 1
"""
SEASON_DRIVER_TOTALS_SQL = """
SELECT driver_name, driver_number, driver_nationality, team, count(race_name) AS races,
       sum(CAST(points AS DOUBLE)) AS total_points
FROM gold_race_results WHERE race_year = 2020
GROUP BY driver_name, driver_number, driver_nationality, team
"""
RANK_BY_POINTS_SQL = """
SELECT race_year, driver_name, total_points,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST) AS INTEGER)
         AS rank
FROM (SELECT race_year, driver_name, sum(CAST(points AS DOUBLE)) AS total_points
      FROM gold_race_results WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name)
"""
RACE_CLASSIFICATION_SQL = """
SELECT race_id, race_name, driver_name, team, grid, position, points
FROM gold_race_results WHERE race_year = 2020
ORDER BY race_id, points DESC
"""
RACE_ROW_COUNTS_SQL = """
SELECT race_id, count(*) AS result_rows FROM silver_results GROUP BY race_id ORDER BY race_id DESC
"""
