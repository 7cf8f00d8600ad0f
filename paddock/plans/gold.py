"""Silver to gold: race results, driver and team standings, scored top-ten rows.

Each gold job works from one delivery (``file_date``):

* ``race_results``: the delivery's results, joined to races, circuits,
  drivers and teams as they stand, upserted by race and driver name.
* ``driver_standings`` / ``constructor_standings``: every season the
  delivery touched is recomputed whole from gold race results and upserted
  by season and name, so untouched seasons are never read or rewritten.
* ``calculated_race_results``: the delivery's top-ten finishes scored 10
  down to 1 and merged by race and driver, updating only outcome columns.

The row-building steps are pure DataFrame functions; ``refresh_*`` add the
reads and writes.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock import lake as lk
from paddock.config import run_timestamp
from paddock.functions import points_as_double, position_score, truncate_to_int, win_flag
from paddock.operators.ranking import rank_within
from paddock.operators.tables import stage_batch, upsert, upsert_columns, within_partitions

TOP_CUTOFF = 10


# -- pure steps ----------------------------------------------------------

def race_results_rows(results: DataFrame, races: DataFrame, circuits: DataFrame,
                      drivers: DataFrame, constructors: DataFrame, now) -> DataFrame:
    """One denormalised row per result; unmatched or NULL keys drop out (inner joins)."""
    r = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       F.col("time").alias("race_time"), "points", "position", "file_date")
    ra = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                      F.col("race_timestamp").alias("race_date"), "circuit_id")
    c = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    d = drivers.select("driver_id", F.col("name").alias("driver_name"),
                       F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"))
    t = constructors.select("constructor_id", F.col("name").alias("team"))
    joined = (r.join(ra, "race_id").join(c, "circuit_id")
              .join(d, "driver_id").join(t, "constructor_id"))
    return joined.withColumn("created_date", F.lit(now).cast("timestamp")) \
        .select(*lk.GOLD_RACE_RESULTS.columns)


def flag_key_collisions(rows: DataFrame, keys, not_null=()) -> DataFrame:
    """Adds ``_bad``: a key shared by several rows, or NULL in a ``not_null`` column.

    Other key columns may be NULL; NULL then matches NULL, as in grouping.
    """
    w = Window.partitionBy(*keys)
    bad = F.count(F.lit(1)).over(w) > 1
    for k in not_null:
        bad = bad | F.col(k).isNull()
    return rows.withColumn("_bad", bad)


def standings_rows(race_results: DataFrame, group_cols, within=()) -> DataFrame:
    """Totals, wins and rank per season for ``group_cols`` (after race_year).

    ``rank`` = 1 + groups of the season with more points, or equal points and
    more wins. Equal values of the columns ``within`` have standings of their own.
    """
    totals = (race_results.groupBy(*within, "race_year", *group_cols)
              .agg(F.sum(points_as_double("points")).alias("total_points"),
                   F.sum(win_flag("position")).cast("bigint").alias("wins")))
    return rank_within(totals, [*within, "race_year"],
                       [F.desc("total_points"), F.desc("wins")], "rank")


def calculated_rows(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                    races: DataFrame, cutoff: int = TOP_CUTOFF) -> DataFrame:
    """Top-``cutoff`` finishes scored ``cutoff`` down to 1 (circuits not needed)."""
    r = results.where(F.col("position") <= cutoff) \
        .select("race_id", "driver_id", "constructor_id", "position", "points")
    d = drivers.select("driver_id", F.col("name").alias("driver_name"))
    t = constructors.select("constructor_id", F.col("name").alias("team"))
    ra = races.select("race_id", "race_year", F.col("name").alias("race_name"))
    j = r.join(d, "driver_id").join(t, "constructor_id").join(ra, "race_id")
    return j.select(
        "race_year", "team", "driver_id", "driver_name", "race_id", "race_name", "position",
        truncate_to_int("points").alias("points"),
        position_score("position", cutoff).cast("int").alias("calculated_points"))


def one_per_driver(rows: DataFrame) -> DataFrame:
    """The smallest scored row per race and driver, those of a storage partition together.

    A repeated dimension id can give one key several.
    """
    spec = lk.GOLD_CALCULATED_RACE_RESULTS
    row = F.struct(*[c for c in rows.columns if c not in ("race_id", "driver_id")])
    return within_partitions(spec, rows).groupBy(spec.partition_col, "race_id", "driver_id") \
        .agg(F.min(row).alias("_r")).select("race_id", "driver_id", "_r.*").select(*rows.columns)


def restated_standings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Drivers of ``after`` who are new to their season's standings, or whose points,
    wins or rank differ from ``before``, with the values of both."""
    values = {"total_points": "points", "wins": "wins", "rank": "rank"}
    old = before.select("race_year", "driver_name", F.struct(*values).alias("old")).alias("o")
    new = after.select("race_year", "driver_name", F.struct(*values).alias("new")).alias("n")
    same = [F.col(f"o.{key}").eqNullSafe(F.col(f"n.{key}")) for key in ("race_year", "driver_name")]
    changed = new.join(old, same, "left").where(F.col("old").isNull() | ~F.col("old").eqNullSafe(F.col("new")))
    return changed.select("n.race_year", "n.driver_name", *[
        F.col(f"{age}.{column}").alias(f"{age}_{name}") for column, name in values.items() for age in ("old", "new")])


# -- jobs ----------------------------------------------------------------

RESTATEMENTS = "standings_restatements"
RESTATEMENTS_DDL = ("race_year INT, driver_name STRING, old_points DOUBLE, new_points DOUBLE, old_wins BIGINT, "
                    "new_wins BIGINT, old_rank INT, new_rank INT, delivery STRING")


def _keep_restatements(lake: lk.Lakehouse, rows: DataFrame, seasons: list, file_date: str) -> None:
    """Store which published standings a delivery is about to change.

    What was stored for the delivery before stays: a replay would compare the
    standings with themselves.
    """
    kept = restatements(lake)
    if kept.where(F.col("delivery") == file_date).isEmpty():
        changed = restated_standings(lake.read_partitions(lk.GOLD_DRIVER_STANDINGS, seasons), rows)
        lake.write_meta(RESTATEMENTS, changed.withColumn("delivery", F.lit(file_date)).select(*kept.columns),
                        partition_col="delivery")


def restatements(lake: lk.Lakehouse) -> DataFrame:
    """Changes that each ``delivery`` made to the driver standings published before it."""
    return lake.read_meta(RESTATEMENTS, lake.spark.createDataFrame([], RESTATEMENTS_DDL).schema)


def _quarantine(lake: lk.Lakehouse, table: str, rows: DataFrame, file_date: str) -> None:
    lake.write_meta(f"quarantine/{table}", rows.withColumn("delivery", F.lit(file_date)),
                    partition_col="delivery")


def _delivered(lake: lk.Lakehouse, spec: lk.TableSpec, file_date: str, partitions: list | None) -> DataFrame:
    """A delivery's rows of a table by race, from the partitions it touched if these are known."""
    rows = lake.read(spec) if partitions is None else lake.read_partitions(spec, partitions)
    return rows.where(F.col("file_date") == file_date).select(*spec.columns)


def refresh_race_results(lake: lk.Lakehouse, file_date: str, now=None, partitions: list | None = None):
    now = run_timestamp(now)
    results = _delivered(lake, lk.SILVER_RESULTS, file_date, partitions)
    rows = race_results_rows(results, lake.read(lk.SILVER_RACES), lake.read(lk.SILVER_CIRCUITS),
                             lake.read(lk.SILVER_DRIVERS), lake.read(lk.SILVER_CONSTRUCTORS), now)
    return _upsert_flagged(lake, lk.GOLD_RACE_RESULTS, rows, ["race_id", "driver_name"],
                           file_date, not_null=["race_id", "driver_name"],
                           before_write=lambda good: note_season_partitions(lake, good))


SEASON_PARTITIONS = "season_partitions"


def note_season_partitions(lake: lk.Lakehouse, race_results: DataFrame) -> None:
    """Add to the lookup from seasons to the partitions of race results that may hold them."""
    spec = lk.GOLD_RACE_RESULTS
    pairs = race_results.select("race_year", spec.partition_expr().alias("part")).distinct()
    lake.write_meta(SEASON_PARTITIONS, pairs.coalesce(1), mode="append")


def _upsert_flagged(lake: lk.Lakehouse, spec: lk.TableSpec, rows: DataFrame, keys,
                    file_date: str, not_null=(), before_write=None):
    """Upsert ``rows``, setting aside rows whose key is not unique or lacks a ``not_null`` part.

    ``before_write`` is called with the rows that will be stored.
    """
    together = spec.bucket_of in keys
    if together:
        flagged = flag_key_collisions(within_partitions(spec, rows), [spec.partition_col, *keys], not_null)
    else:
        flagged = flag_key_collisions(rows, keys, not_null)
    src, values = stage_batch(lake, spec, flagged, f"{spec.name}-src",
                              {"bad": F.count(F.when(F.col("_bad"), 1))}, only=~F.col("_bad"))
    if values["bad"]:
        _quarantine(lake, spec.name, src.where("_bad").drop("_bad"), file_date)
    if before_write:
        before_write(src.where(~F.col("_bad")))
    return upsert(lake, spec, None, keys, staged=(src.where(~F.col("_bad")), values), together=together)


def touched_seasons(lake: lk.Lakehouse, file_date: str, partitions: list | None = None) -> list:
    """Seasons with gold race results from this delivery (a short list)."""
    rr = _delivered(lake, lk.GOLD_RACE_RESULTS, file_date, partitions)
    return [r[0] for r in rr.select("race_year").distinct().collect()]


def _season_rows(lake: lk.Lakehouse, seasons: list) -> DataFrame:
    """Race results of some seasons, read from the partitions that may hold them."""
    non_null = [s for s in seasons if s is not None]
    cond = F.col("race_year").isin(non_null) if non_null else F.lit(False)
    if len(non_null) != len(seasons):
        cond = cond | F.col("race_year").isNull()
    lookup = lake.read_meta(SEASON_PARTITIONS, lake.spark.createDataFrame([], "race_year INT, part BIGINT").schema)
    parts = [row[0] for row in lookup.where(cond).select("part").distinct().collect()]
    return lake.read_partitions(lk.GOLD_RACE_RESULTS, parts).select(*lk.GOLD_RACE_RESULTS.columns).where(cond)


def refresh_driver_standings(lake: lk.Lakehouse, file_date: str, seasons: list | None = None):
    seasons = touched_seasons(lake, file_date) if seasons is None else seasons
    if not seasons:
        return None
    rows = standings_rows(_season_rows(lake, seasons), ["driver_name", "driver_nationality"])
    return _upsert_flagged(lake, lk.GOLD_DRIVER_STANDINGS, rows, ["race_year", "driver_name"],
                           file_date, not_null=["driver_name"],
                           before_write=lambda good: _keep_restatements(lake, good, seasons, file_date))


def refresh_constructor_standings(lake: lk.Lakehouse, file_date: str, seasons: list | None = None):
    seasons = touched_seasons(lake, file_date) if seasons is None else seasons
    if not seasons:
        return None
    rows = standings_rows(_season_rows(lake, seasons), ["team"])
    return upsert(lake, lk.GOLD_CONSTRUCTOR_STANDINGS, rows, ["race_year", "team"])


def refresh_calculated_race_results(lake: lk.Lakehouse, file_date: str, now=None, partitions: list | None = None):
    """Merge the delivery's scored rows: only position, points and score change."""
    now = run_timestamp(now)
    lake.create_empty(lk.GOLD_CALCULATED_RACE_RESULTS)
    results = _delivered(lake, lk.SILVER_RESULTS, file_date, partitions)
    rows = calculated_rows(results, lake.read(lk.SILVER_DRIVERS),
                           lake.read(lk.SILVER_CONSTRUCTORS), lake.read(lk.SILVER_RACES))
    return upsert_columns(lake, lk.GOLD_CALCULATED_RACE_RESULTS, one_per_driver(rows), ["race_id", "driver_id"],
                          ["position", "points", "calculated_points"], now, together=True)


GOLD_REPORT_DDL = "table_name STRING, row_count BIGINT"


def refresh_gold(lake: lk.Lakehouse, file_date: str, now: _dt.datetime | None = None,
                 partitions: list | None = None) -> DataFrame:
    """Refresh the four gold tables for one delivery, in dependency order.

    Standings run only after race results succeeded. The report (rows stored
    per gold table) is kept in the meta layer under the delivery's date.
    ``partitions`` are the ranges of races that the delivery's results lie in;
    without them, results of all races are searched for the delivery's.
    """
    now = run_timestamp(now)
    with ThreadPoolExecutor(max_workers=3) as pool:
        # Scored results read only silver, so they refresh alongside the
        # race results -> standings chain.
        scored = pool.submit(refresh_calculated_race_results, lake, file_date, now, partitions)
        refresh_race_results(lake, file_date, now, partitions)
        seasons = touched_seasons(lake, file_date, partitions)
        standings = [pool.submit(refresh_driver_standings, lake, file_date, seasons),
                     pool.submit(refresh_constructor_standings, lake, file_date, seasons)]
        for job in [scored, *standings]:
            job.result()
    counts = [(spec.name, int(lake.read(spec).count())) for spec in lk.GOLD_TABLES.values()]
    report = lake.spark.createDataFrame(counts, GOLD_REPORT_DDL)
    lake.write_meta("gold_reports", report.withColumn("delivery", F.lit(file_date)),
                    partition_col="delivery")
    lake.drop_staged()
    return report


# Answer SQL (DuckDB) for gold calculated_race_results after every
# delivery: each delivery scores its own results joined to that delivery's
# dimension snapshots; per key the first scoring delivery fixes the names and
# the last one the outcome. Appended to the silver answer SQL.
CALCULATED_RACE_RESULTS_SQL = r"""
, snap_drivers AS (
  SELECT DISTINCT driverId, name.forename || ' ' || name.surname AS driver_name, file_date
  FROM drivers),
snap_constructors AS (SELECT DISTINCT constructorId, name AS team, file_date FROM constructors),
snap_races AS (SELECT DISTINCT raceId, year AS race_year, name AS race_name, file_date FROM races),
scored_per_delivery AS (
  SELECT ra.race_year, c.team, r.driverId AS driver_id, d.driver_name, r.raceId AS race_id,
         ra.race_name, r.position, CAST(trunc(r.points) AS INTEGER) AS points,
         CAST(11 - r.position AS INTEGER) AS calculated_points, r.file_date AS delivery
  FROM results_per_delivery r
  JOIN snap_drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
  JOIN snap_constructors c ON c.constructorId = r.constructorId AND c.file_date = r.file_date
  JOIN snap_races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
  WHERE r.position <= 10
  QUALIFY row_number() OVER (
    PARTITION BY r.raceId, r.driverId, r.file_date
    ORDER BY ra.race_year NULLS FIRST, c.team NULLS FIRST, d.driver_name NULLS FIRST,
             ra.race_name NULLS FIRST) = 1),
calculated_race_results AS (
  SELECT race_id, driver_id,
         arg_min(struct_pack(v := race_year), delivery).v AS race_year, arg_min(struct_pack(v := team), delivery).v AS team,
         arg_min(struct_pack(v := driver_name), delivery).v AS driver_name, arg_min(struct_pack(v := race_name), delivery).v AS race_name,
         arg_max(struct_pack(v := position), delivery).v AS position, arg_max(struct_pack(v := points), delivery).v AS points,
         arg_max(struct_pack(v := calculated_points), delivery).v AS calculated_points
  FROM scored_per_delivery GROUP BY race_id, driver_id)
"""


# Answer SQL (DuckDB) for gold race_results and standings after every
# delivery, appended after CALCULATED_RACE_RESULTS_SQL: each delivery joins
# its results to its own snapshots; rows with a NULL or repeated
# (race_id, driver_name) in a delivery are set aside; per key the latest
# delivery wins. Each delivery recomputes the standings of the seasons it
# touched from race results as they stood then; groups sharing
# (race_year, driver_name) are set aside; per key the latest recompute wins
# and rows no later recompute produced stay.
RACE_RESULTS_AND_STANDINGS_SQL = r"""
, full_circuits AS (SELECT circuitId, location, file_date FROM (SELECT DISTINCT * FROM circuits)),
full_races AS (SELECT raceId, year, name, circuitId, file_date FROM (SELECT DISTINCT * FROM races)),
full_drivers AS (SELECT driverId, name.forename || ' ' || name.surname AS driver_name, number,
                        nationality, file_date FROM (SELECT DISTINCT * FROM drivers)),
full_teams AS (SELECT constructorId, name AS team, file_date
               FROM (SELECT DISTINCT * FROM constructors)),
race_results_per_delivery AS (
  SELECT r.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
         c.location AS circuit_location, d.driver_name, d.number AS driver_number,
         d.nationality AS driver_nationality, t.team, r.grid, r.fastestLap AS fastest_lap,
         r.time AS race_time, r.points, r.position, r.file_date
  FROM results_per_delivery r
  JOIN full_races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
  JOIN full_circuits c ON c.circuitId = ra.circuitId AND c.file_date = r.file_date
  JOIN full_drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
  JOIN full_teams t ON t.constructorId = r.constructorId AND t.file_date = r.file_date),
gold_race_results AS (
  SELECT * FROM (
    SELECT * FROM race_results_per_delivery
    QUALIFY count(*) OVER (PARTITION BY file_date, race_id, driver_name) = 1)
  WHERE driver_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_name ORDER BY file_date DESC) = 1),
race_results_ok AS (
  SELECT * FROM (
    SELECT * FROM race_results_per_delivery
    QUALIFY count(*) OVER (PARTITION BY file_date, race_id, driver_name) = 1)
  WHERE driver_name IS NOT NULL),
deliveries AS (SELECT DISTINCT file_date AS delivery FROM race_results_ok),
race_results_as_of AS (
  SELECT dl.delivery, x.* FROM deliveries dl JOIN race_results_ok x ON x.file_date <= dl.delivery
  QUALIFY row_number() OVER (PARTITION BY dl.delivery, x.race_id, x.driver_name
                             ORDER BY x.file_date DESC) = 1),
touched AS (SELECT DISTINCT file_date AS delivery, race_year FROM race_results_ok),
season_rows AS (
  SELECT a.* FROM race_results_as_of a
  JOIN touched t ON t.delivery = a.delivery AND t.race_year IS NOT DISTINCT FROM a.race_year),
driver_recomputed AS (
  SELECT *, CAST(rank() OVER (PARTITION BY delivery, race_year
                              ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
  FROM (SELECT delivery, race_year, driver_name, driver_nationality,
               sum(CAST(points AS DOUBLE)) AS total_points,
               count(CASE WHEN position = 1 THEN 1 END) AS wins
        FROM season_rows GROUP BY delivery, race_year, driver_name, driver_nationality)),
gold_driver_standings AS (
  SELECT * FROM (
    SELECT * FROM driver_recomputed
    QUALIFY count(*) OVER (PARTITION BY delivery, race_year, driver_name) = 1)
  QUALIFY row_number() OVER (PARTITION BY race_year, driver_name ORDER BY delivery DESC) = 1),
gold_constructor_standings AS (
  SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY delivery, race_year
                                ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
    FROM (SELECT delivery, race_year, team, sum(CAST(points AS DOUBLE)) AS total_points,
                 count(CASE WHEN position = 1 THEN 1 END) AS wins
          FROM season_rows GROUP BY delivery, race_year, team))
  QUALIFY row_number() OVER (PARTITION BY race_year, team ORDER BY delivery DESC) = 1)
"""
