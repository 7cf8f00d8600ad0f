"""Runnable jobs and reports: each takes ``(spark, raw_dir)`` and returns a DataFrame.

``raw_dir`` holds the raw feeds as one table per feed (``<feed>.parquet``
with a ``file_date`` column). Jobs that read the stored layers first bring a
lakehouse up to date with every delivery in ``raw_dir`` (ingestion and gold
refresh, in date order) and then read from it. That lakehouse lives at a fixed
place under the shared checkpoint folder, one per raw location; a catch-up run
applies only deliveries not yet recorded, so a series of reports (in one
process or several) loads each delivery once.
"""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import feeds as fd
from paddock import lake as lk
from paddock.config import exclusively, new_work_dir, path_exists, shared_dir
from paddock.plans import estimates, history, ingest, laps, models, quality, ratings, repair, reports, seasons, strategy
from paddock.sources import catalog
from paddock.sources.raw import RawTables, delivery_dates
from paddock.streaming import jobs as streams

# Source label stamped on every silver row, as the delivery runner passes it.
SOURCE = "ERGAST API"
# Lakehouses that an earlier version of the library stored in another way are left alone.
LAYOUT = 2

_LOCK = threading.Lock()
_HISTORIES: dict[tuple[str, str], tuple[lk.Lakehouse, set[str]]] = {}


def raw_tables(spark: SparkSession, raw_dir: str) -> RawTables:
    return RawTables(spark, raw_dir)


def loaded_lakehouse(spark: SparkSession, raw_dir: str) -> lk.Lakehouse:
    """A lakehouse holding every delivery of ``raw_dir``, loaded in date order.

    It lives at a fixed place under the shared folder, named after the raw
    location. Every call compares the raw files with those it was loaded from:
    if none changed, it is returned as it is; new files are caught up on, also those
    of deliveries already loaded; and if a known file changed or went, every
    delivery is loaded anew. A run that was
    stopped part-way resumes.
    """
    where = os.path.abspath(raw_dir) if "://" not in raw_dir else raw_dir
    key = (shared_dir(spark), where)
    raw = raw_tables(spark, raw_dir)
    with _LOCK:
        files = raw.files()
        lake, loaded = _HISTORIES.get(key, (None, None))
        if loaded != files or not path_exists(spark, f"{lake.root}/CURRENT"):
            digest = hashlib.sha1(where.encode("utf-8")).hexdigest()[:16]
            lake = lk.Lakehouse(spark, f"{key[0]}/paddock/lakehouse-{LAYOUT}-{digest}")
            with exclusively(spark, f"{lake.root}.loading") as check_lock:
                history.catch_up(lake, raw, SOURCE, before_step=check_lock)
            _HISTORIES[key] = lake, files
        return lake


def fresh_lakehouse(spark: SparkSession, label: str) -> lk.Lakehouse:
    return lk.Lakehouse(spark, new_work_dir(spark, label))


def _silver(spark, raw_dir, spec) -> DataFrame:
    return loaded_lakehouse(spark, raw_dir).read(spec)


def _gold(spark, raw_dir, spec) -> DataFrame:
    return loaded_lakehouse(spark, raw_dir).read(spec)


def _last_delivery(lake: lk.Lakehouse) -> str:
    rec = history.applied_deliveries(lake)
    return rec.agg(F.max("file_date")).first()[0]


def _meta_of_last(spark, raw_dir, name: str, ddl: str) -> DataFrame:
    lake = loaded_lakehouse(spark, raw_dir)
    last = _last_delivery(lake)
    schema = spark.createDataFrame([], ddl + ", delivery STRING").schema
    cols = [f.name for f in spark.createDataFrame([], ddl).schema.fields]
    return lake.read_meta(name, schema).where(F.col("delivery") == last).select(*cols)


# -- silver loads ---------------------------------------------------------

def ingest_circuits(spark, raw_dir):
    """Silver circuits after every delivery (the last snapshot)."""
    return _silver(spark, raw_dir, lk.SILVER_CIRCUITS)


def ingest_races(spark, raw_dir):
    return _silver(spark, raw_dir, lk.SILVER_RACES)


def ingest_constructors(spark, raw_dir):
    return _silver(spark, raw_dir, lk.SILVER_CONSTRUCTORS)


def ingest_drivers(spark, raw_dir):
    return _silver(spark, raw_dir, lk.SILVER_DRIVERS)


def ingest_results(spark, raw_dir):
    return _silver(spark, raw_dir, lk.SILVER_RESULTS)


def ingest_pit_stops(spark, raw_dir):
    return _silver(spark, raw_dir, lk.SILVER_PITSTOPS)


def ingest_lap_times(spark, raw_dir):
    return _silver(spark, raw_dir, lk.SILVER_LAP_TIMES)


def ingest_qualifying(spark, raw_dir):
    return _silver(spark, raw_dir, lk.SILVER_QUALIFYING)


def ingest_batch(spark, raw_dir):
    """Report of the last delivery's batch load (made after the earlier ones)."""
    from paddock.plans.ingest import BATCH_REPORT_DDL
    return _meta_of_last(spark, raw_dir, "batch_reports", BATCH_REPORT_DDL)


def upsert_change_report(spark, raw_dir):
    """Per race of the last results delivery: keys updated and inserted."""
    from paddock.plans.ingest import CHANGE_REPORT_DDL
    return _meta_of_last(spark, raw_dir, "change_reports", CHANGE_REPORT_DDL)


def catch_up_deliveries(spark, raw_dir):
    """The record of applied deliveries after catching up on all of them."""
    lake = loaded_lakehouse(spark, raw_dir)
    return history.catch_up(lake, raw_tables(spark, raw_dir), SOURCE)


def rebuild_from_raw(spark, raw_dir):
    """Table sizes after resetting the layers and replaying every delivery."""
    lake = fresh_lakehouse(spark, "rebuild")
    return history.rebuild_from_raw(lake, raw_tables(spark, raw_dir), SOURCE)


# -- gold ------------------------------------------------------------------

def race_results(spark, raw_dir):
    return _gold(spark, raw_dir, lk.GOLD_RACE_RESULTS)


def driver_standings(spark, raw_dir):
    return _gold(spark, raw_dir, lk.GOLD_DRIVER_STANDINGS)


def constructor_standings(spark, raw_dir):
    return _gold(spark, raw_dir, lk.GOLD_CONSTRUCTOR_STANDINGS)


def calculated_race_results(spark, raw_dir):
    return _gold(spark, raw_dir, lk.GOLD_CALCULATED_RACE_RESULTS)


def refresh_gold(spark, raw_dir):
    """Report of the last delivery's gold refresh: rows per gold table."""
    from paddock.plans.gold import GOLD_REPORT_DDL
    return _meta_of_last(spark, raw_dir, "gold_reports", GOLD_REPORT_DDL)


def standings_restatements(spark, raw_dir):
    """Published driver standings that each delivery but the first changed."""
    lake = loaded_lakehouse(spark, raw_dir)
    first = history.applied_deliveries(lake).agg(F.min("file_date")).first()[0]
    changed = history.restatements(lake).withColumnRenamed("delivery", "file_date")
    return changed.where(F.col("file_date") > first).select(
        "file_date", *[c for c in changed.columns if c != "file_date"])


def withdraw_delivery(spark, raw_dir, file_date="2021-03-28"):
    """Silver results after every delivery was loaded and one taken back."""
    lake = fresh_lakehouse(spark, "withdrawal")
    history.catch_up(lake, raw_tables(spark, raw_dir), SOURCE)
    history.withdraw_delivery(lake, file_date)
    return lake.read(lk.SILVER_RESULTS).select("result_id", "race_id", "driver_id", "constructor_id", "position",
                                               "position_text", "points", "file_date")


def repair_gold(spark, raw_dir):
    """Published race results that were out of date with the last snapshots."""
    lake = fresh_lakehouse(spark, "repair")
    history.catch_up(lake, raw_tables(spark, raw_dir), SOURCE)
    return repair.repair_gold(lake)


# -- dominance reports -----------------------------------------------------

def _scored(spark, raw_dir) -> DataFrame:
    return _gold(spark, raw_dir, lk.GOLD_CALCULATED_RACE_RESULTS)


def dominant_drivers(spark, raw_dir):
    """Drivers of 2011-2020 with more than 50 scored rows, best mean first."""
    return reports.dominance(_scored(spark, raw_dir), "driver_name", 2011, 2020, 51)


def dominant_drivers_2001_2010(spark, raw_dir):
    return reports.dominance(_scored(spark, raw_dir), "driver_name", 2001, 2010, 51)


def dominant_teams(spark, raw_dir):
    """Teams of 2011-2020 with at least 100 scored rows, best mean first."""
    return reports.dominance(_scored(spark, raw_dir), "team", 2011, 2020, 100)


def dominant_teams_2001_2010(spark, raw_dir):
    return reports.dominance(_scored(spark, raw_dir), "team", 2001, 2010, 100)


def all_time_driver_ranking(spark, raw_dir):
    return reports.all_time_ranking(_scored(spark, raw_dir), "driver_name", 50, "driver_rank")


def all_time_team_ranking(spark, raw_dir):
    return reports.all_time_ranking(_scored(spark, raw_dir), "team", 100, "team_rank")


def top_driver_trend(spark, raw_dir):
    scored = _scored(spark, raw_dir)
    ranking = reports.all_time_ranking(scored, "driver_name", 50, "driver_rank")
    return reports.trend(scored, ranking, "driver_name", "driver_rank", 10)


def top_team_trend(spark, raw_dir):
    scored = _scored(spark, raw_dir)
    ranking = reports.all_time_ranking(scored, "team", 100, "team_rank")
    return reports.trend(scored, ranking, "team", "team_rank", 5)


def race_row_counts(spark, raw_dir):
    return reports.race_row_counts(_silver(spark, raw_dir, lk.SILVER_RESULTS))


def season_driver_totals(spark, raw_dir):
    return reports.season_driver_totals(_gold(spark, raw_dir, lk.GOLD_RACE_RESULTS), 2020)


def rank_by_points(spark, raw_dir):
    return reports.rank_by_points(_gold(spark, raw_dir, lk.GOLD_RACE_RESULTS), (2019, 2020))


def race_classification(spark, raw_dir):
    return reports.race_classification(_gold(spark, raw_dir, lk.GOLD_RACE_RESULTS), 2020)


def world_champions(spark, raw_dir):
    lake = loaded_lakehouse(spark, raw_dir)
    return reports.world_champions(lake.read(lk.GOLD_DRIVER_STANDINGS),
                                   lake.read(lk.GOLD_CONSTRUCTOR_STANDINGS))


# -- lap and pit stop analytics ----------------------------------------------

def _lake_tables(spark, raw_dir, *specs):
    lake = loaded_lakehouse(spark, raw_dir)
    return [lake.read(s) for s in specs]


def lap_time_stats(spark, raw_dir):
    return laps.lap_time_stats(_silver(spark, raw_dir, lk.SILVER_LAP_TIMES))


def fastest_lap_per_race(spark, raw_dir):
    return laps.fastest_lap_per_race(_silver(spark, raw_dir, lk.SILVER_LAP_TIMES))


def circuit_lap_records(spark, raw_dir):
    return laps.circuit_lap_records(*_lake_tables(spark, raw_dir, lk.SILVER_LAP_TIMES, lk.SILVER_RACES))


def laps_led(spark, raw_dir):
    return laps.laps_led(_silver(spark, raw_dir, lk.SILVER_LAP_TIMES))


def position_changes(spark, raw_dir):
    return laps.position_changes(_silver(spark, raw_dir, lk.SILVER_LAP_TIMES))


def circuit_overtaking(spark, raw_dir):
    return laps.circuit_overtaking(*_lake_tables(spark, raw_dir, lk.SILVER_LAP_TIMES, lk.SILVER_RACES))


def consistency_index(spark, raw_dir):
    return laps.consistency_index(*_lake_tables(spark, raw_dir, lk.SILVER_LAP_TIMES, lk.SILVER_PITSTOPS))


def stint_analysis(spark, raw_dir):
    return laps.stint_analysis(*_lake_tables(spark, raw_dir, lk.SILVER_LAP_TIMES, lk.SILVER_PITSTOPS))


def pit_stop_summary(spark, raw_dir):
    return laps.pit_stop_summary(*_lake_tables(spark, raw_dir, lk.SILVER_PITSTOPS, lk.SILVER_RESULTS))


def fastest_pit_stops(spark, raw_dir):
    return laps.fastest_pit_stops(*_lake_tables(spark, raw_dir, lk.SILVER_PITSTOPS, lk.SILVER_RACES))


def qualifying_gap_to_pole(spark, raw_dir):
    return laps.qualifying_gap_to_pole(_silver(spark, raw_dir, lk.SILVER_QUALIFYING))


def lap_sample_per_race(spark, raw_dir):
    return laps.lap_sample_per_race(_silver(spark, raw_dir, lk.SILVER_LAP_TIMES))


def pit_stop_anomalies(spark, raw_dir):
    return laps.pit_stop_anomalies(*_lake_tables(spark, raw_dir, lk.SILVER_PITSTOPS, lk.SILVER_RACES))


def lap_time_forecast(spark, raw_dir):
    return laps.lap_time_forecast(_silver(spark, raw_dir, lk.SILVER_LAP_TIMES))


def approx_distinct_drivers_per_circuit(spark, raw_dir):
    res, races = _lake_tables(spark, raw_dir, lk.SILVER_RESULTS, lk.SILVER_RACES)
    return (res.join(races.select("race_id", "circuit_id"), "race_id")
            .groupBy("circuit_id")
            .agg(F.approx_count_distinct("driver_id", 0.01).alias("drivers_est")))


def approx_lap_time_percentiles(spark, raw_dir):
    lap_rows, races = _lake_tables(spark, raw_dir, lk.SILVER_LAP_TIMES, lk.SILVER_RACES)
    timed = lap_rows.where(F.col("milliseconds").isNotNull()) \
        .join(races.select("race_id", "circuit_id"), "race_id")
    q = F.percentile_approx("milliseconds", [0.5, 0.9], 10000)
    return (timed.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
            .select("circuit_id", "laps", F.col("_q")[0].cast("int").alias("p50_ms"),
                    F.col("_q")[1].cast("int").alias("p90_ms")))


def race_gap_trace(spark, raw_dir):
    return strategy.race_gap_trace(_silver(spark, raw_dir, lk.SILVER_LAP_TIMES))


def pit_stop_time_cost(spark, raw_dir):
    return strategy.pit_stop_time_cost(
        *_lake_tables(spark, raw_dir, lk.SILVER_LAP_TIMES, lk.SILVER_PITSTOPS, lk.SILVER_RACES))


def undercut_success(spark, raw_dir):
    return strategy.undercut_success(
        *_lake_tables(spark, raw_dir, lk.SILVER_LAP_TIMES, lk.SILVER_PITSTOPS, lk.SILVER_RACES))


# -- season and career summaries ---------------------------------------------------

def _results_races(spark, raw_dir):
    return _lake_tables(spark, raw_dir, lk.SILVER_RESULTS, lk.SILVER_RACES)


def dnf_rates(spark, raw_dir):
    return seasons.dnf_rates(*_results_races(spark, raw_dir))


def circuit_usage(spark, raw_dir):
    return seasons.circuit_usage(*_lake_tables(spark, raw_dir, lk.SILVER_RACES, lk.SILVER_CIRCUITS))


def standings_alternative_scoring(spark, raw_dir):
    return seasons.standings_alternative_scoring(*_results_races(spark, raw_dir))


def grid_finish_correlation(spark, raw_dir):
    return seasons.grid_finish_correlation(*_results_races(spark, raw_dir))


def race_winners(spark, raw_dir):
    return seasons.race_winners(*_results_races(spark, raw_dir))


def points_by_grid(spark, raw_dir):
    return seasons.points_by_grid(_silver(spark, raw_dir, lk.SILVER_RESULTS))


def driver_season_summary(spark, raw_dir):
    return seasons.driver_season_summary(*_results_races(spark, raw_dir))


def constructor_season_summary(spark, raw_dir):
    return seasons.constructor_season_summary(*_results_races(spark, raw_dir))


def driver_career_summary(spark, raw_dir):
    return seasons.driver_career_summary(*_results_races(spark, raw_dir))


def championship_progression(spark, raw_dir):
    return seasons.championship_progression(*_results_races(spark, raw_dir))


def driver_form(spark, raw_dir):
    return seasons.driver_form(_silver(spark, raw_dir, lk.SILVER_RESULTS))


def driver_team_history(spark, raw_dir):
    return seasons.driver_team_history(_silver(spark, raw_dir, lk.SILVER_RESULTS))


def grid_vs_finish(spark, raw_dir):
    return seasons.grid_vs_finish(_silver(spark, raw_dir, lk.SILVER_RESULTS))


def results_lap_reconciliation(spark, raw_dir):
    return seasons.results_lap_reconciliation(
        *_lake_tables(spark, raw_dir, lk.SILVER_RESULTS, lk.SILVER_LAP_TIMES))


def pit_stop_lap_reconciliation(spark, raw_dir):
    return seasons.pit_stop_lap_reconciliation(
        *_lake_tables(spark, raw_dir, lk.SILVER_PITSTOPS, lk.SILVER_RESULTS))


def fastest_lap_consistency(spark, raw_dir):
    return seasons.fastest_lap_consistency(
        *_lake_tables(spark, raw_dir, lk.SILVER_RESULTS, lk.SILVER_LAP_TIMES))


# -- data quality audits -------------------------------------------------------------

def referential_integrity_report(spark, raw_dir):
    return quality.referential_integrity_report(raw_tables(spark, raw_dir))


def duplicate_rows_report(spark, raw_dir):
    return quality.duplicate_rows_report(raw_tables(spark, raw_dir))


def late_rows_report(spark, raw_dir):
    raw = raw_tables(spark, raw_dir)
    return quality.late_rows_report(raw, delivery_dates(raw))


def result_corrections(spark, raw_dir):
    return quality.result_corrections(raw_tables(spark, raw_dir).table(fd.RESULTS))


def namesake_drivers(spark, raw_dir):
    return quality.namesake_drivers(_silver(spark, raw_dir, lk.SILVER_DRIVERS))


def driver_history(spark, raw_dir):
    return quality.driver_history(raw_tables(spark, raw_dir).table(fd.DRIVERS))


def quarantine_report(spark, raw_dir):
    """Rows set aside by the loads of every delivery, per table and reason."""
    return quality.quarantine_report(loaded_lakehouse(spark, raw_dir))


def null_race_id_audit(spark, raw_dir):
    return quality.null_race_id_audit(raw_tables(spark, raw_dir).table(fd.RESULTS))


# -- ratings, graphs and models ------------------------------------------------------

def teammate_head_to_head(spark, raw_dir):
    return ratings.teammate_head_to_head(*_results_races(spark, raw_dir))


def teammate_components(spark, raw_dir):
    return ratings.teammate_components(_silver(spark, raw_dir, lk.SILVER_RESULTS))


def driver_pagerank(spark, raw_dir):
    return ratings.driver_pagerank(_silver(spark, raw_dir, lk.SILVER_RESULTS))


def bradley_terry_strength(spark, raw_dir):
    return ratings.bradley_terry_strength(_silver(spark, raw_dir, lk.SILVER_RESULTS))


def top10_finish_classifier(spark, raw_dir):
    return models.top10_finish_classifier(
        *_lake_tables(spark, raw_dir, lk.SILVER_RESULTS, lk.SILVER_RACES, lk.SILVER_QUALIFYING),
        model_dir=new_work_dir(spark, "top10-model"))


def driver_or_car(spark, raw_dir):
    """Driver and car shares of the qualifying pace over all seasons."""
    return estimates.driver_or_car(*_lake_tables(spark, raw_dir, lk.SILVER_QUALIFYING, lk.SILVER_RACES))


def title_odds(spark, raw_dir, season=2021):
    """Chances of the title in the running season."""
    return estimates.title_odds(*_results_races(spark, raw_dir), season)


# -- alternative results loads ---------------------------------------------------------

_PARTITION_LOAD_COLUMNS = ("result_id", "race_id", "driver_id", "points", "position", "file_date")


def replace_partitions(spark, raw_dir):
    """Results stored after loading every delivery by replacing touched races whole."""
    lake = fresh_lakehouse(spark, "replace-races")
    raw = raw_tables(spark, raw_dir)
    for file_date in delivery_dates(raw):
        ingest.load_results_replacing_races(lake, raw, SOURCE, file_date)
    lake.drop_staged()
    return lake.read(lk.SILVER_RESULTS).select(*_PARTITION_LOAD_COLUMNS)


def append_partitions(spark, raw_dir):
    """Results stored after loading every delivery by appending only new races."""
    lake = fresh_lakehouse(spark, "append-races")
    raw = raw_tables(spark, raw_dir)
    for file_date in delivery_dates(raw):
        ingest.load_results_appending_races(lake, raw, SOURCE, file_date)
    lake.drop_staged()
    return lake.read(lk.SILVER_RESULTS).select(*_PARTITION_LOAD_COLUMNS)


# -- catalog -----------------------------------------------------------------------------

def _prefix(raw_dir: str, use: str) -> str:
    """Database names stay the same for one raw location, so a rerun finds them."""
    return f"paddock_{use}_{hashlib.sha1(raw_dir.encode('utf-8')).hexdigest()[:8]}"


def create_layers(spark, raw_dir):
    """Layer databases (raw, silver, gold) and the stored tables registered in them."""
    lake = loaded_lakehouse(spark, raw_dir)
    return catalog.create_layers(spark, lake, _prefix(raw_dir, "lake"), raw_location=raw_dir)


def reset_layers(spark, raw_dir):
    """Reset a lakehouse holding the first delivery's dimensions; every table is then empty."""
    lake = fresh_lakehouse(spark, "reset")
    raw = raw_tables(spark, raw_dir)
    first = delivery_dates(raw)[0]
    for feed in (fd.CIRCUITS, fd.RACES, fd.CONSTRUCTORS, fd.DRIVERS):
        ingest.ingest_snapshot(lake, raw, feed, SOURCE, first)
    prefix = _prefix(raw_dir, "reset")
    catalog.create_layers(spark, lake, prefix)
    return catalog.reset_layers(spark, lake, prefix)


def register_raw_tables(spark, raw_dir):
    """One catalog table per raw feed over all deliveries, with its row count."""
    return catalog.register_raw_tables(spark, raw_tables(spark, raw_dir), _prefix(raw_dir, "feeds"))


# -- streaming ---------------------------------------------------------------------------

def _stream_lake(spark, label):
    lake = fresh_lakehouse(spark, label)
    return lake, f"{lake.root}/_checkpoint"


def live_lap_times_stream(spark, raw_dir):
    lake, ckpt = _stream_lake(spark, "live-laps")
    raw = raw_tables(spark, raw_dir)
    streams.live_lap_times(spark, raw.location(fd.LAP_TIMES), lake, ckpt)
    return lake.read(streams.LIVE_LAP_TIMES)


def live_race_positions_stream(spark, raw_dir):
    lake, ckpt = _stream_lake(spark, "live-positions")
    raw = raw_tables(spark, raw_dir)
    streams.live_race_positions(spark, raw.location(fd.LAP_TIMES), lake, ckpt)
    return streams.running_order(lake.read(streams.LIVE_POSITIONS))


def streaming_results_upsert(spark, raw_dir):
    lake, ckpt = _stream_lake(spark, "stream-results")
    raw = raw_tables(spark, raw_dir)
    streams.results_upsert(spark, raw.location(fd.RESULTS), lake, ckpt, SOURCE)
    return lake.read(lk.SILVER_RESULTS).select(*streams.STREAM_RESULTS_COLUMNS)


def long_pit_stop_alerts(spark, raw_dir):
    lake, ckpt = _stream_lake(spark, "pit-alerts")
    raw = raw_tables(spark, raw_dir)
    streams.long_pit_stop_alerts(spark, raw.location(fd.PIT_STOPS), lake, ckpt)
    return lake.read(streams.PIT_ALERTS)


# -- answer SQL ------------------------------------------------------------------------
# Answer SQL per query (DuckDB, over the raw feeds as views named after the
# feeds), used to test the Spark jobs against an independent statement of
# what they return.

def _over_silver(select: str) -> str:
    return f"WITH {ingest.SILVER_TABLES_SQL}, answer AS ({select}) SELECT * FROM answer"


def _over_gold(select: str) -> str:
    from paddock.plans import gold
    return (f"WITH {ingest.SILVER_TABLES_SQL}{gold.CALCULATED_RACE_RESULTS_SQL}"
            f"{gold.RACE_RESULTS_AND_STANDINGS_SQL}, "
            f"answer AS ({select}) SELECT * FROM answer")


DOMINANT_DRIVERS_SQL = _over_gold(reports.DOMINANT_DRIVERS_SQL)
DOMINANT_DRIVERS_2001_2010_SQL = _over_gold(reports.DOMINANT_DRIVERS_2001_2010_SQL)
DOMINANT_TEAMS_SQL = _over_gold(reports.DOMINANT_TEAMS_SQL)
DOMINANT_TEAMS_2001_2010_SQL = _over_gold(reports.DOMINANT_TEAMS_2001_2010_SQL)
ALL_TIME_DRIVER_RANKING_SQL = _over_gold(reports.ALL_TIME_DRIVER_RANKING_SQL)
ALL_TIME_TEAM_RANKING_SQL = _over_gold(reports.ALL_TIME_TEAM_RANKING_SQL)
TOP_DRIVER_TREND_SQL = _over_gold(reports.TOP_DRIVER_TREND_SQL)
TOP_TEAM_TREND_SQL = _over_gold(reports.TOP_TEAM_TREND_SQL)
LAP_TIME_STATS_SQL = _over_silver(laps.LAP_TIME_STATS_SQL)
FASTEST_LAP_PER_RACE_SQL = _over_silver(laps.FASTEST_LAP_PER_RACE_SQL)
CIRCUIT_LAP_RECORDS_SQL = _over_silver(laps.CIRCUIT_LAP_RECORDS_SQL)
LAPS_LED_SQL = _over_silver(laps.LAPS_LED_SQL)
POSITION_CHANGES_SQL = _over_silver(laps.POSITION_CHANGES_SQL)
PIT_STOP_SUMMARY_SQL = _over_silver(laps.PIT_STOP_SUMMARY_SQL)
FASTEST_PIT_STOPS_SQL = _over_silver(laps.FASTEST_PIT_STOPS_SQL)
QUALIFYING_GAP_TO_POLE_SQL = _over_silver(laps.QUALIFYING_GAP_TO_POLE_SQL)
STINT_ANALYSIS_SQL = _over_silver(laps.STINT_ANALYSIS_SQL)
CONSISTENCY_INDEX_SQL = _over_silver(laps.CONSISTENCY_INDEX_SQL)
RACE_GAP_TRACE_SQL = _over_silver(strategy.RACE_GAP_TRACE_SQL)
PIT_STOP_TIME_COST_SQL = _over_silver(strategy.PIT_STOP_TIME_COST_SQL)
UNDERCUT_SUCCESS_SQL = _over_silver(strategy.UNDERCUT_SUCCESS_SQL)
DNF_RATES_SQL = _over_silver(seasons.DNF_RATES_SQL)
POINTS_BY_GRID_SQL = _over_silver(seasons.POINTS_BY_GRID_SQL)
DRIVER_CAREER_SUMMARY_SQL = _over_silver(seasons.DRIVER_CAREER_SUMMARY_SQL)
DRIVER_SEASON_SUMMARY_SQL = _over_silver(seasons.DRIVER_SEASON_SUMMARY_SQL)
CONSTRUCTOR_SEASON_SUMMARY_SQL = _over_silver(seasons.CONSTRUCTOR_SEASON_SUMMARY_SQL)
RACE_WINNERS_SQL = _over_silver(seasons.RACE_WINNERS_SQL)
GRID_VS_FINISH_SQL = _over_silver(seasons.GRID_VS_FINISH_SQL)
RESULTS_LAP_RECONCILIATION_SQL = _over_silver(seasons.RESULTS_LAP_RECONCILIATION_SQL)
STANDINGS_ALTERNATIVE_SCORING_SQL = _over_silver(seasons.STANDINGS_ALTERNATIVE_SCORING_SQL)
DRIVER_FORM_SQL = _over_silver(seasons.DRIVER_FORM_SQL)
CIRCUIT_USAGE_SQL = _over_silver(seasons.CIRCUIT_USAGE_SQL)
NAMESAKE_DRIVERS_SQL = _over_silver(quality.NAMESAKE_DRIVERS_SQL)
DRIVER_STANDINGS_SQL = _over_gold(reports.DRIVER_STANDINGS_SQL)
CONSTRUCTOR_STANDINGS_SQL = _over_gold(reports.CONSTRUCTOR_STANDINGS_SQL)
WORLD_CHAMPIONS_SQL = _over_gold(reports.WORLD_CHAMPIONS_SQL)
SEASON_DRIVER_TOTALS_SQL = _over_gold(reports.SEASON_DRIVER_TOTALS_SQL)
RANK_BY_POINTS_SQL = _over_gold(reports.RANK_BY_POINTS_SQL)
RACE_CLASSIFICATION_SQL = _over_gold(reports.RACE_CLASSIFICATION_SQL)
CHAMPIONSHIP_PROGRESSION_SQL = _over_silver(seasons.CHAMPIONSHIP_PROGRESSION_SQL)
DRIVER_TEAM_HISTORY_SQL = _over_silver(seasons.DRIVER_TEAM_HISTORY_SQL)
PIT_STOP_LAP_RECONCILIATION_SQL = _over_silver(seasons.PIT_STOP_LAP_RECONCILIATION_SQL)
FASTEST_LAP_CONSISTENCY_SQL = _over_silver(seasons.FASTEST_LAP_CONSISTENCY_SQL)
CIRCUIT_OVERTAKING_SQL = _over_silver(laps.CIRCUIT_OVERTAKING_SQL)
TEAMMATE_HEAD_TO_HEAD_SQL = _over_silver(ratings.TEAMMATE_HEAD_TO_HEAD_SQL)
RACE_ROW_COUNTS_SQL = _over_silver(reports.RACE_ROW_COUNTS_SQL)
STREAMING_RESULTS_UPSERT_SQL = ingest.INGEST_RESULTS_SQL
REPLACE_PARTITIONS_SQL = (f"WITH {ingest.SILVER_TABLES_SQL}{ingest.RESULT_BATCHES_SQL}, "
                          f"answer AS ({ingest.REPLACE_PARTITIONS_SQL}) SELECT * FROM answer")
APPEND_PARTITIONS_SQL = (f"WITH {ingest.SILVER_TABLES_SQL}{ingest.RESULT_BATCHES_SQL}, "
                         f"answer AS ({ingest.APPEND_PARTITIONS_SQL}) SELECT * FROM answer")
UPSERT_CHANGE_REPORT_SQL = (f"WITH {ingest.SILVER_TABLES_SQL}{ingest.RESULT_BATCHES_SQL}, "
                            f"answer AS ({ingest.UPSERT_CHANGE_REPORT_SQL}) SELECT * FROM answer")
LIVE_LAP_TIMES_STREAM_SQL = streams.LIVE_LAP_TIMES_SQL
LONG_PIT_STOP_ALERTS_SQL = streams.LONG_PIT_STOP_ALERTS_SQL
CATCH_UP_DELIVERIES_SQL = history.CATCH_UP_DELIVERIES_SQL
LATE_ROWS_REPORT_SQL = quality.LATE_ROWS_REPORT_SQL
RESULT_CORRECTIONS_SQL = quality.RESULT_CORRECTIONS_SQL
DRIVER_HISTORY_SQL = quality.DRIVER_HISTORY_SQL
NULL_RACE_ID_AUDIT_SQL = quality.NULL_RACE_ID_AUDIT_SQL
DUPLICATE_ROWS_REPORT_SQL = quality.DUPLICATE_ROWS_REPORT_SQL
REFERENTIAL_INTEGRITY_REPORT_SQL = quality.REFERENTIAL_INTEGRITY_REPORT_SQL
