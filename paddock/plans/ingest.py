"""Raw to silver: one job per feed, and the batch job that runs all eight.

Snapshot feeds (circuits, races, constructors, drivers) replace their silver
table with the delivery's rows. Fact feeds (results, pit stops, lap times,
qualifying) are increments upserted by their match key: rows with a NULL key
are set aside in a quarantine table and exact repeats collapse. A pit stop or
qualifying key with differing rows fails the batch before anything is written;
of a lap's differing rows the greatest stays and the others are set aside.
What text files hold that can't be read as declared is stored beside the tables.

The cleaning steps are pure DataFrame functions (``*_rows``); the ``ingest_*``
functions add the reads and writes around them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock import feeds as fd
from paddock import lake as lk
from paddock.config import run_timestamp
from paddock.functions import combine_date_time, full_name
from paddock.operators.batches import BatchRejected, null_key_condition, reduce_by_key
from paddock.operators.tables import WriteOutcome, batch_metrics, upsert, within_partitions
from paddock.sources.raw import MissingDelivery, RawFiles

@dataclass
class FeedLoad:
    """Outcome of loading one feed of one delivery."""
    table_name: str
    status: str
    rows_read: int
    rows_stored: int
    error: str | None = None
    report: DataFrame | None = None
    final: bool = True  # False when loading the same feed again may succeed
    partitions: list | None = None  # the table's partitions that the delivery has rows in


def _lineage(df: DataFrame, source: str, file_date: str | Column, now: _dt.datetime,
             keep_file_date: bool = True) -> DataFrame:
    out = df.withColumn("source", F.lit(source).cast("string"))
    if keep_file_date:
        out = out.withColumn("file_date", F.lit(file_date).cast("string"))
    elif "file_date" in out.columns:
        out = out.drop("file_date")
    return out.withColumn("ingestion_date", F.lit(now).cast("timestamp"))


def _renamed(feed: fd.Feed, df: DataFrame) -> DataFrame:
    keep = [c for c in df.columns if c not in feed.drops and c != "file_date"]
    return df.select(*[F.col(c).alias(feed.silver_name(c)) for c in keep])


# -- pure cleaning steps -------------------------------------------------

def circuits_rows(batch: DataFrame, source: str, file_date: str, now) -> DataFrame:
    """Silver circuits from one snapshot: repeats collapsed, columns renamed."""
    snap = batch.dropDuplicates()
    return _lineage(_renamed(fd.CIRCUITS, snap), source, file_date, now)


def races_rows(batch: DataFrame, source: str, file_date: str, now) -> DataFrame:
    """Silver races: start timestamp from date and clock; date, time and url dropped."""
    snap = batch.dropDuplicates()
    out = snap.withColumn("race_timestamp", combine_date_time("date", "time"))
    out = _renamed(fd.RACES, out)
    return _lineage(out, source, file_date, now).select(*lk.SILVER_RACES.columns)


def constructors_rows(batch: DataFrame, source: str, file_date: str, now) -> DataFrame:
    snap = batch.dropDuplicates()
    return _lineage(_renamed(fd.CONSTRUCTORS, snap), source, file_date, now)


def drivers_rows(batch: DataFrame, source: str, file_date: str, now) -> DataFrame:
    """Silver drivers: the name struct flattened to ``forename surname``."""
    snap = batch.dropDuplicates()
    out = snap.withColumn("name", full_name("name"))
    return _lineage(_renamed(fd.DRIVERS, out), source, file_date, now)


SNAPSHOT_ROWS = {
    "circuits": circuits_rows,
    "races": races_rows,
    "constructors": constructors_rows,
    "drivers": drivers_rows,
}


def fact_rows(feed: fd.Feed, batch: DataFrame, source: str, file_date: str | Column, now) -> DataFrame:
    """Fact rows renamed to silver columns, with lineage columns.

    ``file_date`` is the delivery's date, or a column that holds each row's.
    """
    return _lineage(_renamed(feed, batch), source, file_date, now, feed.keep_file_date)


def dedupe_results(rows: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One result per race and driver: the lowest ``result_id`` survives.

    A NULL driver is one value. Should two drivers of a race still share a
    ``result_id`` afterwards, the smaller driver id keeps it, so the match key
    is unique. Rows are compared within equal values of the columns ``within``.
    """
    return _one_driver_per_result(_one_result_per_driver(rows, within), within).drop("_conflict")


def _one_result_per_driver(rows: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    return reduce_by_key(rows, [*within, "race_id", "driver_id"], order_by=["result_id"]).drop("_conflict")


def _one_driver_per_result(rows: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """``_conflict`` marks results that another driver of the race had too."""
    return reduce_by_key(rows, [*within, "result_id", "race_id"], order_by=["driver_id"])


def settled_results(rows: DataFrame) -> DataFrame:
    """What results deliveries leave when loaded in date order, whatever order
    ``rows`` came in: per result and race, the row of the last delivery."""
    reduced = dedupe_results(rows, within=("file_date",))
    last = F.max_by(F.struct(*reduced.columns), "file_date").alias("_last")
    return reduced.groupBy("result_id", "race_id").agg(last).select("_last.*")


# -- jobs ----------------------------------------------------------------

def _quarantine(lake: lk.Lakehouse, table: str, rows: DataFrame, file_date: str) -> None:
    """Keep set-aside rows of a delivery; a replay replaces that delivery's rows."""
    out = rows.withColumn("delivery", F.lit(file_date))
    lake.write_meta(f"quarantine/{table}", out, partition_col="delivery")


DAMAGE_DDL = "column_name STRING, bad_value STRING, line STRING"


def _keep_damaged(lake: lk.Lakehouse, raw, feed: fd.Feed, file_date: str) -> None:
    """Store the lines and values of a text delivery that can't be read as declared."""
    if isinstance(raw, RawFiles) and raw.has(feed, file_date):
        lake.write_meta(f"damaged/{feed.name}", raw.damaged(feed, file_date).withColumn("delivery", F.lit(file_date)),
                        partition_col="delivery")


def damaged_lines(lake: lk.Lakehouse) -> DataFrame:
    """Every line or value that loads could not read as declared, with its delivery and feed.

    An unreadable line, which loaded nothing, has neither ``column_name`` nor
    ``bad_value``. An unfit value was loaded as NULL.
    """
    schema = T._parse_datatype_string(DAMAGE_DDL + ", delivery STRING")
    return reduce(DataFrame.unionByName, [
        lake.read_meta(f"damaged/{feed.name}", schema).select(
            F.col("delivery").alias("file_date"), F.lit(feed.name).alias("table_name"), "column_name", "bad_value", "line")
        for feed in fd.ALL_FEEDS])


def _keep_change_report(lake: lk.Lakehouse, report: DataFrame, file_date: str) -> None:
    """Store a delivery's change report unless it has one: a replay after a stop
    would count the rows that the first attempt inserted as updates."""
    schema = report.withColumn("delivery", F.lit(file_date)).schema
    if lake.read_meta("change_reports", schema).where(F.col("delivery") == file_date).isEmpty():
        lake.write_meta("change_reports", report.withColumn("delivery", F.lit(file_date)),
                        partition_col="delivery")


def keep_snapshot(lake: lk.Lakehouse, raw, feed: fd.Feed, source: str, file_date: str,
                  now: _dt.datetime | None = None) -> tuple[DataFrame, int, int]:
    """Clean one delivery's snapshot and keep it; returns its rows, rows read and rows kept."""
    now = run_timestamp(now)
    spec = lk.SILVER_TABLES[feed.table]
    batch = raw.batch(feed, file_date)
    _keep_damaged(lake, raw, feed, file_date)
    if batch.isEmpty():
        raise MissingDelivery(f"{feed.name} has no delivery {file_date}")
    read_obs = Observation(f"{feed.name}-read-{uuid.uuid4().hex}")
    rows = SNAPSHOT_ROWS[feed.name](batch.observe(read_obs, F.count(F.lit(1)).alias("n")),
                                    source, file_date, now)
    kept, seen = lake.keep_delivered(spec, rows.select(*spec.columns), file_date, {"n": F.count(F.lit(1))})
    return kept, int(read_obs.get["n"]), int(seen["n"])


def ingest_snapshot(lake: lk.Lakehouse, raw, feed: fd.Feed, source: str, file_date: str,
                    now: _dt.datetime | None = None) -> FeedLoad:
    """Replace a dimension table with one delivery's snapshot."""
    rows, read, stored = keep_snapshot(lake, raw, feed, source, file_date, now)
    lake.overwrite(lk.SILVER_TABLES[feed.table], rows)
    return FeedLoad(feed.table, "ok", read, stored)


def keep_facts(lake: lk.Lakehouse, raw, feed: fd.Feed, source: str, file_date: str,
               now: _dt.datetime | None = None) -> tuple[tuple[DataFrame, dict], int]:
    """Clean one delivery of a fact feed and keep it, one row per key.

    Rows with a NULL key, results whose key another driver of the race keeps, and
    the losing rows of a lap that came in several are set aside. Returns the rows
    with their measures, and how many were read.
    """
    now = run_timestamp(now)
    spec = lk.SILVER_TABLES[feed.table]
    batch = raw.batch(feed, file_date)
    _keep_damaged(lake, raw, feed, file_date)
    renamed = _renamed(feed, batch)
    null_key = null_key_condition(feed.quarantine_keys)
    part = spec.partition_col

    def labelled(rows: DataFrame) -> DataFrame:
        return _lineage(rows, source, file_date, now, feed.keep_file_date)

    # Rows read and NULL-key rows are measured by the job that stages the
    # reduced batch, so the delivery is scanned once.
    seen = Observation(f"{feed.table}-delivery-{uuid.uuid4().hex}")
    counts = [F.count(F.lit(1)).alias("rows"), F.count(F.when(null_key, 1)).alias("null_keys")]
    observed = renamed.observe(seen, *counts)
    good = within_partitions(spec, observed.where(~null_key))
    if feed is fd.RESULTS:
        reduced = _one_driver_per_result(_one_result_per_driver(good, (part,)), (part,))
    else:
        reduced = reduce_by_key(good, [part, *feed.keys], feed.greatest_by, greatest=bool(feed.greatest_by))
    staged = lake.keep_delivered(spec, labelled(reduced).select(*spec.columns, "_conflict", part), file_date,
                                 {**batch_metrics(spec), "conflicts": F.count(F.when(F.col("_conflict"), 1))})
    # Spark forgets what it measured below a shuffle that had no rows to move.
    delivery = seen.get if staged[1]["rows"] else renamed.agg(*counts).first()
    if feed.reject_conflicts and staged[1]["conflicts"]:
        nothing = lake.spark.createDataFrame([], staged[0].schema)
        lake.keep_delivered(spec, nothing, file_date, {})
        raise BatchRejected(
            f"{feed.name} {file_date}: a key has differing rows; nothing written")
    aside = labelled(renamed.where(null_key)).select(*spec.columns)
    if staged[1]["conflicts"]:
        # Written out, because Spark takes a filtered table to be as large as the whole.
        contested = lake.stage(staged[0].where("_conflict").select(*spec.columns), f"{feed.table}-contested")
        rivals = labelled(renamed.where(~null_key))
        if feed is fd.RESULTS:
            rivals = _one_result_per_driver(rivals)
        rivals = rivals.join(contested.select(*feed.keys), list(feed.keys), "left_semi")
        aside = aside.unionByName(rivals.select(*spec.columns).subtract(contested))
    if delivery["null_keys"] or staged[1]["conflicts"]:
        _quarantine(lake, feed.table, aside, file_date)
    return staged, int(delivery["rows"])


def ingest_facts(lake: lk.Lakehouse, raw, feed: fd.Feed, source: str, file_date: str,
                 now: _dt.datetime | None = None, report_by: str | None = None) -> FeedLoad:
    """Upsert one delivery of a fact feed into its silver table.

    With ``report_by``, the delivery's first change report is stored.
    """
    staged, read = keep_facts(lake, raw, feed, source, file_date, now)
    spec = lk.SILVER_TABLES[feed.table]
    outcome: WriteOutcome = upsert(lake, spec, None, feed.keys, report_by=report_by, staged=staged, together=True,
                                   keep_report=lambda report: _keep_change_report(lake, report, file_date))
    return FeedLoad(feed.table, "ok", read, lake.read(spec).count(),
                    report=outcome.report, partitions=staged[1]["parts"])


def ingest_feed(lake, raw, feed: fd.Feed, source: str, file_date: str, now=None,
                report_by: str | None = None) -> FeedLoad:
    if feed.load == "overwrite":
        return ingest_snapshot(lake, raw, feed, source, file_date, now)
    return ingest_facts(lake, raw, feed, source, file_date, now, report_by=report_by)


def ingest_circuits(lake, raw, source, file_date, now=None) -> FeedLoad:
    return ingest_snapshot(lake, raw, fd.CIRCUITS, source, file_date, now)


def ingest_races(lake, raw, source, file_date, now=None) -> FeedLoad:
    return ingest_snapshot(lake, raw, fd.RACES, source, file_date, now)


def ingest_constructors(lake, raw, source, file_date, now=None) -> FeedLoad:
    return ingest_snapshot(lake, raw, fd.CONSTRUCTORS, source, file_date, now)


def ingest_drivers(lake, raw, source, file_date, now=None) -> FeedLoad:
    return ingest_snapshot(lake, raw, fd.DRIVERS, source, file_date, now)


def ingest_results(lake, raw, source, file_date, now=None) -> FeedLoad:
    """Results upsert; its change report (per race: updated, inserted keys) is kept."""
    return ingest_facts(lake, raw, fd.RESULTS, source, file_date, now, report_by="race_id")


def ingest_pit_stops(lake, raw, source, file_date, now=None) -> FeedLoad:
    return ingest_facts(lake, raw, fd.PIT_STOPS, source, file_date, now)


def ingest_lap_times(lake, raw, source, file_date, now=None) -> FeedLoad:
    return ingest_facts(lake, raw, fd.LAP_TIMES, source, file_date, now)


def ingest_qualifying(lake, raw, source, file_date, now=None) -> FeedLoad:
    return ingest_facts(lake, raw, fd.QUALIFYING, source, file_date, now)


BATCH_REPORT_DDL = "table_name STRING, status STRING, rows_read BIGINT, rows_stored BIGINT"
CHANGE_REPORT_DDL = "race_id BIGINT, updated BIGINT, inserted BIGINT"


def load_delivery(lake: lk.Lakehouse, raw, source: str, file_date: str,
                  now: _dt.datetime | None = None, parallelism: int = 8) -> list[FeedLoad]:
    """Load all eight feeds of one delivery and store the outcome of each.

    A failed feed does not stop the others. Its outcome is final if a data rule
    rejected it or the delivery lacks it; after any other error, such as one of
    the storage, loading it again may succeed.
    """
    now = run_timestamp(now)
    spark = lake.spark

    def load_one(feed: fd.Feed) -> FeedLoad:
        def failed(exc: Exception, rows_read: int, final: bool) -> FeedLoad:
            stored = lake.read(lk.SILVER_TABLES[feed.table]).count()
            return FeedLoad(feed.table, "failed", rows_read, stored, str(exc), final=final)

        try:
            return ingest_feed(lake, raw, feed, source, file_date, now,
                               report_by="race_id" if feed is fd.RESULTS else None)
        except BatchRejected as exc:
            return failed(exc, raw.batch(feed, file_date).count(), final=True)
        except MissingDelivery as exc:
            return failed(exc, 0, final=True)
        except Exception as exc:  # one feed's failure must not stop the others
            return failed(exc, 0, final=False)

    # The feeds are independent: their jobs run concurrently and share the
    # cluster, instead of waiting for each other's small jobs to finish.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        loads = list(pool.map(load_one, fd.ALL_FEEDS))
    lake.write_meta("batch_reports", _batch_report(lake, loads).withColumn("delivery", F.lit(file_date)),
                    partition_col="delivery")
    lake.drop_staged()
    return loads


def _batch_report(lake: lk.Lakehouse, loads: list[FeedLoad]) -> DataFrame:
    return lake.spark.createDataFrame(
        [(x.table_name, x.status, int(x.rows_read), int(x.rows_stored)) for x in loads], BATCH_REPORT_DDL)


def ingest_batch(lake: lk.Lakehouse, raw, source: str, file_date: str,
                 now: _dt.datetime | None = None, parallelism: int = 8) -> DataFrame:
    """Load all eight feeds of one delivery; report every feed's outcome.

    The report (eight rows) and the results change report are kept in the meta
    layer under the delivery's date.
    """
    return _batch_report(lake, load_delivery(lake, raw, source, file_date, now, parallelism))


def results_batch(raw, file_date: str, source: str, now=None) -> DataFrame:
    """One results delivery as silver rows: NULL result or race ids dropped,
    one row per race and driver (the lowest result_id)."""
    now = run_timestamp(now)
    rows = fact_rows(fd.RESULTS, raw.batch(fd.RESULTS, file_date), source, file_date, now)
    good = rows.where(~null_key_condition(fd.RESULTS.quarantine_keys))
    return dedupe_results(good).select(*lk.SILVER_RESULTS.columns)


def load_results_replacing_races(lake: lk.Lakehouse, raw, source: str, file_date: str,
                                 now=None) -> WriteOutcome:
    """Results load that replaces, whole, every stored race the delivery touches."""
    from paddock.operators.tables import replace_partitions
    return replace_partitions(lake, lk.SILVER_RESULTS, results_batch(raw, file_date, source, now),
                              unit="race_id")


def load_results_appending_races(lake: lk.Lakehouse, raw, source: str, file_date: str,
                                 now=None) -> WriteOutcome:
    """Results load that only adds races not stored yet (creating the table first)."""
    from paddock.operators.tables import append_partitions
    return append_partitions(lake, lk.SILVER_RESULTS, results_batch(raw, file_date, source, now),
                             unit="race_id")


# Answer SQL (DuckDB dialect, over the raw feeds as views named after the
# feeds) stating what the silver tables hold after every delivery: snapshots
# are the last delivery's distinct rows; facts keep, per key, the row of the
# latest delivery after per-delivery reduction; a pit stop or qualifying delivery
# with differing rows for one key contributes nothing, and of a lap's differing
# rows in a delivery the greatest counts.
SILVER_TABLES_SQL = r"""
silver_circuits AS (
  SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
         lat AS latitude, lng AS longitude, alt AS altitude
  FROM (SELECT DISTINCT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits))),
silver_races AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, date AS race_day
  FROM (SELECT DISTINCT * FROM races WHERE file_date = (SELECT max(file_date) FROM races))),
silver_constructors AS (
  SELECT constructorId AS constructor_id, name, nationality
  FROM (SELECT DISTINCT * FROM constructors
        WHERE file_date = (SELECT max(file_date) FROM constructors))),
silver_drivers AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, number,
         name.forename || ' ' || name.surname AS name, nationality
  FROM (SELECT DISTINCT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers))),
results_per_driver AS (
  SELECT * FROM (SELECT DISTINCT * FROM results WHERE resultId IS NOT NULL AND raceId IS NOT NULL)
  QUALIFY row_number() OVER (
    PARTITION BY file_date, raceId, driverId
    ORDER BY resultId, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST,
             position NULLS FIRST, positionText NULLS FIRST, positionOrder NULLS FIRST,
             points NULLS FIRST, laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST,
             fastestLap NULLS FIRST, rank NULLS FIRST, fastestLapTime NULLS FIRST,
             fastestLapSpeed NULLS FIRST) = 1),
results_per_delivery AS (
  SELECT * FROM results_per_driver
  QUALIFY row_number() OVER (PARTITION BY file_date, resultId, raceId
                             ORDER BY driverId ASC NULLS FIRST) = 1),
silver_results AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, grid, position, positionText AS position_text,
         positionOrder AS position_order, points, laps, time, milliseconds,
         fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
         fastestLapSpeed AS fastest_lap_speed, file_date
  FROM results_per_delivery
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1),
lap_rows AS (SELECT DISTINCT * FROM lap_times
             WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL),
silver_lap_times AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds
  FROM lap_rows
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap
    ORDER BY file_date DESC, position DESC NULLS LAST, milliseconds DESC NULLS LAST,
             time DESC NULLS LAST) = 1),
stop_rows AS (SELECT DISTINCT * FROM pit_stops
              WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL),
stop_rejected AS (SELECT file_date FROM stop_rows GROUP BY file_date, raceId, driverId, stop
                  HAVING count(*) > 1),
silver_pitstops AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds,
         file_date
  FROM stop_rows WHERE file_date NOT IN (SELECT file_date FROM stop_rejected)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1),
quali_rows AS (SELECT DISTINCT * FROM qualifying WHERE qualifyId IS NOT NULL),
quali_rejected AS (SELECT file_date FROM quali_rows GROUP BY file_date, qualifyId
                   HAVING count(*) > 1),
silver_qualifying AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, position, q1, q2, q3
  FROM quali_rows WHERE file_date NOT IN (SELECT file_date FROM quali_rejected)
  QUALIFY row_number() OVER (PARTITION BY qualifyId ORDER BY file_date DESC) = 1)
"""

# Silver results as they stand after all deliveries, as answer SQL.
INGEST_RESULTS_SQL = "WITH " + SILVER_TABLES_SQL + r"""
SELECT result_id, race_id, driver_id, constructor_id, position, points, file_date FROM silver_results
"""

# Answer SQL for the results loads, appended to SILVER_TABLES_SQL:
# one delivery's batch is results_per_delivery with a unique match key.
RESULT_BATCHES_SQL = r"""
, batches AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, points, position,
         file_date
  FROM results_per_delivery)
"""
# Replacing races whole: each race keeps the rows of the last delivery that held it.
REPLACE_PARTITIONS_SQL = """
SELECT * FROM batches b WHERE file_date = (SELECT max(file_date) FROM batches c
                                           WHERE c.race_id = b.race_id)
"""
# Appending new races only: each race keeps the rows of the first delivery that held it.
APPEND_PARTITIONS_SQL = """
SELECT * FROM batches b WHERE file_date = (SELECT min(file_date) FROM batches c
                                           WHERE c.race_id = b.race_id)
"""
# Keys of the last delivery already stored by the earlier ones, per race.
UPSERT_CHANGE_REPORT_SQL = """
WITH last AS (SELECT * FROM batches WHERE file_date = (SELECT max(file_date) FROM batches)),
before AS (SELECT DISTINCT result_id, race_id FROM batches
           WHERE file_date < (SELECT max(file_date) FROM batches))
SELECT l.race_id, count(b.result_id) AS updated, count(*) - count(b.result_id) AS inserted
FROM last l LEFT JOIN before b ON b.result_id = l.result_id AND b.race_id = l.race_id
GROUP BY l.race_id
"""
