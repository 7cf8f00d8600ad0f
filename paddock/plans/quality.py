"""Data-quality audits over the raw deliveries and silver tables.

They answer: which rows repeat, which ids point nowhere, which facts came
late, which results were corrected, which driver names collide, and how each
driver's attributes changed across snapshots.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock import feeds as fd
from paddock.functions import full_name

# (feed, column, referenced feed, referenced column) checked for NULLs and orphans.
REFERENCES = (
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("races", "circuitId", "circuits", "circuitId"),
)


def referential_integrity_report(raw) -> DataFrame:
    """NULL and orphan ids per fact feed and column, over every raw row."""
    parts = []
    for feed, col, ref_feed, ref_col in REFERENCES:
        known = (raw.table(fd.FEEDS_BY_NAME[ref_feed]).select(F.col(ref_col).alias("_id"))
                 .where(F.col("_id").isNotNull()).distinct().withColumn("_known", F.lit(True)))
        rows = raw.table(fd.FEEDS_BY_NAME[feed]).select(F.col(col).alias("_id"))
        j = rows.join(known, "_id", "left")
        parts.append(j.agg(
            F.count(F.when(F.col("_id").isNull(), 1)).alias("null_rows"),
            F.count(F.when(F.col("_id").isNotNull() & F.col("_known").isNull(), 1)).alias("orphan_rows"),
        ).select(F.lit(feed).alias("feed"), F.lit(col).alias("column"), "null_rows", "orphan_rows"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows_report(raw) -> DataFrame:
    """Rows, distinct rows and exact repeats per raw feed and delivery."""
    parts = []
    for feed in fd.ALL_FEEDS:
        t = raw.table(feed)
        total = t.groupBy("file_date").agg(F.count(F.lit(1)).alias("rows"))
        distinct = t.distinct().groupBy("file_date").agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(total.join(distinct, "file_date")
                     .select(F.lit(feed.name).alias("feed"), "file_date", "rows", "distinct_rows",
                             (F.col("rows") - F.col("distinct_rows")).alias("repeated")))
    return reduce(DataFrame.unionByName, parts)


def _due_delivery(date_col, deliveries: list[str]):
    """The earliest delivery on or after the race date (NULL when none)."""
    expr = None
    for d in sorted(deliveries, reverse=True):
        cond = F.date_format(date_col, "yyyy-MM-dd") <= F.lit(d)
        expr = F.when(cond, F.lit(d)) if expr is None else F.when(cond, F.lit(d)).otherwise(expr)
    return expr


def late_rows_report(raw, deliveries: list[str]) -> DataFrame:
    """Fact rows that arrived after the delivery their race date called for.

    Race dates come from the last races snapshot; ``deliveries`` are the
    delivery dates (a short list).
    """
    last = max(deliveries)
    races = (raw.batch(fd.RACES, last).where(F.col("raceId").isNotNull())
             .groupBy("raceId").agg(F.min("date").alias("_date"))
             .withColumn("_due", _due_delivery(F.col("_date"), deliveries))
             .withColumn("_known", F.lit(True)))
    parts = []
    for feed in (fd.RESULTS, fd.QUALIFYING, fd.PIT_STOPS, fd.LAP_TIMES):
        t = raw.table(feed).select("raceId", "file_date").join(races, "raceId", "left")
        parts.append(t.groupBy("file_date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_due") < F.col("file_date"), 1)).alias("late_rows"),
            F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_race"),
        ).select(F.lit(feed.name).alias("feed"), "file_date", "rows", "late_rows", "unknown_race"))
    return reduce(DataFrame.unionByName, parts)


def result_corrections(raw_results: DataFrame) -> DataFrame:
    """Results re-sent in a later delivery with a changed outcome: first and last values."""
    keys = ["resultId", "raceId"]
    rows = raw_results.where(F.col("resultId").isNotNull() & F.col("raceId").isNotNull()).distinct()
    payload = [c for c in rows.columns if c not in keys and c != "file_date"]
    body = F.struct(*payload)
    per_delivery = rows.groupBy(*keys, "file_date").agg(
        F.count(F.lit(1)).alias("_n"), F.first(body).alias("_body"))
    clean = per_delivery.join(
        per_delivery.where(F.col("_n") > 1).select(*keys).distinct(), keys, "left_anti")
    first = F.min(F.struct("file_date", "_body"))
    last = F.max(F.struct("file_date", "_body"))
    agg = clean.groupBy(*keys).agg(
        F.countDistinct("file_date").alias("_deliveries"),
        F.countDistinct("_body").alias("_versions"),
        first.alias("_first"), last.alias("_last"))
    out = agg.where((F.col("_deliveries") >= 2) & (F.col("_versions") >= 2))
    return out.select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("_first.file_date").alias("first_file_date"),
        F.col("_last.file_date").alias("last_file_date"),
        F.col("_first._body.points").alias("first_points"),
        F.col("_last._body.points").alias("last_points"),
        F.col("_first._body.positionText").alias("first_position_text"),
        F.col("_last._body.positionText").alias("last_position_text"),
        F.col("_first._body.position").alias("first_position"),
        F.col("_last._body.position").alias("last_position"))


def namesake_drivers(drivers: DataFrame) -> DataFrame:
    """Full names shared by two or more driver ids (exact text)."""
    d = drivers.where(F.col("name").isNotNull() & F.col("driver_id").isNotNull())
    return (d.groupBy("name")
            .agg(F.countDistinct("driver_id").alias("drivers"),
                 F.min("driver_id").alias("min_driver_id"),
                 F.max("driver_id").alias("max_driver_id"))
            .where(F.col("drivers") >= 2))


DRIVER_ATTRIBUTES = ("driverRef", "number", "code", "name", "dob", "nationality")


def driver_history(raw_drivers: DataFrame) -> DataFrame:
    """Versions of each driver's attributes across snapshots, with validity ranges.

    A new version starts in a delivery whose attributes differ (NULLs equal)
    from the previous delivery the driver appeared in. Drivers with two rows in one
    delivery that differ in any column are left out.
    """
    attrs = F.struct(*DRIVER_ATTRIBUTES)
    rows = (raw_drivers.where(F.col("driverId").isNotNull()).distinct()
            .select("driverId", "file_date", attrs.alias("_a")))
    per_delivery = rows.groupBy("driverId", "file_date").agg(
        F.count(F.lit(1)).alias("_n"), F.first("_a").alias("_a"))
    ambiguous = per_delivery.where(F.col("_n") > 1).select("driverId").distinct()
    clean = per_delivery.join(ambiguous, "driverId", "left_anti")
    w = Window.partitionBy("driverId").orderBy("file_date")
    prev = F.lag("_a").over(w)
    starts = clean.withColumn("_start", prev.isNull() | ~prev.eqNullSafe(F.col("_a"))) \
        .where("_start")
    versions = starts.withColumn("valid_to", F.lead("file_date").over(w))
    return versions.select(
        F.col("driverId").alias("driver_id"), F.col("file_date").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.col("_a.driverRef").alias("driver_ref"), F.col("_a.number").alias("number"),
        F.col("_a.code").alias("code"), full_name(F.col("_a.name")).alias("name"),
        F.col("_a.dob").alias("dob"), F.col("_a.nationality").alias("nationality"))


def null_race_id_audit(raw_results: DataFrame) -> DataFrame:
    """Raw result rows with no race id (the loads set them aside)."""
    return raw_results.where(F.col("raceId").isNull()) \
        .select("resultId", "driverId", "constructorId", "file_date")


# Answer SQL (DuckDB) over the raw feeds as views named after the feeds.
NULL_RACE_ID_AUDIT_SQL = """
SELECT resultId, driverId, constructorId, file_date FROM results WHERE raceId IS NULL
"""
DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS feed, t.file_date, t.n AS rows, d.n AS distinct_rows, t.n - d.n AS repeated
FROM (SELECT file_date, count(*) AS n FROM {f} GROUP BY file_date) t
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM {f}) GROUP BY file_date) d
  ON d.file_date = t.file_date"""
    for f in ("circuits", "races", "constructors", "drivers", "results", "pit_stops",
              "lap_times", "qualifying"))
REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, '{col}' AS "column",
       count(CASE WHEN {col} IS NULL THEN 1 END) AS null_rows,
       count(CASE WHEN {col} IS NOT NULL AND {col} NOT IN
                  (SELECT {ref_col} FROM {ref} WHERE {ref_col} IS NOT NULL) THEN 1 END) AS orphan_rows
FROM {feed}"""
    for feed, col, ref, ref_col in REFERENCES)
NAMESAKE_DRIVERS_SQL = """
SELECT name, count(DISTINCT driver_id) AS drivers, min(driver_id) AS min_driver_id,
       max(driver_id) AS max_driver_id
FROM silver_drivers WHERE name IS NOT NULL AND driver_id IS NOT NULL
GROUP BY name HAVING count(DISTINCT driver_id) >= 2
"""
LATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS feed, t.file_date, count(*) AS rows,
       count(CASE WHEN r.due < t.file_date THEN 1 END) AS late_rows,
       count(CASE WHEN r.raceId IS NULL THEN 1 END) AS unknown_race
FROM {f} t LEFT JOIN (
  SELECT raceId, (SELECT min(d.file_date) FROM (SELECT DISTINCT file_date FROM (
                    SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
                    UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
                    UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM qualifying
                    UNION ALL SELECT file_date FROM pit_stops UNION ALL SELECT file_date FROM lap_times)) d
                  WHERE d.file_date >= strftime(x.race_day, '%Y-%m-%d')) AS due
  FROM (SELECT raceId, min(date) AS race_day FROM races
        WHERE file_date = (SELECT max(file_date) FROM races) AND raceId IS NOT NULL
        GROUP BY raceId) x) r ON r.raceId = t.raceId
GROUP BY t.file_date"""
    for f in ("results", "qualifying", "pit_stops", "lap_times"))
RESULT_CORRECTIONS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM results WHERE resultId IS NOT NULL AND raceId IS NOT NULL),
per AS (SELECT resultId, raceId, file_date, count(*) AS n, any_value(points) AS points,
               any_value(positionText) AS position_text, any_value(position) AS position,
               any_value((driverId, constructorId, number, grid, position, positionText,
                          positionOrder, points, laps, time, milliseconds, fastestLap, rank,
                          fastestLapTime, fastestLapSpeed, statusId)) AS body
        FROM rows GROUP BY resultId, raceId, file_date),
clean AS (SELECT * FROM per p WHERE NOT EXISTS (
            SELECT 1 FROM per q WHERE q.resultId = p.resultId AND q.raceId = p.raceId AND q.n > 1))
SELECT resultId AS result_id, raceId AS race_id,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date,
       arg_min(struct_pack(v := points), file_date).v AS first_points,
       arg_max(struct_pack(v := points), file_date).v AS last_points,
       arg_min(struct_pack(v := position_text), file_date).v AS first_position_text,
       arg_max(struct_pack(v := position_text), file_date).v AS last_position_text,
       arg_min(struct_pack(v := position), file_date).v AS first_position,
       arg_max(struct_pack(v := position), file_date).v AS last_position
FROM clean GROUP BY resultId, raceId
HAVING count(DISTINCT file_date) >= 2 AND count(DISTINCT body) >= 2
"""
DRIVER_HISTORY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM drivers WHERE driverId IS NOT NULL),
ambiguous AS (SELECT driverId FROM rows GROUP BY driverId, file_date HAVING count(*) > 1),
clean AS (SELECT * FROM rows WHERE driverId NOT IN (SELECT driverId FROM ambiguous)),
marked AS (
  SELECT *, lag(struct_pack(a := driverRef, b := number, c := code, d := name, e := dob,
                            f := nationality)) OVER w AS prev,
         struct_pack(a := driverRef, b := number, c := code, d := name, e := dob,
                     f := nationality) AS cur
  FROM clean WINDOW w AS (PARTITION BY driverId ORDER BY file_date)),
starts AS (SELECT * FROM marked WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT driverId AS driver_id, file_date AS valid_from,
       lead(file_date) OVER (PARTITION BY driverId ORDER BY file_date) AS valid_to,
       lead(file_date) OVER (PARTITION BY driverId ORDER BY file_date) IS NULL AS is_current,
       driverRef AS driver_ref, number, code, name.forename || ' ' || name.surname AS name, dob,
       nationality
FROM starts
"""


def quarantine_report(lake) -> DataFrame:
    """Rows the loads set aside, per stored table and delivery, with the reason.

    ``null key`` and ``colliding key`` rows come from the quarantine tables;
    a ``rejected batch`` is a fact delivery that failed its key check, with
    the raw rows it held. Of text deliveries, each ``unreadable line`` and each
    ``unfit value``, loaded as NULL, counts too.
    """
    from paddock import feeds as fd
    from paddock import lake as lk
    from paddock.operators.batches import null_key_condition
    from paddock.plans.ingest import BATCH_REPORT_DDL, damaged_lines

    spark = lake.spark
    parts = []
    keys = {feed.table: feed.quarantine_keys for feed in fd.ALL_FEEDS if feed.quarantine_keys}
    for table in [*keys, "race_results", "driver_standings"]:
        spec = {**lk.SILVER_TABLES, **lk.GOLD_TABLES}[table]
        schema = spec.storage_schema.add("delivery", "string")
        rows = lake.read_meta(f"quarantine/{table}", schema)
        reason = F.when(null_key_condition(keys.get(table, ())), "null key").otherwise("colliding key")
        parts.append(rows.groupBy("delivery", reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "delivery", "reason", "rows"))
    batch_schema = spark.createDataFrame([], BATCH_REPORT_DDL + ", delivery STRING").schema
    failed = (lake.read_meta("batch_reports", batch_schema).where(F.col("status") == "failed")
              .select("table_name", "delivery", F.lit("rejected batch").alias("reason"),
                      F.col("rows_read").alias("rows")))
    reason = F.when(F.col("column_name").isNull(), "unreadable line").otherwise("unfit value")
    stored = F.element_at(F.create_map(*[F.lit(n) for feed in fd.ALL_FEEDS for n in (feed.name, feed.table)]), F.col("table_name"))
    damaged = (damaged_lines(lake).groupBy(stored.alias("table_name"), F.col("file_date").alias("delivery"), reason.alias("reason"))
               .agg(F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, parts + [failed, damaged])
