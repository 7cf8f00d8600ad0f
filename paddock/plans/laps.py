"""Lap timing and pit stop analytics over silver ``lap_times`` and ``pitstops``.

Windows here are partitioned by race and driver, so each window group is
one driver's laps of one race (bounded by the race distance), never a whole
driver career or a whole season. Per-race extremes are found with a partial
aggregate joined back on the key, instead of a window over the race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import lap_time_ms
from paddock.operators.ranking import rank_within


def lap_time_stats(laps: DataFrame) -> DataFrame:
    """Per race and driver: laps, best, mean, median (the ceil(n/2)-th smallest) and spread."""
    return (laps.groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("laps"),
                 F.min("milliseconds").alias("best_ms"),
                 F.avg("milliseconds").alias("mean_ms"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY milliseconds)")
                 .cast("int").alias("median_ms"),
                 F.stddev_samp("milliseconds").alias("stddev_ms")))


def _rows_at_minimum(rows: DataFrame, group_cols, value: str) -> DataFrame:
    best = rows.groupBy(*group_cols).agg(F.min(value).alias("_best"))
    return rows.join(best, [*group_cols], "inner").where(F.col(value) == F.col("_best")).drop("_best")


def fastest_lap_per_race(laps: DataFrame) -> DataFrame:
    """The fastest timed lap(s) of every race; ties give one row per lap."""
    timed = laps.where(F.col("milliseconds").isNotNull()) \
        .select("race_id", "driver_id", "lap", "milliseconds", "time")
    return _rows_at_minimum(timed, ["race_id"], "milliseconds")


def circuit_lap_records(laps: DataFrame, races: DataFrame) -> DataFrame:
    """The fastest lap ever timed at each circuit, with race, season and driver."""
    timed = laps.where(F.col("milliseconds").isNotNull()) \
        .select("race_id", "driver_id", "lap", "milliseconds")
    at = timed.join(races.select("race_id", "circuit_id", "race_year"), "race_id")
    return _rows_at_minimum(at, ["circuit_id"], "milliseconds") \
        .select("circuit_id", "race_id", "race_year", "driver_id", "lap", "milliseconds")


def laps_led(laps: DataFrame) -> DataFrame:
    """Laps at position 1 per race and driver, with the first and last such lap."""
    return (laps.where(F.col("position") == 1)
            .groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("laps_led"),
                 F.min("lap").alias("first_led"), F.max("lap").alias("last_led")))


def position_changes(laps: DataFrame) -> DataFrame:
    """Places gained and lost lap by lap (lap L against lap L-1 of the same driver)."""
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    prev_lap = F.lag("lap").over(w)
    prev_pos = F.lag("position").over(w)
    d = F.when((prev_lap == F.col("lap") - 1) & prev_pos.isNotNull()
               & F.col("position").isNotNull(), prev_pos - F.col("position"))
    steps = laps.select("race_id", "driver_id", d.alias("d"))
    return (steps.groupBy("race_id", "driver_id")
            .agg(F.coalesce(F.sum(F.when(F.col("d") > 0, F.col("d"))), F.lit(0))
                 .cast("bigint").alias("places_gained"),
                 F.coalesce(F.sum(F.when(F.col("d") < 0, -F.col("d"))), F.lit(0))
                 .cast("bigint").alias("places_lost"),
                 F.count(F.when(F.col("d") != 0, 1)).alias("changes")))


def circuit_overtaking(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Places gained on track per circuit and per race held there."""
    gains = position_changes(laps).select("race_id", "places_gained")
    at = gains.join(races.select("race_id", "circuit_id"), "race_id")
    return (at.groupBy("circuit_id")
            .agg(F.countDistinct("race_id").alias("races"),
                 F.sum("places_gained").cast("bigint").alias("gains"))
            .withColumn("gains_per_race", F.col("gains") / F.col("races")))


def consistency_index(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Coefficient of variation of lap times, without lap 1 and the driver's pit laps."""
    pit_laps = stops.where(F.col("lap").isNotNull()) \
        .select("race_id", "driver_id", "lap").distinct()
    clean = (laps.where((F.col("lap") != 1) & F.col("milliseconds").isNotNull())
             .join(pit_laps, ["race_id", "driver_id", "lap"], "left_anti"))
    agg = (clean.groupBy("race_id", "driver_id")
           .agg(F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms"),
                F.stddev_samp("milliseconds").alias("_sd")))
    return (agg.where(F.col("laps") >= 2)
            .withColumn("cv", F.col("_sd") / F.col("mean_ms")).drop("_sd"))


def stint_analysis(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Stints between pit stops: stint = 1 + the driver's distinct pit laps before the lap.

    Laps and pit laps are merged into one ordered stream per race and driver;
    a running count of pit markers numbers the stints, so no lap is ever
    paired with every stop.
    """
    pit = (stops.where(F.col("lap").isNotNull()).select("race_id", "driver_id", "lap").distinct()
           .select("race_id", "driver_id", "lap", F.lit(1).alias("_pit"),
                   F.lit(None).cast("int").alias("milliseconds")))
    lap_rows = laps.select("race_id", "driver_id", "lap", F.lit(0).alias("_pit"), "milliseconds")
    stream = lap_rows.unionByName(pit)
    # At equal lap numbers the lap row sorts before the pit marker, so a stop
    # on lap L only counts for laps after L (the in-lap ends its stint).
    w = (Window.partitionBy("race_id", "driver_id").orderBy("lap", "_pit")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = stream.withColumn("stint", (F.sum("_pit").over(w) + 1).cast("int")) \
        .where(F.col("_pit") == 0)
    return (numbered.groupBy("race_id", "driver_id", "stint")
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
                 F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms")))


def first_result_per_driver(results: DataFrame, cols) -> DataFrame:
    """Per race and driver, the listed columns of the row with the lowest result_id."""
    row = F.struct("result_id", *[c for c in cols if c != "result_id"])
    return (results.groupBy("race_id", "driver_id").agg(F.min(row).alias("_r"))
            .select("race_id", "driver_id", *[F.col("_r").getField(c).alias(c) for c in cols]))


def pit_stop_summary(stops: DataFrame, results: DataFrame) -> DataFrame:
    """Per race and team: stops, mean and fastest stop time."""
    team = first_result_per_driver(results, ["constructor_id"])
    s = stops.join(team, ["race_id", "driver_id"]).where(F.col("constructor_id").isNotNull())
    return (s.groupBy("race_id", "constructor_id")
            .agg(F.count(F.lit(1)).alias("stops"), F.avg("milliseconds").alias("mean_ms"),
                 F.min("milliseconds").alias("min_ms")))


def fastest_pit_stops(stops: DataFrame, races: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fastest stops of each season (ties included)."""
    s = (stops.where(F.col("milliseconds").isNotNull())
         .join(races.select("race_id", "race_year"), "race_id"))
    ranked = rank_within(s, ["race_year"], [F.asc("milliseconds")], "rank")
    return ranked.where(F.col("rank") <= k).select(
        "race_year", "race_id", "driver_id", "stop", "lap", "milliseconds", "rank")


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Best session time of each entry and its gap to the race's pole time."""
    q = qualifying.select(
        "qualify_id", "race_id", "driver_id", "position",
        F.least(lap_time_ms("q1"), lap_time_ms("q2"), lap_time_ms("q3")).alias("best_ms"))
    pole = q.groupBy(F.col("race_id").alias("_race")).agg(F.min("best_ms").alias("_pole"))
    return (q.join(pole, F.col("race_id").eqNullSafe(F.col("_race")), "left")
            .select("qualify_id", "race_id", "driver_id", "position", "best_ms",
                    (F.col("best_ms") - F.col("_pole")).alias("gap_ms")))


def lap_sample_per_race(laps: DataFrame, per_race: int = 20, seed: int = 7) -> DataFrame:
    """A repeatable random sample of up to ``per_race`` laps from every race.

    Each lap gets a seeded hash of its key; the ``per_race`` smallest hashes
    of a race are kept. Spark applies the per-race limit before the shuffle,
    so only the sample crosses the network.
    """
    h = F.xxhash64(F.lit(seed), "race_id", "driver_id", "lap")
    w = Window.partitionBy("race_id").orderBy(h)
    return (laps.withColumn("sample_rank", F.row_number().over(w))
            .where(F.col("sample_rank") <= per_race))


def pit_stop_anomalies(stops: DataFrame, races: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each stop against stops at the same circuit.

    z = 0.6745 * (ms - circuit median) / circuit median absolute deviation.
    Both statistics are approximate percentiles (partial aggregates), so a
    busy circuit is summarised without gathering its stops in one task.
    Stops with |z| above ``threshold`` are flagged.
    """
    s = (stops.where(F.col("milliseconds").isNotNull())
         .join(races.select("race_id", "circuit_id"), "race_id"))
    med = s.groupBy("circuit_id").agg(
        F.percentile_approx("milliseconds", 0.5, 10000).alias("circuit_median_ms"))
    dev = s.join(med, "circuit_id").withColumn(
        "_abs_dev", F.abs(F.col("milliseconds") - F.col("circuit_median_ms")))
    mad = dev.groupBy("circuit_id").agg(
        F.percentile_approx("_abs_dev", 0.5, 10000).alias("mad_ms"))
    z = F.when(F.col("mad_ms") > 0, F.lit(0.6745) * (F.col("milliseconds") - F.col("circuit_median_ms"))
               / F.col("mad_ms"))
    return (dev.join(mad, "circuit_id")
            .select("race_id", "driver_id", "stop", "circuit_id", "milliseconds",
                    "circuit_median_ms", "mad_ms", z.alias("robust_z"))
            .withColumn("is_outlier", F.coalesce(F.abs("robust_z") > threshold, F.lit(False))))


def lap_time_forecast(laps: DataFrame, window: int = 3) -> DataFrame:
    """Predict each lap from the laps already run: the mean of the previous
    ``window`` laps, skipping slow outliers (pit and incident laps).

    A lap is an outlier when slower than 107% of the driver's best lap so far.
    The forecast uses only earlier laps of the same race and driver.
    """
    w_prev = Window.partitionBy("race_id", "driver_id").orderBy("lap") \
        .rowsBetween(Window.unboundedPreceding, -1)
    timed = laps.where(F.col("milliseconds").isNotNull())
    best_so_far = F.min("milliseconds").over(w_prev)
    flagged = timed.withColumn(
        "_clean", F.when(F.col("milliseconds") <= best_so_far * 1.07, F.col("milliseconds")))
    # The first lap carries no earlier best; it counts as clean.
    flagged = flagged.withColumn("_clean", F.coalesce(
        "_clean", F.when(best_so_far.isNull(), F.col("milliseconds"))))
    w_recent = Window.partitionBy("race_id", "driver_id").orderBy("lap") \
        .rowsBetween(-window, -1)
    return (flagged.withColumn("predicted_ms", F.avg("_clean").over(w_recent))
            .select("race_id", "driver_id", "lap", F.col("milliseconds").alias("actual_ms"),
                    "predicted_ms"))


# Answer SQL (DuckDB), each the final SELECT over the silver relations of
# ingest.SILVER_TABLES_SQL.
LAP_TIME_STATS_SQL = """
SELECT race_id, driver_id, count(*) AS laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms,
       CAST(quantile_disc(milliseconds, 0.5) AS INTEGER) AS median_ms,
       stddev_samp(milliseconds) AS stddev_ms
FROM silver_lap_times GROUP BY race_id, driver_id
"""
FASTEST_LAP_PER_RACE_SQL = """
SELECT race_id, driver_id, lap, milliseconds, time FROM silver_lap_times l
WHERE milliseconds = (SELECT min(milliseconds) FROM silver_lap_times m WHERE m.race_id = l.race_id)
"""
CIRCUIT_LAP_RECORDS_SQL = """
WITH timed_at AS (SELECT r.circuit_id, l.race_id, r.race_year, l.driver_id, l.lap, l.milliseconds
            FROM silver_lap_times l JOIN silver_races r ON r.race_id = l.race_id
            WHERE l.milliseconds IS NOT NULL)
SELECT * FROM timed_at a WHERE milliseconds = (SELECT min(milliseconds) FROM timed_at b
                                         WHERE b.circuit_id = a.circuit_id)
"""
LAPS_LED_SQL = """
SELECT race_id, driver_id, count(*) AS laps_led, min(lap) AS first_led, max(lap) AS last_led
FROM silver_lap_times WHERE position = 1 GROUP BY race_id, driver_id
"""
POSITION_CHANGES_SQL = """
WITH steps AS (
  SELECT l.race_id, l.driver_id, p.position - l.position AS d
  FROM silver_lap_times l LEFT JOIN silver_lap_times p
    ON p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap - 1)
SELECT race_id, driver_id,
       CAST(coalesce(sum(CASE WHEN d > 0 THEN d END), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(CASE WHEN d < 0 THEN -d END), 0) AS BIGINT) AS places_lost,
       count(CASE WHEN d <> 0 THEN 1 END) AS changes
FROM steps GROUP BY race_id, driver_id
"""
PIT_STOP_SUMMARY_SQL = """
WITH team AS (SELECT race_id, driver_id, arg_min(struct_pack(v := constructor_id), result_id).v AS constructor_id
              FROM silver_results GROUP BY race_id, driver_id)
SELECT s.race_id, t.constructor_id, count(*) AS stops, avg(s.milliseconds) AS mean_ms,
       min(s.milliseconds) AS min_ms
FROM silver_pitstops s JOIN team t ON t.race_id = s.race_id AND t.driver_id = s.driver_id
WHERE t.constructor_id IS NOT NULL GROUP BY s.race_id, t.constructor_id
"""
FASTEST_PIT_STOPS_SQL = """
SELECT * FROM (
  SELECT r.race_year, s.race_id, s.driver_id, s.stop, s.lap, s.milliseconds,
         CAST(rank() OVER (PARTITION BY r.race_year ORDER BY s.milliseconds) AS INTEGER) AS rank
  FROM silver_pitstops s JOIN silver_races r ON r.race_id = s.race_id
  WHERE s.milliseconds IS NOT NULL) WHERE rank <= 10
"""
QUALIFYING_GAP_TO_POLE_SQL = r"""
WITH parsed AS (
  SELECT qualify_id, race_id, driver_id, position,
         least(CASE WHEN regexp_full_match(q1, '\d+:\d{2}\.\d{3}') THEN
                 CAST(split_part(q1, ':', 1) AS BIGINT) * 60000
                 + CAST(replace(split_part(q1, ':', 2), '.', '') AS BIGINT) END,
               CASE WHEN regexp_full_match(q2, '\d+:\d{2}\.\d{3}') THEN
                 CAST(split_part(q2, ':', 1) AS BIGINT) * 60000
                 + CAST(replace(split_part(q2, ':', 2), '.', '') AS BIGINT) END,
               CASE WHEN regexp_full_match(q3, '\d+:\d{2}\.\d{3}') THEN
                 CAST(split_part(q3, ':', 1) AS BIGINT) * 60000
                 + CAST(replace(split_part(q3, ':', 2), '.', '') AS BIGINT) END) AS best_ms
  FROM silver_qualifying)
SELECT qualify_id, race_id, driver_id, position, best_ms,
       best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_ms
FROM parsed
"""
STINT_ANALYSIS_SQL = """
WITH pits AS (SELECT DISTINCT race_id, driver_id, lap FROM silver_pitstops WHERE lap IS NOT NULL),
numbered AS (
  SELECT l.race_id, l.driver_id, l.lap, l.milliseconds,
         CAST(1 + (SELECT count(*) FROM pits p WHERE p.race_id = l.race_id
                   AND p.driver_id = l.driver_id AND p.lap < l.lap) AS INTEGER) AS stint
  FROM silver_lap_times l)
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS laps, avg(milliseconds) AS mean_ms
FROM numbered GROUP BY race_id, driver_id, stint
"""
CONSISTENCY_INDEX_SQL = """
WITH clean AS (
  SELECT l.* FROM silver_lap_times l
  WHERE l.lap <> 1 AND l.milliseconds IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM silver_pitstops p WHERE p.race_id = l.race_id
                    AND p.driver_id = l.driver_id AND p.lap = l.lap))
SELECT race_id, driver_id, count(*) AS laps, avg(milliseconds) AS mean_ms,
       stddev_samp(milliseconds) / avg(milliseconds) AS cv
FROM clean GROUP BY race_id, driver_id HAVING count(*) >= 2
"""
CIRCUIT_OVERTAKING_SQL = """
WITH steps AS (
  SELECT l.race_id, l.driver_id, p.position - l.position AS d
  FROM silver_lap_times l LEFT JOIN silver_lap_times p
    ON p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap - 1),
gains AS (SELECT race_id, driver_id, CAST(coalesce(sum(CASE WHEN d > 0 THEN d END), 0) AS BIGINT) AS g
          FROM steps GROUP BY race_id, driver_id)
SELECT r.circuit_id, count(DISTINCT g.race_id) AS races, CAST(sum(g.g) AS BIGINT) AS gains,
       CAST(sum(g.g) AS BIGINT) / count(DISTINCT g.race_id) AS gains_per_race
FROM gains g JOIN silver_races r ON r.race_id = g.race_id GROUP BY r.circuit_id
"""
