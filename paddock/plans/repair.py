"""Bring gold into line with today's silver tables.

The daily refresh joins a delivery's results to names, numbers and dates as they stand
that day, and never looks at older races again. After corrected snapshots, published
rows can therefore be out of date. The repair builds all four gold tables anew
from everything in silver and reports each race result that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock import lake as lk
from paddock.config import run_timestamp
from paddock.plans import gold

KEYS = ("race_id", "driver_name")


def _of_latest_delivery(rows: DataFrame, keys) -> DataFrame:
    """The rows of each key that came with its latest delivery."""
    latest = F.max("file_date").over(Window.partitionBy(*keys))
    return rows.withColumn("_latest", latest).where("file_date <=> _latest").drop("_latest")


def differing_rows(before: DataFrame, after: DataFrame, keys, ignored=()) -> DataFrame:
    """Keys whose row was ``added``, ``removed`` or ``changed``, and the columns that changed.

    Keys are unique in both; NULLs compare equal. The columns are named in the
    table's order, with commas between.
    """
    values = [c for c in before.columns if c not in keys and c not in ignored]
    b = before.select(*keys, F.struct(*values).alias("row")).alias("b")
    a = after.select(*keys, F.struct(*values).alias("row")).alias("a")
    joined = b.join(a, [F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys], "full_outer")
    change = (F.when(F.col("b.row").isNull(), "added").when(F.col("a.row").isNull(), "removed")
              .when(~F.col("a.row").eqNullSafe(F.col("b.row")), "changed"))
    columns = F.concat_ws(",", *[F.when(~F.col(f"a.row.{c}").eqNullSafe(F.col(f"b.row.{c}")), c) for c in values])
    found = joined.select(*[F.coalesce(f"b.{k}", f"a.{k}").alias(k) for k in keys], change.alias("change"),
                          columns.alias("changed_columns"))
    return found.where("change IS NOT NULL").withColumn(
        "changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")))


def repair_gold(lake: lk.Lakehouse, now=None) -> DataFrame:
    """Build all gold tables anew from silver; returns the race results this changed.

    Of results that share a race and driver name, those of the latest delivery
    count; if several are left, or the name is NULL, none is published. A second
    repair right after reports nothing.
    """
    now = run_timestamp(now)
    results, races, circuits, drivers, teams = [lake.read(spec) for spec in (
        lk.SILVER_RESULTS, lk.SILVER_RACES, lk.SILVER_CIRCUITS, lk.SILVER_DRIVERS, lk.SILVER_CONSTRUCTORS)]
    rows = _of_latest_delivery(gold.race_results_rows(results, races, circuits, drivers, teams, now), KEYS)
    good = gold.flag_key_collisions(rows, KEYS, KEYS).where("NOT _bad").drop("_bad")
    after = lake.stage(good, "repaired-race-results")
    # Written before the table is, which the report compares with.
    report = differing_rows(lake.read(lk.GOLD_RACE_RESULTS), after, KEYS, ignored=("created_date",))
    lake.write_meta("gold_repair", report)
    gold.note_season_partitions(lake, after)
    lake.overwrite(lk.GOLD_RACE_RESULTS, after)

    standings = gold.standings_rows(after, ["driver_name", "driver_nationality"])
    unique = gold.flag_key_collisions(standings, ["race_year", "driver_name"], ["driver_name"]).where("NOT _bad")
    lake.overwrite(lk.GOLD_DRIVER_STANDINGS, unique)
    lake.overwrite(lk.GOLD_CONSTRUCTOR_STANDINGS, gold.standings_rows(after, ["team"]))
    latest = _of_latest_delivery(results, ["race_id", "driver_id"])
    scored = gold.one_per_driver(gold.calculated_rows(latest, drivers, teams, races))
    lake.overwrite(lk.GOLD_CALCULATED_RACE_RESULTS, scored.withColumn("created_date", F.lit(now).cast("timestamp"))
                   .withColumn("updated_date", F.lit(None).cast("timestamp")))
    lake.drop_staged()
    return lake.read_meta("gold_repair", report.schema)
