"""Take a loaded delivery back, or complete one whose files came late.

Either changes what an earlier delivery brought, while later ones were loaded on
top of it. The lakehouse keeps every delivery's cleaned rows, so the tables can be
made what they would be had the deliveries, as they are now, been loaded in date
order. Only the partitions and seasons that the changed delivery reaches are made
anew:

* a silver fact keeps, per key, the row of its last delivery;
* a silver dimension is its last snapshot;
* gold rows are built per delivery with the snapshots of that day, as the daily
  refresh does, and then merged by the same rules.

What is under way is noted beside the tables. Every step can be repeated, so the
next run finishes a correction that was stopped.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import feeds as fd
from paddock import lake as lk
from paddock.config import read_text, run_timestamp, write_text
from paddock.operators.batches import BatchRejected
from paddock.operators.tables import remake_keys
from paddock.plans import gold
from paddock.plans.ingest import keep_facts, keep_snapshot
from paddock.sources.raw import MissingDelivery

SNAPSHOT_FEEDS = tuple(feed for feed in fd.ALL_FEEDS if feed.load == "overwrite")


# -- notes beside the tables -----------------------------------------------

def withdrawn_deliveries(lake: lk.Lakehouse) -> set[str]:
    """Dates taken back. They stay so when the layers are reset or rebuilt."""
    return set((read_text(lake.spark, f"{lake.root}/WITHDRAWN") or "").split())


def _pending(lake: lk.Lakehouse) -> dict | None:
    return json.loads(read_text(lake.spark, f"{lake.root}/CORRECTING") or "null")


def _note_pending(lake: lk.Lakehouse, note: dict | None) -> None:
    write_text(lake.spark, f"{lake.root}/CORRECTING", json.dumps(note))


def _reached(lake: lk.Lakehouse, file_date: str) -> dict[str, list[int]]:
    """The partitions of each fact table that a delivery has rows in."""
    return {feed.table: lake.delivered_partitions(lk.SILVER_TABLES[feed.table], file_date) for feed in fd.FACT_FEEDS}


# -- corrections -------------------------------------------------------------

def withdraw(lake: lk.Lakehouse, file_date: str, applied: set[str], now=None) -> None:
    """Make every table what it would be had this delivery never come.

    ``applied`` are the dates loaded so far. A date that is not among them, or was
    withdrawn before, changes nothing.
    """
    if file_date not in applied or file_date in withdrawn_deliveries(lake):
        return
    _note_pending(lake, {"file_date": file_date, "reached": _reached(lake, file_date)})
    write_text(lake.spark, f"{lake.root}/WITHDRAWN", "\n".join(sorted(withdrawn_deliveries(lake) | {file_date})))
    finish(lake, None, "", applied, now)


def complete(lake: lk.Lakehouse, raw, source: str, file_date: str, applied: set[str], now=None) -> None:
    """Read a loaded delivery again, now that it has more files, and correct every table."""
    _note_pending(lake, {"file_date": file_date, "reached": _reached(lake, file_date), "reread": True})
    finish(lake, raw, source, applied, now)


def forget_pending(lake: lk.Lakehouse) -> None:
    """Drop the note of a correction, before everything is loaded anew."""
    if _pending(lake):
        _note_pending(lake, None)


def finish_withdrawal(lake: lk.Lakehouse, applied: set[str], now=None) -> None:
    """Carry out a withdrawal that was stopped; other corrections need the raw files."""
    note = _pending(lake)
    if note and not note.get("reread"):
        finish(lake, None, "", applied, now)


def finish(lake: lk.Lakehouse, raw, source: str, applied: set[str], now=None) -> None:
    """Carry out the correction that is noted as under way, if any."""
    note = _pending(lake)
    if not note:
        return
    now = run_timestamp(now)
    if note.get("reread"):
        _keep_again(lake, raw, source, note["file_date"], now)
    reached = {table: sorted({*parts, *_reached(lake, note["file_date"])[table]}) for table, parts in note["reached"].items()}
    kept = sorted(applied - withdrawn_deliveries(lake))
    _settle_silver(lake, kept, reached, None if note.get("reread") else note["file_date"])
    _settle_gold(lake, kept, note["file_date"], now)
    _note_pending(lake, None)
    lake.drop_staged()


def _keep_again(lake: lk.Lakehouse, raw, source: str, file_date: str, now) -> None:
    for feed in fd.ALL_FEEDS:
        keep = keep_snapshot if feed in SNAPSHOT_FEEDS else keep_facts
        try:
            keep(lake, raw, feed, source, file_date, now)
        except (BatchRejected, MissingDelivery):
            pass  # such a feed brings nothing, as when it was loaded


def _settle_silver(lake: lk.Lakehouse, kept: list[str], reached: dict[str, list[int]], withdrawn: str | None) -> None:
    """Make the reached partitions anew; of a delivery just ``withdrawn``, only the rows with its keys."""
    whole = withdrawn is None or lake.has_unfinished_writes()
    for feed in fd.FACT_FEEDS:
        spec, parts = lk.SILVER_TABLES[feed.table], reached[feed.table]
        last = F.max_by(F.struct(*spec.columns), "delivery").alias("_last")

        def remade(keys: DataFrame | None, some: list[int]) -> DataFrame:
            rows = lake.delivered(spec, kept, some)
            rows = rows if keys is None else rows.join(keys, list(feed.keys), "left_semi")
            return rows.groupBy(*feed.keys).agg(last).select("_last.*")

        if parts and whole:
            lake.settle_partitions(spec, remade(None, parts), parts)
        elif parts:
            remake_keys(lake, spec, lake.delivered(spec, [withdrawn], parts), feed.keys, parts, remade)
    for feed in SNAPSHOT_FEEDS:
        spec = lk.SILVER_TABLES[feed.table]
        lake.overwrite(spec, lake.delivered(spec, _last_snapshot(lake, spec, kept)))


def _last_snapshot(lake: lk.Lakehouse, spec: lk.TableSpec, dates: list[str]) -> list[str]:
    """The last of some dates that brought a dimension, if any did."""
    return sorted(set(lake.deliveries_of(spec)) & set(dates))[-1:]


def _season(column: str = "race_year"):
    """A season as a join key: races without one belong together."""
    return F.coalesce(F.col(column), F.lit(-1))


def _settle_gold(lake: lk.Lakehouse, kept: list[str], changed: str, now) -> None:
    """Make gold anew for the seasons that the changed delivery's results belong to."""
    spec = lk.SILVER_RESULTS
    # Later deliveries without a snapshot of their own were joined to this one's.
    dates = {changed}
    for feed in SNAPSHOT_FEEDS:
        held = set(lake.deliveries_of(lk.SILVER_TABLES[feed.table]))
        if changed in held:
            following = min((date for date in held & set(kept) if date > changed), default="9999")
            dates |= {date for date in kept if changed < date < following}
    every = sorted({*kept, changed})
    years = lake.delivered(lk.SILVER_RACES, every).select("race_id", _season().alias("season")).distinct()
    touched = lake.delivered(spec, sorted(dates)).select("race_id").distinct()
    seasons = [row[0] for row in years.join(touched, "race_id").select("season").distinct().collect()]
    if not seasons:
        return
    part = F.floor(F.col("race_id") / spec.bucket_width).alias("part")
    parts = [row[0] for row in years.where(F.col("season").isin(seasons)).select(part).distinct().collect()]

    built, scored = [], []
    for date in kept:
        if not set(lake.delivered_partitions(spec, date)) & set(parts):
            continue
        races, circuits, drivers, teams = [
            lake.delivered(dim, _last_snapshot(lake, dim, [d for d in kept if d <= date])).drop("delivery")
            for dim in (lk.SILVER_RACES, lk.SILVER_CIRCUITS, lk.SILVER_DRIVERS, lk.SILVER_CONSTRUCTORS)]
        results = lake.delivered(spec, [date], parts)
        rows = gold.race_results_rows(results, races, circuits, drivers, teams, now)
        good = gold.flag_key_collisions(rows, ["race_id", "driver_name"], ["race_id", "driver_name"]).where("NOT _bad")
        built.append(good.drop("_bad").withColumn("delivery", F.lit(date)))
        scored.append(gold.one_per_driver(gold.calculated_rows(results, drivers, teams, races))
                      .withColumn("delivery", F.lit(date)))
    if not built:
        none = lake.spark.createDataFrame([], lk.GOLD_RACE_RESULTS.schema).withColumn("delivery", F.lit(""))
        built = [none]
        scored = [lake.spark.createDataFrame([], lk.GOLD_CALCULATED_RACE_RESULTS.schema).withColumn("delivery", F.lit(""))]
    versions = lake.stage(reduce(DataFrame.unionByName, built), "race-results-versions")
    gold.note_season_partitions(lake, versions)
    columns = lk.GOLD_RACE_RESULTS.columns
    newest = F.max_by(F.struct(*columns), "delivery").alias("_last")
    lake.settle_partitions(lk.GOLD_RACE_RESULTS, versions.groupBy("race_id", "driver_name").agg(newest).select("_last.*"),
                           parts)
    lake.settle_partitions(lk.GOLD_CALCULATED_RACE_RESULTS, _merged_scores(reduce(DataFrame.unionByName, scored), now), parts)
    _settle_standings(lake, versions, seasons)


def _merged_scores(scored: DataFrame, now) -> DataFrame:
    """Per race and driver the names of the first delivery that scored them and the outcome of the last."""
    outcome = ["position", "points", "calculated_points"]
    names = ["race_year", "team", "driver_name", "race_name"]
    return scored.groupBy("race_id", "driver_id").agg(
        F.min_by(F.struct(*names), "delivery").alias("_first"), F.max_by(F.struct(*outcome), "delivery").alias("_last"),
        F.count(F.lit(1)).alias("_n")).select(
        "race_id", "driver_id", "_first.*", "_last.*", F.lit(now).cast("timestamp").alias("created_date"),
        F.when(F.col("_n") > 1, F.lit(now).cast("timestamp")).alias("updated_date"))


def _settle_standings(lake: lk.Lakehouse, versions: DataFrame, seasons: list[int]) -> None:
    """Make the seasons' standings as each delivery that had results of them left them.

    ``versions`` hold every delivery's race results. For each of those deliveries
    the last version of a race's rows up to then counts.
    """
    published = (versions.select(F.col("delivery").alias("as_of"), _season().alias("season")).distinct()
                 .where(F.col("season").isin(seasons)))
    of_race = versions.select("race_id", _season().alias("season")).distinct().join(published, "season") \
        .select("race_id", "as_of").distinct()
    row = F.max_by(F.struct("race_year", "driver_nationality", "team", "points", "position"), "delivery").alias("_r")
    then = (versions.join(of_race, "race_id").where("delivery <= as_of")
            .groupBy("as_of", "race_id", "driver_name").agg(row).select("as_of", "driver_name", "_r.*")
            .withColumn("season", _season()).join(published, ["as_of", "season"], "left_semi"))
    then = lake.stage(then, "standings-versions")

    drivers = gold.standings_rows(then, ["driver_name", "driver_nationality"], within=["as_of"])
    drivers = gold.flag_key_collisions(drivers, ["as_of", "race_year", "driver_name"], ["driver_name"]).where("NOT _bad")
    teams = gold.standings_rows(then, ["team"], within=["as_of"])
    values = [None if season == -1 else season for season in seasons]
    for spec, rows, name in ((lk.GOLD_DRIVER_STANDINGS, drivers, "driver_name"), (lk.GOLD_CONSTRUCTOR_STANDINGS, teams, "team")):
        last = F.max_by(F.struct(*spec.columns), "as_of").alias("_last")
        lake.settle_partitions(spec, rows.groupBy("race_year", name).agg(last).select("_last.*"), values)
