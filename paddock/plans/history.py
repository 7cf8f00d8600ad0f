"""Delivery history: catch up on unapplied deliveries, reset, rebuild.

``catch_up`` applies every delivery not yet recorded, in date order, running
the batch load and then the gold refresh, and records a delivery only after
both succeed. All loads are idempotent (upserts by key, snapshot overwrites,
whole-season recomputes), so a run stopped at any point and started again
reaches the same tables as an uninterrupted one.

The raw files that the tables were loaded from are noted. If a delivery gets
further files after it was loaded, it is read again and every table corrected; if a
known file changed or went, everything is loaded anew.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import feeds as fd
from paddock import lake as lk
from paddock.config import read_text, run_timestamp, write_text
from paddock.plans import corrections
from paddock.plans.gold import refresh_gold, restatements
from paddock.plans.ingest import load_delivery
from paddock.sources.raw import delivery_dates


class DeliveryUnfinished(Exception):
    """A feed could not be loaded for now; the delivery stays unrecorded."""


APPLIED = "applied_deliveries"
APPLIED_DDL = "file_date STRING, results_rows BIGINT"


def applied_deliveries(lake: lk.Lakehouse) -> DataFrame:
    """The record of applied deliveries: file_date and raw results rows."""
    withdrawn = list(corrections.withdrawn_deliveries(lake))
    return lake.read_meta(APPLIED, lake.spark.createDataFrame([], APPLIED_DDL).schema) \
        .select("file_date", "results_rows").where(~F.col("file_date").isin(withdrawn))


def _applied_dates(lake: lk.Lakehouse) -> set[str]:
    """Every date ever applied, withdrawn ones too."""
    return {row[0] for row in lake.read_meta(
        APPLIED, lake.spark.createDataFrame([], APPLIED_DDL).schema).select("file_date").collect()}


def withdraw_delivery(lake: lk.Lakehouse, file_date: str, now: _dt.datetime | None = None) -> None:
    """Take a delivery back: all tables become what they would be had it never come.

    The date is noted, so no later run loads it again. A date never loaded, or
    withdrawn before, changes nothing. A stopped run is finished by the next call
    or the next :func:`catch_up`.
    """
    corrections.finish_withdrawal(lake, _applied_dates(lake), now)
    corrections.withdraw(lake, file_date, _applied_dates(lake), now)


def _follow_raw_files(lake: lk.Lakehouse, raw, source: str, now: _dt.datetime) -> None:
    """Correct the tables for files that came late; start anew if a known one changed or went."""
    note, files = f"{lake.root}/RAW_FILES", raw.files()
    known = set((read_text(lake.spark, note) or "").split("\n")) - {""}
    if not known <= files or lake.has_unfinished_writes():
        lake.reset()
        corrections.forget_pending(lake)
    applied = _applied_dates(lake)
    corrections.finish(lake, raw, source, applied, now)
    late = raw.dates_in([state.rsplit(" ", 2)[0] for state in files - known]) if known and applied else set()
    for file_date in sorted(late & applied - corrections.withdrawn_deliveries(lake)):
        corrections.complete(lake, raw, source, file_date, applied, now)
        _record(lake, raw, file_date)
    write_text(lake.spark, note, "\n".join(sorted(files)))


def _record(lake: lk.Lakehouse, raw, file_date: str) -> None:
    rows = raw.batch(fd.RESULTS, file_date).count()
    rec = lake.spark.createDataFrame([(file_date, int(rows))], APPLIED_DDL)
    lake.write_meta(APPLIED, rec.withColumn("delivery", F.lit(file_date)),
                    partition_col="delivery")


def catch_up(lake: lk.Lakehouse, raw, source: str, now: _dt.datetime | None = None,
             stop_after: int | None = None, before_step: Callable[[], None] = lambda: None) -> DataFrame:
    """Apply every unapplied delivery in date order, then refresh gold after each.

    ``stop_after`` stops after that many deliveries (a planned pause); the
    next call resumes from the first unapplied one. ``before_step`` is called before
    each load, refresh and record, and may raise to stop the run there. A call with nothing left
    to apply changes nothing. If a feed fails for a reason that may pass, the
    delivery is not recorded and :class:`DeliveryUnfinished` is raised, so the
    next call loads it again. Files that came late for a delivery already applied
    are taken in first. If an earlier run stopped while it replaced
    partitions, stored rows may be gone: every delivery is then loaded anew.
    """
    now = run_timestamp(now)
    _follow_raw_files(lake, raw, source, now)
    done = _applied_dates(lake) | corrections.withdrawn_deliveries(lake)
    applied = 0
    for file_date in delivery_dates(raw):
        if file_date in done:
            continue
        if stop_after is not None and applied >= stop_after:
            break
        before_step()
        loads = load_delivery(lake, raw, source, file_date, now)
        unfinished = [f"{load.table_name}: {load.error}" for load in loads if not load.final]
        if unfinished:
            raise DeliveryUnfinished(f"delivery {file_date}: " + "; ".join(unfinished))
        results = next(load for load in loads if load.table_name == "results")
        before_step()
        refresh_gold(lake, file_date, now, results.partitions)
        before_step()
        _record(lake, raw, file_date)
        applied += 1
    return applied_deliveries(lake)


def reset_layers(lake: lk.Lakehouse) -> str:
    """Empty silver, gold and the delivery record by starting a new generation.

    The previous generation's files are left in place (nothing is deleted);
    returns the new generation's name.
    """
    return lake.reset()


def table_sizes(lake: lk.Lakehouse) -> DataFrame:
    """Rows stored in each silver and gold table."""
    counts = [(name, int(lake.read(spec).count()))
              for name, spec in {**lk.SILVER_TABLES, **lk.GOLD_TABLES}.items()]
    return lake.spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


def rebuild_from_raw(lake: lk.Lakehouse, raw, source: str,
                     now: _dt.datetime | None = None) -> DataFrame:
    """Reset silver and gold, then replay every delivery in date order.

    Gold is refreshed after each replayed delivery exactly as it was by the
    incremental runs, so the rebuilt tables equal the incremental history.
    """
    reset_layers(lake)
    catch_up(lake, raw, source, now)
    return table_sizes(lake)


# Answer SQL (DuckDB, over the raw feeds as views) of the applied-delivery
# record after catching up: every delivery with its raw results rows.
CATCH_UP_DELIVERIES_SQL = """
SELECT d.file_date, CAST((SELECT count(*) FROM results r WHERE r.file_date = d.file_date) AS BIGINT)
       AS results_rows
FROM (SELECT file_date FROM circuits UNION SELECT file_date FROM races
      UNION SELECT file_date FROM constructors UNION SELECT file_date FROM drivers
      UNION SELECT file_date FROM results UNION SELECT file_date FROM qualifying
      UNION SELECT file_date FROM pit_stops UNION SELECT file_date FROM lap_times) d
WHERE d.file_date IS NOT NULL
"""
