"""Delivery history over the smallest shared tables: resume after a stop, replays."""

import os
import time

import pytest
from pyspark.sql import functions as F

from paddock import lake as lk
from paddock import runs
from paddock.config import ABANDONED, LockLost, create_marker, exclusively, read_text, write_text
from paddock.lake import Lakehouse
from paddock.plans import history, ingest
from paddock.sources.raw import RawTables
from rawdata import D1, D2, circuit, race, result, write_raw

AUDIT = {"ingestion_date", "created_date", "updated_date"}


def snapshot(lake):
    out = {}
    for name, spec in {**lk.SILVER_TABLES, **lk.GOLD_TABLES}.items():
        df = lake.read(spec)
        cols = [c for c in df.columns if c not in AUDIT]
        out[f"{spec.layer}.{name}"] = sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
    return out


def test_stopped_and_resumed_catch_up_equals_one_run(spark, data_dir, tmp_path):
    raw = RawTables(spark, os.path.join(data_dir, "sf0.001"))
    whole = Lakehouse(spark, str(tmp_path / "whole"))
    record = history.catch_up(whole, raw, "feed")
    assert sorted(r["file_date"] for r in record.collect()) == ["2021-03-21", "2021-03-28", "2021-04-18"]

    resumed = Lakehouse(spark, str(tmp_path / "resumed"))
    history.catch_up(resumed, raw, "feed", stop_after=1)
    assert history.applied_deliveries(resumed).count() == 1
    history.catch_up(resumed, raw, "feed")
    assert snapshot(resumed) == snapshot(whole)

    # Nothing left to apply: a second run changes nothing.
    again = history.catch_up(resumed, raw, "feed")
    assert again.count() == 3
    assert snapshot(resumed) == snapshot(whole)

    # Silver never holds a NULL race id, and every match key is unique.
    results = resumed.read(lk.SILVER_RESULTS)
    assert results.where(F.col("race_id").isNull()).count() == 0
    assert results.groupBy("result_id", "race_id").count().where("count > 1").count() == 0


def test_a_passing_error_leaves_the_delivery_to_the_next_run(spark, data_dir, tmp_path, monkeypatch):
    raw, lake = RawTables(spark, f"{data_dir}/sf0.001"), Lakehouse(spark, str(tmp_path / "lake"))
    load = ingest.ingest_feed

    def broken(lake, raw, feed, *args, **kwargs):
        if feed.table == "results":
            raise OSError("made-up storage error")
        return load(lake, raw, feed, *args, **kwargs)

    monkeypatch.setattr(ingest, "ingest_feed", broken)
    with pytest.raises(history.DeliveryUnfinished):
        history.catch_up(lake, raw, "feed", stop_after=1)
    assert history.applied_deliveries(lake).count() == 0
    monkeypatch.undo()
    history.catch_up(lake, raw, "feed", stop_after=1)
    assert history.applied_deliveries(lake).count() == 1
    assert lake.read(lk.SILVER_TABLES["results"]).count() > 0


def test_a_stop_while_partitions_are_replaced_leads_to_a_full_replay(spark, tmp_path, monkeypatch):
    raw = write_raw(spark, str(tmp_path / "raw"), circuits=[circuit(1), circuit(1, fd_=D2)],
                    races=[race(1, 2020, 1, 1), race(1, 2020, 1, 1, fd_=D2)],
                    results=[result(1, 1, 1, 1, 1, 25.0), result(2, 1, 2, 1, 2, 18.0, fd_=D2)])
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    history.catch_up(lake, raw, "feed", stop_after=1)

    def stopped(spark, path):
        raise KeyboardInterrupt

    monkeypatch.setattr(lk, "remove_marker", stopped)
    with pytest.raises(KeyboardInterrupt):
        # Stands for a stop that lost the stored rows of a partition.
        lake.write_partitions(lk.SILVER_RESULTS, lake.read(lk.SILVER_RESULTS).withColumn("result_id", F.lit(99)))
    monkeypatch.undo()
    history.catch_up(lake, raw, "feed")
    assert sorted(r["result_id"] for r in lake.read(lk.SILVER_RESULTS).collect()) == [1, 2]
    assert not lake.has_unfinished_writes()


def test_a_killed_holder_delays_the_next_one_only_once(spark, tmp_path):
    lock = str(tmp_path / "lock")
    create_marker(spark, f"{lock}-0")  # left by a process that was killed
    with exclusively(spark, lock, lease=1.0):
        pass
    start = time.monotonic()
    with exclusively(spark, lock, lease=60.0):
        assert time.monotonic() - start < 30


def test_a_holder_that_wakes_up_late_does_not_free_the_lock(spark, tmp_path):
    lock = str(tmp_path / "lock")
    with exclusively(spark, lock, lease=0.6) as check:
        check()
        write_text(spark, f"{lock}-0", ABANDONED)  # what one does who waited for too long
        time.sleep(0.5)  # the stalled holder's next renewal comes by
        with pytest.raises(LockLost):
            check()
    assert read_text(spark, f"{lock}-0") == ABANDONED


def test_reports_follow_raw_files_that_change_in_a_session(spark, tmp_path):
    root, first = str(tmp_path / "raw"), [result(1, 1, 1, 1, 1, 25.0)]
    tables = {"circuits": [circuit(1)], "races": [race(1, 2020, 1, 1)]}
    write_raw(spark, root, **tables, results=first)
    assert runs.ingest_results(spark, root).count() == 1
    write_raw(spark, root, **tables, results=[*first, result(2, 1, 2, 1, 2, 18.0)])
    assert runs.ingest_results(spark, root).count() == 2
    late = spark.createDataFrame([result(3, 1, 3, 1, 3, 15.0, fd_=D2)], raw_results_schema())
    late.coalesce(1).write.mode("append").parquet(f"{root}/results.parquet")
    assert runs.ingest_results(spark, root).count() == 3
    assert {r["file_date"] for r in runs.catch_up_deliveries(spark, root).collect()} == {D1, D2}


def raw_results_schema():
    from paddock import feeds as fd
    return fd.RESULTS.raw_schema_with_file_date
