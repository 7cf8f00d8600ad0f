"""Keyed upsert, column merge, partition replace/append and the change report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from paddock import lake as lk
from paddock.operators import tables
from paddock.operators.tables import (append_partitions, replace_partitions, upsert,
                                      upsert_columns, upsert_newest)

SPEC = lk.TableSpec("silver", "kv", "race_id BIGINT, k BIGINT, v STRING",
                    "race_bucket", "race_id", 10)
SCORED = lk.TableSpec("gold", "scored",
                      "race_id BIGINT, driver_id BIGINT, team STRING, position INT, "
                      "created_date TIMESTAMP, updated_date TIMESTAMP",
                      "race_bucket", "race_id", 10)


def kv(spark, rows):
    return spark.createDataFrame(rows, "race_id BIGINT, k BIGINT, v STRING")


def test_upsert_updates_inserts_and_keeps_the_rest(spark, lake):
    upsert(lake, SPEC, kv(spark, [(1, 1, "a"), (1, 2, "b"), (25, 9, "z")]), ["race_id", "k"])
    out = upsert(lake, SPEC, kv(spark, [(1, 2, "c"), (1, 3, "d")]), ["race_id", "k"],
                 report_by="race_id")
    assert rows_of(lake.read(SPEC)) == [(1, 1, "a"), (1, 2, "c"), (1, 3, "d"), (25, 9, "z")]
    assert rows_of(out.report) == [(1, 1, 1)]
    # A replay changes nothing.
    upsert(lake, SPEC, kv(spark, [(1, 2, "c"), (1, 3, "d")]), ["race_id", "k"])
    assert rows_of(lake.read(SPEC)) == [(1, 1, "a"), (1, 2, "c"), (1, 3, "d"), (25, 9, "z")]


def test_upsert_rewrites_only_touched_partitions(spark, lake, tmp_path):
    upsert(lake, SPEC, kv(spark, [(1, 1, "a"), (25, 9, "z")]), ["race_id", "k"])
    untouched = sorted(p.name for p in (tmp_path / "lake").rglob("race_bucket=2/*.parquet"))
    upsert(lake, SPEC, kv(spark, [(1, 1, "b")]), ["race_id", "k"])
    assert sorted(p.name for p in (tmp_path / "lake").rglob("race_bucket=2/*.parquet")) == untouched


def test_upsert_with_empty_source_changes_nothing(spark, lake):
    upsert(lake, SPEC, kv(spark, [(1, 1, "a")]), ["race_id", "k"])
    out = upsert(lake, SPEC, kv(spark, []), ["race_id", "k"])
    assert out.batch_rows == 0
    assert rows_of(lake.read(SPEC)) == [(1, 1, "a")]


def test_upsert_matches_null_key_parts_as_one_value(spark, lake):
    upsert(lake, SPEC, kv(spark, [(1, None, "a")]), ["race_id", "k"])
    upsert(lake, SPEC, kv(spark, [(1, None, "b")]), ["race_id", "k"])
    assert rows_of(lake.read(SPEC)) == [(1, None, "b")]


def test_replace_partitions_drops_other_rows_of_a_touched_race(spark, lake):
    replace_partitions(lake, SPEC, kv(spark, [(1, 1, "a"), (1, 2, "b"), (2, 5, "x")]))
    replace_partitions(lake, SPEC, kv(spark, [(1, 2, "c"), (1, 3, "d")]))
    assert rows_of(lake.read(SPEC)) == [(1, 2, "c"), (1, 3, "d"), (2, 5, "x")]


def test_append_partitions_ignores_stored_races(spark, lake):
    append_partitions(lake, SPEC, kv(spark, [(1, 1, "a")]))
    append_partitions(lake, SPEC, kv(spark, [(1, 1, "changed"), (2, 2, "new")]))
    assert rows_of(lake.read(SPEC)) == [(1, 1, "a"), (2, 2, "new")]


def test_upsert_columns_updates_outcome_only_and_stamps_dates(spark, lake):
    t1, t2 = dt.datetime(2021, 3, 21), dt.datetime(2021, 3, 28)
    first = spark.createDataFrame([(1, 7, "Red", 3)], "race_id BIGINT, driver_id BIGINT, team STRING, position INT")
    upsert_columns(lake, SCORED, first, ["race_id", "driver_id"], ["position"], t1)
    second = spark.createDataFrame([(1, 7, "Blue", 1), (1, 8, "Green", 2)],
                                   "race_id BIGINT, driver_id BIGINT, team STRING, position INT")
    upsert_columns(lake, SCORED, second, ["race_id", "driver_id"], ["position"], t2)
    assert rows_of(lake.read(SCORED)) == [(1, 7, "Red", 1, t1, t2), (1, 8, "Green", 2, t2, None)]


def test_upsert_columns_leaves_stored_rows_where_they_lie(spark, lake, monkeypatch):
    ddl, writes = "race_id BIGINT, driver_id BIGINT, team STRING, position INT", []
    write = lake.write_partitions
    monkeypatch.setattr(lake, "write_partitions", lambda spec, df, together=False: (
        writes.append(together), write(spec, df, together)))
    stored = [(race, driver, "Red", driver) for race in (1, 12, None) for driver in (7, None)]
    lake.create_empty(SCORED)
    for rows in (stored, [(1, None, "Blue", 1), (None, 7, "Blue", 2), (13, 7, "Blue", 3), (25, 7, "Blue", 4)]):
        batch = spark.createDataFrame(rows, ddl).repartition("race_id")
        upsert_columns(lake, SCORED, batch, ["race_id", "driver_id"], ["position"], dt.datetime(2021, 3, 21), together=True)
    assert writes == [True, True]
    assert rows_of(lake.read(SCORED), *["race_id", "driver_id", "team", "position"]) == [
        (None, None, "Red", None), (None, 7, "Red", 2), (1, None, "Red", 1), (1, 7, "Red", 7), (12, None, "Red", None),
        (12, 7, "Red", 7), (13, 7, "Blue", 3), (25, 7, "Blue", 4)]


def test_upsert_newest_is_independent_of_arrival_order(spark, tmp_path):
    from paddock.lake import Lakehouse
    spec = lk.TableSpec("live", "kvd", "race_id BIGINT, k BIGINT, v STRING, d STRING",
                        "race_bucket", "race_id", 10)
    batches = [[(1, 1, "old", "2021-03-21")], [(1, 1, "new", "2021-04-18"), (1, 2, "x", "2021-03-28")],
               [(1, 1, "mid", "2021-03-28")]]
    results = []
    for n, order in enumerate(([0, 1, 2], [2, 1, 0], [1, 0, 2])):
        lake = Lakehouse(spark, str(tmp_path / f"lake{n}"))
        for i in order:
            upsert_newest(lake, spec, spark.createDataFrame(batches[i], spec.ddl), ["race_id", "k"], ["d"])
        results.append(rows_of(lake.read(spec)))
    assert results[0] == results[1] == results[2] == [
        (1, 1, "new", "2021-04-18"), (1, 2, "x", "2021-03-28")]


def test_rows_delivered_again_unchanged_leave_stored_files_alone(spark, lake, tmp_path):
    upsert(lake, SPEC, kv(spark, [(1, 1, "a"), (2, 1, None)]), ["race_id", "k"])
    stored = {p.name for p in (tmp_path / "lake").rglob("silver/kv/race_bucket=0/*.parquet")}
    upsert(lake, SPEC, kv(spark, [(1, 1, "a"), (2, 1, None), (3, 1, "c")]), ["race_id", "k"])
    assert stored and stored < {p.name for p in (tmp_path / "lake").rglob("silver/kv/race_bucket=0/*.parquet")}
    assert rows_of(lake.read(SPEC)) == [(1, 1, "a"), (2, 1, None), (3, 1, "c")]


def test_upsert_of_many_keys_leaves_stored_rows_where_they_lie(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "FEW_KEYS", 2)
    plans, stage = [], lake.stage
    monkeypatch.setattr(lake, "stage", lambda df, label: (
        plans.append(df._jdf.queryExecution().executedPlan().toString()), stage(df, label))[1])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        races = [1, 2, 12, 25, 38, None]
        upsert(lake, SPEC, kv(spark, [(race, k, "a") for race in races for k in (1, None)]), ["race_id", "k"])
        upsert(lake, SPEC, kv(spark, [(race, None, "b") for race in races] + [(51, 1, "b")]), ["race_id", "k"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plans and not any("SortMergeJoin" in plan for plan in plans)
    assert rows_of(lake.read(SPEC)) == sorted(
        [(race, k, v) for race in races for k, v in ((None, "b"), (1, "a"))] + [(51, 1, "b")],
        key=lambda row: tuple((x is not None, x) for x in row))


def test_upsert_of_more_keys_in_one_partition_than_are_sent(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "FEW_KEYS", 2)
    upsert(lake, SPEC, kv(spark, [(1, k, "a") for k in range(5)] + [(12, 1, "a")]), ["race_id", "k"])
    upsert(lake, SPEC, kv(spark, [(1, k, "b") for k in range(1, 6)] + [(12, 1, "b")]), ["race_id", "k"])
    assert rows_of(lake.read(SPEC)) == [(1, 0, "a"), *[(1, k, "b") for k in range(1, 6)], (12, 1, "b")]


def test_remade_keys_leave_other_rows_where_they_lie(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FEW_KEYS", 2)
    upsert(lake, SPEC, kv(spark, [(1, 1, "a"), (1, 2, "a"), (12, 1, "a"), (25, 1, "a"), (38, 1, "a")]), ["race_id", "k"])
    untouched = {p.name for p in (tmp_path / "lake").rglob("silver/kv/race_bucket=3/*.parquet")}
    staged, stage = [], lake.stage_observed
    monkeypatch.setattr(lake, "stage_observed", lambda df, *rest: (staged.append(df.count()), stage(df, *rest))[1])
    earlier = kv(spark, [(1, 1, "b"), (1, 2, "b"), (38, 1, "b")])
    tables.remake_keys(lake, SPEC, kv(spark, [(1, 1, None), (12, 1, None), (25, 1, None)]), ["race_id", "k"], [0, 1, 2],
                       lambda keys, parts: earlier.join(keys, ["race_id", "k"], "left_semi"))
    assert rows_of(lake.read(SPEC)) == [(1, 1, "b"), (1, 2, "a"), (38, 1, "a")]
    assert sum(staged) == 1
    assert untouched == {p.name for p in (tmp_path / "lake").rglob("silver/kv/race_bucket=3/*.parquet")}
