"""Raw to silver: snapshot overwrites, fact upserts, quarantine and batch rules."""

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from paddock import feeds as fd
from paddock import lake as lk
from paddock.operators.batches import BatchRejected
from paddock.plans import ingest
from paddock.sources.raw import MissingDelivery
from rawdata import D1, D2, D3, circuit, driver, lap, quali, race, result, stop, team, write_raw


def test_snapshot_replaces_table_and_collapses_repeats(spark, lake, tmp_path, clock):
    raw = write_raw(spark, str(tmp_path / "raw"), circuits=[
        circuit(1, fd_=D1), circuit(2, fd_=D1),
        circuit(1, name="Ring ", fd_=D2), circuit(1, name="Ring ", fd_=D2),
        circuit(1, name="Other", fd_=D2)])
    ingest.ingest_circuits(lake, raw, "feed", D1, clock)
    load = ingest.ingest_circuits(lake, raw, "feed", D2, clock)
    got = rows_of(lake.read(lk.SILVER_CIRCUITS), "circuit_id", "name", "file_date", "source")
    assert got == [(1, "Other", D2, "feed"), (1, "Ring ", D2, "feed")]
    assert (load.rows_read, load.rows_stored) == (3, 2)
    assert lake.read(lk.SILVER_CIRCUITS).columns == lk.SILVER_CIRCUITS.columns


def test_missing_delivery_fails_without_writing(spark, lake, tmp_path, clock):
    raw = write_raw(spark, str(tmp_path / "raw"), circuits=[circuit(1)])
    ingest.ingest_circuits(lake, raw, "feed", D1, clock)
    with pytest.raises(MissingDelivery):
        ingest.ingest_circuits(lake, raw, "feed", D2, clock)
    assert lake.read(lk.SILVER_CIRCUITS).count() == 1


def test_races_keep_bad_clocks_as_null_and_partition_by_season(spark, lake, tmp_path, clock):
    raw = write_raw(spark, str(tmp_path / "raw"), races=[
        race(1, 2020, 1, 1, time="\\N"), race(2, 2020, 2, 1, time="25:61:00"),
        race(3, 2021, 1, 1, time="14:00:00"), race(3, 2021, 1, 1, time="14:00:00")])
    ingest.ingest_races(lake, raw, "feed", D1, clock)
    df = lake.read(lk.SILVER_RACES)
    assert df.columns == lk.SILVER_RACES.columns
    got = rows_of(df, "race_id", "race_year", "race_timestamp")
    assert [(r[0], r[1], r[2] is None) for r in got] == [(1, 2020, True), (2, 2020, True), (3, 2021, False)]
    assert any(p.name == "race_year=2021" for p in (lake_root(lake)).rglob("race_year=*"))


def lake_root(lake):
    import pathlib
    return pathlib.Path(lake.path(lk.SILVER_RACES))


def test_drivers_name_flattened(spark, lake, tmp_path, clock):
    raw = write_raw(spark, str(tmp_path / "raw"), drivers=[
        driver(1, "Ana", "Silva"), driver(2, "Bo", None)])
    ingest.ingest_drivers(lake, raw, "feed", D1, clock)
    assert rows_of(lake.read(lk.SILVER_DRIVERS), "driver_id", "name") == [(1, "Ana Silva"), (2, None)]


def test_results_quarantine_dedupe_and_later_delivery_wins(spark, lake, tmp_path, clock):
    raw = write_raw(spark, str(tmp_path / "raw"), results=[
        result(9, 100, 1, 10, 1, 25.0, fd_=D1),
        result(7, 100, 1, 10, 2, 18.0, fd_=D1),   # same race and driver: lowest id 7 wins
        result(7, 100, 1, 10, 2, 18.0, fd_=D1),   # exact repeat
        result(8, None, 2, 10, 3, 15.0, fd_=D1),  # NULL race id: set aside
        result(7, 100, 1, 10, None, 0.0, fd_=D2, text="D"),  # correction
    ])
    load1 = ingest.ingest_results(lake, raw, "feed", D1, clock)
    assert rows_of(lake.read(lk.SILVER_RESULTS), "result_id", "race_id", "position") == [(7, 100, 2)]
    assert load1.rows_read == 4
    assert rows_of(load1.report) == [(100, 0, 1)]
    load2 = ingest.ingest_results(lake, raw, "feed", D2, clock)
    assert rows_of(lake.read(lk.SILVER_RESULTS), "result_id", "position_text", "file_date") == [(7, "D", D2)]
    assert rows_of(load2.report) == [(100, 1, 0)]
    assert lake.read_meta("quarantine/results", lake.read(lk.SILVER_RESULTS).schema
                          .add("delivery", "string")).count() == 1


def test_conflicting_pit_stop_rows_fail_the_batch(spark, lake, tmp_path, clock):
    raw = write_raw(spark, str(tmp_path / "raw"), pit_stops=[
        stop(1, 1, 1, 10, 22000, fd_=D1), stop(1, 1, 1, 11, 22000, fd_=D1),
        stop(1, 2, 1, 10, 22000, fd_=D2), stop(1, 2, 1, 10, 22000, fd_=D2)])
    with pytest.raises(BatchRejected):
        ingest.ingest_pit_stops(lake, raw, "feed", D1, clock)
    assert not lake.exists(lk.SILVER_PITSTOPS)
    ingest.ingest_pit_stops(lake, raw, "feed", D2, clock)
    assert rows_of(lake.read(lk.SILVER_PITSTOPS), "race_id", "driver_id", "stop") == [(1, 2, "1")]


def test_lap_times_have_no_file_date_and_replays_keep_one_row(spark, lake, tmp_path, clock):
    raw = write_raw(spark, str(tmp_path / "raw"), lap_times=[
        lap(1, 1, 1, 1, 80000, D1), lap(1, 1, 2, 1, 79000, D1), lap(1, 1, 2, 2, 79500, D2),
        lap(1, None, 3, 1, 1, D2)])
    ingest.ingest_lap_times(lake, raw, "feed", D1, clock)
    ingest.ingest_lap_times(lake, raw, "feed", D2, clock)
    ingest.ingest_lap_times(lake, raw, "feed", D2, clock)
    df = lake.read(lk.SILVER_LAP_TIMES)
    assert "file_date" not in df.columns
    assert rows_of(df, "lap", "position", "milliseconds") == [(1, 1, 80000), (2, 2, 79500)]


def test_qualifying_row_moving_race_leaves_no_copy(spark, lake, tmp_path, clock):
    raw = write_raw(spark, str(tmp_path / "raw"), qualifying=[
        quali(5, 100, 1, 10, 1, fd_=D1), quali(5, 5000, 1, 10, 1, fd_=D2)])
    ingest.ingest_qualifying(lake, raw, "feed", D1, clock)
    ingest.ingest_qualifying(lake, raw, "feed", D2, clock)
    assert rows_of(lake.read(lk.SILVER_QUALIFYING), "qualify_id", "race_id") == [(5, 5000)]


def test_batch_reports_every_feed_and_continues_past_failures(spark, lake, tmp_path, clock):
    raw = write_raw(spark, str(tmp_path / "raw"),
                    circuits=[circuit(1)], races=[race(1, 2020, 1, 1)],
                    constructors=[team(10, "Red")], drivers=[driver(1, "A", "B")],
                    results=[result(1, 1, 1, 10, 1, 25.0)],
                    pit_stops=[stop(1, 1, 1, 10, 1), stop(1, 1, 1, 12, 1)],
                    lap_times=[lap(1, 1, 1, 1, 80000)], qualifying=[quali(1, 1, 1, 10, 1)])
    report = ingest.ingest_batch(lake, raw, "feed", D1, clock)
    got = {r["table_name"]: (r["status"], r["rows_read"], r["rows_stored"]) for r in report.collect()}
    assert got == {"circuits": ("ok", 1, 1), "races": ("ok", 1, 1), "constructors": ("ok", 1, 1),
                   "drivers": ("ok", 1, 1), "results": ("ok", 1, 1), "pitstops": ("failed", 2, 0),
                   "lap_times": ("ok", 1, 1), "qualifying": ("ok", 1, 1)}


def test_quarantine_report_lists_set_aside_rows_and_rejected_batches(spark, lake, tmp_path, clock):
    from paddock.plans.quality import quarantine_report
    raw = write_raw(spark, str(tmp_path / "raw"),
                    circuits=[circuit(1)], races=[race(1, 2020, 1, 1)],
                    constructors=[team(10, "Red")], drivers=[driver(1, "A", "B")],
                    results=[result(1, 1, 1, 10, 1, 25.0), result(2, None, 1, 10, 2, 18.0),
                             result(3, None, 1, 10, 3, 15.0)],
                    pit_stops=[stop(1, 1, 1, 10, 1), stop(1, 1, 1, 12, 1)])
    ingest.ingest_batch(lake, raw, "feed", D1, clock)
    got = rows_of(quarantine_report(lake))
    assert got == [("pitstops", D1, "rejected batch", 2), ("results", D1, "null key", 2)]


def test_a_result_that_loses_its_key_to_another_driver_is_set_aside(spark, lake, tmp_path, clock):
    from paddock.plans.quality import quarantine_report
    raw = write_raw(spark, str(tmp_path / "raw"), results=[
        result(7, 100, 1, 10, 1, 25.0), result(7, 100, 2, 10, 2, 18.0), result(8, None, 3, 10, 3, 15.0)])
    ingest.ingest_results(lake, raw, "feed", D1, clock)
    assert rows_of(lake.read(lk.SILVER_RESULTS), "result_id", "driver_id") == [(7, 1)]
    assert rows_of(quarantine_report(lake)) == [("results", D1, "colliding key", 1), ("results", D1, "null key", 1)]


def test_a_replay_keeps_the_first_change_report(spark, lake, tmp_path, clock):
    raw = write_raw(spark, str(tmp_path / "raw"), results=[result(7, 100, 1, 10, 1, 25.0)])
    for _ in range(2):
        ingest.ingest_results(lake, raw, "feed", D1, clock)
    schema = spark.createDataFrame([], ingest.CHANGE_REPORT_DDL + ", delivery STRING").schema
    assert rows_of(lake.read_meta("change_reports", schema)) == [(100, 0, 1, D1)]


def test_drivers_with_differing_rows_in_a_delivery_have_no_history(spark, tmp_path):
    from paddock.plans.quality import driver_history
    one, two = driver(1, "Ana", "Silva"), driver(2, "Bo", "Ek")
    other_page = (*two[:-2], "another page", two[-1])
    rows = spark.createDataFrame([one, one, two, other_page], fd.DRIVERS.raw_schema_with_file_date)
    assert rows_of(driver_history(rows), "driver_id", "valid_from") == [(1, D1)]
