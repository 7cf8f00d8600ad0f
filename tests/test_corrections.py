"""Withdrawn and completed deliveries against tables that were built without the detour."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from paddock import feeds as fd
from paddock import lake as lk
from paddock.lake import Lakehouse
from paddock.plans import corrections, history
from paddock.sources.raw import RawTables
from rawdata import D1, D2, D3, circuit, driver, race, result, team, write_raw
from test_history import snapshot


class Without(RawTables):
    """Raw tables as if one delivery had never come."""
    hidden = None

    def table(self, feed):
        return super().table(feed).where(F.col("file_date") != self.hidden)


def differences(one, other):
    return [name for name in other if one[name] != other[name]]


@pytest.fixture
def raw(spark, data_dir):
    """A small copy of the tables with NULLs, repeated rows and conflicting keys."""
    return RawTables(spark, os.path.join(data_dir, "odd"))


@pytest.mark.parametrize("tables, file_date", [("sf0.001", D1), ("odd", D2)])
def test_a_withdrawn_delivery_leaves_no_trace(spark, data_dir, tmp_path, monkeypatch, tables, file_date):
    raw = RawTables(spark, os.path.join(data_dir, tables))
    rest = Without(spark, raw.root)
    rest.hidden = file_date
    expected = Lakehouse(spark, str(tmp_path / "expected"))
    history.catch_up(expected, rest, "feed")
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    history.catch_up(lake, raw, "feed")
    history.withdraw_delivery(lake, "1999-01-01")  # never loaded: nothing happens

    def stopped(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(corrections, "_settle_gold", stopped)
    with pytest.raises(KeyboardInterrupt):
        history.withdraw_delivery(lake, file_date)
    monkeypatch.undo()
    history.withdraw_delivery(lake, file_date)
    assert differences(snapshot(lake), snapshot(expected)) == []
    assert file_date not in {r.file_date for r in history.catch_up(lake, raw, "feed").collect()}
    history.withdraw_delivery(lake, file_date)
    assert differences(snapshot(lake), snapshot(expected)) == []


def test_files_that_come_late_count_as_if_in_time(spark, raw, tmp_path):
    late = (F.col("file_date") == D1) & (F.col("raceId") % 10 == 0)
    root = str(tmp_path / "raw")
    for feed in fd.ALL_FEEDS:
        rows = raw.table(feed)
        in_time = rows.where(~late | late.isNull()) if feed in fd.FACT_FEEDS else rows
        in_time.write.parquet(f"{root}/{feed.name}.parquet")
    split, lake = RawTables(spark, root), Lakehouse(spark, str(tmp_path / "lake"))
    history.catch_up(lake, split, "feed")
    before = snapshot(lake)
    for feed in fd.FACT_FEEDS:
        raw.table(feed).where(late).write.mode("append").parquet(f"{root}/{feed.name}.parquet")
    history.catch_up(lake, split, "feed")
    expected = Lakehouse(spark, str(tmp_path / "expected"))
    history.catch_up(expected, raw, "feed")
    assert differences(snapshot(lake), snapshot(expected)) == [] != differences(before, snapshot(expected))
    assert rows_of(history.applied_deliveries(lake)) == rows_of(history.applied_deliveries(expected))


def test_a_delivery_without_snapshots_falls_back_on_those_before(spark, tmp_path):
    """The last delivery has results only, so it was joined to names of the one taken back."""
    raw = write_raw(
        spark, str(tmp_path / "raw"), circuits=[circuit(1), circuit(1, fd_=D2)],
        races=[race(1, 2020, 1, 1), race(1, 2020, 1, 1, fd_=D2), race(2, 2020, 2, 1), race(2, 2020, 2, 1, fd_=D2)],
        constructors=[team(1, "Old"), team(1, "New", fd_=D2)], drivers=[driver(1, "Ana", "A"), driver(1, "Ana", "B", fd_=D2)],
        results=[result(1, 1, 1, 1, 1, 25.0), result(2, 2, 1, 1, 2, 18.0, fd_=D3)])
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    history.catch_up(lake, raw, "feed")
    names = ("race_id", "driver_name", "team")
    assert rows_of(lake.read(lk.GOLD_RACE_RESULTS), *names) == [(1, "Ana A", "Old"), (2, "Ana B", "New")]
    history.withdraw_delivery(lake, D2)
    assert rows_of(lake.read(lk.GOLD_RACE_RESULTS), *names) == [(1, "Ana A", "Old"), (2, "Ana A", "Old")]
    assert rows_of(lake.read(lk.GOLD_DRIVER_STANDINGS), "driver_name", "total_points") == [("Ana A", 43.0)]


def test_restated_standings_are_recorded_once(spark, tmp_path, clock):
    from paddock.plans import gold, ingest
    dims = {name: [row(fd_) for row in rows for fd_ in (D1, D2)] for name, rows in {
        "circuits": [lambda d: circuit(1, fd_=d)], "races": [lambda d: race(1, 2020, 1, 1, fd_=d), lambda d: race(2, 2020, 2, 1, fd_=d)],
        "constructors": [lambda d: team(1, "Red", fd_=d)],
        "drivers": [lambda d: driver(1, "Ana", "A", fd_=d), lambda d: driver(2, "Bo", "B", fd_=d), lambda d: driver(3, "Cy", "C", fd_=d)]}.items()}
    raw = write_raw(spark, str(tmp_path / "raw"), **dims, results=[
        result(1, 1, 1, 1, 1, 25.0), result(2, 1, 2, 1, 2, 18.0), result(3, 2, 2, 1, 1, 25.0, fd_=D2),
        result(4, 2, 3, 1, 5, 10.0, fd_=D2)])
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    for date in (D1, D2, D2, D1):
        ingest.ingest_batch(lake, raw, "feed", date, clock)
        gold.refresh_gold(lake, date, clock)
    found = gold.restatements(lake).where(F.col("delivery") == D2)
    assert rows_of(found.drop("delivery", "race_year")) == [
        ("Ana A", 25.0, 25.0, 1, 1, 1, 2), ("Bo B", 18.0, 43.0, 0, 1, 2, 1), ("Cy C", None, 10.0, None, 0, None, 3)]
