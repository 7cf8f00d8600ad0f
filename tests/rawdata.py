"""Builders of small raw feed tables for tests (all values are made up)."""

import datetime as dt

from paddock import feeds as fd
from paddock.sources.raw import RawTables

D1, D2, D3 = "2021-03-21", "2021-03-28", "2021-04-18"


def circuit(cid, name="Ring", loc="Town", fd_=D1):
    return (cid, f"ref{cid}", name, loc, "Land", 1.0, 2.0, 10, "u", fd_)


def race(rid, year, rnd, cid, name="GP", date=dt.date(2020, 7, 5), time="13:10:00", fd_=D1):
    return (rid, year, rnd, cid, name, date, time, "u", fd_)


def team(tid, name, nat="X", fd_=D1):
    return (tid, f"t{tid}", name, nat, "u", fd_)


def driver(did, fore, sur, number=None, nat="Y", fd_=D1):
    return (did, f"d{did}", number, "ABC", (fore, sur), dt.date(1990, 1, 1), nat, "u", fd_)


def result(res_id, race_id, driver_id, team_id, position, points, grid=1, order=None,
           laps=50, fd_=D1, text=None):
    order = order if order is not None else (position or 20)
    text = text if text is not None else (str(position) if position else "R")
    return (res_id, race_id, driver_id, team_id, 1, grid, position, text, order, points, laps,
            "1:30:00.000", 5400000, 10, 1, "1:20.000", 200.0, "1", fd_)


def lap(race_id, driver_id, lap_no, position, ms, fd_=D1):
    return (race_id, driver_id, lap_no, position, "1:20.000", ms, fd_)


def stop(race_id, driver_id, stop_no, lap_no, ms, fd_=D1):
    return (race_id, driver_id, str(stop_no), lap_no, "14:00:00", "22.5", ms, fd_)


def quali(qid, race_id, driver_id, team_id, position, q1="1:20.000", q2="\\N", q3="\\N", fd_=D1):
    return (qid, race_id, driver_id, team_id, 1, position, q1, q2, q3, fd_)


def write_raw(spark, root, **tables):
    """Write the given feeds (name -> rows) as raw tables under ``root``; others empty."""
    for feed in fd.ALL_FEEDS:
        rows = tables.get(feed.name, [])
        spark.createDataFrame(rows, feed.raw_schema_with_file_date) \
            .coalesce(1).write.mode("overwrite").parquet(f"{root}/{feed.name}.parquet")
    return RawTables(spark, root)
