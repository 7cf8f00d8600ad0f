"""Spark queries against their answer SQL, run by DuckDB over the same raw tables."""

import math
import os

import duckdb
import pytest

from paddock import runs

FEEDS = ("circuits", "races", "constructors", "drivers", "results", "qualifying",
         "pit_stops", "lap_times")

CASES = [name[:-4].lower() for name in dir(runs)
         if name.endswith("_SQL") and name.isupper()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw_dir(request, data_dir):
    """The shared tables, and the small copy with NULLs, repeated rows and keys."""
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(raw_dir):
    con = duckdb.connect()
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{raw_dir}/{feed}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_answer_sql(spark, duck, raw_dir, name):
    df = getattr(runs, name)(spark, raw_dir)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    rel = duck.execute(getattr(runs, name.upper() + "_SQL"))
    cols = [d[0] for d in rel.description]
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert cols == df.columns
    assert len(got) == len(want)
    assert got == want
