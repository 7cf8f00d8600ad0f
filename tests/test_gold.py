"""Gold jobs over small made-up deliveries."""

from pyspark.sql import functions as F

from conftest import rows_of
from paddock import lake as lk
from paddock.plans import gold, ingest
from rawdata import D1, D2, circuit, driver, race, result, team, write_raw


def load(spark, tmp_path, lake, clock, dates, **tables):
    raw = write_raw(spark, str(tmp_path / "raw"), **tables)
    for d in dates:
        ingest.ingest_batch(lake, raw, "feed", d, clock)
        gold.refresh_gold(lake, d, clock)
    return raw


DIMS = dict(
    circuits=[circuit(1, loc="Monza")],
    races=[race(1, 2020, 1, 1, name="A"), race(2, 2020, 2, 1, name="B"), race(3, 2020, 3, 99, name="C"),
           race(4, 2019, 1, 1, name="Old")],
    constructors=[team(10, "Red"), team(11, "Blue")],
    drivers=[driver(1, "Ana", "Silva"), driver(2, "Bo", "Lind"), driver(3, "Cy", "Moss"),
             driver(4, "Di", "Ross")],
)


def test_scoring_and_unknown_circuit(spark, lake, tmp_path, clock):
    results = [result(1, 1, 1, 10, 1, 25.0), result(2, 1, 2, 11, 10, 1.0),
               result(3, 1, 3, 11, 11, 0.0), result(4, 1, 4, 10, None, 0.0),
               result(5, 3, 1, 10, 1, 12.5)]
    load(spark, tmp_path, lake, clock, [D1], results=results, **DIMS)
    scored = rows_of(lake.read(lk.GOLD_CALCULATED_RACE_RESULTS),
                     "race_id", "driver_id", "points", "calculated_points", "team", "race_name")
    assert scored == [(1, 1, 25, 10, "Red", "A"), (1, 2, 1, 1, "Blue", "A"), (3, 1, 12, 10, "Red", "C")]
    rr = rows_of(lake.read(lk.GOLD_RACE_RESULTS), "race_id", "driver_name", "points", "circuit_location")
    # Race 3 points to an unknown circuit: kept in the scored table, not in race results.
    assert {r[0] for r in rr} == {1}
    assert ("Ana Silva" in {r[1] for r in rr})


def test_standings_rank_ties_and_team_change(spark, lake, tmp_path, clock):
    # Points and wins per driver in 2020: (50, 2), (50, 1), (50, 1), (10, 0).
    results = [
        result(1, 1, 1, 10, 1, 25.0), result(2, 2, 1, 11, 1, 25.0),
        result(3, 1, 2, 10, 2, 25.0), result(4, 2, 2, 10, 1, 25.0),
        result(5, 1, 3, 11, 3, 35.0), result(6, 2, 3, 11, 1, 15.0),
        result(7, 1, 4, 11, 4, 10.0)]
    load(spark, tmp_path, lake, clock, [D1], results=results, **DIMS)
    ds = rows_of(lake.read(lk.GOLD_DRIVER_STANDINGS), "driver_name", "total_points", "wins", "rank")
    assert ds == [("Ana Silva", 50.0, 2, 1), ("Bo Lind", 50.0, 1, 2), ("Cy Moss", 50.0, 1, 2),
                  ("Di Ross", 10.0, 0, 4)]
    cs = rows_of(lake.read(lk.GOLD_CONSTRUCTOR_STANDINGS), "team", "total_points", "wins", "rank")
    # Ana drove for Red then Blue: one driver row, points split between teams.
    assert cs == [("Blue", 85.0, 2, 1), ("Red", 75.0, 2, 2)]


def test_correction_recomputes_the_whole_season_only(spark, lake, tmp_path, clock):
    results = [result(1, 1, 1, 10, 1, 25.0, fd_=D1), result(2, 2, 2, 10, 1, 25.0, fd_=D1),
               result(3, 4, 3, 11, 1, 25.0, fd_=D1),
               result(1, 1, 1, 10, None, 0.0, fd_=D2, text="D")]
    dims = {k: v + [r[:-1] + (D2,) for r in v] for k, v in DIMS.items()}
    load(spark, tmp_path, lake, clock, [D1, D2], results=results, **dims)
    ds = rows_of(lake.read(lk.GOLD_DRIVER_STANDINGS), "race_year", "driver_name", "total_points", "rank")
    assert ds == [(2019, "Cy Moss", 25.0, 1), (2020, "Ana Silva", 0.0, 2), (2020, "Bo Lind", 25.0, 1)]
    # A disqualified result keeps its earlier scored row, updated only in outcome columns.
    scored = lake.read(lk.GOLD_CALCULATED_RACE_RESULTS).where("race_id = 1 and driver_id = 1")
    assert scored.count() == 1


def test_standings_read_only_the_partitions_of_their_seasons(spark, lake, tmp_path, clock, capsys):
    far = 5 * lk.RACE_BUCKET_WIDTH
    load(spark, tmp_path, lake, clock, [D1], **{**DIMS, "races": [race(1, 2019, 1, 1), race(far, 2020, 1, 1)]},
         results=[result(1, 1, 1, 10, 1, 25.0), result(2, far, 2, 10, 1, 20.0)])
    rows = gold._season_rows(lake, [2020])
    rows.explain("formatted")
    pruned = capsys.readouterr().out.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "race_bucket" in pruned and "= 5)" in pruned
    assert rows_of(rows, "race_id") == [(far,)]


def test_repair_brings_gold_up_to_date_and_reports_it(spark, lake, tmp_path, clock):
    from paddock.plans.repair import repair_gold
    dims = {k: v + [r[:-1] + (D2,) for r in v] for k, v in DIMS.items()}
    dims["drivers"] = [*DIMS["drivers"], driver(1, "Ana", "Silva", number=7, fd_=D2), driver(2, "Bo", "Berg", fd_=D2)]
    results = [result(1, 1, 1, 10, 1, 25.0), result(2, 1, 2, 11, 10, 1.0), result(3, 1, 3, 11, 3, 15.0),
               result(2, 1, 2, 11, 12, 0.0, fd_=D2)]
    load(spark, tmp_path, lake, clock, [D1, D2], results=results, **dims)
    names = ("race_id", "driver_name", "change", "changed_columns")
    # Bo was published under two names; Cy left the last snapshot.
    assert rows_of(repair_gold(lake, clock), *names) == [
        (1, "Ana Silva", "changed", "driver_number"), (1, "Bo Lind", "removed", None), (1, "Cy Moss", "removed", None)]
    assert rows_of(lake.read(lk.GOLD_DRIVER_STANDINGS), "driver_name", "total_points") == [
        ("Ana Silva", 25.0), ("Bo Berg", 0.0)]
    assert rows_of(lake.read(lk.GOLD_CALCULATED_RACE_RESULTS), "driver_id", "position") == [(1, 1)]
    assert repair_gold(lake, clock).count() == 0
