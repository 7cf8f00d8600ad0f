import datetime as dt

from pyspark.sql import functions as F

from paddock.functions import (combine_date_time, full_name, lap_time_ms, position_score,
                               truncate_to_int, win_flag)


def test_combine_date_time_parses_valid_clock_and_nulls_the_rest(spark):
    rows = [(dt.date(2020, 7, 5), "13:10:00"), (dt.date(2020, 7, 5), "\\N"),
            (dt.date(2020, 7, 5), "TBC"), (dt.date(2020, 7, 5), "25:61:00"),
            (dt.date(2020, 7, 5), None), (None, "13:10:00")]
    df = spark.createDataFrame(rows, "d DATE, t STRING")
    got = [r[0] for r in df.select(combine_date_time("d", "t")).collect()]
    assert got == [dt.datetime(2020, 7, 5, 13, 10), None, None, None, None, None]


def test_full_name_is_null_when_a_part_is_null_and_keeps_text_as_is(spark):
    df = spark.createDataFrame(
        [(("Ana ", "Silva"),), (("Ana", None),), (None,), (("élan", "Roux "),)],
        "n STRUCT<forename: STRING, surname: STRING>")
    got = [r[0] for r in df.select(full_name("n")).collect()]
    assert got == ["Ana  Silva", None, None, "élan Roux "]


def test_lap_time_ms_reads_minutes_seconds_millis_only(spark):
    df = spark.createDataFrame([("1:21.016",), ("12:01.500",), ("\\N",), ("",), ("1:2.016",),
                                ("81.016",), (None,)], "q STRING")
    got = [r[0] for r in df.select(lap_time_ms("q")).collect()]
    assert got == [81016, 721500, None, None, None, None, None]


def test_win_flag_and_scores(spark):
    df = spark.createDataFrame([(1, 25.0), (2, 12.5), (None, 0.0), (10, 1.0)], "p INT, pts FLOAT")
    got = df.select(win_flag("p"), position_score("p"), truncate_to_int("pts")).collect()
    assert [tuple(r) for r in got] == [(1, 10, 25), (0, 9, 12), (0, None, 0), (0, 1, 1)]
