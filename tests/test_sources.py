"""Raw readers for dated delivery files (CSV and JSON) and catalog registration.

All file contents here are made up for the tests.
"""

import datetime as dt
import gzip
import json

import pytest

from conftest import rows_of
from paddock import feeds as fd
from paddock import lake as lk
from paddock.plans import ingest, quality
from paddock.sources.raw import MissingDelivery, RawFiles

DAY = "2021-03-21"


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def make_delivery(root):
    d = root / DAY
    write(d / "circuits.csv",
          "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
          "1,monza,Monza,Monza,Italy,45.6,9.28,\\N,http://x\n"
          "2,spa,\\N,Spa,Belgium,50.4,5.97,401,http://y\n")
    write(d / "races.csv",
          "raceId,year,round,circuitId,name,date,time,url\n"
          "10,2020,1,1,Italian GP,2020-09-06,13:10:00,http://r\n"
          "11,2020,2,2,Belgian GP,2020-08-30,\\N,http://s\n")
    write(d / "constructors.json",
          '{"constructorId":5,"constructorRef":"red","name":"Red","nationality":"X","url":"u"}\n')
    write(d / "drivers.json",
          '{"driverId":7,"driverRef":"ana","number":3,"code":"ANA",'
          '"name":{"forename":"Ana","surname":"Silva"},"dob":"1990-01-01","nationality":"Y","url":"u"}\n')
    write(d / "results.json",
          '{"resultId":1,"raceId":10,"driverId":7,"constructorId":5,"number":3,"grid":1,'
          '"position":1,"positionText":"1","positionOrder":1,"points":25,"laps":53,'
          '"time":"1:20:00.000","milliseconds":4800000,"fastestLap":40,"rank":1,'
          '"fastestLapTime":"1:21.000","fastestLapSpeed":"2.5","statusId":1}\n')
    write(d / "pit_stops.json", json.dumps([
        {"raceId": 10, "driverId": 7, "stop": 1, "lap": 20, "time": "14:00:00",
         "duration": "22.5", "milliseconds": 22500}], indent=2))
    write(d / "lap_times" / "lap_times_split_1.csv", "10,7,1,1,1:30.000,90000\n10,7,2,1,1:29.000,89000\n")
    write(d / "lap_times" / "lap_times_split_2.csv", "10,7,3,1,1:28.000,88000\n10,7,4,1,1:28.500,88500\n")
    write(d / "lap_times" / "notes.csv", "99,99,99,99,x,1\n")
    write(d / "qualifying" / "qualifying_split_1.json", json.dumps([
        {"qualifyId": 3, "raceId": 10, "driverId": 7, "constructorId": 5, "number": 3,
         "position": 1, "q1": "1:20.000", "q2": "\\N", "q3": ""}], indent=2))
    return RawFiles


def test_csv_and_json_readers_follow_declared_types(spark, tmp_path):
    make_delivery(tmp_path)
    files = RawFiles(spark, str(tmp_path))
    circuits = rows_of(files.batch(fd.CIRCUITS, DAY), "circuitId", "name", "alt", "file_date")
    assert circuits == [(1, "Monza", None, DAY), (2, "\\N", 401, DAY)]
    results = files.batch(fd.RESULTS, DAY).first()
    assert results["fastestLapSpeed"] is None  # a quoted number in a FLOAT column
    assert results["statusId"] == "1"          # an unquoted number in a STRING column
    assert files.batch(fd.LAP_TIMES, DAY).count() == 4  # two parts, file outside the glob ignored
    assert files.batch(fd.PIT_STOPS, DAY).first()["stop"] == "1"
    assert files.batch(fd.DRIVERS, DAY).first()["name"]["surname"] == "Silva"


#: Made-up values that text formats easily lose.
ODD_TEXTS = [None, "", "\\N", "  outer ", 'A "quoted" name', '"', "two\nlines\r\nor three", "a,b", "back\\slash\\", "Müller"]


def test_damaged_text_is_listed_and_the_rest_loads(spark, lake, tmp_path, clock):
    make_delivery(tmp_path / "raw")
    day = tmp_path / "raw" / DAY
    cut = '{"resultId":2,"raceId":10'
    with (day / "results.json").open("a") as out:
        out.write(cut + "\n\n")
    unfit = '10,7,5,1,"a ""b""\nc",9x'
    write(day / "lap_times" / "lap_times_split_3.csv", f"{unfit}\n10,7,6\n10,7,7,1,t,5,6\n10,7,8,x,t,y\n")
    write(day / "races.csv", "raceId,year,round,circuitId,name,date,time,url\n12,2020,3,1,GP,2021-02-30,13:10:00,u\n")
    write(day / "pit_stops.json", '[{"raceId":10,"driverId":7,"stop":1,"lap":"two"},\n {"raceId":10,"driverId":8,"stop":1}]')
    write(day / "qualifying" / "qualifying_split_2.json", '[{"qualifyId":4},\n {"qualifyId":')
    files = RawFiles(spark, str(tmp_path / "raw"))
    assert files.batch(fd.LAP_TIMES, DAY).count() == 6 and files.table(fd.RESULTS).count() == 1
    assert {r.status for r in ingest.ingest_batch(lake, files, "feed", DAY, clock).collect()} == {"ok"}
    assert rows_of(ingest.damaged_lines(lake), "table_name", "column_name", "bad_value", "line") == [
        ("lap_times", None, None, "10,7,6"), ("lap_times", None, None, "10,7,7,1,t,5,6"),
        ("lap_times", "milliseconds", "9x", unfit), ("lap_times", "milliseconds", "y", "10,7,8,x,t,y"),
        ("lap_times", "position", "x", "10,7,8,x,t,y"),
        ("pit_stops", "lap", "two", '{"raceId":10,"driverId":7,"stop":1,"lap":"two"}'),
        ("qualifying", None, None, '[{"qualifyId":4},\n {"qualifyId":'),
        ("races", "date", "2021-02-30", "12,2020,3,1,GP,2021-02-30,13:10:00,u"),
        ("results", None, None, cut), ("results", "fastestLapSpeed", "2.5", (day / "results.json").read_text().split("\n")[0])]
    assert rows_of(lake.read(lk.SILVER_LAP_TIMES).where("lap > 4"), "lap", "position", "time", "milliseconds") == [
        (5, 1, 'a "b"\nc', None), (8, None, "t", None)]
    assert lake.read(lk.SILVER_PITSTOPS).count() == 2 and lake.read(lk.SILVER_QUALIFYING).count() == 1
    assert rows_of(lake.read(lk.SILVER_RACES), "race_id", "race_timestamp") == [(12, None)]
    reasons = quality.quarantine_report(lake).where("reason IN ('unreadable line', 'unfit value')")
    assert rows_of(reasons, "table_name", "reason", "rows") == [
        ("lap_times", "unfit value", 3), ("lap_times", "unreadable line", 2), ("pitstops", "unfit value", 1),
        ("qualifying", "unreadable line", 1), ("races", "unfit value", 1), ("results", "unfit value", 1),
        ("results", "unreadable line", 1)]


def test_missing_delivery_is_an_error(spark, tmp_path):
    make_delivery(tmp_path)
    with pytest.raises(MissingDelivery):
        RawFiles(spark, str(tmp_path)).batch(fd.CIRCUITS, "2021-03-28").count()


def test_file_delivery_loads_into_silver(spark, lake, tmp_path, clock):
    make_delivery(tmp_path / "raw")
    files = RawFiles(spark, str(tmp_path / "raw"))
    assert [r[0] for r in files.deliveries().collect()] == [DAY]
    report = {r["table_name"]: r["status"] for r in ingest.ingest_batch(lake, files, "feed", DAY, clock).collect()}
    assert set(report.values()) == {"ok"}
    assert rows_of(lake.read(lk.SILVER_RACES), "race_id", "race_year") == [(10, 2020), (11, 2020)]
    assert lake.read(lk.SILVER_LAP_TIMES).count() == 4
    assert rows_of(lake.read(lk.SILVER_QUALIFYING), "q2", "q3") == [("\\N", "")]


def test_a_missing_file_fails_its_feed_only(spark, lake, tmp_path, clock):
    make_delivery(tmp_path / "raw")
    files = RawFiles(spark, str(tmp_path / "raw"))
    (tmp_path / "raw" / DAY / "pit_stops.json").rename(tmp_path / "elsewhere.json")
    report = {r["table_name"]: r["status"] for r in ingest.ingest_batch(lake, files, "feed", DAY, clock).collect()}
    assert report.pop("pitstops") == "failed" and set(report.values()) == {"ok"}
