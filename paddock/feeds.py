"""One declaration per raw feed: schema, file layout, renames, keys and load mode.

Schemas are declared, never inferred. A feed's declaration is everything the
ingestion jobs need to turn one delivery into silver rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    name: str                 # raw feed name, e.g. "pit_stops"
    table: str                # silver table name, e.g. "pitstops"
    raw_ddl: str              # declared columns of one delivery, in file order
    file_format: str          # "csv" or "json"
    file_pattern: str         # file or glob under <raw>/<file_date>/
    header: bool = False      # CSV header line present
    multiline: bool = False   # JSON document spanning lines
    renames: tuple = ()       # (raw name, silver name) pairs
    drops: tuple = ()         # raw columns not kept
    load: str = "overwrite"   # "overwrite" (snapshot) or "upsert" (increment)
    keys: tuple = ()          # silver match key for upserts
    quarantine_keys: tuple = ()  # silver columns whose NULL sets a row aside
    keep_file_date: bool = True
    # Rows of one key that differ within a batch make the batch fail...
    reject_conflicts: bool = False
    # ...unless these silver columns decide: the greatest row stays, NULL being lowest.
    greatest_by: tuple = ()

    @property
    def raw_schema(self) -> T.StructType:
        return T._parse_datatype_string(self.raw_ddl)

    @property
    def raw_schema_with_file_date(self) -> T.StructType:
        return T._parse_datatype_string(self.raw_ddl + ", file_date STRING")

    def silver_name(self, raw_col: str) -> str:
        return dict(self.renames).get(raw_col, raw_col)


CIRCUITS = Feed(
    name="circuits",
    table="circuits",
    raw_ddl=(
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    file_format="csv",
    file_pattern="circuits.csv",
    header=True,
    renames=(("circuitId", "circuit_id"), ("circuitRef", "circuit_ref"), ("lat", "latitude"),
             ("lng", "longitude"), ("alt", "altitude")),
    drops=("url",),
)

RACES = Feed(
    name="races",
    table="races",
    raw_ddl=(
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
        "time STRING, url STRING"
    ),
    file_format="csv",
    file_pattern="races.csv",
    header=True,
    renames=(("raceId", "race_id"), ("year", "race_year"), ("circuitId", "circuit_id")),
    drops=("url", "date", "time"),
)

CONSTRUCTORS = Feed(
    name="constructors",
    table="constructors",
    raw_ddl="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    file_format="json",
    file_pattern="constructors.json",
    renames=(("constructorId", "constructor_id"), ("constructorRef", "constructor_ref")),
    drops=("url",),
)

DRIVERS = Feed(
    name="drivers",
    table="drivers",
    raw_ddl=(
        "driverId BIGINT, driverRef STRING, number INT, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
    ),
    file_format="json",
    file_pattern="drivers.json",
    renames=(("driverId", "driver_id"), ("driverRef", "driver_ref")),
    drops=("url",),
)

RESULTS = Feed(
    name="results",
    table="results",
    raw_ddl=(
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
        "time STRING, milliseconds BIGINT, fastestLap INT, rank INT, fastestLapTime STRING, "
        "fastestLapSpeed FLOAT, statusId STRING"
    ),
    file_format="json",
    file_pattern="results.json",
    renames=(("resultId", "result_id"), ("raceId", "race_id"), ("driverId", "driver_id"),
             ("constructorId", "constructor_id"), ("positionText", "position_text"),
             ("positionOrder", "position_order"), ("fastestLap", "fastest_lap"),
             ("fastestLapTime", "fastest_lap_time"), ("fastestLapSpeed", "fastest_lap_speed")),
    drops=("statusId",),
    load="upsert",
    keys=("result_id", "race_id"),
    quarantine_keys=("result_id", "race_id"),
)

PIT_STOPS = Feed(
    name="pit_stops",
    table="pitstops",
    raw_ddl=(
        "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
        "milliseconds INT"
    ),
    file_format="json",
    file_pattern="pit_stops.json",
    multiline=True,
    renames=(("raceId", "race_id"), ("driverId", "driver_id")),
    load="upsert",
    keys=("race_id", "driver_id", "stop"),
    quarantine_keys=("race_id", "driver_id", "stop"),
    reject_conflicts=True,
)

LAP_TIMES = Feed(
    name="lap_times",
    table="lap_times",
    raw_ddl="raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    file_format="csv",
    file_pattern="lap_times/lap_times_split*.csv",
    renames=(("raceId", "race_id"), ("driverId", "driver_id")),
    load="upsert",
    keys=("race_id", "driver_id", "lap"),
    quarantine_keys=("race_id", "driver_id", "lap"),
    keep_file_date=False,
    greatest_by=("position", "milliseconds", "time"),
)

QUALIFYING = Feed(
    name="qualifying",
    table="qualifying",
    raw_ddl=(
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
    file_format="json",
    file_pattern="qualifying/qualifying_split*.json",
    multiline=True,
    renames=(("qualifyId", "qualify_id"), ("raceId", "race_id"), ("driverId", "driver_id"),
             ("constructorId", "constructor_id")),
    load="upsert",
    keys=("qualify_id",),
    quarantine_keys=("qualify_id",),
    keep_file_date=False,
    reject_conflicts=True,
)

# Load order of one delivery: dimensions first, then facts.
ALL_FEEDS: tuple[Feed, ...] = (
    CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING,
)
FEEDS_BY_NAME = {f.name: f for f in ALL_FEEDS}
FEEDS_BY_TABLE = {f.table: f for f in ALL_FEEDS}
FACT_FEEDS = (RESULTS, QUALIFYING, PIT_STOPS, LAP_TIMES)
