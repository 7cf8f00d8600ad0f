"""The lakehouse: silver and gold tables stored as Parquet folders under one root.

Every table has a declared schema (reads never infer types) and a partition
column. Fact tables are partitioned by a coarse range of their race id (or
qualifying id) rather than by the id itself: a partition per race would create
hundreds of thousands of tiny folders, while a range of ids keeps files large
and still lets an incremental batch, whose races are recent and adjacent,
touch only one or two partitions. The range is a function of the match key,
so an upsert never has to look for a key outside the partitions its batch
touches.

Beside the tables, each delivery's cleaned rows are kept as they came. A stored
table can be made again from them, in whole or for a few partitions, when a
delivery is taken back or completed later.

The root holds generations (``gen-0001``...). ``reset`` starts a new, empty
generation and repoints ``CURRENT`` at it; earlier generations are kept as
they are, so a reset never deletes data.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.config import (create_marker, file_states, folder_names, path_exists, read_text, remove_marker,
                            write_text)

# Race ids per storage partition of the fact tables.
RACE_BUCKET_WIDTH = 1024
# Qualifying ids per storage partition of silver qualifying.
QUALIFY_BUCKET_WIDTH = 1 << 16
# Tables are written several times on their way to gold, so they are packed tightly.
PACKED = {"compression": "zstd"}


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    ddl: str                          # stored columns, in their public order
    partition_col: str | None = None  # folder partition column
    bucket_of: str | None = None      # partition derived from this column's range
    bucket_width: int = 0

    @property
    def schema(self) -> T.StructType:
        return T._parse_datatype_string(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def partition_expr(self) -> Column | None:
        if self.partition_col is None:
            return None
        if self.bucket_of is None:
            return F.col(self.partition_col)
        return F.floor(F.col(self.bucket_of) / F.lit(self.bucket_width)).cast("bigint")

    @property
    def storage_schema(self) -> T.StructType:
        schema = self.schema
        if self.bucket_of is not None:
            schema = schema.add(self.partition_col, T.LongType())
        return schema


def _race_bucketed(layer: str, name: str, ddl: str) -> TableSpec:
    return TableSpec(layer, name, ddl, "race_bucket", "race_id", RACE_BUCKET_WIDTH)


SILVER_CIRCUITS = TableSpec(
    "silver", "circuits",
    "circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, country STRING, "
    "latitude DOUBLE, longitude DOUBLE, altitude INT, source STRING, file_date STRING, "
    "ingestion_date TIMESTAMP")
SILVER_RACES = TableSpec(
    "silver", "races",
    "race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, name STRING, source STRING, "
    "file_date STRING, race_timestamp TIMESTAMP, ingestion_date TIMESTAMP",
    partition_col="race_year")
SILVER_CONSTRUCTORS = TableSpec(
    "silver", "constructors",
    "constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING, "
    "source STRING, file_date STRING, ingestion_date TIMESTAMP")
SILVER_DRIVERS = TableSpec(
    "silver", "drivers",
    "driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, dob DATE, "
    "nationality STRING, source STRING, file_date STRING, ingestion_date TIMESTAMP")
SILVER_RESULTS = _race_bucketed(
    "silver", "results",
    "result_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, grid INT, "
    "position INT, position_text STRING, position_order INT, points FLOAT, laps INT, "
    "time STRING, milliseconds BIGINT, fastest_lap INT, rank INT, fastest_lap_time STRING, "
    "fastest_lap_speed FLOAT, source STRING, file_date STRING, ingestion_date TIMESTAMP, "
    "race_id BIGINT")
SILVER_PITSTOPS = _race_bucketed(
    "silver", "pitstops",
    "race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
    "milliseconds INT, source STRING, file_date STRING, ingestion_date TIMESTAMP")
SILVER_LAP_TIMES = _race_bucketed(
    "silver", "lap_times",
    "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, milliseconds INT, "
    "source STRING, ingestion_date TIMESTAMP")
SILVER_QUALIFYING = TableSpec(
    "silver", "qualifying",
    "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, "
    "position INT, q1 STRING, q2 STRING, q3 STRING, source STRING, ingestion_date TIMESTAMP",
    partition_col="qualify_bucket", bucket_of="qualify_id", bucket_width=QUALIFY_BUCKET_WIDTH)

GOLD_RACE_RESULTS = _race_bucketed(
    "gold", "race_results",
    "race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, "
    "circuit_location STRING, driver_name STRING, driver_number INT, driver_nationality STRING, "
    "team STRING, grid INT, fastest_lap INT, race_time STRING, points FLOAT, position INT, "
    "file_date STRING, created_date TIMESTAMP")
GOLD_DRIVER_STANDINGS = TableSpec(
    "gold", "driver_standings",
    "race_year INT, driver_name STRING, driver_nationality STRING, total_points DOUBLE, "
    "wins BIGINT, rank INT",
    partition_col="race_year")
GOLD_CONSTRUCTOR_STANDINGS = TableSpec(
    "gold", "constructor_standings",
    "race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT",
    partition_col="race_year")
GOLD_CALCULATED_RACE_RESULTS = _race_bucketed(
    "gold", "calculated_race_results",
    "race_year INT, team STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
    "race_name STRING, position INT, points INT, calculated_points INT, "
    "created_date TIMESTAMP, updated_date TIMESTAMP")

SILVER_TABLES = {t.name: t for t in (
    SILVER_CIRCUITS, SILVER_RACES, SILVER_CONSTRUCTORS, SILVER_DRIVERS, SILVER_RESULTS,
    SILVER_PITSTOPS, SILVER_LAP_TIMES, SILVER_QUALIFYING)}
GOLD_TABLES = {t.name: t for t in (
    GOLD_RACE_RESULTS, GOLD_DRIVER_STANDINGS, GOLD_CONSTRUCTOR_STANDINGS,
    GOLD_CALCULATED_RACE_RESULTS)}


class Lakehouse:
    """Paths, reads and writes of the stored layers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: list[str] = []
        self._generation: str | None = None

    # -- generations -------------------------------------------------
    @property
    def generation(self) -> str:
        if self._generation is None:
            current = read_text(self.spark, f"{self.root}/CURRENT")
            if current is None:
                current = "gen-0001"
                write_text(self.spark, f"{self.root}/CURRENT", current)
            self._generation = current.strip()
        return self._generation

    def reset(self) -> str:
        """Start a new, empty generation of every layer; returns its name."""
        number = int(self.generation.split("-")[1]) + 1
        name = f"gen-{number:04d}"
        write_text(self.spark, f"{self.root}/CURRENT", name)
        self._generation = name
        return name

    def layer_path(self, layer: str) -> str:
        return f"{self.root}/{self.generation}/{layer}"

    def path(self, spec: TableSpec) -> str:
        return f"{self.layer_path(spec.layer)}/{spec.name}"

    def meta_path(self, name: str) -> str:
        return f"{self.layer_path('meta')}/{name}"

    # -- reads -------------------------------------------------------
    def exists(self, spec: TableSpec) -> bool:
        return path_exists(self.spark, self.path(spec))

    def read(self, spec: TableSpec, with_partition: bool = False) -> DataFrame:
        """The stored table with its declared types and column order."""
        if not self.exists(spec):
            df = self.spark.createDataFrame([], spec.storage_schema)
        else:
            df = self.spark.read.schema(spec.storage_schema).parquet(self.path(spec))
        cols = spec.columns
        if with_partition and spec.bucket_of is not None:
            cols = cols + [spec.partition_col]
        return df.select(*cols)

    def read_partitions(self, spec: TableSpec, values: list) -> DataFrame:
        """Only the listed partitions (pruned at the folder level)."""
        df = self.read(spec, with_partition=True)
        col = F.col(spec.partition_col)
        non_null = [v for v in values if v is not None]
        cond = col.isin(non_null) if non_null else F.lit(False)
        if len(non_null) != len(values):
            cond = cond | col.isNull()
        return df.where(cond)

    def read_meta(self, name: str, schema: T.StructType) -> DataFrame:
        path = self.meta_path(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    # -- writes ------------------------------------------------------
    def _prepared(self, spec: TableSpec, df: DataFrame, together: bool = False) -> DataFrame:
        schema = spec.schema
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        out = df.select(*cols)
        if spec.bucket_of is not None:
            out = out.withColumn(spec.partition_col, spec.partition_expr())
        if spec.partition_col is not None and not together:
            # Let adaptive execution size the write tasks per partition value:
            # small partitions are coalesced, a hot one is split.
            out = out.hint("rebalance", spec.partition_col)
        return out

    def overwrite(self, spec: TableSpec, df: DataFrame, together: bool = False) -> None:
        """Replace the whole table (snapshot loads, first loads).

        ``together`` says that rows of a partition lie together already, so none are moved.
        """
        writer = self._prepared(spec, df, together).write.options(**PACKED).mode("overwrite")
        if spec.partition_col is not None:
            writer = writer.partitionBy(spec.partition_col)
        writer.parquet(self.path(spec))

    def write_partitions(self, spec: TableSpec, df: DataFrame, together: bool = False) -> None:
        """Replace exactly the partitions that ``df`` has rows for; ``together`` as in :meth:`overwrite`.

        Spark removes a partition's old files just before it moves the new ones in.
        A marker stands while that may happen, so a stop in between is noticed.
        """
        marker = f"{self.meta_path('unfinished')}/{spec.name}-{uuid.uuid4().hex[:12]}"
        create_marker(self.spark, marker)
        (self._prepared(spec, df, together).write.options(**PACKED).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(spec.partition_col)
         .parquet(self.path(spec)))
        remove_marker(self.spark, marker)

    def settle_partitions(self, spec: TableSpec, df: DataFrame, values: list, together: bool = False) -> None:
        """Make the listed partitions hold exactly ``df``, also those it has no rows for.

        With ``together``, as in :meth:`overwrite`, the rows are written at once, not staged before.
        """
        part = F.col(spec.partition_col) if spec.bucket_of is None else spec.partition_expr()
        metrics = {"parts": F.collect_set(part), "nulls": F.count(F.when(part.isNull(), 1))}
        if together:
            observation = Observation(f"{spec.name}-settled-{uuid.uuid4().hex}")
            self.write_partitions(spec, df.select(*spec.columns).observe(
                observation, *[expr.alias(name) for name, expr in metrics.items()]), together)
            seen = observation.get
        else:
            staged, seen = self.stage_observed(df.select(*spec.columns), f"{spec.name}-settled", metrics)
        held = {*(seen.get("parts") or []), *([None] if seen.get("nulls") else [])}
        if held and not together:
            self.write_partitions(spec, staged)
        kept_fields = [f for f in spec.schema.fields if f.name != spec.partition_col]
        for value in set(values) - held:
            name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
            folder = f"{self.path(spec)}/{spec.partition_col}={name}"
            if path_exists(self.spark, folder):
                self.spark.createDataFrame([], T.StructType(kept_fields)).write.mode("overwrite").parquet(folder)

    # -- kept deliveries ---------------------------------------------
    def keep_delivered(self, spec: TableSpec, rows: DataFrame, file_date: str,
                       metrics: dict[str, Column]) -> tuple[DataFrame, dict]:
        """Keep a delivery's cleaned rows of a table; returns them read back, and ``metrics``.

        Keeping the same delivery again replaces its rows. Rows that have the partition
        column already must lie together by it; they are written as they are.
        """
        path = self.meta_path(f"delivered/{spec.name}/delivery={file_date}")
        columns, observation = [name for name in rows.columns if name != spec.partition_col or not spec.bucket_of], None
        schema = rows.select(*columns).schema
        if metrics:
            observation = Observation(f"{spec.name}-{uuid.uuid4().hex}")
            rows = rows.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
        writer = rows.write
        if spec.bucket_of is not None:
            if spec.partition_col not in rows.columns:
                rows = rows.withColumn(spec.partition_col, spec.partition_expr()).hint("rebalance", spec.partition_col)
            writer = rows.write.partitionBy(spec.partition_col)
            schema = T.StructType([*schema.fields, T.StructField(spec.partition_col, T.LongType())])
        writer.options(**PACKED).mode("overwrite").parquet(path)
        return (self.spark.read.schema(schema).parquet(path).select(*columns),
                dict(observation.get) if observation else {})

    def deliveries_of(self, spec: TableSpec) -> list[str]:
        """Dates of the deliveries whose rows of a table are kept."""
        return [name.split("=", 1)[1] for name in folder_names(self.spark, self.meta_path(f"delivered/{spec.name}"))]

    def delivered_partitions(self, spec: TableSpec, file_date: str) -> list[int]:
        """The partitions of a bucketed table that a kept delivery has rows in."""
        folder = self.meta_path(f"delivered/{spec.name}/delivery={file_date}")
        return [int(name.split("=", 1)[1]) for name in folder_names(self.spark, folder) if "=" in name]

    def delivered(self, spec: TableSpec, deliveries: list[str], partitions: list[int] | None = None) -> DataFrame:
        """Kept rows of a table with their ``delivery``, for some deliveries and partitions."""
        schema = spec.storage_schema.add("delivery", "string")
        rows = self.read_meta(f"delivered/{spec.name}", schema).where(F.col("delivery").isin(deliveries))
        if partitions is not None:
            rows = rows.where(F.col(spec.partition_col).isin(partitions))
        return rows.select(*spec.columns, "delivery")

    # -- unfinished work ---------------------------------------------
    def has_unfinished_writes(self) -> bool:
        """Whether a stopped :meth:`write_partitions` may have lost stored rows."""
        return bool(file_states(self.spark, [self.meta_path("unfinished")]))

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        writer = self._prepared(spec, df).write.options(**PACKED).mode("append")
        if spec.partition_col is not None:
            writer = writer.partitionBy(spec.partition_col)
        writer.parquet(self.path(spec))

    def create_empty(self, spec: TableSpec) -> None:
        """Create the table with its declared schema and no rows, if absent."""
        if not self.exists(spec):
            self.overwrite(spec, self.spark.createDataFrame([], spec.schema))

    def write_meta(self, name: str, df: DataFrame, mode: str = "overwrite",
                   partition_col: str | list[str] | None = None) -> None:
        writer = df.write.options(**PACKED).mode(mode)
        if partition_col is not None:
            writer = (writer.option("partitionOverwriteMode", "dynamic")
                      .partitionBy(partition_col))
        writer.parquet(self.meta_path(name))

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once to a staging folder and read it back.

        This cuts the lineage of a batch: later steps (checks, change report,
        merge) re-read the staged files instead of recomputing the batch, and a
        lost executor's partitions are re-read rather than recomputed.
        """
        return self.stage_observed(df, label, {})[0]

    def stage_observed(self, df: DataFrame, label: str,
                       metrics: dict[str, Column]) -> tuple[DataFrame, dict]:
        """:meth:`stage`, also returning aggregate ``metrics`` measured while writing.

        The metrics (row counts, the set of partitions touched...) ride on the
        staging job itself, so they cost no extra pass over the data.
        """
        path = f"{self.layer_path('staging')}/{label}-{uuid.uuid4().hex[:12]}"
        obs = None
        if metrics:
            obs = Observation(f"{label}-{uuid.uuid4().hex}")
            df = df.observe(obs, *[expr.alias(name) for name, expr in metrics.items()])
        df.write.options(**PACKED).mode("errorifexists").parquet(path)
        self._staged.append(path)
        values = dict(obs.get) if obs is not None else {}
        return self.spark.read.schema(df.schema).parquet(path), values

    def drop_staged(self) -> None:
        """Remove the staging folders this object created during this run."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self._staged:
            jpath = jvm.org.apache.hadoop.fs.Path(path)
            jpath.getFileSystem(conf).delete(jpath, True)
        self._staged = []
