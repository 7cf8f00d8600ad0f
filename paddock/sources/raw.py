"""Readers for raw deliveries.

A delivery is one dated batch of every feed. Two layouts are supported:

* :class:`RawTables` - each feed is one table (Parquet by default) holding
  every delivery, with a ``file_date`` column naming the delivery.
* :class:`RawFiles` - each delivery is a folder ``<root>/<file_date>/`` of CSV
  and JSON files, laid out as the feed declarations describe.

Both hand the jobs a typed DataFrame of one feed's delivery, with a
``file_date`` column, and both read with the declared schema.

Text keeps its values. In CSV a field with nothing in it is NULL and ``""`` is
empty text; quoted fields may hold separators, line breaks and, doubled, quotes;
``\\N`` and outer spaces stay as they are. In JSON a field that is null or left
out is NULL.

Damaged text loses no more than it must. A line that is not CSV with the declared
number of fields, or not JSON, gives no row; a value that does not fit its column's
type is NULL and the rest of its row stays. :meth:`RawFiles.damaged` lists both.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.config import file_states, folder_names, matching_paths
from paddock.feeds import ALL_FEEDS, Feed


class MissingDelivery(Exception):
    """Raised when a delivery that a job was asked to load does not exist."""


#: Column that holds a row's text if some of it could not be read as declared.
DAMAGED = "_damaged"
#: How deliveries write that a number or date is not known.
NO_VALUE = "\\N"


def text_options(feed: Feed) -> dict[str, str]:
    """How Spark's reader must take a feed's text files.

    Naming a NULL character as the sign for NULL leaves an empty field as NULL, but
    keeps quoted empty text apart from it. A CSV file whose fields may hold line
    breaks is read by one task, so large feeds come in several files.
    """
    if feed.file_format == "csv":
        return {"header": str(feed.header).lower(), "multiLine": "true", "escape": '"', "nullValue": "\0"}
    return {"multiLine": str(feed.multiline).lower()}


def _path_missing(exc: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)


class RawTables:
    """Raw feeds stored as one table per feed, with a ``file_date`` column."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.suffix = suffix

    def location(self, feed: Feed) -> str:
        return f"{self.root}/{feed.name}{self.suffix}"

    def table(self, feed: Feed) -> DataFrame:
        """Every delivery of ``feed``, typed as declared."""
        return (self.spark.read.format(self.fmt)
                .schema(feed.raw_schema_with_file_date)
                .load(self.location(feed)))

    def batch(self, feed: Feed, file_date: str) -> DataFrame:
        """One delivery of ``feed``; the filter is pushed into the scan."""
        return self.table(feed).where(F.col("file_date") == F.lit(file_date))

    def files(self) -> set[str]:
        """Every raw file, with its size and time of change."""
        return file_states(self.spark, [self.location(feed) for feed in ALL_FEEDS])

    def dates_in(self, paths: list[str]) -> set[str]:
        """The deliveries that some of the raw files hold rows of."""
        if not paths:
            return set()
        rows = self.spark.read.format(self.fmt).schema("file_date STRING").load(paths)
        return {row[0] for row in rows.distinct().collect() if row[0] is not None}

    def deliveries(self) -> DataFrame:
        """Distinct ``file_date`` values present in any feed."""
        dates = [self.table(f).select("file_date") for f in ALL_FEEDS]
        return reduce(DataFrame.unionByName, dates).distinct()


class RawFiles:
    """Raw feeds as dated delivery folders of CSV and JSON files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, feed: Feed, file_date: str = "*") -> str:
        """Where a delivery's files of ``feed`` lie. Those of a feed in several files may be gzipped."""
        return f"{self.root}/{file_date}/{feed.file_pattern}" + ("{,.gz}" if "*" in feed.file_pattern else "")

    def _read(self, feed: Feed, path: str) -> DataFrame:
        """The declared columns, ``DAMAGED`` and the ``_path`` of the file, unreadable lines included."""
        schema, path_column = feed.raw_schema.add(DAMAGED, "string"), F.col("_metadata.file_path").alias("_path")
        if feed.file_format == "csv":
            rows = (self.spark.read.schema(schema).options(**text_options(feed), columnNameOfCorruptRecord=DAMAGED)
                    .csv(path).select("*", path_column))
            # Spark refuses to read the damaged text alone, as a plain count would.
            first = F.col(schema.names[0])
            return rows.where(first.isNull() | first.isNotNull())
        # Objects are parsed one by one, also those of a list, so that damage stays with its own.
        text = self.spark.read.text(path, wholetext=feed.multiline).select("value", path_column)
        listed = F.when(F.col("value").rlike(r"^\s*\["), F.from_json("value", "array<string>"))
        objects = (text.where(F.col("value").rlike(r"\S"))
                   .select("_path", F.explode(F.coalesce(listed, F.array("value"))).alias("value")))
        parsed = F.from_json("value", schema, {"columnNameOfCorruptRecord": DAMAGED})
        return objects.select("_path", F.inline(F.array(parsed)))

    def _texts(self, feed: Feed) -> Column:
        """A damaged row's fields as text; their own ``DAMAGED`` is set if the line is unreadable."""
        schema = ", ".join(f"`{name}` STRING" for name in [*feed.raw_schema.names, DAMAGED])
        options = {"columnNameOfCorruptRecord": DAMAGED}
        if feed.file_format == "csv":
            return F.from_csv(DAMAGED, schema, {**text_options(feed), "header": "false", **options})
        return F.from_json(DAMAGED, schema, options)

    def _readable(self, feed: Feed, path: str) -> DataFrame:
        return self._read(feed, path).where(F.col(DAMAGED).isNull() | self._texts(feed)[DAMAGED].isNull()).drop(DAMAGED)

    def has(self, feed: Feed, file_date: str) -> bool:
        """Whether the delivery holds any file of ``feed``."""
        return bool(matching_paths(self.spark, self.location(feed, file_date)))

    def batch(self, feed: Feed, file_date: str) -> DataFrame:
        """One delivery of ``feed``. A path that matches nothing is an error."""
        try:
            df = self._readable(feed, self.location(feed, file_date))
        except Exception as exc:
            if _path_missing(exc):
                raise MissingDelivery(f"{feed.name} has no delivery {file_date}") from exc
            raise
        return df.select(*feed.raw_schema.names, F.lit(file_date).alias("file_date"))

    def damaged(self, feed: Feed, file_date: str) -> DataFrame:
        """What of a delivery can't be read as declared: ``column_name``, ``bad_value``, ``line``.

        One row per value that does not fit its column, and one, without a column,
        per unreadable line. ``line`` is the text as delivered: a CSV record, a JSON
        object, or the whole document if that is broken. ``\\N`` in a column of numbers
        or dates says that there is no value, and is not listed.
        """
        texts, names = F.col("_texts"), feed.raw_schema.names
        unfit = [F.when(F.col(name).isNull() & (texts[name] != NO_VALUE),
                        F.struct(F.lit(name).alias("column_name"), texts[name].alias("bad_value"))) for name in names]
        whole_line = F.array(F.struct(F.lit(None).cast("string").alias("column_name"),
                                      F.lit(None).cast("string").alias("bad_value")))
        found = F.when(texts[DAMAGED].isNotNull(), whole_line).otherwise(F.array_compact(F.array(*unfit)))
        return (self._read(feed, self.location(feed, file_date)).where(F.col(DAMAGED).isNotNull())
                .withColumn("_texts", self._texts(feed))
                .select(F.inline(found), F.col(DAMAGED).alias("line")))

    def table(self, feed: Feed) -> DataFrame:
        """Every delivery of ``feed``; ``file_date`` comes from the folder name."""
        date = F.regexp_extract("_path", r"/(\d{4}-\d{2}-\d{2})/", 1)
        return self._readable(feed, self.location(feed)).select(*feed.raw_schema.names, date.alias("file_date"))

    def files(self) -> set[str]:
        """Every raw file, with its size and time of change."""
        return file_states(self.spark, [self.root])

    def dates_in(self, paths: list[str]) -> set[str]:
        """The deliveries that some of the raw files belong to, by their folder."""
        return {match[1] for path in paths if (match := re.search(r"/(\d{4}-\d\d-\d\d)/", path))}

    def deliveries(self) -> DataFrame:
        """The dates that name a delivery's folder."""
        dates = [name for name in folder_names(self.spark, self.root) if re.fullmatch(r"\d{4}-\d\d-\d\d", name)]
        return self.spark.createDataFrame([(date,) for date in dates], "file_date STRING")


def delivery_dates(raw) -> list[str]:
    """The delivery dates of a raw store, ascending. Only dates reach the driver."""
    return sorted(r[0] for r in raw.deliveries().collect() if r[0] is not None)
