"""Staged tables: intermediate results kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.config import new_work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then see one fixed set of rows, whichever executors are lost,
    and the work behind it is done once. The files stay until the shared
    folder is cleaned up.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, order: list[str], amount: str) -> DataFrame:
    """Add ``rows_before`` and ``amount_before``: how many rows, and how much of
    ``amount``, stand before each row in the global order of ``order``.

    Rows are range-partitioned, so no task holds more than its share even when
    the first order column has one hot value; only one total per partition
    reaches the driver. Rows equal in all of ``order`` are numbered in any order.
    """
    spark = df.sparkSession
    ranged = staged(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id()), "ordered")
    totals = ranged.groupBy("_part").agg(F.count("*"), F.sum(amount)).collect()
    starts, rows, total = [], 0, 0
    for part, n, size in sorted(map(tuple, totals)):
        starts.append((part, rows, total))
        rows, total = rows + n, total + size
    offsets = spark.createDataFrame(starts, "_part int, _rows long, _total long")
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn("rows_before", F.col("_rows") + F.count(F.lit(1)).over(within))
            .withColumn("amount_before", F.col("_total") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .drop("_part", "_rows", "_total"))
