"""Ranking helpers.

``rank`` semantics throughout: ties share a rank and leave a gap after them
(1, 2, 2, 4), i.e. rank = 1 + number of rows ordered strictly before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition_cols, order: list[Column], name: str = "rank") -> DataFrame:
    """Competition rank inside each partition group (e.g. each season)."""
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    return df.withColumn(name, F.rank().over(w))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Competition rank over the whole DataFrame without a single-task window.

    Rows are range-partitioned on the ordering, so equal values share a
    partition and the partitions are ordered. Each partition ranks its rows
    locally; a partition's offset is the number of rows in the partitions
    before it. Only one count per partition reaches the driver. Needs
    ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed so that the sampled range bounds are fixed once: the counts
    # and the ranks below must see the same partition of every row.
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = {r["_part"]: r["n"] for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for p in sorted(counts):
        offsets.append((p, running))
        running += counts[p]
    offsets_df = spark.createDataFrame(offsets or [(0, 0)], "_part INT, _offset BIGINT")
    w = Window.partitionBy("_part").orderBy(*order)
    local = ranged.withColumn("_local", F.rank().over(w))
    return (local.join(F.broadcast(offsets_df), "_part")
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_part", "_local", "_offset"))
