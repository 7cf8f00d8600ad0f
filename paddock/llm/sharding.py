"""Put documents into shards of near equal size."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.staging import read_table, running_totals, staged

#: A group of equal texts above this part of an even share is placed by itself.
LARGE_GROUP = 0.01


def _water_level(filled: list[int], rest: int) -> float:
    """The height to which ``rest`` fills up containers that hold ``filled``."""
    held = 0
    for n, size in enumerate(sorted(filled), 1):
        held += size
        level = (held + rest) / n
        if n == len(filled) or level <= sorted(filled)[n]:
            return level
    raise ValueError("no shards")


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Assign each document to one of ``shards`` shards of near equal bytes.

    A document's size is the UTF-8 length of its text plus 1. Documents stand in
    the order of their text's digest; prefix sums of their sizes, from totals
    per partition, are cut at equal targets, which gives contiguous shards.
    Equal texts always share a shard. The few groups of equal texts that are
    large against a shard (at most ``shards / LARGE_GROUP`` exist) are placed
    first, largest to emptiest, and the targets fill the room they leave. Sizes
    then differ by about 1 %, unless one group alone exceeds an even share.

    Returns doc_id, size, text_crc32, shard and slot, the document's place in
    its shard. Reads ``doc_id`` and ``text`` only; NULL texts count as empty and
    repeated rows each take a slot.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("digest")), "sizes")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    large = (rows.groupBy("digest").agg(F.sum("size").alias("size"))
             .where(F.col("size") > LARGE_GROUP * total / shards).collect())

    heap = [(0, k) for k in range(shards)]
    placed = []
    for group in sorted(large, key=lambda g: (-g["size"], bytes(g["digest"]))):
        held, k = heapq.heappop(heap)
        placed.append((group["digest"], k))
        heapq.heappush(heap, (held + group["size"], k))
    filled = [held for held, _ in sorted(heap, key=lambda x: x[1])]
    level = _water_level(filled, total - sum(filled))
    targets, room = [], 0.0  # where each shard's room for the other documents ends
    for held in filled:
        room += max(0.0, level - held)
        targets.append(room)

    placed = F.broadcast(spark.createDataFrame(placed, "digest binary, own_shard int"))
    rows = rows.join(placed, "digest", "left")
    small = running_totals(rows.where("own_shard IS NULL"), ["digest", "doc_id"], "size")
    # A group that a target falls into stays whole: its first document decides.
    reached = F.size(F.filter(F.lit(targets[:-1]), lambda t: t <= F.col("amount_before")))
    starts = small.groupBy("digest").agg(F.min(reached).cast("int").alias("shard"))
    cuts = starts.groupBy("shard").agg(F.min("digest").alias("first")).collect()
    cuts = [(bytes(c["first"]), c["shard"]) for c in sorted(cuts, key=lambda c: c["shard"])]
    shard = F.lit(0)
    for first, k in cuts:
        shard = F.when(F.col("digest") >= F.lit(first), k).otherwise(shard)
    sharded = rows.withColumn("shard", F.coalesce("own_shard", shard)).drop("own_shard")

    numbered = running_totals(sharded, ["shard", "digest", "doc_id"], "size")
    before, first_row = 0, []
    for k, n in sorted(map(tuple, sharded.groupBy("shard").count().collect())):
        first_row.append((k, before))
        before += n
    first_row = F.broadcast(spark.createDataFrame(first_row, "shard int, first_row long"))
    return numbered.join(first_row, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("first_row")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, equal texts together."""
    found = balanced_shards(read_table(spark, tables_dir, "documents"), shards=16)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
