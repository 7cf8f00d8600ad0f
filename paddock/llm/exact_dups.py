"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.staging import read_table, staged


#: A text with more documents than this is joined apart, so it is not gathered in one task.
HOT_DOCUMENTS = 1_000_000
#: Documents that a bucket of a new index is made for.
BUCKET_DOCUMENTS = 2_000_000


class DigestIndex:
    """A table with one row per distinct text ever seen, bucketed and sorted by digest.

    New data meets it in a sort-merge join that shuffles only the new side. Give
    ``location`` to keep the index beyond this session's catalog and to attach
    to it again later.
    """

    def __init__(self, spark: SparkSession, name: str, buckets: int = 64, location: str | None = None):
        self.spark, self.name, self.buckets = spark, name, buckets
        at = f"LOCATION '{location}'" if location else ""
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name}
              (digest BINARY, keep_id BIGINT, keep_rows BIGINT, group_size BIGINT, batch STRING)
            USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS {at}""")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, groups: DataFrame) -> None:
        """Append the groups whose digest the index does not hold yet."""
        new = groups.join(self.table().select("digest"), "digest", "left_anti")
        (new.select("digest", "keep_id", "keep_rows", "group_size", "batch")
         .repartition(self.buckets, "digest")
         .write.insertInto(self.name))


def digest() -> F.Column:
    """SHA-256 of the unchanged text in UTF-8; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _with_groups(per_doc: DataFrame, groups: DataFrame, index: DigestIndex, hot_documents: int) -> DataFrame:
    """Each document with its text's row of the index.

    The texts of more than ``hot_documents`` rows are few by their definition, at most
    one for every so many rows, and so are broadcast; all others meet the index in its buckets.
    """
    hot = staged(groups.where(F.col("group_size") > hot_documents).select("digest"), "hot-digests")
    known = index.table()
    return (per_doc.join(F.broadcast(hot), "digest", "left_anti").join(known, "digest")
            .unionByName(per_doc.join(F.broadcast(known.join(F.broadcast(hot), "digest")), "digest")))


def mark_copies(docs: DataFrame, index: DigestIndex, batch: str, hot_documents: int = HOT_DOCUMENTS) -> DataFrame:
    """Mark which documents of a batch stay, and add its new texts to ``index``.

    Texts are equal when they are identical. Of equal texts in the batch the row
    with the largest ``doc_id`` stays, unless an earlier batch brought the text;
    then none does and ``keep_id`` names the earlier document. ``group_size``
    counts the rows of the batch that brought the text. Running a batch again
    under its name, say after it was interrupted, gives the same marks.

    Reads ``doc_id`` and ``text`` only. One row per input row: of rows repeated
    with the same id and text one stays; a NULL id is the smallest.
    """
    per_doc = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest().alias("digest"))
                     .groupBy("digest", "doc_id").agg(F.count("*").alias("rows")), "digests")
    groups = per_doc.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"),
        F.max_by("rows", F.coalesce("doc_id", F.lit(-(2**63)))).alias("keep_rows"))
    index.add(groups.withColumn("batch", F.lit(batch)))
    return (_with_groups(per_doc, groups, index, hot_documents)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select("doc_id", "keep_id", "group_size",
                    ((F.col("batch") == batch) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
                     & (F.col("copy") == 1)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """The documents that :func:`mark_copies` keeps, with all their columns."""
    mark_copies(docs, index, batch)
    stays = (index.table().where(F.col("batch") == batch)
             .select(F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep_id")))
    found = docs.withColumn("_text_digest", digest()).join(
        stays, (F.col("_text_digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_keep_id")))
    # Only rows repeated with the same id and text are left to choose from.
    repeat = Window.partitionBy("_digest", "_keep_id").orderBy("_digest")
    return (found.withColumn("_repeat", F.row_number().over(repeat)).where("_repeat = 1")
            .select(*docs.columns))


def new_index(spark: SparkSession, documents: int = 0) -> DigestIndex:
    """An empty index under a name of its own in the session's warehouse, for so many documents."""
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex[:12]}", max(64, math.ceil(documents / BUCKET_DOCUMENTS)))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of identical texts."""
    docs = read_table(spark, tables_dir, "documents")
    return mark_copies(docs, new_index(spark, docs.count()), batch="documents")
