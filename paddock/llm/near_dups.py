"""Near duplicates by word shingles: min-max hashing finds them, full sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.shingles import band_hashes, shingle_set
from paddock.llm.staging import read_table, running_totals, staged
from paddock.llm.tokenizing import blocks

#: Shingles that one task compares with each other at most, or with as many others.
BLOCK_SHINGLES = 1_000_000


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def signatures(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, a digest of its shingle set, and its bands."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for block in blocks(batch.column(1).to_pylist()):
                sets = [shingle_set(text) for text in block]
                filled = band_hashes([s for s in sets if len(s)]) if any(map(len, sets)) else []
                found = iter(np.asarray(filled).view(np.int64).tolist() if len(filled) else [])
                sizes += map(len, sets)
                digests += map(_digest, sets)
                bands += [next(found) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        signed, "doc_id long, n_shingles long, digest binary, bands array<long>")


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets that span all their groups: two sets are linked if their
    intersection is at least ``percent`` hundredths of their union.

    Every set is held against all others at once, until all are in one group.
    """
    sizes = np.array([len(s) for s in sets])
    hashes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    group, links = np.arange(len(sets)), []
    for one, own in enumerate(sets):
        if (group == group[0]).all():
            break
        first, last = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
        counts = last - first
        at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(owners[at], minlength=len(sets))
        near = 100 * shared >= percent * (sizes[one] + sizes - shared)
        for other in np.flatnonzero(near & (group != group[one])).tolist():
            if group[other] != group[one]:
                links.append((one, other))
                group[group == group[other]] = group[one]
    return links


def _families(classes: DataFrame) -> DataFrame:
    """Sets that collide in some band, directly or through others, as (digest, family)."""
    members = classes.select("digest", F.posexplode("bands").alias("band", "hash"))
    firsts = (members.groupBy("band", "hash").agg(F.min("digest").alias("first"), F.count("*").alias("size"))
              .where("size > 1"))
    collisions = members.join(firsts, ["band", "hash"]).select(F.col("digest").alias("a"), F.col("first").alias("b"))
    return connected_components(collisions).select(F.col("node").alias("digest"), F.col("root").alias("family"))


def _blocks(families: DataFrame) -> DataFrame:
    """Place every family's sets in the blocks that are compared within themselves.

    Sets stand in order of family and are cut into blocks of equal size. A family
    that spans several blocks also meets in each pair of them, so every pair of
    its sets is in some block together, however large the family.
    """
    ordered = running_totals(families, ["family", "digest"], "n_shingles").withColumn(
        "block", F.floor(F.col("amount_before") / BLOCK_SHINGLES))
    spans = ordered.groupBy("family").agg(F.min("block").alias("low"), F.max("block").alias("high"))
    return (ordered.join(spans, "family")
            .withColumn("other", F.explode(F.sequence("low", "high")))
            .select("doc_id", "digest", "family", F.least("block", "other").alias("one"),
                    F.greatest("block", "other").alias("two")))


def _marks(members: DataFrame) -> tuple[np.ndarray, int]:
    """Which hashes of ``doc_id`` occur among some documents: a bit set of at most
    2^27 bits (16 MB), built from partial bitmaps."""
    bits = 2 ** min(27, max(20, (16 * members.count()).bit_length()))
    place = _place(bits)
    bitmaps = (members.groupBy((place / 2**15).cast("long").alias("bucket"))
               .agg(F.bitmap_construct_agg(place % 2**15).alias("bitmap")).collect())
    marks = np.zeros((bits // 2**15, 2**12), dtype=np.uint8)
    for bucket, bitmap in bitmaps:
        marks[bucket] = np.frombuffer(bitmap, dtype=np.uint8)
    return marks.reshape(-1), bits


def _place(bits: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(bits))


def _shingle_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Digest and shingles of the documents in ``members`` and perhaps a few others.

    The bit set of their ids picks them before texts are cut into shingles, so
    texts are never shuffled.
    """
    marks, bits = _marks(members)
    marks = docs.sparkSession.sparkContext.broadcast(marks)

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy()
            marked = (marks.value[place // 8] >> (place % 8).astype(np.uint8)) & 1
            texts = batch.column(1).filter(pa.array(marked.astype(bool)))
            for first in range(0, len(texts), 100):
                sets = [shingle_set(text) for text in texts[first : first + 100].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(_digest, sets), pa.binary()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["digest", "shingles"])

    return docs.select(_place(bits).alias("place"), "text").mapInArrow(
        shingled, "digest binary, shingles array<long>")


def link_documents(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Link near-duplicate texts and name the group each document belongs to.

    Two documents are linked if the intersection of their sets of 5-word shingles
    is at least ``percent`` hundredths of the union (see
    :func:`paddock.llm.shingles.shingle_set`). Documents with equal sets first
    count as one. Sets that share a band of their min-max signatures come into one
    family, and each family is compared on full sets in bounded blocks, so links
    are exact and a pair is missed only if no band collides.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept (whether it is this document's own). Reads ``doc_id`` and
    ``text`` only. Texts without words are linked with nothing. One row per input
    row; rows repeated with the same id have the same result; a NULL id is never
    another document's component.
    """
    signed = staged(signatures(docs), "signatures")
    classes = (signed.where("n_shingles > 0").groupBy("digest")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                    F.first("bands").alias("bands")))
    classes = staged(classes, "classes")
    families = _families(classes).join(classes.drop("bands"), "digest")
    placed = staged(_blocks(families), "families")

    def compared(group: pa.Table) -> pa.Table:
        rows = dict(zip(group.column("digest").to_pylist(), range(group.num_rows)))  # repeated rows once
        owners = group.column("family").to_pylist()
        shingles = group.column("shingles").combine_chunks()
        by_family: dict[bytes, list[tuple[bytes, np.ndarray]]] = {}
        for digest, row in rows.items():
            by_family.setdefault(owners[row], []).append(
                (digest, shingles[row].values.to_numpy().view(np.uint64)))
        found = [(members[a][0], members[b][0]) for members in by_family.values()
                 for a, b in linked_pairs([s for _, s in members], percent)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.binary()),
                         "b": pa.array([b for _, b in found], pa.binary())})

    sets = placed.select("digest", "family", "one", "two").join(_shingle_sets(docs, placed), "digest")
    links = sets.groupBy("one", "two").applyInArrow(compared, "a binary, b binary")
    groups = connected_components(links).select(F.col("node").alias("digest"), "root")

    labelled = classes.select("digest", "doc_id").join(groups, "digest", "left").withColumn(
        "root", F.coalesce("root", "digest"))
    firsts = labelled.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = labelled.join(firsts, "root").select("digest", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.drop("bands").join(named, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    kept = staged(link_documents(docs, percent).where("kept").select("doc_id").distinct(), "kept")
    # The list grows with the documents, so it is merged at every size, never broadcast.
    return docs.join(kept.hint("merge"), docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the first of its group of near duplicates."""
    return link_documents(read_table(spark, tables_dir, "documents"))
