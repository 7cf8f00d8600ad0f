"""Document fingerprints from content-defined chunks."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.staging import read_table

#: Chunk sizes in bytes: none below the first or above the last; a boundary is
#: four times as likely past the middle one, which keeps most chunks near it.
CHUNK_BYTES = (16, 48, 256)

#: One pseudo-random 32-bit number per byte value.
_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], dtype=np.uint32)

_RARE, _COMMON = np.uint32(2**32 // 96), np.uint32(2**32 // 24)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end.

    A position can end a chunk if the gear hash of the 32 bytes before it is
    small, so the same passage is cut alike wherever it stands.
    """
    rolling = _GEAR[np.frombuffer(data, dtype=np.uint8)]
    for span in (1, 2, 4, 8, 16):  # each pass doubles the bytes the hash covers
        rolling[span:] = rolling[span:] + (rolling[:-span] << np.uint32(span))
    at = np.flatnonzero(rolling < _COMMON)
    least, usual, most = CHUNK_BYTES
    ends, start = [], 0
    for end, rare in zip((at + 1).tolist(), (rolling[at] < _RARE).tolist()):
        while end - start > most:
            start += most
            ends.append(start)
        if end - start >= (least if rare else usual):
            ends.append(end)
            start = end
    while len(data) - start > most:
        start += most
        ends.append(start)
    if start < len(data):
        ends.append(len(data))
    return ends


def chunk_set(text: str) -> np.ndarray:
    """The text's distinct chunks, sorted: 48 bits of digest and 16 of length each."""
    data = text.encode()
    ends = chunk_ends(data)
    starts = [0, *ends[:-1]]
    digests = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts, ends)], dtype=np.uint64)
    sizes = np.array(ends, dtype=np.uint64) - np.array(starts[: len(ends)], dtype=np.uint64)
    return np.unique((digests & ~np.uint64(0xFFFF)) | sizes)


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """The part of one chunk set, by bytes, that the other holds too.

    Two empty sets are alike (1.0); an empty one has nothing in common with others.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    size = np.uint64(0xFFFF)
    shared = np.intersect1d(one, other, assume_unique=True)
    return float((shared & size).sum() / (one & size).sum())


def encode_chunk_set(chunks: np.ndarray) -> str:
    return base64.b64encode(chunks.astype("<u8").tobytes()).decode()


def _with_follower(docs: DataFrame) -> DataFrame:
    """Range-partition documents by id, each range followed by the next one's first document.

    ``ahead`` marks those followers; the last range is followed by the first document.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("key"),
                       F.coalesce("text", F.lit("")).alias("text"))
    shares = [k / parts for k in range(parts)]
    # Quantiles are keys that occur, so each one is the first of its range.
    firsts = docs.agg(F.percentile_approx("key", shares, 100 * parts), F.min("key")).first()
    firsts = sorted({firsts[1], *(firsts[0] or [])} - {None}) or [0]
    part = F.size(F.filter(F.lit(firsts), lambda first: first <= F.col("key"))) - 1
    before = F.pmod(part - 1, F.lit(len(firsts)))
    own = F.struct(part.alias("part"), F.lit(False).alias("ahead"))
    places = F.when(F.array_contains(F.lit(firsts), F.col("key")),
                    F.array(own, F.struct(before.alias("part"), F.lit(True).alias("ahead")))
                    ).otherwise(F.array(own))
    return (docs.select("*", F.explode(places).alias("place")).select("doc_id", "key", "text", "place.*")
            .repartition(len(firsts), "part").sortWithinPartitions("part", "ahead", "key", "text"))


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy, and measure how alike they are.

    The edited copy has the last half of the text's characters replaced by the
    first as many of the next document's (in order of id; the first follows the
    last). A fingerprint is the set of the text's content-defined chunks, so it
    survives shifts, and containment weighs shared chunks by length.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (the part of the text's fingerprint found in the
    edited copy's and in the next document's). Reads ``doc_id`` and ``text``
    only. NULL texts are empty, a NULL id comes first, and rows that share an id
    follow each other in order of their text.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chunks = None, None
        for batch in batches:
            out = []
            for doc_id, text, part, ahead in zip(*(c.to_pylist() for c in batch.columns)):
                if held is not None and held[2] == part and not held[4]:
                    chunks = chunk_set(text)
                    out.append(row(held, text, chunks))
                elif not ahead:
                    chunks = chunk_set(text)
                held = (doc_id, text, part, chunks, ahead)
            yield pa.RecordBatch.from_pylist(out, schema)

    def row(doc: tuple, following: str, following_chunks: np.ndarray) -> dict:
        doc_id, text, _, chunks, _ = doc
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        edited_chunks = chunk_set(edited)
        return {"doc_id": doc_id, "n_chars": len(text),
                "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                "fingerprint": encode_chunk_set(chunks), "edited_fingerprint": encode_chunk_set(edited_chunks),
                "near_edited": containment(chunks, edited_chunks),
                "near_next": containment(chunks, following_chunks)}

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return _with_follower(docs).select("doc_id", "text", "part", "ahead").mapInArrow(
        compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, held against an edited copy and the next document."""
    return compare_fingerprints(read_table(spark, tables_dir, "documents"))
