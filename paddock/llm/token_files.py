"""Token-id files for training: one long id array with compact document boundaries."""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.config import new_work_dir
from paddock.llm.staging import read_table
from paddock.llm.tokenizing import blocks, read_tokenizer, word_encoder

#: File end: magic, bytes per id, documents without an id, ids, and the sizes in
#: bytes of the boundary and document-id sections that stand before it.
FOOTER = "<4sBQQQQ"
MAGIC = b"TOK1"

#: One position is kept for every so many set bits, as a start for ``select``.
SAMPLE = 256


class EliasFano:
    """A rising sequence of n numbers below u in about ``n * (2 + log2(u / n))`` bits.

    The low bits of each number are stored as they are. The high bits are one
    set bit per number in a bit field, found by ``select``.
    """

    HEADER = "<QBQ"

    def __init__(self, data: bytes):
        self.count, self._low, high_bytes = struct.unpack_from(self.HEADER, data)
        samples = -(-self.count // SAMPLE)
        at = struct.calcsize(self.HEADER)
        self._samples = np.frombuffer(data, "<u4", samples, at)
        self._high = np.frombuffer(data, np.uint8, high_bytes, at + 4 * samples)
        self._lows = np.frombuffer(data, np.uint8, offset=at + 4 * samples + high_bytes)

    @classmethod
    def pack(cls, numbers: np.ndarray) -> bytes:
        """Encode sorted numbers of 0 or more."""
        n = len(numbers)
        numbers = numbers.astype(np.uint64)
        low = max(0, ((int(numbers[-1]) + 1) // n).bit_length() - 1) if n else 0
        ones = (numbers >> np.uint64(low)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        high[ones] = 1
        shifts = np.arange(low, dtype=np.uint64)
        lows = ((numbers[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
        packed = np.packbits(high)
        return (struct.pack(cls.HEADER, n, low, len(packed)) + ones[::SAMPLE].astype("<u4").tobytes()
                + packed.tobytes() + np.packbits(lows.reshape(-1)).tobytes())

    def select(self, i: int) -> int:
        """The i-th number, from 0, without decoding the others."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        position, left = int(self._samples[i // SAMPLE]), i % SAMPLE
        byte = position // 8
        left += int(np.unpackbits(self._high[byte : byte + 1])[: position % 8].sum())
        while (ones := int(self._high[byte]).bit_count()) <= left:
            left -= ones
            byte += 1
        position = 8 * byte + int(np.flatnonzero(np.unpackbits(self._high[byte : byte + 1]))[left])
        first = i * self._low
        bits = np.unpackbits(self._lows[first // 8 : (first + self._low + 7) // 8])[first % 8 :][: self._low]
        return (position - i << self._low) + sum(int(b) << k for k, b in enumerate(bits))

    def numbers(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(self._high))[: self.count] - np.arange(self.count)
        bits = np.unpackbits(self._lows)[: self.count * self._low].reshape(self.count, self._low)
        lows = (bits.astype(np.uint64) << np.arange(self._low, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (ones.astype(np.uint64) << np.uint64(self._low)) + lows


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Write the ids of all texts to files under ``path``, in ascending order of ``doc_id``.

    Each task writes the documents of one range of ids to a file of its own: the
    ids of all its texts, each followed by ``end_id``, then the boundaries and the
    document ids in Elias-Fano form. ``path``/manifest is written last and names
    the files that count, so what a lost or repeated task left behind is ignored.

    Reads ``doc_id`` and ``text`` only. A NULL text holds just ``end_id``; a NULL
    id comes first; rows that share an id stand in order of a hash of their text.
    """
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(f"{folder}/ids", recursive=True)

    def write_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        encoder = word_encoder(tokenizer_json)
        width = 2 if max(encoder.vocabulary_size, end_id + 1) <= 2**16 else 4
        end = np.array([end_id], "<u4").tobytes()
        name, out, sizes, doc_ids, unnamed, part = f"{uuid.uuid4().hex}.tok", None, [], [], 0, 0
        for batch in batches:
            ids, texts, parts = batch.columns
            if out is None and batch.num_rows:
                out, part = store.open_output_stream(f"{folder}/ids/{name}"), parts[0].as_py()
            unnamed += ids.null_count
            doc_ids.append(ids.drop_null().to_numpy())
            for block in blocks(texts.to_pylist()):
                found = [e + end for e in encoder.encode(block)]
                sizes += [len(e) // 4 for e in found]
                out.write(np.frombuffer(b"".join(found), "<u4").astype(f"<u{width}").tobytes())
        if out is None:
            return
        ends = EliasFano.pack(np.cumsum(sizes))
        doc_ids = np.concatenate(doc_ids).astype(np.int64)
        least = int(doc_ids[0]) if len(doc_ids) else 0
        names = struct.pack("<q", least) + EliasFano.pack((doc_ids - least).astype(np.uint64))
        out.write(ends + names + struct.pack(FOOTER, MAGIC, width, unnamed, sum(sizes), len(ends), len(names)))
        out.close()
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "ids": sum(sizes)}])

    text = F.coalesce("text", F.lit(""))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("tie"))
     .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .select("doc_id", "text", F.spark_partition_id().alias("part"))
     .mapInArrow(write_range, "part long, name string, ids long")
     .write.parquet(f"{path}/manifest"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under ``path``, read back from them.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken
    over the document's ids as little-endian unsigned 32-bit integers.
    """
    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(f"{folder}/ids/{name}") as file:
                    yield from _read_documents(file, start)

    manifest = spark.read.schema("part long, name string, ids long").parquet(f"{path}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("name", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    return files.repartition(max(1, manifest.count())).mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _read_documents(file: pa.NativeFile, start: int) -> Iterator[pa.RecordBatch]:
    size = file.size()
    footer = struct.calcsize(FOOTER)
    magic, width, unnamed, _, ends_size, names_size = struct.unpack(FOOTER, file.read_at(footer, size - footer))
    if magic != MAGIC:
        raise ValueError("not a token file")
    tail = file.read_at(ends_size + names_size, size - footer - ends_size - names_size)
    ends = EliasFano(tail[:ends_size]).numbers().astype(np.int64)
    least = struct.unpack_from("<q", tail, ends_size)[0]
    doc_ids = [None] * unnamed + (EliasFano(tail[ends_size + 8 :]).numbers().astype(np.int64) + least).tolist()
    starts = np.concatenate([[0], ends[:-1]])
    for first in range(0, len(ends), 1000):
        a, b = starts[first : first + 1000], ends[first : first + 1000]
        ids = np.frombuffer(file.read_at(int(b[-1] - a[0]) * width, int(a[0]) * width), f"<u{width}")
        data = memoryview(ids.astype("<u4").tobytes())
        cuts = zip((4 * (a - a[0])).tolist(), (4 * (b - a[0])).tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids[first : first + 1000], pa.int64()), pa.array(start + a), pa.array(b - a),
             pa.array([zlib.crc32(data[i:j]) for i, j in cuts], pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to token files, and list the documents read back."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path,
                      read_tokenizer("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path)
