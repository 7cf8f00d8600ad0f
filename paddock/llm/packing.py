"""Pack documents into as few training sequences of a fixed length as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.staging import read_table, running_totals, staged
from paddock.llm.tokenizing import blocks, read_tokenizer, word_encoder

#: A configuration: how many pieces of each length one sequence holds.
Configuration = dict[int, int]


def best_sets(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The value of the best set of pieces for every room up to ``capacity``, and the
    place of its last piece (-1: the room is better left empty by one token).

    A knapsack by dynamic programming, in which lengths may repeat.
    """
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right").tolist()
    for room in range(int(lengths[0]), capacity + 1):
        n = fitting[room]
        worth = best[room - lengths[:n]] + prices[:n]
        k = int(worth.argmax())
        best[room] = best[room - 1]
        if worth[k] > best[room]:
            best[room], last[room] = worth[k], k
    return best, last


def _filled_up(config: Configuration, sizes: np.ndarray, prices: np.ndarray, left: np.ndarray,
               capacity: int) -> Configuration:
    """A configuration, by place, that takes more pieces of a length than are left: what
    there is of them, and the best that fits in the room this leaves."""
    config = {k: min(n, int(left[k])) for k, n in config.items()}
    while True:
        room = capacity - sum(n * int(sizes[k]) for k, n in config.items())
        rest = left.copy()
        rest[list(config)] -= list(config.values())
        able = np.flatnonzero((rest > 0) & (sizes <= room))
        if not able.size:
            return config
        k = int(able[(prices[able] + best_sets(sizes[able], prices[able], room)[0][room - sizes[able]]).argmax()])
        config[k] = config.get(k, 0) + 1


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[Configuration, int]]:
    """Configurations, and how many sequences use each, that hold every piece exactly once.

    Solves the configuration linear program (hold all pieces of each length in the
    fewest sequences) by multiplicative weights, rounding as it goes. Each round
    prices the lengths and finds, for every length, the best configuration with
    it. Those that are worth as much as the very best are used for as many whole
    sequences as their rarest length allows. A price is the length itself, as in
    the program's dual when sequences are full, times a weight that falls as the
    length is covered and is higher for long pieces, which are harder to place. The
    weights differ by less than a token in all, so no room is given away for them.
    Rounds end when every piece has a place. The work follows the capacity, not the
    number of documents.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    counts = np.array([histogram[size] for size in lengths.tolist()], dtype=np.int64)
    left, plan = counts.copy(), []
    while (open_ := np.flatnonzero(left)).size:
        sizes = lengths[open_]
        covered = 1 - left[open_] / counts[open_]
        prices = sizes * np.exp((sizes / capacity - covered) / (2 * capacity))
        best, last = best_sets(sizes, prices, capacity)
        worth = prices + best[capacity - sizes]
        used = False
        for k in np.flatnonzero(worth >= worth.max() - 1)[::-1].tolist():
            config, room = {k: 1}, capacity - int(sizes[k])
            while room:
                k = int(last[room])
                if k >= 0:
                    config[k] = config.get(k, 0) + 1
                room -= int(sizes[k]) if k >= 0 else 1
            times = min(int(left[open_[k]]) // n for k, n in config.items())
            if not times and not used:
                config, times = _filled_up(config, sizes, prices, left[open_], capacity), 1
            if times:
                used = True
                plan.append(({int(sizes[k]): n for k, n in config.items()}, times))
                for k, n in config.items():
                    left[open_[k]] -= times * n
    return plan


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids, followed by ``end_id``, in pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes the remainder.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids, texts = batch.columns
            rows, data = [], (e for block in blocks(texts.to_pylist()) for e in encoder.encode(block))
            for doc_id, tokens in zip(ids.to_pylist(), data):
                tokens = memoryview(tokens + end)
                size = len(tokens) // 4
                ends = range(size % capacity or min(size, capacity), size + 1, capacity)
                for piece, (a, b) in enumerate(zip([0, *ends], ends)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(tokens[4 * a : 4 * b])))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity``.

    Returns one row per piece: doc_id, piece, start (the document's ids before
    it), length, ids_crc32, sequence_id and offset (its place in the sequence).
    Only the histogram of lengths reaches the driver, which plans how many
    sequences hold which lengths; pieces then take the places for their length
    in order of id. Reads ``doc_id`` and ``text`` only; a NULL or empty text is
    ``end_id`` alone, and repeated rows are packed each.
    """
    pieces = staged(token_pieces(docs, tokenizer_json, end_id, capacity), "pieces")
    histogram = dict(map(tuple, pieces.groupBy("length").count().collect()))

    # Places for each length, in runs: from which piece of that length on, how many
    # of them a sequence holds, the run's first sequence and the first one's offset.
    runs: dict[int, list[tuple[int, int, int, int]]] = {size: [] for size in histogram}
    taken, sequence = dict.fromkeys(histogram, 0), 0
    for config, times in plan_sequences(histogram, capacity):
        offset = 0
        for size, n in config.items():
            runs[size].append((taken[size], n, sequence, offset))
            taken[size] += n * times
            offset += n * size
        sequence += times
    first_row, before = {}, 0
    for size in sorted(histogram):
        first_row[size] = before
        before += histogram[size]
    runs = {size: np.array(r, dtype=np.int64).T for size, r in runs.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, row = (batch.column(c).to_numpy() for c in ("length", "rows_before"))
            sequences, offsets = np.zeros_like(size), np.zeros_like(size)
            for one in np.unique(size).tolist():
                at = size == one
                rank = row[at] - first_row[one]
                start, n, sequence, offset = runs[one][:, np.searchsorted(runs[one][0], rank, side="right") - 1]
                sequences[at] = sequence + (rank - start) // n
                offsets[at] = offset + (rank - start) % n * one
            kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequences), pa.array(offsets)],
                                             [*kept.schema.names, "sequence_id", "offset"])

    return running_totals(pieces, ["length", "doc_id", "piece"], "length").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"),
                          read_tokenizer("byte_bpe_50k.json"), end_id=0, capacity=2048)
