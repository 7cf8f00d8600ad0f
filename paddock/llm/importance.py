"""Draw the documents whose wording is most like a target's."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.staging import read_table, running_totals, staged

#: A word or pair of words is frequent from this share of all features on.
FREQUENT = 2**-16

#: Features that a task counts at once; when twice as many have gathered, the rarest go.
COUNTED = 2**18

#: Bytes of text that a task counts at least, if there are enough: fewer say little about what is frequent.
COUNTED_BYTES = 2**24

#: Bytes of a text that are split into words at once.
RUN_BYTES = 2**20

#: Turns A-Z into a-z and every other ASCII byte but digits and letters into a space.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def word_runs(text: bytes, run_bytes: int = RUN_BYTES) -> Iterator[tuple[list[bytes], list[bytes]]]:
    """The words of a text, run by run, each with the last word of the run before."""
    text = text.translate(_FOLD)
    start, last = 0, []
    while start < len(text):
        end = text.find(b" ", start + run_bytes)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        yield last, words
        start, last = end, words[-1:] or last


class _WordBuckets(dict):
    """The bucket of each frequent word; a rare word's is computed when asked for."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, word: bytes) -> int:
        return crc32(word) % self.buckets


class _WordStates(dict):
    """The CRC of each frequent word and a space, from which that of a pair goes on."""

    def __missing__(self, word: bytes) -> int:
        return crc32(b" ", crc32(word))


class _PairBuckets(dict):
    """The bucket of each frequent pair; a rare pair's follows from its first word's CRC."""

    def __init__(self, buckets: int, states: _WordStates):
        self.buckets, self.states = buckets, states

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(pair[1], self.states[pair[0]]) % self.buckets


class Vocabulary:
    """Buckets of words and pairs: looked up for the frequent ones, computed for the rest.

    A feature's bucket is the CRC-32 of its bytes modulo ``buckets`` in either
    case, so what counts as frequent changes the speed and never the result.
    """

    def __init__(self, frequent: list[bytes], buckets: int):
        self.number_type = np.min_scalar_type(buckets - 1).newbyteorder("<")
        self._words, states = _WordBuckets(buckets), _WordStates()
        self._pairs = _PairBuckets(buckets, states)
        for feature in frequent:
            first, *second = feature.split(b" ")
            if second:
                self._pairs[first, second[0]] = crc32(feature) % buckets
            else:
                self._words[first] = crc32(first) % buckets
                states[first] = crc32(b" ", crc32(first))

    def buckets(self, text: bytes) -> tuple[int, bytes]:
        """How many words a text has, and the buckets of all its words and pairs."""
        n_words, found = 0, []
        for last, words in word_runs(text):
            joined = last + words
            found += [np.fromiter(map(self._words.__getitem__, words), self.number_type, len(words)),
                      np.fromiter(map(self._pairs.__getitem__, zip(joined, joined[1:])), self.number_type)]
            n_words += len(words)
        return n_words, b"".join(part.tobytes() for part in found)


def keep_largest(counts: Counter, size: int) -> None:
    """Cut a counter of more than ``size`` features to that many, lowering all counts alike.

    The error of any count stays below the features counted divided by ``size``.
    """
    values = np.fromiter(counts.values(), np.int64, len(counts))
    place = len(values) - size - 1
    cut = int(np.partition(values, place)[place])
    kept = {feature: n - cut for feature, n in counts.items() if n > cut}
    counts.clear()
    counts.update(kept)


def frequent_features(texts: DataFrame, share: float = FREQUENT) -> list[bytes]:
    """Every word and pair that makes up ``share`` of all features of ``texts`` or more.

    Some with at least half that share come along, so the list has at most
    ``2 / share`` entries, however large the table. All texts are counted, in
    bounded memory: each task keeps its largest counts and passes on those that
    matter for the whole. Small partitions are counted together, so that tasks do
    not pass on every rare word.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                for last, words in word_runs(text or b""):
                    joined = last + words
                    counts.update(words)
                    counts.update(zip(joined, joined[1:]))
                    total += len(words) + len(joined[1:])
                    if len(counts) > 2 * COUNTED:
                        keep_largest(counts, COUNTED)
        # What has under a quarter of the share in every task has it in the whole.
        large = [(f if isinstance(f, bytes) else b" ".join(f), n) for f, n in counts.items()
                 if n >= total * share / 4]
        rows = [(None, total), *large]
        yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in rows], pa.binary()),
                                          pa.array([n for _, n in rows], pa.int64())], ["feature", "n"])

    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, size // COUNTED_BYTES)
    counts = staged(texts.select("text").coalesce(tasks).mapInArrow(counted, "feature binary, n long")
                    .groupBy("feature").agg(F.sum("n").alias("n")), "frequent-features")
    total = counts.where("feature IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    large = counts.where(F.col("feature").isNotNull() & (F.col("n") >= total * share / 2))
    return [bytes(r["feature"]) for r in large.select("feature").collect()]


def _bucketed(texts: DataFrame, vocabulary) -> DataFrame:
    """doc_id, n_words and the buckets of each text's features."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [vocabulary.value.buckets(text or b"") for text in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in rows], pa.int64()), pa.array([b for _, b in rows], pa.binary())],
                ["doc_id", "n_words", "buckets"])

    return texts.mapInArrow(found, "doc_id long, n_words long, buckets binary")


def _bucket_totals(bucketed: DataFrame, buckets: int, number_type: np.dtype) -> np.ndarray:
    """How many features each bucket holds over all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for data in batch.column(0).to_pylist():
                total += np.bincount(np.frombuffer(data, number_type), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for bucket, n in (bucketed.select("buckets").mapInArrow(counted, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, rounded down."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20,
                     buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, those like the texts of ``target`` being likelier.

    A text's features are its words and pairs of consecutive words, each hashed
    to a bucket. A document's weight is the mean gain of its features, a gain
    being how much likelier the bucket is in the target than in the documents.
    Gumbel noise from the seed and the document's id is added, so that the
    highest scores are a draw by weight without replacement. Only documents of
    ``least_words`` words or more are drawn.

    Returns doc_id, n_features, n_words, weight, score and rank (from 1; NULL if
    not drawn), one row per input row. Reads ``doc_id`` and ``text`` of the
    documents and ``text`` of the target. NULL texts are empty and weigh 0, a NULL
    id gets the noise of an empty one, and repeated rows take a rank each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    vocabulary = Vocabulary(frequent_features(docs), buckets)
    number_type = vocabulary.number_type
    shared = spark.sparkContext.broadcast(vocabulary)
    bucketed = staged(_bucketed(docs, shared), "feature-buckets")
    aimed = _bucketed(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), shared)
    gains = bucket_gains(_bucket_totals(bucketed, buckets, number_type), _bucket_totals(aimed, buckets, number_type))

    def noise(doc_id: int | None) -> int:
        drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [np.frombuffer(data, number_type) for data in batch.column(2).to_pylist()]
            weights = [int(gains[f].sum()) // len(f) if len(f) else 0 for f in features]
            scores = [w + noise(i) for w, i in zip(weights, batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, features), pa.int64()), batch.column(1),
                 pa.array(weights, pa.int64()), pa.array(scores, pa.int64())],
                ["doc_id", "n_features", "n_words", "weight", "score"])

    scores = bucketed.mapInArrow(scored, "doc_id long, n_features long, n_words long, weight long, score long")
    enough = F.col("n_words") >= least_words
    ranked = running_totals(scores.withColumn("short", ~enough).withColumn("below", -F.col("score")),
                            ["short", "below", "doc_id"], "n_features")
    drawn = percent * bucketed.where(enough).count() // 100
    rank = F.when(enough & (F.col("rows_before") < drawn), F.col("rows_before") + 1).cast("long")
    return ranked.select("doc_id", "n_features", "n_words", "weight", "score", rank.alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of all documents, drawn by their likeness to the benchmark's texts."""
    found = draw_like_target(read_table(spark, tables_dir, "documents"),
                             read_table(spark, tables_dir, "benchmark"), percent=25)
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
