"""Rearrange documents so that a model learns to fill in their middle."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.staging import read_table

#: Stand before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: How far a line may miss the offsets it stands for; what it misses by fits in a byte.
MAX_ERROR = 127


class RankIndex:
    """Finds the byte at which the k-th code point of a UTF-8 text starts.

    The offsets grow almost evenly with the rank. A few straight lines, each
    fitted to as many offsets as it can stand for within MAX_ERROR, predict
    them; what a prediction misses by is stored in a byte and makes it exact.
    """

    def __init__(self, text: bytes):
        starts = np.flatnonzero(np.frombuffer(text, np.int8) > -65)  # all but continuation bytes
        offsets = np.append(starts, len(text))
        self.n_chars = len(starts)
        self.errors = np.zeros(len(offsets), np.int8)
        self.lines: list[tuple[int, int, int, int]] = []  # first rank and offset; run and rise
        first, span = 0, len(offsets)
        while first < len(offsets):
            span = min(span, len(offsets) - first)
            part = offsets[first : first + span]
            run, rise = max(1, span - 1), int(part[-1] - part[0])
            errors = part - (part[0] + np.arange(span) * rise // run)
            if abs(errors).max() > MAX_ERROR:
                span = (span + 1) // 2
                continue
            self.lines.append((first, int(part[0]), run, rise))
            self.errors[first : first + span] = errors
            first, span = first + span, 2 * span

    def offset(self, rank: int) -> int:
        first, start, run, rise = self.lines[bisect_right(self.lines, rank, key=lambda line: line[0]) - 1]
        return start + (rank - first) * rise // run + int(self.errors[rank])


def rearranged(text: bytes, draws: list[int], percent: int, suffix_first: int) -> tuple:
    """Code points, form, prefix and middle length, and output of one text."""
    index = RankIndex(text)
    n = index.n_chars
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    if not n or draws[2] % 100 >= percent or any(mark in text for mark in marks):
        return n, "plain", None, None, text
    start, end = sorted(draw % (n + 1) for draw in draws[:2])
    a, b = index.offset(start), index.offset(end)
    prefix, suffix, middle = marks[0] + text[:a], marks[1] + text[b:], marks[2] + text[a:b]
    if draws[3] % 100 < suffix_first:
        return n, "spm", start, end - start, suffix + prefix + middle
    return n, "psm", start, end - start, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Cut ``percent`` of the documents in three and move the middle to the end.

    Both cuts are drawn evenly from all places between code points, by a hash of
    the seed and the document's id, so each run gives the same output. Of the
    documents cut, ``suffix_first`` percent begin with the suffix (form spm), the
    others with the prefix (psm). Empty texts, and those that hold one of the
    three marks themselves, stay as they are (plain).

    Returns doc_id, n (code points), form, prefix_chars, middle_chars (NULL if
    plain) and output, one row per input row. Reads ``doc_id`` and ``text``; NULL
    texts count as empty, a NULL id is drawn for like an empty one, and repeated
    rows are cut alike.
    """
    def cut(doc_id: int | None, text: bytes | None) -> tuple:
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        return rearranged(text or b"", [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)], percent, suffix_first)

    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            rows = map(cut, batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist())
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)] or [
                pa.array([], kind) for kind in kinds]
            columns[-1] = columns[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        transformed, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(form: Column, output: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and rearranged, with digests of the outputs and of the texts rebuilt from them."""
    found = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(original_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
