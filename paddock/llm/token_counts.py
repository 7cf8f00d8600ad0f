"""Token counts of whole texts, by the whole-token shortcut."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.staging import read_table
from paddock.llm.tokenizing import Vocabulary, blocks, read_tokenizer, token_counter


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int) -> DataFrame:
    """Bytes and tokens of each text, and whether it has over ``limit`` tokens.

    Most words of a text are single tokens of the vocabulary. Which ones is
    proven once on the driver, so tasks count those without merging and merge
    only the rest. Counts equal the tokenizers library's for the whole text,
    without begin, end or other added tokens.

    Reads ``doc_id`` and ``text`` and ignores other columns. One row per input
    row, repeated ones too; a NULL or empty text has 0 bytes and 0 tokens; a
    NULL id stays NULL.
    """
    whole_tokens = Vocabulary(tokenizer_json).whole_tokens()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_json, whole_tokens)
        for batch in batches:
            ids, sizes, texts = batch.columns
            counts = pa.array([n for block in blocks(texts.to_pylist()) for n in counter.count(block)],
                              pa.int64())
            yield pa.RecordBatch.from_arrays([ids, sizes, counts], ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return (sized.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, flagging those over a context of 2048."""
    return count_tokens(read_table(spark, tables_dir, "documents"),
                        read_tokenizer("word_bpe_49k.json"), limit=2048)
