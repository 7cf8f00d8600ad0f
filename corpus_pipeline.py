"""Turn a table of raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last keep the columns of ``documents``. :func:`run` writes each stage's result
to the shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import exact_dups, languages, mixing, near_dups, packing
from paddock.llm.staging import read_table, staged
from paddock.llm.tokenizing import read_tokenizer


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return languages.keep_known_languages(docs, languages.learn_languages(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return exact_dups.drop_copies(docs, exact_dups.new_index(spark, docs.count()), batch="corpus")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, linked from a similarity of 0.8 on."""
    return near_dups.drop_near_duplicates(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources meet their target weights."""
    mixed = mixing.mix_sources(docs, mixing.document_levels(), mixing.DOCUMENT_WEIGHTS)
    return mixing.repeat_by_epochs(mixed).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all tokens in training sequences of 2048."""
    return packing.pack_documents(docs, read_tokenizer("byte_bpe_50k.json"), end_id=0, capacity=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the result places every token left."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
