"""Small document tables that tests build, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Make a documents table from (doc_id, text) pairs."""
    def make(rows: list[tuple]) -> DataFrame:
        return spark.createDataFrame(
            [(i, text, "en", "made", len(text or "")) for i, text in rows], DOCUMENTS)
    return make


#: Made-up texts: empty, missing, repeated, in several scripts, and very long.
ODD_ROWS = [
    (1, "The cat sat on the mat."), (2, None), (3, ""), (4, "The cat sat on the mat."),
    (5, "  two  spaces\n\n and lines\t"), (6, "Grüße, Ωmega ΣΑΣ and 日本語 ½"), (7, "<|endoftext|> inside  text"),
    (8, "word " * 6000), (9, "don't we'll I'M"), (9, "don't we'll I'M"), (None, "no id"),
]


@pytest.fixture
def odd_documents(documents):
    return documents(ODD_ROWS)
