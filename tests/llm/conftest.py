"""Rows that the corpus tests share."""

from __future__ import annotations

import os

import pytest

# Made up for the tests: nulls, empty text, repeated rows and repeated ids.
ODD_TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the old mill.\nIt rains. "),
    (2, None),
    (3, ""),
    (3, ""),
    (None, "A row without an id that is as good as any other one."),
    (4, "  \n\t "),
    (5, "日本語のテキスト。もう一つの文。 \U0001f600 café <|endoftext|> it's"),
    (5, "Another text under the id five, with  double  spaces and trailing space "),
    (6, "word " * 30_000),
]
DOCS = "doc_id bigint, text string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows with further columns named like results of the operators."""
    clashing = ", n_tokens string, removed_spans int, component_id int, severity string, score string, row int"
    rows = [(*r, "a", 1, 2, "b", "c", 3) for r in ODD_TEXTS]
    return spark.createDataFrame(rows, DOCS + clashing).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
