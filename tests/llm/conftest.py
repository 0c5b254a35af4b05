"""Small made-up documents for the corpus operators."""

import os

import pytest
from tests_llm_data import prose


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, tiny, repeated, very long and unusual texts."""
    return [
        None, "", "   \n\t ", "one", "one two", "same words here again and again", "same words here again and again",
        "x" * 30_000, prose(1, 20_000), "tab\tand\x1cfile sep  two  spaces ", "🙂 Ünï ▁ code\x00 ﬁ", "a<|endoftext|> b",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """``odd_texts`` with ids, clashing extra columns, nulls and a repeated row."""
    rows = [(i, t, None if i % 3 else "en", "web" if i % 2 else None, 7, "z") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(
        [*rows, rows[5], (None, "text without an id", None, None, None, None)],
        "doc_id long, text string, lang string, source string, node long, size string",
    )
