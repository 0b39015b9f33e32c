"""Where the public vocabulary files lie."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


#: Texts made up for the tests: none, empty, blank, odd white space, repeats, symbols, one long word.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "one two", "  two  spaces \t and\ttabs\r\n", "same words again. " * 40,
    "naïve café — 日本語 😀 <|endoftext|> \0 <s>", "x" * 3000, "Menu | Home | About | Contact\nA line of text, well formed.",
    "same words again. " * 40, "it's 12 o'clock, don't you think?\nYes. I'll see.",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with columns whose names clash with those that operators add."""
    rows = [(i, text, "en", i % 2, 7) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, shard int, length int").repartition(3)
