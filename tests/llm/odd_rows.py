"""Rows shared by the tests of the text operators."""

from __future__ import annotations

import pytest

#: Made-up documents with nulls, empty and blank texts, ties, repeated rows and odd characters.
ODD_TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog.\nThe quick brown fox jumps over the lazy dog.\nBye"),
    (2, None),
    (3, ""),
    (4, " \t\r\n \x0b\x0c "),
    (None, "A row without an id"),
    (5, "Ünïcödé wörds with no-break spaces and 漢字 \U0001f600 emoji\x00nul  two  spaces\n\n\n end "),
    (5, "Ünïcödé wörds with no-break spaces and 漢字 \U0001f600 emoji\x00nul  two  spaces\n\n\n end "),
    (6, "one"),
    (7, "a b a b a b a b ### $$$ <|endoftext|> 'tis it's\n| a | b |\n| a | b |"),
    (8, "word " * 30_000),
    (-9, "▁odd ▁▁ marks\t\ttabs   \n  end\n"),
    (10, None),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd documents, with extra columns whose names operators might use themselves."""
    rows = [(key, text, "x", 1, None, "y") for key, text in ODD_TEXTS]
    schema = "doc_id long, text string, id string, label int, lang string, file string"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
