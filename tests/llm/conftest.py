from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, blanks, a very long text, repeats, and columns
    whose names operators also use."""
    rows = [
        (0, "The cat sat on the mat and looked at the moon.", "en", "a"),
        (1, "the  CAT sat\ton the mat and looked at the moon.", "en", "a"),
        (2, None, None, None),
        (3, "", "en", "b"),
        (4, " \n\t ", None, "b"),
        (5, "word " * 40_000, "en", "a"),
        (6, "1234 !!! ½", "de", None),
        (7, "Ünïcödé 日本語 テスト \u00a0\u2003 x 😀", "de", "c"),
        (8, "The cat sat on the mat and looked at the moon.", "en", "b"),
        (9, "<|endoftext|> don't we'll 'S", "en", "b"),
        (9, "<|endoftext|> don't we'll 'S", "en", "b"),
    ]
    names = ["size", "rank", "score", "copies", "target", "label", "part", "ids", "component", "fingerprint"]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names)
    return spark.createDataFrame([(*r, *names) for r in rows], schema).repartition(3)
