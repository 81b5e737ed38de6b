"""Small tables that the tests of this folder share."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, _rank int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(doc_id, text, source)``, with extra columns whose names clash with the operators' own."""
    return lambda rows: spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", 7) for i, t, s in rows], DOCS)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int, str | None, str | None]]:
    """NULLs, empty and blank texts, ties, repeated rows, one very long text and characters of one to four bytes."""
    return [(1, None, None), (2, "", "a"), (3, " \n\t ", "a"), (4, "one", None), (5, "two words", "b"), (5, "two words", "b"),
            (6, "é ü 漢字 🙂  double\n\n space", "b"), (7, "w " * 30000 + "end", "a"), (8, "x" * 50000, "c"), (9, "two words", "c")]


@pytest.fixture(scope="session")
def tokenizer_json() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
