"""Helpers for the corpus operators: small document tables with odd rows."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, set_id string, prefix int"


@pytest.fixture
def documents(spark):
    """Builds documents from texts; two further columns have names that operators use inside."""
    def build(texts, sources=None):
        return spark.createDataFrame([(i, t, "en" if i % 3 else None, (sources or ["a"] * len(texts))[i],
                                       None if t is None else len(t), "x", 1) for i, t in enumerate(texts)], SCHEMA)
    return build


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
