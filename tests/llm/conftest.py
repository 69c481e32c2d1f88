"""Small corpora for the corpus operators."""

import os

import pytest


@pytest.fixture
def corpus_of(spark):
    """Makes documents from texts; a clashing extra column must never matter."""

    def make(texts, first_id=0):
        rows = [(first_id + i, t, "en" if i % 2 else None, "web", len(t or ""), "extra") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, votes string")

    return make


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
