import os

import pytest


@pytest.fixture
def documents(spark):
    """Return a factory for document DataFrames, with sequential IDs from 0 unless `ids` are given."""

    def make_documents(texts, ids=None):
        rows = list(zip(range(len(texts)) if ids is None else ids, texts))
        return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)

    return make_documents


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the folder of tokenizer files"
    )
