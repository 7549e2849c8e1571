"""Each pipeline stage removes only the content it targets. All test documents are synthetic."""

from random import Random

import pytest

from corpus_pipeline import STAGES, run
from nextshelf.sources.scratch import materialize
from tests.llm.texts import random_prose, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(docs, labels):
        spark.createDataFrame(docs, DOCUMENTS_SCHEMA).coalesce(1).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(
            1
        ).write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_each_stage_drops_expected_documents(spark, write_corpus):
    rng = Random(0)
    texts = {
        doc_id: random_prose(rng, 80) + " twerp" * 2 * (doc_id < 20)
        for doc_id in range(100)
    }
    passage = "\n".join(random_prose(rng, 20) for _ in range(3))
    texts |= {
        100: "Twerp! " + random_prose(rng, 40),
        101: None,
        102: "",
        103: "buy now " * 50,
    }
    texts |= {
        104: passage,
        105: passage,
        106: f"{passage}\nown words",
        107: texts[50] + " more",
    }
    texts |= {108: random_prose(rng, 40_000), None: random_prose(rng, 80)}
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in [*texts.items(), (60, texts[60])]
    ]
    source = write_corpus(rows, [(doc_id, int(doc_id < 20)) for doc_id in range(100)])

    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{source}/documents.parquet"),
        "score",
        "kept",
        "lines_removed",
        "length",
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        STAGES, [{*range(20), 100}, {101, 102, 103}, {105}, {107}]
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, source)),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == expected_dtypes
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids
    assert docs_df.count() == len(remaining_ids)
    assert tuple(docs_df.filter("doc_id = 106").select("text", "n_chars").first()) == (
        "own words",
        9,
    )
    assert {
        chunk.doc_id for chunk in STAGES[-1][1](spark, docs_df, source).collect()
    } == remaining_ids


def test_empty_corpus_returns_no_sequences(spark, write_corpus):
    assert run(spark, write_corpus([], [])).collect() == []
