"""Toxicity models are valid probability distributions and classify held-out texts. The insults are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from nextshelf.llm.jobs import toxicity_scores
from nextshelf.llm.toxicity import ToxicityModel
from tests.llm.texts import EDGE_CASE_TEXTS, random_words, with_conflicting_columns
from tests.support import run_duckdb_query, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def collect_scores(model, docs_df):
    return [
        score
        for _, score in collect_sorted_rows(
            docs_df.select("doc_id", model.score(col("text")))
        )
    ]


def test_classifies_held_out_texts_with_unseen_word_forms_and_edge_cases(
    spark, documents
):
    rng = Random(0)

    def make_text(toxic, length=100):
        words = random_words(rng, length)
        for i in rng.sample(range(length), toxic * length // 40):
            words[i] = rng.choice(["Grub!", "«twerp»", "snarg" + words[i]])
        return " ".join(words)

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    # Duplicates of one toxic text must not make its harmless words score as toxic.
    texts = (
        [make_text(toxic) for _, toxic in labels]
        + ["lovely weather " + make_text(1)] * 30
        + [None, ""]
    )
    labels += [(doc_id, 1) for doc_id in range(400, 430)] + [
        (430, 0),
        (431, None),
        (None, 1),
        (0, 0),
        (999, 1),
    ]
    doc_ids = rng.sample(range(len(texts)), len(texts))
    docs_df = documents([texts[doc_id] for doc_id in doc_ids], doc_ids)
    model = ToxicityModel.train(
        with_conflicting_columns(docs_df, "toxic"),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )

    toxic_texts = [make_text(1) for _ in range(50)] + [
        make_text(1, 50_000),
        "you snargblatter",
    ]
    clean_texts = [make_text(0) for _ in range(50)] + [
        make_text(0, 50_000),
        "lovely weather",
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_scores(model, documents(toxic_texts + clean_texts))
    assert [score for score in scores[: len(toxic_texts)] if not 0.5 < score <= 1] == []
    assert [score for score in scores[len(toxic_texts) :] if not 0 <= score < 0.5] == []

    term_ids = np.arange(len(model.models.terms) + 1)
    for label in (0, 1):
        totals = [
            model.models.probability(
                label, np.full_like(term_ids, context_id), term_ids
            ).sum()
            for context_id in term_ids
        ]
        assert totals == pytest.approx([1] * len(term_ids))


@pytest.mark.parametrize(
    ("insult", "harmless"),
    [
        ("get lost", ["get", "lost"]),
        ("you twerp", ["you"]),
        ("you are a twerp", ["you are a"]),
    ],
)
def test_learns_multiword_phrases(spark, documents, insult, harmless):
    rng = Random(0)

    def make_text(toxic):
        words = random_words(rng, rng.randrange(30, 60))
        for i, phrase in enumerate([insult] if toxic else harmless):
            words[10 * i + 5] = phrase
        return " ".join(words)

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    model = ToxicityModel.train(
        documents([make_text(toxic) for _, toxic in labels]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    test_labels = [True, False] * 20
    assert [
        score >= 0.5
        for score in collect_scores(model, documents(list(map(make_text, test_labels))))
    ] == test_labels


def test_vocabulary_retains_all_discriminative_terms(spark, documents):
    rng = Random(0)
    words_by_label = [
        [f"term{i:06}" for i in range(toxic, 24_000, 2)] for toxic in (0, 1)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)]
    docs_df = documents(
        [" ".join(rng.sample(words_by_label[toxic], 12_000)) for _, toxic in labels]
    )
    assert (
        len(
            ToxicityModel.train(
                docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
            ).models.terms
        )
        >= 24_000
    )


@pytest.mark.parametrize("texts", [[], ["calm", "quiet"]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(
    spark, documents, texts
):
    model = ToxicityModel.train(
        documents(texts), spark.createDataFrame([(0, 0), (1, 0)], LABELS_SCHEMA)
    )
    assert all(
        0 <= score < 0.5 for score in collect_scores(model, documents(EDGE_CASE_TEXTS))
    )
    assert collect_scores(model, documents([])) == []


def test_accuracy_on_held_out_sample_documents(spark, medium_source):
    predictions = {
        row.doc_id: row for row in toxicity_scores(spark, medium_source).collect()
    }
    assert (
        len(predictions)
        == run_duckdb_query(medium_source, "SELECT count(*) FROM documents")[1][0][0]
    )
    labels = run_duckdb_query(medium_source, "SELECT doc_id, toxic FROM labels")[1]
    label_matches = [
        predictions[doc_id].predicted == toxic
        for doc_id, toxic in labels
        if predictions[doc_id].held_out
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches) > 50
