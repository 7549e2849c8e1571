"""Test that fingerprints estimate the Jaccard similarity of shingle sets for both short and long texts."""

from random import Random
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from nextshelf.llm.fingerprints import Fingerprinter
from nextshelf.llm.jobs import document_fingerprints
from tests.llm.texts import EDGE_CASE_TEXTS, random_words, shingles_of
from tests.support import run_duckdb_query, collect_sorted_rows


@pytest.mark.parametrize("length, bits", [(8, 4), (60, 1), (60, 8), (1500, 4)])
def test_jaccard_estimates_are_accurate_and_unbiased(spark, length, bits):
    rng = Random(length)
    hasher = Fingerprinter(bits=bits)
    pairs = []
    for _ in range(80):
        words = random_words(rng, length)
        prefix_length = rng.randint(length * 3 // 4, length)
        texts = " ".join(words), " ".join(
            words[:prefix_length] + random_words(rng, length - prefix_length)
        )
        shingles_a, shingles_b = (set(shingles_of(text)) for text in texts)
        pairs.append(
            (*texts, len(shingles_a & shingles_b) / len(shingles_a | shingles_b))
        )
    df = spark.createDataFrame(pairs, "a string, b string, exact double").coalesce(1)
    df = df.withColumns({column: hasher.fingerprint(col(column)) for column in "ab"})
    errors = [
        row[0]
        for row in df.select(
            hasher.likeness(col("a"), col("b")) - col("exact")
        ).collect()
    ]
    assert abs(mean(errors)) < 0.015
    assert max(map(abs, errors)) < 0.16


def test_edge_case_fingerprints_match_only_when_shingles_match(documents):
    hasher = Fingerprinter()
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE two three four",
        " ".join(random_words(Random(0), 200_000)),
    ]
    actual = dict(
        collect_sorted_rows(
            documents(texts).select("doc_id", hasher.fingerprint(col("text")))
        )
    )
    assert {len(fingerprint) for fingerprint in actual.values()} == {256}
    shingles = list(map(shingles_of, texts))
    assert all(
        (actual[a] == actual[b]) == (shingles[a] == shingles[b])
        for a in actual
        for b in actual
    )

    similarity_to_empty = hasher.likeness(col("text"), lit(actual[0]))
    similarities = dict(
        collect_sorted_rows(
            documents([*actual.values(), None]).select("doc_id", similarity_to_empty)
        )
    )
    assert [similarities.pop(doc_id) for doc_id in (0, 1, 2, 3, len(texts))] == [
        1,
        1,
        1,
        1,
        None,
    ]
    assert all(0 <= value < 0.08 for value in similarities.values())
    assert documents([]).select(hasher.fingerprint(col("text"))).collect() == []


def test_duplicate_sample_documents_have_equal_fingerprints(spark, small_source):
    actual = dict(collect_sorted_rows(document_fingerprints(spark, small_source)))
    id_pairs = run_duckdb_query(
        small_source,
        "SELECT doc_id, min(doc_id) OVER (PARTITION BY text) FROM documents",
    )[1]
    assert len(actual) == len(id_pairs) and all(
        actual[doc_id] == actual[first_id] for doc_id, first_id in id_pairs
    )


def test_rejects_sizes_that_cannot_be_bit_packed():
    for kwargs in ({"bins": 100}, {"bits": 3}):
        with pytest.raises(ValueError):
            Fingerprinter(**kwargs)
