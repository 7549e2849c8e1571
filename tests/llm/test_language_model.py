"""Test quantized Bloom filter counts, exact unigram scores, and the improvement from n-gram context."""

from collections import Counter
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from nextshelf.llm.bloom import LogFrequencyFilter, levels_to_counts
from nextshelf.llm.jobs import language_model_scores
from nextshelf.llm.language_model import LanguageModel
from nextshelf.llm.ngrams import Sharding, Tokens, encode_varints, decode_varints
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns, split_words
from tests.support import assert_rows_equal, run_duckdb_query, collect_sorted_rows


def tokens_of(text):
    return [word.encode().lower() for word in split_words(text)] + [None]


def reference_unigram_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for tokens in map(tokens_of, texts):
        yield len(tokens), sum(t in counts for t in tokens), sum(
            log10((counts[t] + 0.5) / total) for t in tokens
        )


def test_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = np.minimum(rng.zipf(1.5, len(keys)), 2**40)
    bloom = LogFrequencyFilter.of(keys, counts)
    exact_levels = np.array([int(count).bit_length() for count in counts])
    assert (bloom.levels(keys) >= exact_levels).all()
    assert (bloom.levels(keys) > exact_levels).mean() < 0.006 and (
        bloom.levels(absent_keys) > 0
    ).mean() < 0.006
    assert np.abs(np.log2(levels_to_counts(exact_levels) / counts)).max() <= 0.5


@pytest.mark.parametrize("order", [2, 3])
def test_scores_depend_on_word_order_and_match_without_broadcast(documents, order):
    rng = Random(order)

    def random_walk(length):
        steps = np.cumsum(rng.choices([1, 2], k=length)) % 50
        return [f"W{step}" for step in steps]

    train_texts = [" ".join(random_walk(200)) for _ in range(100)] + EDGE_CASE_TEXTS * 2
    model = LanguageModel.train(documents(train_texts), order, text_per_shard=10_000)
    assert model.statistics.shards > 5

    fluent = random_walk(100)
    texts = [
        " ".join(fluent),
        " ".join(rng.sample(fluent, 100)),
        " ".join(random_walk(100_000)),
        "É é",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(texts), "block", "scores", "shard", "score", "digest"
    )
    scored = model.score(docs)
    expected = [
        (doc_id, *baseline)
        for doc_id, baseline in enumerate(reference_unigram_scores(train_texts, texts))
    ]
    assert_rows_equal(
        scored.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    actual = collect_sorted_rows(scored, "doc_id", "score", "base_score", "block")
    assert actual[1][1] < actual[0][2] < actual[0][1] - 30
    assert all(
        -np.inf < score < 0 and block == "block" for _, score, _, block in actual
    )
    assert_rows_equal(
        model.score(docs, max_broadcast_bytes=0), collect_sorted_rows(scored)
    )


def test_tokens_round_trip_and_unigrams_use_separate_shards():
    tokens = Tokens.of(pa.array([" ".join(map(str, range(70_000))), "", "A a 7"]))
    ngrams, is_complete = Tokens.load(tokens.stored()).ngrams(2)
    assert all(map(np.array_equal, (ngrams, is_complete), tokens.ngrams(2)))
    unigrams, bigrams = (
        [(shard, part.itemsize) for shard, part in Sharding(6).deal(np.unique(n))]
        for n in ngrams
    )
    assert (unigrams, bigrams) == ([(0, 8), (1, 8), (2, 8)], [(3, 4), (4, 4), (5, 4)])


@pytest.mark.parametrize("shards", [2, 6, 1_000_000])
@pytest.mark.parametrize("order", [1, 3])
def test_serialized_shards_match_partitioned_keys(shards, order):
    keys = np.unique(
        Tokens.of(pa.array([" ".join(map(str, range(500))), ""])).ngrams(order)[0]
    )
    (serialized, sizes), partitions = Sharding(shards).parcels(keys), list(
        Sharding(shards).deal(keys)
    )
    assert serialized.to_pylist() == [
        {"shard": shard, "keys": part.tobytes()} for shard, part in partitions
    ]
    assert sizes.tolist() == [len(part) for _, part in partitions]


def test_varint_encoding_round_trips_small_and_large_counts():
    lists = [[0, 1, 127], [], [128, 16_383, 16_384], [2**32, 2**63 - 1]]
    encoded = encode_varints(
        np.array(sum(lists, [])), np.array([len(counts) for counts in lists])
    ).to_pylist()
    assert [len(binary) for binary in encoded[:3]] == [3, 0, 7]
    assert [
        decode_varints(np.frombuffer(binary, np.uint8)).tolist() for binary in encoded
    ] == lists
    assert decode_varints(np.frombuffer(b"".join(encoded), np.uint8)).tolist() == sum(
        lists, []
    )


def test_lookups_handle_multiple_arrow_batches_and_duplicate_rows(spark, documents):
    docs = documents(
        ["a b a c", "a b a c", None, "", "c a b"] * 4, [1, 1, None, None, 2] * 4
    )
    model = LanguageModel.train(docs, text_per_shard=40)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        actual = model.score(docs, max_broadcast_bytes=0).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(actual) == 20 and Counter(actual) == Counter(model.score(docs).collect())


def test_handles_empty_tables_and_empty_shards(documents):
    untrained = LanguageModel.train(documents([]))
    sparse = LanguageModel.train(documents(["a" * 40]), 2, 1)
    for limit in (-1, 10**6):
        assert collect_sorted_rows(
            untrained.score(documents(["a b", None]), limit), "n_known", "score"
        ) == [(0, 0), (0, 0)]
        assert collect_sorted_rows(
            sparse.score(documents(["a b c"]), limit), "n_tokens", "n_known"
        ) == [(4, 1)]
        assert sparse.score(documents([]), limit).collect() == []


def test_sample_document_scores_match_reference_and_improve_with_context(
    spark, medium_source
):
    docs = run_duckdb_query(
        medium_source, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )[1]
    holdout_mask = [crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in docs]
    train_texts = [
        text for (_, text), is_held_out in zip(docs, holdout_mask) if not is_held_out
    ]
    train_token_count = sum(len(tokens_of(text)) for text in train_texts)
    actual = sorted(language_model_scores(spark, medium_source).collect())
    for row, is_held_out, baseline in zip(
        actual,
        holdout_mask,
        reference_unigram_scores(train_texts, [text for _, text in docs]),
        strict=True,
    ):
        assert (row.held_out, row.train_tokens) == (is_held_out, train_token_count)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(baseline)
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.7
