"""Test BPE encoding and decoding against the tokenizers library, and merging against a reference implementation."""

import hashlib
import json
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from nextshelf.llm import bpe
from nextshelf.llm.batches import parent_indices
from nextshelf.llm.jobs import token_digests
from nextshelf.llm.merges import MergeTable
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, run_duckdb_query

# Synthetic text fragments that cover tokenizer edge cases.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　​\0.,:;!?'\"-<|>_×ßÉÿİΣς٣½7é",
    *[
        "  ",
        "\n\n",
        "'s",
        "'LL",
        "the",
        " The",
        "ing",
        "aaaa",
        "2024",
        "漢字",
        "한국",
        "👩‍👩‍👧",
        "</w>",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request, spark, tokenizer_dir):
    path = f"{tokenizer_dir}/{request.param}"
    return bpe.Vocabulary.read(spark, path), Tokenizer.from_file(path)


def reference_bpe_merge(symbols, merges):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    while candidates := [
        (ranks[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        i = min(candidates)[1]
        symbols = [*symbols[:i], merges[symbols[i], symbols[i + 1]], *symbols[i + 2 :]]
    return symbols


@pytest.mark.parametrize("seed", range(8))
def test_random_merge_tables_match_reference(seed):
    rng, vocab, merges = Random(seed), ["a", "b", "c"], {}
    while len(merges) < 40:
        left, right = rng.choices(range(min(len(vocab), 15)), k=2)
        merged = vocab[left] + vocab[right]
        vocab += [merged] * (merged not in vocab)
        merges[left, right] = vocab.index(merged)
    if seed % 2:
        merges = dict(rng.sample(list(merges.items()), len(merges)))
    words = [
        rng.choices(range(3), k=rng.choice([1, 2, 3, 5, 8, 13, 70])) for _ in range(400)
    ]

    sizes = np.array(list(map(len, words)))
    tokens, word_ids = MergeTable(merges, len(vocab)).encode(
        np.concatenate(words), parent_indices(sizes)
    )
    assert [tokens[word_ids == n].tolist() for n in range(400)] == [
        reference_bpe_merge(word, merges) for word in words
    ]


def test_compatibility_check_accepts_only_correct_tokenization():
    table = MergeTable({(1, 2): 3, (0, 1): 4}, 5)
    proposed, _ = table.propose(np.array([0, 1, 2]), np.zeros(3, int))
    assert proposed.tolist() == [4, 2]
    assert table.compatible(np.array([4, 0]), np.array([2, 3])).tolist() == [
        False,
        True,
    ]


def test_edge_case_texts_match_reference_tokenizer(tokenizers, monkeypatch):
    monkeypatch.setattr(bpe, "_KNOWN_CHUNKS", 500)
    (vocabulary, reference), rng = tokenizers, Random(1)
    for _ in range(3):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(3000)
        ]
        texts += ["".join(rng.choices("etaoinshr", k=5000)), "=" * 999, ""]
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        ids, sizes = vocabulary.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])
        ] == expected
        decoded = reference.decode_batch(expected, skip_special_tokens=False)
        assert vocabulary.decode(ids, sizes).to_pylist() == decoded


def test_column_functions_handle_edge_case_duplicate_and_long_texts(
    tokenizers, documents
):
    (vocabulary, reference), texts = tokenizers, [
        *EDGE_CASE_TEXTS,
        "a",
        "So long, again. " * 30_000,
    ]
    ids = [reference.encode(text or "", add_special_tokens=False).ids for text in texts]
    expected = [
        (n, np.array(row, "<u4").tobytes(), reference.decode(row, False))
        for n, row in enumerate(ids)
    ]
    encoded = documents(texts).select(
        "doc_id", bpe.encode(col("text"), vocabulary).alias("ids")
    )
    assert_rows_equal(
        encoded.withColumn("text", bpe.decode(col("ids"), vocabulary)), expected
    )
    assert documents([]).select(bpe.round_trip(col("text"), vocabulary)).collect() == []
    assert_rows_equal(
        documents([None]).select(bpe.decode(col("text").cast("binary"), vocabulary)),
        [("",)],
    )
    assert_rows_equal(
        documents([None]).select(bpe.encode(col("text"), vocabulary)), [(b"",)]
    )


def test_decoding_partial_utf8_matches_reference_tokenizer(tokenizers):
    vocabulary, reference = tokenizers
    ids = (
        np.random.default_rng(0).integers(300, size=(500, 4)).astype(bpe.TOKEN_ID_DTYPE)
    )
    assert vocabulary.decode(
        ids.ravel(), np.full(500, 4)
    ).to_pylist() == reference.decode_batch(ids.tolist())


def test_rejects_unsupported_tokenizer_configs(tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_50k.json", encoding="utf-8") as file:
        config = json.load(file)
    for section, override in (
        ("model", {"dropout": 0.1}),
        ("pre_tokenizer", {"use_regex": False}),
    ):
        with pytest.raises(ValueError, match="not supported"):
            bpe.Vocabulary(config | {section: config[section] | override})


def test_sample_document_digests_match_reference_tokenizer(
    spark, small_source, tokenizer_dir
):
    reference = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    expected = []
    for doc_id, text in run_duckdb_query(
        small_source, "SELECT doc_id, text FROM documents"
    )[1]:
        ids = reference.encode(text, add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert_rows_equal(token_digests(spark, small_source), expected)
