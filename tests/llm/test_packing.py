"""Packing places each token once within sequence capacity, and beats best-fit decreasing where possible."""

from collections import defaultdict
from random import Random
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from nextshelf.llm.bpe import Vocabulary
from nextshelf.llm.genetic import Island
from nextshelf.llm.jobs import packed_pieces
from nextshelf.llm.packing import (
    SearchConfig,
    assemble_sequences,
    tokenize_and_chunk,
    pack_sequences,
)
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import run_duckdb_query


def count_gapless_sequences(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.offset, chunk.length)):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_triplet_lengths(count):
    """Return lengths that exactly fill `count` bins of size 100, three per bin: a hard case for greedy packing."""
    rng, lengths = Random(0), []
    for _ in range(count):
        first = rng.randint(38, 49)
        second = rng.randint(25, (100 - first) // 2)
        lengths += [first, second, 100 - first - second]
    return lengths


def test_crossover_assigns_each_item_once_within_bin_capacity():
    lengths = np.array(make_triplet_lengths(30))
    island = Island(lengths, 100, np.random.default_rng(0))
    recipient, donor = island.founders(2)
    for _ in range(50):
        recipient, donor = donor, island.cross(recipient, donor)
        bin_loads = np.bincount(donor, lengths)
        assert (
            0 < bin_loads.min() and bin_loads.max() <= 100 and bin_loads.sum() == 3000
        )


def test_search_needs_fewer_sequences_than_best_fit_decreasing(spark):
    lengths = make_triplet_lengths(80)
    greedy_count = (
        Island(np.array(lengths), 100, np.random.default_rng(0)).founders(1)[0].max()
        + 1
    )
    chunks_df = spark.createDataFrame(
        [(length,) for length in lengths], "length int"
    ).coalesce(2)
    packed_rows = pack_sequences(
        chunks_df, 100, SearchConfig(shard_pieces=120, epochs=3, children=150)
    ).collect()
    assert sorted(chunk.length for chunk in packed_rows) == sorted(lengths)
    assert count_gapless_sequences(packed_rows, 100) <= min(85, greedy_count - 5)


def test_handles_invalid_lengths_conflicting_columns_and_empty_input(spark):
    lengths = [None, -1, 0, 11, 10, 5, 5, 5]
    chunks_df = spark.createDataFrame(
        [(length,) for length in lengths], "length long"
    ).coalesce(1)
    packed_rows = pack_sequences(
        with_conflicting_columns(chunks_df, "key", "place", "shard", "offset"), 10
    ).collect()
    assert {chunk.length for chunk in packed_rows if chunk.sequence_id is None} == {
        None,
        -1,
        0,
        11,
    }
    assert (
        count_gapless_sequences(
            [chunk for chunk in packed_rows if chunk.sequence_id is not None], 10
        )
        == 3
    )
    assert [(chunk.key, chunk.place, chunk.shard) for chunk in packed_rows] == [
        ("key", "place", "shard")
    ] * 8
    assert pack_sequences(chunks_df.limit(0), 10).collect() == []


def test_edge_case_and_duplicate_documents_round_trip(spark, documents, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        *(" word" * count for count in (14, 15, 16, 31, 20_000)),
    ]
    packed_df = pack_sequences(
        tokenize_and_chunk(
            documents(texts), Vocabulary.read(spark, path), 16, end_id=2
        ),
        16,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    unpacked_ids = [[] for _ in texts]
    for chunk in sorted(packed_df.collect()):
        assert chunk.start == len(unpacked_ids[chunk.doc_id]) and (
            chunk.piece == 0 or chunk.length == 16
        )
        unpacked_ids[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    tokenizer = Tokenizer.from_file(path)
    assert unpacked_ids == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def test_sample_documents_pack_with_minimal_padding(
    spark, medium_source, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    docs = run_duckdb_query(medium_source, "SELECT doc_id, text FROM documents")[1]
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in docs
    }
    chunks = packed_pieces(spark, medium_source).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert all(
        c.ids_crc32
        == crc32(token_ids[c.doc_id][c.start : c.start + c.length].tobytes())
        for c in chunks
    )
    assert count_gapless_sequences(chunks, 1024) <= 1.01 * total_tokens / 1024
