"""MinHash signatures are unbiased, and duplicate clusters match a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from nextshelf.llm import linking
from nextshelf.llm.bags import Bags
from nextshelf.llm.near_duplicates import (
    MatchConfig,
    find_duplicate_clusters,
    keep_one_per_class,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    random_words,
    shingles_of,
    weighted_jaccard,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return words


def brute_force_clusters(texts):
    bags, cluster_ids = list(map(shingles_of, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and weighted_jaccard(bags[a], bags[b]) >= 0.8
        ):
            target_id, merged_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                target_id if value == merged_id else value for value in cluster_ids
            ]
    return list(enumerate(cluster_ids))


def test_signature_match_rate_estimates_weighted_jaccard():
    rng = Random(0)
    words = random_words(rng, 40)
    texts = ["a b c d e " * 3, "a b c d e " * 11, "a " * 300, "a " * 700, "a", ""]
    texts += [
        " ".join(words),
        " ".join(words * 2),
        " ".join(apply_random_edits(rng, words, 2) * 3),
    ]
    expected = np.array(
        [
            [weighted_jaccard(shingles_of(a), shingles_of(b)) for a in texts]
            for b in texts
        ]
    )
    bags = Bags.of(pa.array(texts), 5)
    assert bags.similarities() == pytest.approx(expected)
    signatures = bags.signatures(2000)
    assert (signatures[:, None] == signatures).mean(axis=2) == pytest.approx(
        expected, abs=0.035
    )
    assert (Bags.of(pa.array(texts[7:8]), 5).signatures(2000) == signatures[7]).all()


def test_clusters_match_brute_force_when_buckets_exceed_tile_size(documents):
    rng = Random(1)
    original, passage, chain = (random_words(rng, 120) for _ in range(3))
    texts = [apply_random_edits(rng, original, rng.randrange(5)) for _ in range(90)]
    texts += [passage + random_words(rng, rng.randint(10, 60)) for _ in range(60)]
    texts += [chain := apply_random_edits(rng, chain, 2) for _ in range(40)]
    long_doc = random_words(rng, 30_000)
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 300),
        *(["again"] * count for count in (84, 104, 200)),
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 50 < len({cluster_id for _, cluster_id in expected}) < 120
    assert_rows_equal(
        find_duplicate_clusters(documents(texts), MatchConfig(tile_docs=16)).drop(
            "rows"
        ),
        expected,
    )


def test_shared_template_does_not_trigger_all_pairs_comparison(documents, monkeypatch):
    rng = Random(2)
    member_counts = []
    original_link_tiles = linking._link_tiles

    def link_tiles_spy(members_df, *args):
        member_counts.append(members_df.count())
        return original_link_tiles(members_df, *args)

    monkeypatch.setattr(linking, "_link_tiles", link_tiles_spy)
    template = random_words(rng, 60)
    pages = [" ".join(template + random_words(rng, 30)) for _ in range(400)]
    clusters_df = find_duplicate_clusters(
        documents(pages + [f"{page} again" for page in pages[:50]]),
        MatchConfig(tile_docs=16),
    )
    assert_rows_equal(
        clusters_df.drop("rows"), [(doc_id, doc_id % 400) for doc_id in range(450)]
    )
    assert member_counts[0] > 1000 and member_counts[1] < 100


def test_deduplicates_matching_texts_and_repeated_rows(documents):
    extra_columns = "node", "digest", "rows", "row", "class_id"
    docs_df = documents(
        ["a b", "A  b", "a b", "c", "c", None, "", "c", "c"],
        [5, 3, 3, 7, 7, 8, 9, None, None],
    )
    deduped_df = keep_one_per_class(
        with_conflicting_columns(docs_df, *extra_columns).select(
            *extra_columns, "text", "doc_id"
        )
    )
    assert deduped_df.columns == [*extra_columns, "text", "doc_id"]
    assert_rows_equal(
        deduped_df.drop("text"),
        [(*extra_columns, doc_id) for doc_id in (3, 7, 8, None, None)],
    )


def test_empty_input_returns_no_rows(documents):
    assert keep_one_per_class(documents([])).collect() == []
