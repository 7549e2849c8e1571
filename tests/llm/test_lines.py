"""Test that deduplication removes later occurrences of three-line spans and preserves all other lines."""

from random import Random

from nextshelf.llm.jobs import deduplicated_lines
from nextshelf.llm.lines import remove_repeated_lines
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns, split_words
from tests.support import assert_matches_definition, assert_rows_equal


def reference_deduplicate_lines(texts):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed = (text or "").split("\n"), set()
        for i, span in enumerate(zip(lines, lines[1:], lines[2:])):
            if span in seen and split_words("".join(span)):
                removed |= {i, i + 1, i + 2}
            seen.add(span)
        yield doc_id, text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


def test_handles_overlapping_blank_skewed_and_long_duplicates(
    documents, nothing_broadcast
):
    rng = Random(0)
    texts = [
        "\n".join(rng.choices([*"abcdefg", "", " "], k=rng.randrange(9)))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["x\ny\nz"] * 200,
        "\n".join(str(n % 30_000) for n in range(50_000)),
    ]
    assert_rows_equal(
        remove_repeated_lines(documents(texts)),
        list(reference_deduplicate_lines(texts)),
    )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(documents):
    column_names = "document", "starts", "start", "hash", "first", "fields"
    docs = documents(
        ["a\nb\nc", "a\nb\nc\nd", "e\nf\ng", "e\nf\ng", "e\nf\ng"], [None, 1, 2, 2, 3]
    )
    expected = [
        (None, "a\nb\nc", 0),
        (1, "d", 3),
        (2, "e\nf\ng", 0),
        (2, "e\nf\ng", 0),
        (3, "", 3),
    ]
    deduplicated = remove_repeated_lines(
        with_conflicting_columns(docs, "lines_removed", *column_names)
    )
    assert_rows_equal(deduplicated, [(*row, *column_names) for row in expected])
    assert remove_repeated_lines(documents([])).collect() == []


def test_deduplicated_sample_documents_match_reference(spark, medium_source):
    assert_matches_definition(
        deduplicated_lines(spark, medium_source), medium_source, "texts_without_repeats"
    )
