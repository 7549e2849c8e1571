"""Quality counts match a pure-Python reference, and each rule rejects the defect it targets."""

from collections import Counter
from random import Random

from nextshelf.llm.jobs import quality_verdicts
from nextshelf.llm.quality import Rule, assess_quality, drop_low_quality
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    random_words,
    random_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, run_duckdb_query, collect_sorted_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_repetitive_and_long_texts(documents):
    rng = Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "#\t", "\n"], k=rng.randrange(90)))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a " * 9,
        random_prose(rng, 60_000) * 2,
    ]
    expected = [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        assess_quality(documents(texts)).select("doc_id", *COUNT_COLUMNS), expected
    )


def test_each_rule_rejects_only_its_target_defect(documents):
    rng = Random(1)
    lines = [random_prose(rng, 6) for _ in range(12)]
    # Synthetic texts, keyed by the rule each one deliberately violates.
    text_by_rule = {
        "": "\n".join(lines),
        "too_short": random_prose(rng, 19),
        "repeated_phrases": " ".join(lines + lines[:3]),
        "word_length": " ".join([*lines, "z" * 900]),
        "symbols": "### ".join(lines),
        "few_letters": " ".join([*lines, *map(str, range(60))]),
        "capitals": " ".join([*lines, random_prose(rng, 100).upper()]),
        "few_stop_words": " ".join(random_words(rng, 80)),
        "repeated_lines": "\n".join([" ".join(lines), *["menu"] * 7]),
        "bullet_lines": "- " + "\n- ".join(lines),
        "cut_off_lines": "...\n".join(lines),
    }
    docs_df = documents(list(text_by_rule.values()))
    expected = [
        (doc_id, rule_name.split(), not rule_name)
        for doc_id, rule_name in enumerate(text_by_rule)
    ]
    assert (
        collect_sorted_rows(assess_quality(docs_df), "doc_id", "failed_rules", "kept")
        == expected
    )
    assert collect_sorted_rows(drop_low_quality(docs_df)) == [(0, text_by_rule[""])]


def test_bounds_are_inclusive_and_other_columns_are_preserved(documents):
    rules = [Rule("symbols", "n_symbols", "n_words", least=0.25, most=0.5)]
    docs_df = with_conflicting_columns(
        documents(["a b c #", "a #", "#", "a", None], [1, 1, 2, 3, None]),
        "fields",
        "kept",
        "a.b",
    )
    verdicts = collect_sorted_rows(
        assess_quality(docs_df, rules), "doc_id", "kept", "fields", "`a.b`"
    )
    assert [row[:2] for row in verdicts] == [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
        (3, False),
    ]
    assert {row[2:] for row in verdicts} == {("fields", "a.b")}
    assert assess_quality(documents([])).collect() == []
    assert drop_low_quality(docs_df, rules=[]).count() == 5


def test_verdicts_match_quality_labels(spark, medium_source):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, medium_source).collect()
    }
    label_matches = []
    labels_query = (
        "SELECT doc_id, text, quality FROM documents JOIN labels USING (doc_id)"
    )
    for doc_id, text, quality_label in run_duckdb_query(medium_source, labels_query)[1]:
        counts, row = reference_quality_counts(text), verdicts[doc_id]
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)
        label_matches += [row.kept == quality_label] * (counts[0] >= 20)
    assert sum(label_matches) >= 0.98 * len(label_matches)
