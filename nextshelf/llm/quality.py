"""Threshold-based text quality rules, compiled into a single expression with no shuffles or UDFs.

Words are delimited by ASCII whitespace. Lines are split on \\n and counted only if they contain a word.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from nextshelf.llm.expressions import (
    WORD_PATTERN,
    let,
    map_windows,
    null_to_empty,
    total,
    window_hashes,
    extract_words,
)
from nextshelf.llm.frames import with_struct_fields

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# The most common function words in the languages that the default rules accept.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it not of on or that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las los no para por que se su un una y",
    "fr": "au dans de des du en est et la le les par pas pour que qui sur un une",
}
ALL_STOP_WORDS = tuple(
    sorted({word for words in STOP_WORDS.values() for word in words.split()})
)


class Rule(NamedTuple):
    """Inclusive bounds on the metric named by `measure`, optionally divided by the metric named by `per`.

    The rule is skipped for texts with fewer than `from_words` words, where the ratio is unreliable.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0


BASE_RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repeated_phrases", "n_repeat_words", "n_words", most=0.3),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", least=2, most=12),
    Rule("symbols", "n_symbols", "n_words", most=0.25),
    Rule("few_letters", "n_letterless_words", "n_words", most=0.4),
    Rule("capitals", "n_capital_runs", "n_words", most=0.5),
    Rule("few_stop_words", "n_stop_words", "n_words", least=0.03, from_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", "n_lines", most=0.5, from_words=50),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Add the `compute_text_metrics` columns for each full `text`, the names of its `failed_rules` and a `kept` flag.

    Null text is treated as empty, so all its counts are 0. Ratios with a zero denominator and values equal to a
    bound both pass. Each row is evaluated independently.
    """
    return with_struct_fields(docs, _evaluate_rules(col("text"), rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return the rows that `assess_quality` would flag as `kept`, without adding columns."""
    return docs.filter(_evaluate_rules(col("text"), rules, stop_words)["kept"])


def compute_text_metrics(
    text: Column, stop_words: Sequence[str] = ALL_STOP_WORDS
) -> Column:
    """Return a struct of the metrics that rules can reference.

    `n_dup_lines` counts lines equal to an earlier one. `n_repeat_words` counts the words inside eight-word
    windows that occur more than once, including the first occurrence.
    """
    text, stop_word_variants = null_to_empty(text), [
        *stop_words,
        *map(str.capitalize, stop_words),
    ]

    def count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_letterless_words": regexp_count(text, lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")),
            "n_capital_runs": regexp_count(text, lit(r"\p{Lu}{2,}+")),
            "n_stop_words": count_matching(
                words, lambda word: word.isin(stop_word_variants)
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_matching(
                lines, lambda line: line.substr(1, 2).isin("- ", "* ", "• ")
            ),
            "n_ellipsis_lines": count_matching(
                lines, lambda line: line.endswith("...") | line.endswith("…")
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _evaluate_rules(
    text: Column, rules: Sequence[Rule], stop_words: Sequence[str]
) -> Column:
    def apply_rules(metrics: Column) -> Column:
        violations = array(
            *(when(_violates_rule(rule, metrics), rule.name) for rule in rules)
        )
        failed_rules = array_compact(violations.cast("array<string>"))
        return metrics.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    return let(compute_text_metrics(text, stop_words), apply_rules)


def _violates_rule(rule: Rule, metrics: Column) -> Column:
    """Return true if the rule is violated; otherwise false, or null if a bound is missing or the ratio is undefined."""
    value = (
        try_divide(metrics[rule.measure], metrics[rule.per])
        if rule.per
        else metrics[rule.measure]
    )
    return (metrics["n_words"] >= rule.from_words) & (
        (value < lit(rule.least)) | (value > lit(rule.most))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    A hash check short-circuits the common case of no repeats. Otherwise, sorting makes duplicate windows adjacent.
    """

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                get(windows, i - 1)["words"], get(windows, i + 1)["words"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: F.least(
                    get(starts, i + 1) - start, lit(REPEAT_WINDOW)
                ),
            )
        )

    num_distinct = size(array_distinct(window_hashes(words, REPEAT_WINDOW)))
    phrases = map_windows(words, REPEAT_WINDOW, lambda window: concat_ws(" ", window))
    indexed_phrases = transform(
        phrases,
        lambda phrase, start: struct(phrase.alias("words"), start.alias("start")),
    )
    num_repeated = let(
        let(sort_array(indexed_phrases), find_duplicate_starts), count_covered_words
    )
    return when(num_distinct > size(words) - REPEAT_WINDOW, 0).otherwise(num_repeated)
