"""Site rules take precedence, and mined rules match an exhaustive search. All URLs are synthetic."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from nextshelf.llm.jobs import SITE_RULES
from nextshelf.llm.urls import SiteRule, classify_urls, mine_rules
from tests.llm.texts import random_words, with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows

EXAMPLES_SCHEMA = "url string, unwanted boolean"


@pytest.fixture
def casino_rule(spark):
    rule = ["host:casino", "path:play"], "host:casino", 1.0
    return spark.createDataFrame(
        [rule], "tokens array<string>, key string, confidence double"
    )


def test_mined_rules_are_minimal_high_confidence_itemsets(spark):
    rng = Random(0)
    examples = [(None, True), ("http://free", None)]
    total_counts = Counter()
    unwanted_counts = Counter()
    for _ in range(600):
        first, second = rng.sample(["free", "bets", "news", "casino", "shop"], 2)
        path = rng.choice(["play", "read", "help"])
        is_unwanted = "casino" in (first, second) or (
            {first, second} == {"free", "bets"} and path != "help"
        )
        examples.append(
            (f"https://{first}-{second}/{path}/{rng.randrange(99)}", is_unwanted)
        )
        tokens = sorted([f"host:{first}", f"host:{second}", f"path:{path}"])
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        unwanted_counts.update(itemsets * is_unwanted)
    confident_rules = [
        rule
        for rule, count in unwanted_counts.items()
        if count >= 8 and count / total_counts[rule] >= 0.9
    ]
    minimal_rules = [
        rule
        for rule in confident_rules
        if not any(set(other) < set(rule) for other in confident_rules)
    ]
    assert sorted(map(len, minimal_rules)) == [1, 3, 3]
    rules_df = mine_rules(spark.createDataFrame(examples, EXAMPLES_SCHEMA).coalesce(2))
    assert_rows_equal(
        rules_df.select("tokens", "support", "confidence"),
        [(list(r), unwanted_counts[r], 1.0) for r in minimal_rules],
    )


def test_frequent_url_with_many_tokens_stays_tractable(spark):
    url = "http://x/" + "/".join(random_words(Random(0), 300))
    examples_df = spark.createDataFrame(
        [(url, True)] * 50 + [("http://x/", False)] * 50, EXAMPLES_SCHEMA
    ).coalesce(2)
    classified_df = classify_urls(
        examples_df, [], mine_rules(examples_df, basket_tokens=5)
    )
    assert Counter(collect_sorted_rows(classified_df, "unwanted", "verdict")) == {
        (True, "block"): 50,
        (False, "allow"): 50,
    }


def test_rule_for_long_url_can_include_low_confidence_token(spark):
    template = "http://www.hot.example.com/{}/shop/item/view?page&ref&sort"
    rows = [(template.format("de"), True), (template.format("en"), False)] * 20 + [
        ("http://calm/de/", False)
    ] * 80
    examples_df = spark.createDataFrame(rows, EXAMPLES_SCHEMA).coalesce(2)
    classified_df = classify_urls(examples_df, [], mine_rules(examples_df))
    assert Counter(collect_sorted_rows(classified_df, "unwanted", "verdict")) == {
        (True, "block"): 20,
        (False, "allow"): 100,
    }


@pytest.mark.parametrize("basket_tokens", [5, 10])
def test_rules_for_long_and_short_urls_match_exhaustive_search(spark, basket_tokens):
    rng = Random(1)
    examples = []
    total_counts = Counter()
    unwanted_counts = Counter()
    for _ in range(300):
        words = set(rng.sample("abcdefghijkl", rng.choice([3, 5, 7, 11])))
        words |= ({"twin", "triplet"} if "a" in words else set()) | (
            {"double"} if "b" in words else set()
        )
        words |= {"casino"} if rng.random() < 0.05 else set()
        is_unwanted = "casino" in words or rng.random() < (
            0.95 if words >= set("abc") or words >= set("defg") else 0.2
        )
        tokens = sorted(f"path:{word}" for word in words)
        examples.append(("http:///" + "/".join(sorted(words)), is_unwanted))
        itemsets = [
            itemset
            for size in range(len(tokens))
            for itemset in combinations(tokens, size + 1)
        ]
        total_counts.update(itemsets)
        unwanted_counts.update(itemsets * is_unwanted)
    minimal_rules = []
    for rule in sorted(unwanted_counts, key=len):
        if (
            unwanted_counts[rule] >= 8
            and unwanted_counts[rule] / total_counts[rule] >= 0.9
            and not any(map(set(rule).issuperset, minimal_rules))
        ):
            minimal_rules.append(rule)
    assert {1, 3, 4, 5} <= set(map(len, minimal_rules))
    expected = [
        (
            list(r),
            min(r, key=lambda t: total_counts[(t,)]),
            unwanted_counts[r],
            unwanted_counts[r] / total_counts[r],
        )
        for r in minimal_rules
    ]
    rules_df = mine_rules(
        spark.createDataFrame(examples, EXAMPLES_SCHEMA).coalesce(2),
        basket_tokens=basket_tokens,
    )
    assert_rows_equal(rules_df, expected)


def test_classify_urls_returns_host_path_rule_and_verdict(spark, casino_rule):
    expected = [
        (
            "http://A.Example.NET/en/1?x=/de/#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        (
            "http://casino.example.net/en/play",
            "casino.example.net",
            "/en/play",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?u=http://b.net/", "example.net", "", None, "allow"),
        ("x://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", "allow"),
        (
            "http://casino.com/" + "a/" * 50_000 + "play",
            "casino.com",
            "/" + "a/" * 50_000 + "play",
            None,
            "block",
        ),
        ("http://casino.com/help", "casino.com", "/help", None, "allow"),
        ("http://tie.com/", "tie.com", "/", "tie.com/", "block"),
        *[(url, "", "", None, "allow") for url in (None, "", "", "example.net/")],
    ]
    extra_columns = "basket", "found", "key", "tokens"
    pages_df = with_conflicting_columns(
        spark.createDataFrame([row[:1] for row in expected], "url string"),
        "host",
        *extra_columns,
    )
    site_rules = [
        *SITE_RULES,
        SiteRule("allow", "tie.com", "/"),
        SiteRule("block", "tie.com", "/"),
    ]
    classified_df = classify_urls(pages_df, site_rules, casino_rule).select(
        "url", "host", "path", "rule", "verdict", *extra_columns
    )
    assert_rows_equal(classified_df, [(*row, *extra_columns) for row in expected])


def test_empty_input_returns_no_rules_or_verdicts(spark, casino_rule):
    empty_df = spark.createDataFrame([], EXAMPLES_SCHEMA).coalesce(1)
    assert mine_rules(empty_df).collect() == []
    assert classify_urls(empty_df, SITE_RULES, casino_rule).collect() == []
