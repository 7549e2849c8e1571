"""URL filtering by site rules first, then by association rules mined from labelled URLs.

An association rule marks URLs that contain all of its tokens as unwanted. Rules are stored in an inverted index
keyed by their rarest token, so each URL is tested against only a few candidate rules. No Python runs in tasks.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    expr,
    forall,
    get,
    inline,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from nextshelf.llm.expressions import ascii_lower, null_to_empty
from nextshelf.llm.frames import broadcast_if_small, unique_column_name
from nextshelf.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query of a URL.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """An allow or block rule for paths that start with `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to a `/`, `?` or `#`; empty without `://`."""
    return ascii_lower(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a `?` or `#`."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct lowercase alphabetic tokens, prefixed with their URL part, like `host:casino`."""

    def tokenize_part(part: str, group: int) -> Column:
        text = lower(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group))
        tokens = regexp_extract_all(text, lit(r"\p{L}+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{part}:"), token))

    return sort_array(
        array_distinct(
            concat(
                tokenize_part("host", 1),
                tokenize_part("path", 2),
                tokenize_part("query", 3),
            )
        )
    )


def mine_rules(
    examples: DataFrame,
    min_support: float = 0.005,
    min_examples: int = 8,
    min_confidence: float = 0.9,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine blocking rules from rows of `url` and boolean `unwanted`, ignoring rows where either is null.

    A rule must match a `min_support` fraction of the unwanted examples, at least `min_examples` of them, and reach
    `min_confidence` over all examples it matches. Supersets of other rules are dropped. Returns `tokens`, the
    rarest token as `key`, `support` (a count) and `confidence`; the result is empty if no example is unwanted.

    The search is exhaustive. Tokens that form a rule alone are pruned, as no longer rule can contain them, and
    tokens that always co-occur are collapsed to one representative. FP-growth enumerates every subset of a frequent
    basket, so it only handles URLs with at most `basket_tokens` remaining tokens; the rest use a level-wise search.
    That threshold only splits the work between the two algorithms and does not affect the result.
    """
    examples = examples.dropna(subset=["url", "unwanted"]).select(
        tokenize_url(col("url")).alias("basket"), "unwanted"
    )
    baskets = examples.groupBy("basket").agg(
        count_if("unwanted").alias("support"), count("*").alias("examples")
    )
    baskets = materialize(baskets)
    min_count = max(
        1,
        min_examples,
        math.ceil(min_support * (baskets.agg(F.sum("support")).first()[0] or 0)),
    )
    is_confident = col("support") / col("examples") >= min_confidence

    frequent_tokens = _frequent_tokens(baskets, min_count)
    singletons = frequent_tokens.selectExpr(
        "array(token) AS tokens", "token AS key", "support", "examples"
    )
    low_confidence_tokens = broadcast_if_small(
        frequent_tokens.filter(~is_confident).selectExpr("token", "examples AS spread")
    )
    pruned = (
        baskets.withColumn("token", explode("basket"))
        .join(low_confidence_tokens, "token")
        .groupBy(*baskets.columns)
    )
    pruned = materialize(pruned.agg(sort_array(collect_list("token")).alias("items")))
    is_long = (size("items") > basket_tokens) & (col("support") > 0)
    baskets = materialize(
        pruned.groupBy("items").agg(*_support_aggregates()).withColumn("long", is_long)
    )

    # A rule is either a subset of a long unwanted basket or gets all its support from the short ones.
    short_baskets = (
        examples.filter("unwanted")
        .join(pruned.filter(~is_long), "basket")
        .select("items")
    )
    itemset_counts = (
        _join_matching_rules(
            baskets,
            "items",
            _mine_frequent_token_sets(short_baskets, low_confidence_tokens, min_count),
        )
        .groupBy("tokens", "key")
        .agg(*_support_aggregates())
    )
    rules = materialize(itemset_counts.unionByName(singletons).filter(is_confident))
    supersets = _join_matching_rules(
        rules.selectExpr("tokens AS longer"), "longer", rules
    ).filter("longer <> tokens")
    rules = rules.join(supersets.selectExpr("longer AS tokens"), "tokens", "anti")
    for itemsets in _mine_levelwise(baskets, singletons, min_count, is_confident):
        rules = rules.unionByName(itemsets.filter(is_confident))
    return _expand_equivalent_tokens(
        materialize(rules.drop("key").distinct()), frequent_tokens
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the matching site `rule` and `mined_rule`, and the `verdict`.

    The longest matching site rule takes precedence, with ties going to the blocking rule. If none matches, a URL
    is blocked if it matches a mined rule, and the highest-confidence match is reported. A null URL, or one without
    `://`, has an empty host and path and is allowed. Duplicate rows are preserved.
    """
    basket_col = unique_column_name(pages, "basket")
    match_col = unique_column_name(pages, "found")
    url = col("url")
    matches = _join_matching_rules(
        pages.select(tokenize_url(url).alias("basket")),
        "basket",
        mined_rules,
        "confidence",
    )
    best_match = F.min(struct(-col("confidence"), "tokens"))["tokens"]
    matches = materialize(
        matches.groupBy("basket").agg(best_match).toDF(basket_col, match_col)
    )

    site_match = _match_site_rule(col("host"), col("path"), site_rules)
    verdict = coalesce(
        site_match["verdict"], when(col(match_col).isNull(), ALLOW).otherwise(BLOCK)
    )
    return (
        pages.join(matches, tokenize_url(url) == col(basket_col), "left")
        .withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumns(
            {
                "rule": site_match["name"],
                "verdict": verdict,
                "mined_rule": array_join(match_col, " "),
            }
        )
        .drop(basket_col, match_col)
    )


def _match_site_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    def build_match_expr(rule: SiteRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        return when(
            is_match, struct(name.alias("name"), lit(rule.verdict).alias("verdict"))
        )

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    return coalesce(
        *map(build_match_expr, rules_by_priority),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def _support_aggregates() -> tuple[Column, Column]:
    return F.sum("support").alias("support"), F.sum("examples").alias("examples")


def _frequent_tokens(baskets: DataFrame, min_count: int) -> DataFrame:
    """Group frequent tokens by a 128-bit digest of their baskets into `twins`, with one representative `token`."""
    hashed = baskets.withColumns(
        {half: xxhash64(lit(half), "basket") for half in ("high", "low")}
    )
    digest = array(bit_xor("high"), bit_xor("low")).alias("digest")
    tokens = (
        hashed.withColumn("token", explode("basket"))
        .groupBy("token")
        .agg(*_support_aggregates(), digest)
    )
    groups = tokens.filter(col("support") >= min_count).groupBy(
        "support", "examples", "digest"
    )
    return materialize(
        groups.agg(
            F.min("token").alias("token"), collect_list("token").alias("twins")
        ).drop("digest")
    )


def _mine_frequent_token_sets(
    unwanted_baskets: DataFrame, token_counts: DataFrame, min_count: int
) -> DataFrame:
    """Mine the itemsets (`tokens`) in at least `min_count` unwanted URLs, each with its rarest token as `key`."""
    unwanted_baskets = materialize(unwanted_baskets)
    model = FPGrowth(
        minSupport=(min_count - 0.5) / max(unwanted_baskets.count(), min_count)
    ).fit(unwanted_baskets)
    itemsets = model.freqItemsets.select(sort_array("items").alias("tokens"))
    itemsets = itemsets.withColumn("token", explode("tokens")).join(
        token_counts, "token"
    )
    return materialize(
        itemsets.groupBy("tokens").agg(
            F.min(struct("spread", "token"))["token"].alias("key")
        )
    )


def _mine_levelwise(
    baskets: DataFrame, singletons: DataFrame, min_count: int, is_confident: Column
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets in `long` baskets that are rules or may extend to one, by size from two upward.

    Counts cover all baskets. An itemset cannot be part of a minimal rule, and is pruned, if it contains a shorter
    rule, matches the same examples with one token removed, or occurs in no basket that is confident on its own.
    """
    if baskets.filter("long").isEmpty():
        return
    extension_tokens = F.filter("items", lambda token: token > element_at("tokens", -1))
    subsets = transform("tokens", lambda token: array_remove("tokens", token))
    is_viable = (bool_or("long") & bool_or("confident")).alias("promising")
    baskets = baskets.withColumn("confident", is_confident)
    frontier = singletons.filter(~is_confident)
    while not frontier.isEmpty():
        candidates = _join_matching_rules(baskets, "items", frontier).withColumn(
            "token", explode(extension_tokens)
        )
        candidates = candidates.withColumn(
            "tokens", array_append("tokens", col("token"))
        )
        candidates = (
            candidates.groupBy("tokens")
            .agg(*_support_aggregates(), is_viable)
            .filter(col("support") >= min_count)
            .filter("promising")
        )
        subset_counts = frontier.selectExpr(
            "tokens AS subset", "key", "examples AS spread"
        )
        subset_matches = (
            candidates.withColumn("subset", explode(subsets))
            .join(subset_counts, "subset")
            .filter("examples < spread")
        )
        itemsets = subset_matches.groupBy("tokens", "support", "examples").agg(
            min_by("key", "spread").alias("key"), count("*").alias("subsets")
        )
        itemsets = materialize(
            itemsets.filter("subsets = size(tokens)").drop("subsets")
        )
        yield itemsets
        frontier = itemsets.filter(~is_confident)


def _expand_equivalent_tokens(
    rules: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Expand each rule into every combination of equivalent `tokens`, adding its `key` and `confidence`."""
    equivalents = transform(
        "twins",
        lambda token: struct(col("examples").alias("spread"), token.alias("token")),
    )
    expanded = rules.withColumn("token", explode("tokens")).join(
        frequent_tokens.select("token", equivalents.alias("of")), "token"
    )
    expanded = expanded.groupBy(*rules.columns).agg(collect_list("of").alias("choices"))
    token_cols = [
        f"chosen_{position}"
        for position in range(rules.agg(F.max(size("tokens"))).first()[0] or 1)
    ]
    for position, name in enumerate(token_cols):
        expanded = expanded.withColumn(name, explode_outer(get("choices", position)))
    combination = array_compact(array(*token_cols))
    tokens = sort_array(combination["token"]).alias("tokens")
    key = array_min(combination)["token"].alias("key")
    return materialize(
        expanded.select(
            tokens, key, "support", expr("support / examples AS confidence")
        )
    )


def _join_matching_rules(
    df: DataFrame, basket_col: str, rules: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each row to every rule whose `tokens` are all in `basket_col`, adding its `key` and `extra_cols`."""
    index = rules.groupBy("key").agg(
        collect_list(struct("tokens", *extra_cols)).alias("filed")
    )
    matching_rules = F.filter(
        "filed",
        lambda rule: forall(rule["tokens"], lambda t: array_contains(basket_col, t)),
    )
    candidates = df.withColumn("key", explode(basket_col)).join(
        materialize(index), "key"
    )
    return candidates.select(*df.columns, "key", inline(matching_rules))
