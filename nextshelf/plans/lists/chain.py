"""Suggestions based on purchases by other branches of the same retail chain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from nextshelf.operators.chains import resolve_roots
from nextshelf.plans.refresh.prepare import PAIR_KEYS, filter_accounts_with_area
from nextshelf.plans.refresh.process import LIST_LENGTH, build_suggestion_lists
from nextshelf.sources.reader import Sales, read_sales
from nextshelf.sources.scratch import materialize


def find_chain_branches(accounts: DataFrame) -> DataFrame:
    """Return the accounts that have a sales area and share their root account (`head_id`) with another."""
    roots = resolve_roots(accounts, "customer_id", "parent_id", "head_id")
    descendants = roots.filter("customer_id <> head_id")
    members = descendants.unionByName(
        descendants.selectExpr("head_id AS customer_id", "head_id").distinct()
    )
    return members.join(filter_accounts_with_area(accounts), "customer_id", "semi")


def chain_lists(sales: Sales, list_length: int = LIST_LENGTH) -> DataFrame:
    """Return each branch's top unpurchased products, ranked by the number of buyers in its chain."""
    branches = materialize(find_chain_branches(sales.accounts))
    orders = sales.headers.join(branches, "customer_id")
    lines = sales.lines.join(sales.products, "product_id", "semi").join(
        orders, "order_id"
    )
    purchased = materialize(lines.select("head_id", *PAIR_KEYS).distinct())
    candidates = purchased.groupBy("head_id", "product_id").agg(
        count("*").alias("chain_buyers")
    )
    sort_order = [desc("chain_buyers"), "product_id"]
    suggestions = build_suggestion_lists(
        branches, purchased, candidates, ["head_id"], sort_order, list_length
    )
    return suggestions.select(
        "customer_id", "head_id", "suggest_rank", "product_id", "chain_buyers"
    )


def suggest_within_chain(spark: SparkSession, source: str) -> DataFrame:
    """Suggest products to each branch that other branches of its chain buy, regardless of area.

    Accounts form a chain if their parent links resolve to the same head office. An account whose parent links
    run into a cycle is its own root. Single-account chains get no suggestions.

    Returns one row per branch and rank, with the head office, the product and its buyer count in the chain.
    """
    return chain_lists(read_sales(spark, source))
