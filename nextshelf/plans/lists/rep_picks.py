"""Merge sales reps' picks and computed suggestions into one deduplicated list per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, bool_or, col, desc, expr, when

from nextshelf.operators.ranking import top_n
from nextshelf.plans.refresh.prepare import PAIR_KEYS, filter_purchases, stage_revenue
from nextshelf.plans.refresh.process import LIST_LENGTH, suggest
from nextshelf.sources.reader import Sales, read_sales, read_table


def filter_eligible_picks(
    picks: DataFrame, staging: DataFrame, sales: Sales
) -> DataFrame:
    """Return eligible picks that the customer has not purchased, deduplicated to the minimum `priority`."""
    deduplicated = (
        picks.dropna(subset=PAIR_KEYS)
        .groupBy(*PAIR_KEYS)
        .agg(F.min("priority").alias("priority"))
    )
    return filter_purchases(deduplicated.join(staging, PAIR_KEYS, "anti"), sales)


def merge_lists(
    picks: DataFrame, suggestions: DataFrame, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Rank each customer's picks by priority (nulls last), followed by its suggestions, without duplicates."""
    entries = picks.selectExpr(*PAIR_KEYS, "priority", "true AS picked").unionByName(
        suggestions.selectExpr(*PAIR_KEYS, "suggest_rank", "false AS picked"),
        allowMissingColumns=True,
    )
    merged = entries.groupBy(*PAIR_KEYS).agg(
        bool_or("picked").alias("picked"),
        expr("if(bool_or(picked), min(priority), min(suggest_rank)) AS place"),
    )
    order = [desc("picked"), asc_nulls_last("place"), "product_id"]
    lists = top_n(merged, ["customer_id"], order, list_length, "suggest_rank")
    origin = when(col("picked"), "rep").otherwise("computed").alias("origin")
    return lists.select("customer_id", "suggest_rank", "product_id", origin)


def suggest_with_rep_picks(spark: SparkSession, source: str) -> DataFrame:
    """Start each list with the reps' eligible picks and backfill it with computed suggestions.

    A pick is eligible if the customer has an area, the product exists and the customer has not purchased it.

    Returns one row per customer and rank, with the product and its `origin`: 'rep' or 'computed'.
    """
    sales = read_sales(spark, source)
    staging = stage_revenue(sales)
    picks = filter_eligible_picks(
        read_table(spark, source, "rep_picks"), staging, sales
    )
    return merge_lists(picks, suggest(staging, sales.accounts))
