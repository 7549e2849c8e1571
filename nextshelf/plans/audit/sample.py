"""Deterministic sampling of suggestion lists for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, sha2

from nextshelf.operators.ranking import top_n
from nextshelf.plans.audit.coverage import count_remaining_products
from nextshelf.plans.refresh.prepare import stage_revenue
from nextshelf.plans.refresh.process import suggest_for_accounts
from nextshelf.sources.reader import Sales, read_sales
from nextshelf.sources.scratch import materialize


def sample_lists(sales: Sales, per_area: int) -> DataFrame:
    """Return the complete lists of `per_area` accounts in each area, sampled from those with suggestions.

    The accounts whose ids have the lowest SHA-256 digests are selected, so the sample is stable across runs.
    Suggestions are computed only for the sampled accounts.
    """
    staging = stage_revenue(sales)
    eligible = count_remaining_products(staging, sales.accounts).filter(
        "products_left > 0"
    )
    eligible = materialize(eligible.select("customer_id", "area_id"))
    digest = sha2(col("customer_id").cast("string"), 256)
    area_sizes = eligible.groupBy("area_id").agg(count("*").alias("area_customers"))
    sampled = top_n(
        eligible.withColumn("digest", digest), ["area_id"], ["digest"], per_area, "draw"
    )
    sampled = materialize(
        sampled.join(area_sizes, "area_id").select(
            "customer_id", "area_id", "area_customers"
        )
    )
    return (
        suggest_for_accounts(sampled, staging)
        .join(sampled.drop("area_id"), "customer_id")
        .join(sales.products.select("product_id", "product_name"), "product_id")
        .select(
            "area_id",
            "customer_id",
            "suggest_rank",
            "product_id",
            "product_name",
            "area_customers",
        )
    )


def suggest_trial_sample(
    spark: SparkSession, source: str, per_area: int = 20
) -> DataFrame:
    """Generate suggestions for a deterministic sample of accounts, stratified by area, for manual review.

    Returns one row per sampled customer and rank, with the product name and the number of accounts in the
    area that were eligible for sampling.
    """
    return sample_lists(read_sales(spark, source), per_area)
