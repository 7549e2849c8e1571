"""Potential revenue from each area's suggestions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextshelf.plans.refresh.prepare import stage_revenue
from nextshelf.plans.refresh.process import compute_area_popularity, suggest
from nextshelf.plans.refresh.views import aggregate_suggestions, rank_top_products
from nextshelf.sources.reader import read_sales


def top_products_by_potential_revenue(
    suggestions: DataFrame, staging: DataFrame
) -> DataFrame:
    """Return each area's top ten suggested products by potential revenue (`revenue_at_stake`).

    The estimate assumes that accounts receiving a suggestion match the adoption rate and average spend of the
    area's purchasing accounts. The purchaser count is constant within an area, so ranking needs no division.
    """
    totals = aggregate_suggestions(suggestions).join(
        compute_area_popularity(staging), ["area_id", "product_id"]
    )
    weighted = totals.withColumn(
        "weight", col("suggested_customers") * col("area_revenue")
    )
    return rank_top_products(weighted, ["weight"]).selectExpr(
        "area_id",
        "product_rank",
        "product_id",
        "suggested_customers",
        "double(area_revenue) / buyers AS revenue_per_buyer",
        "double(weight) * score / buyers AS revenue_at_stake",
    )


def map_suggestion_value(spark: SparkSession, source: str) -> DataFrame:
    """Rank each area's suggested products by potential revenue to help prioritize campaigns.

    Returns up to ten rows per area, with the product, the number of accounts it is suggested to, the revenue
    per buyer and the potential revenue.
    """
    sales = read_sales(spark, source)
    staging = stage_revenue(sales)
    return top_products_by_potential_revenue(suggest(staging, sales.accounts), staging)
