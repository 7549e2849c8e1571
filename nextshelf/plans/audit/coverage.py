"""Coverage and diversity metrics for suggestions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr

from nextshelf.plans.refresh.prepare import filter_accounts_with_area, stage_revenue
from nextshelf.plans.refresh.process import LIST_LENGTH, suggest
from nextshelf.plans.refresh.views import aggregate_suggestions
from nextshelf.sources.reader import read_sales
from nextshelf.sources.scratch import materialize


def count_remaining_products(staging: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each account with an area, count the products sold there, those it bought and those remaining."""
    sold_counts = staging.groupBy("area_id").agg(
        count_distinct("product_id").alias("sold_products")
    )
    purchased_counts = staging.groupBy("customer_id").agg(count("*").alias("bought"))
    return (
        filter_accounts_with_area(accounts)
        .select("customer_id", "area_id")
        .join(purchased_counts, "customer_id", "left")
        .join(materialize(sold_counts), "area_id", "left")
        .fillna(0, ["bought", "sold_products"])
        .withColumn("products_left", col("sold_products") - col("bought"))
    )


def coverage_by_area(
    suggestions: DataFrame,
    staging: DataFrame,
    accounts: DataFrame,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Compute full and empty list counts, catalog coverage and list overlap per area.

    `mean_overlap` is the mean number of products shared by two lists. A product in n lists is shared by
    n(n-1)/2 list pairs, so no self-join is needed to enumerate the pairs.
    """
    customer_stats = (
        count_remaining_products(staging, accounts)
        .groupBy("area_id", "sold_products")
        .agg(
            count("*").alias("customers"),
            expr("count_if(bought = 0) AS cold_customers"),
            expr(f"count_if(products_left >= {list_length}) AS full_lists"),
            expr("count_if(products_left = 0) AS empty_lists"),
            expr("double(count_if(products_left > 0)) AS lists"),
        )
    )
    product_stats = (
        aggregate_suggestions(suggestions)
        .groupBy("area_id")
        .agg(
            count("*").alias("suggested_products"),
            expr(
                "sum(double(suggested_customers) * (suggested_customers - 1)) AS shared"
            ),
        )
    )
    return (
        customer_stats.join(product_stats, "area_id", "left")
        .fillna(0, ["suggested_products"])
        .selectExpr(
            "area_id",
            "customers",
            "cold_customers",
            "full_lists",
            "empty_lists",
            "sold_products",
            "suggested_products",
            "try_divide(suggested_products, sold_products) AS coverage",
            "try_divide(shared, lists * (lists - 1)) AS mean_overlap",
        )
    )


def suggest_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report the customer coverage, catalog coverage and overlap of the suggestions in each area.

    Returns one row per area with accounts: counts of accounts with no purchases, a full list or an empty list;
    counts of products sold and suggested; and the mean number of products shared by two lists.
    """
    sales = read_sales(spark, source)
    staging = stage_revenue(sales)
    return coverage_by_area(suggest(staging, sales.accounts), staging, sales.accounts)
