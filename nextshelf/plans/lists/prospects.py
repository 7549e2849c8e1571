"""Top prospective customers for each product, for campaign targeting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from nextshelf.functions.money import total_revenue
from nextshelf.operators.unowned import top_unowned_items
from nextshelf.plans.refresh.prepare import stage_revenue
from nextshelf.sources.reader import read_sales


def best_prospects(staging: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Return the top non-buyers by category revenue for each active product, including unsold products."""
    products = products.filter("category IS NOT NULL")
    purchases = staging.join(
        products.select("product_id", "category", "retired_on"), "product_id"
    )
    prospects = top_unowned_items(
        products.filter("retired_on IS NULL"),
        purchases.filter("retired_on IS NULL"),
        purchases.groupBy("category", "customer_id", "area_id").agg(total_revenue()),
        owner=["product_id"],
        group=["category"],
        item="customer_id",
        order=[desc("revenue"), "customer_id"],
        count=count,
        rank="prospect_rank",
    )
    return prospects.selectExpr(
        "product_id",
        "prospect_rank",
        "customer_id",
        "area_id",
        "revenue AS category_revenue",
    )


def product_prospects(spark: SparkSession, source: str, count: int = 20) -> DataFrame:
    """Find the top prospects for each active product among customers who have not bought it.

    Prospects are the `count` accounts with the highest revenue in the product's category, across all areas.

    Returns one row per product and rank, with the customer, its area and its category revenue.
    """
    sales = read_sales(spark, source)
    return best_prospects(stage_revenue(sales), sales.products, count)
