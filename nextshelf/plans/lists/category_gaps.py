"""Find categories that are common in a customer's area but missing from its orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from nextshelf.functions.money import total_revenue
from nextshelf.plans.refresh.prepare import get_order_lines_between, with_area
from nextshelf.plans.refresh.process import count_purchasing_accounts
from nextshelf.sources.reader import Sales, read_sales
from nextshelf.sources.scratch import materialize


def missing_categories(sales: Sales, min_penetration: float) -> DataFrame:
    """Find each purchasing account's unpurchased categories with at least `min_penetration` in its area.

    Each account is joined only to its area's common categories. Every candidate row is either a result or a
    category that the account bought, which bounds the size of the intermediate join.
    """
    spend = (
        get_order_lines_between(sales.lines, sales.headers)
        .join(sales.products.select("product_id", "category"), "product_id")
        .groupBy("customer_id", "category")
        .agg(total_revenue())
    )
    spend = materialize(with_area(spend, sales.accounts))
    common_categories = materialize(
        spend.filter("category IS NOT NULL")
        .groupBy("area_id", "category")
        .agg(count("*").alias("buyers"), total_revenue())
        .join(count_purchasing_accounts(spend), "area_id")
        .withColumn("penetration", col("buyers") / col("purchasers"))
        .filter(col("penetration") >= min_penetration)
        .withColumn("revenue_per_buyer", col("revenue").cast("double") / col("buyers"))
        .select("area_id", "category", "buyers", "penetration", "revenue_per_buyer")
    )
    candidates = (
        spend.select("customer_id", "area_id")
        .distinct()
        .join(common_categories, "area_id")
    )
    return candidates.join(spend, ["customer_id", "category"], "anti").select(
        "customer_id", *common_categories.columns
    )


def suggest_category_gaps(
    spark: SparkSession, source: str, min_penetration: float = 0.25
) -> DataFrame:
    """Find the common categories that each customer does not buy, along with the potential revenue.

    A category is common if at least `min_penetration` of the area's purchasing accounts have bought from it.

    Returns one row per purchasing account and missing category, with the category's buyer count, penetration
    and revenue per buyer in the area.
    """
    return missing_categories(read_sales(spark, source), min_penetration)
