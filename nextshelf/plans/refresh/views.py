"""Views consumed by the reporting tool: the suggestion map and the top ten products per area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from nextshelf.operators.ranking import top_n
from nextshelf.plans.refresh.prepare import stage_revenue
from nextshelf.plans.refresh.process import suggest
from nextshelf.sources.reader import read_sales, read_table

MAP_VIEW = "suggestion_map"
TOP_TEN_VIEW = "top_ten_products"
TOP_N = 10


def aggregate_suggestions(suggestions: DataFrame) -> DataFrame:
    """Aggregate suggestions by area and product into an account count, best rank and score."""
    return suggestions.groupBy("area_id", "product_id").agg(
        count("*").alias("suggested_customers"),
        F.min("suggest_rank").alias("best_rank"),
        F.max("score").alias("score"),
    )


def suggestion_map(
    suggestions: DataFrame, areas: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate suggestions and add area, region and product names. Unmatched rows are kept with null names."""
    return (
        aggregate_suggestions(suggestions)
        .join(areas.select("area_id", "area_name", "region_name"), "area_id", "left")
        .join(products.select("product_id", "product_name"), "product_id", "left")
        .select(
            "area_id",
            "area_name",
            "region_name",
            "product_id",
            "product_name",
            "suggested_customers",
            "best_rank",
            "score",
        )
    )


def rank_top_products(
    totals: DataFrame,
    sort_columns: Sequence[str],
    per: Sequence[str] = ("area_id",),
    limit: int = TOP_N,
) -> DataFrame:
    """Return each group's top products by `sort_columns` descending, with `product_rank`. Lower IDs win ties."""
    return top_n(
        totals, per, [*map(desc, sort_columns), "product_id"], limit, "product_rank"
    )


def rank_most_suggested(totals: DataFrame) -> DataFrame:
    """Return the ten products suggested to the most accounts in each area, breaking ties by highest score."""
    return rank_top_products(totals, ["suggested_customers", "score"])


def suggest_map(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate suggestions by area and product and register the temp view `suggestion_map`.

    Returns one row per area and suggested product, with their names, the number of accounts the product is
    suggested to, its best rank across those accounts, and its score.
    """
    sales = read_sales(spark, source)
    areas = read_table(spark, source, "areas")
    suggestions = suggest(stage_revenue(sales), sales.accounts)
    suggestion_map(suggestions, areas, sales.products).createOrReplaceTempView(MAP_VIEW)
    return spark.sql(f"SELECT * FROM {MAP_VIEW}")


def top_ten_suggested_products(spark: SparkSession, source: str) -> DataFrame:
    """Rank each area's ten most suggested products and register the temp view `top_ten_products`.

    Returns the map view rows with the highest account counts, with their `product_rank`. Ties are broken by
    most buyers, then lowest product ID, so an area never has more than ten rows.
    """
    rank_most_suggested(suggest_map(spark, source)).createOrReplaceTempView(
        TOP_TEN_VIEW
    )
    return spark.sql(f"SELECT * FROM {TOP_TEN_VIEW}")
