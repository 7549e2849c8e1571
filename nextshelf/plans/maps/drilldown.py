"""Suggestion totals for every drill-down level of the report."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, lit

from nextshelf.plans.refresh.prepare import stage_revenue
from nextshelf.plans.refresh.process import suggest
from nextshelf.sources.reader import read_sales, read_table

# Grouping columns for each level, finest grain first.
PLACE_LEVELS = {
    "area": ["region_name", "area_id"],
    "region": ["region_name"],
    "all": [],
}
PRODUCT_LEVELS = {
    "product": ["category", "product_id"],
    "category": ["category"],
    "all": [],
}


def drilldown_totals(
    suggestions: DataFrame, areas: DataFrame, products: DataFrame
) -> DataFrame:
    """Count suggestions and distinct customers for every combination of geographic and product level.

    Each customer belongs to one area, so distinct customer counts are additive across areas. Counting only a
    customer's first suggestion, overall or per category, makes them additive across products too. All nine
    grouping sets can then be computed as sums over a small table pre-aggregated by area and product.
    """
    min_category_rank = F.min("suggest_rank").over(
        Window.partitionBy("customer_id", "category")
    )
    base_counts = (
        suggestions.join(
            products.select("product_id", "category"), "product_id", "left"
        )
        .withColumn("opens_category", col("suggest_rank") == min_category_rank)
        .groupBy("area_id", "category", "product_id")
        .agg(
            count("*").alias("given"),
            count_if("opens_category").alias("category_openers"),
            count_if(col("suggest_rank") == 1).alias("list_openers"),
        )
        .join(areas.select("area_id", "region_name"), "area_id", "left")
    )
    dimension_cols = PLACE_LEVELS["area"] + PRODUCT_LEVELS["product"]
    grouping_sets = [
        place + product
        for place in PLACE_LEVELS.values()
        for product in PRODUCT_LEVELS.values()
    ]
    totals = base_counts.groupingSets(grouping_sets, *dimension_cols).agg(
        _grouping_level(PLACE_LEVELS).alias("place_level"),
        _grouping_level(PRODUCT_LEVELS).alias("product_level"),
        *(
            F.sum(column).alias(column)
            for column in ("given", "category_openers", "list_openers")
        ),
    )
    customer_count_expr = "decode(product_level, 'all', list_openers, 'category', category_openers, given) AS customers"
    return totals.selectExpr(
        "place_level",
        "product_level",
        *dimension_cols,
        "given AS suggestions",
        customer_count_expr,
    )


def map_drilldown_totals(spark: SparkSession, source: str) -> DataFrame:
    """Precompute suggestion totals and distinct customer counts for every drill-down level of the report.

    Returns one row per group at each place level ('all', 'region', 'area') and product level ('all',
    'category', 'product'). Dimension columns are null when rolled up or missing from the source data.
    """
    sales = read_sales(spark, source)
    areas = read_table(spark, source, "areas")
    return drilldown_totals(
        suggest(stage_revenue(sales), sales.accounts), areas, sales.products
    )


def _grouping_level(levels: dict[str, list[str]]) -> Column:
    """Return a row's level name, based on how many of the finest level's columns are rolled up."""
    dimension_cols = next(iter(levels.values()))
    return lit(list(levels))[sum(grouping(column) for column in dimension_cols)]
