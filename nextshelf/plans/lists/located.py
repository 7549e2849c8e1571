"""Suggestions that use account coordinates to resolve missing or incorrect areas."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from nextshelf.plans.maps.area_lookup import area_verdicts
from nextshelf.plans.refresh.prepare import stage_revenue
from nextshelf.plans.refresh.process import suggest
from nextshelf.sources.reader import read_sales, read_table
from nextshelf.sources.scratch import materialize


def repair_account_areas(
    accounts: DataFrame, areas: DataFrame, correct_conflicts: bool
) -> DataFrame:
    """Return each account's `area_id`, filled in or corrected from the area polygons, and the lookup `verdict`."""
    recorded = col("filed_area_id")
    located = col("found_area_id")
    area = (
        coalesce(located, recorded)
        if correct_conflicts
        else coalesce(recorded, located)
    )
    return area_verdicts(accounts, areas).select(
        "customer_id", area.alias("area_id"), "verdict"
    )


def suggest_by_located_area(
    spark: SparkSession, source: str, correct_conflicts: bool = False
) -> DataFrame:
    """Build suggestions after assigning accounts with no recorded area to the area whose polygon contains them.

    Their orders then count towards that area's popularity. With `correct_conflicts`, the polygon match also
    overrides a conflicting recorded area.

    Returns one row per customer and rank, with the area, lookup verdict, product and buyer count.
    """
    sales = read_sales(spark, source)
    areas = read_table(spark, source, "areas")
    accounts = materialize(
        repair_account_areas(sales.accounts, areas, correct_conflicts)
    )
    suggestions = suggest(stage_revenue(replace(sales, accounts=accounts)), accounts)
    with_verdict = suggestions.join(accounts.drop("area_id"), "customer_id")
    return with_verdict.select(
        "customer_id", "area_id", "verdict", "suggest_rank", "product_id", "buyers"
    )
