"""Suggestions based on recent popularity, with exponential time decay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor

from nextshelf.functions.dates import DateLike, days_until
from nextshelf.plans.refresh.prepare import (
    PAIR_KEYS,
    filter_purchases,
    get_order_lines_between,
    filter_accounts_with_area,
)
from nextshelf.plans.refresh.process import LIST_LENGTH, build_suggestion_lists
from nextshelf.sources.reader import Sales, read_sales
from nextshelf.sources.scratch import materialize

# Purchase weight before decay. Weights are integers so that sums, and hence ties, are exact.
FULL_WEIGHT = 4096


def recent_lists(
    sales: Sales, as_of: DateLike, half_life_days: int, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Build suggestion lists ranked by `points`, the sum of each buyer's latest purchase weight in the area.

    The weight halves for every full `half_life_days` before `as_of`, eventually rounding down to zero.
    Products with zero points are not suggested. A customer's own purchases are excluded regardless of age.
    """
    latest_purchases = get_order_lines_between(
        sales.lines, sales.headers, end=as_of
    ).groupBy(*PAIR_KEYS)
    latest_purchases = filter_purchases(
        latest_purchases.agg(F.max("order_ts").alias("order_ts")), sales
    )
    half_lives = floor(days_until("order_ts", as_of) / half_life_days)
    weight = floor(FULL_WEIGHT * F.pow(0.5, half_lives))
    purchases = materialize(
        latest_purchases.select("area_id", *PAIR_KEYS, weight.alias("weight"))
    )
    candidates = (
        purchases.groupBy("area_id", "product_id")
        .agg(F.sum("weight").alias("points"))
        .filter("points > 0")
    )
    order = [desc("points"), "product_id"]
    lists = build_suggestion_lists(
        filter_accounts_with_area(sales.accounts),
        purchases,
        candidates,
        ["area_id"],
        order,
        list_length,
    )
    return lists.select(
        "customer_id", "area_id", "suggest_rank", "product_id", "points"
    )


def suggest_recent(
    spark: SparkSession,
    source: str,
    as_of: DateLike = "2025-01-01",
    half_life_days: int = 60,
) -> DataFrame:
    """Suggest products by recent area popularity as of a date, so that new products can rank highly.

    Each buyer contributes 4096 points to a product, halved for every `half_life_days` since its last purchase.

    Returns one row per customer and rank, with the area, the product and its points in that area.
    """
    return recent_lists(read_sales(spark, source), as_of, half_life_days)
