"""The map's customer layer: one pin per shop."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, when

from nextshelf.functions.geo import has_valid_coordinates
from nextshelf.functions.money import total_revenue
from nextshelf.operators.windows import number_rows
from nextshelf.plans.refresh.prepare import filter_accounts_with_area, stage_revenue
from nextshelf.plans.refresh.process import build_area_lists
from nextshelf.sources.reader import Sales, read_sales
from nextshelf.sources.scratch import materialize

# An account gets the first tier whose cutoff exceeds the percentage of accounts in its area with higher revenue.
TIER_PERCENTS = {"A": 20, "B": 50, "C": 100}


def account_activity(sales: Sales, staging: DataFrame) -> DataFrame:
    """Aggregate purchases into `order_count`, `revenue` and `last_order_ts` for every account with an area."""
    valid_order_ids = (
        sales.lines.join(sales.products, "product_id", "semi")
        .select("order_id")
        .distinct()
    )
    orders = sales.headers.join(valid_order_ids, "order_id").select(
        "customer_id", "order_id", "order_ts"
    )
    activity = (
        orders.unionByName(
            staging.select("customer_id", "revenue"), allowMissingColumns=True
        )
        .groupBy("customer_id")
        .agg(
            count("order_id").alias("order_count"),
            total_revenue(),
            F.max("order_ts").alias("last_order_ts"),
        )
    )
    accounts = filter_accounts_with_area(sales.accounts).select(
        "customer_id", "area_id", "lat", "lon"
    )
    return accounts.join(activity, "customer_id", "left").fillna(
        0, ["order_count", "revenue"]
    )


def with_tiers(customers: DataFrame) -> DataFrame:
    """Add each customer's `tier` by `revenue` within its area.

    A tier's threshold is the lowest revenue within its percentile cutoff, so tied customers share a tier.
    """

    def get_threshold(tier: str) -> Column:
        within_cutoff = 100 * (col("place") - 1) < TIER_PERCENTS[tier] * col("accounts")
        return F.min(when(within_cutoff, col("revenue"))).alias(f"floor_{tier}")

    ranked = number_rows(
        customers, ["area_id"], [desc("revenue"), "customer_id"], "place"
    ).rows
    account_counts = ranked.groupBy("area_id").agg(count("*").alias("accounts"))
    thresholds = (
        ranked.join(materialize(account_counts), "area_id")
        .groupBy("area_id")
        .agg(*map(get_threshold, TIER_PERCENTS))
    )
    tier = coalesce(
        *(when(col("revenue") >= col(f"floor_{tier}"), tier) for tier in TIER_PERCENTS)
    )
    return ranked.join(materialize(thresholds), "area_id").select(
        *customers.columns, tier.alias("tier")
    )


def map_customer_pins(spark: SparkSession, source: str) -> DataFrame:
    """Build one map pin per shop, with its revenue tier, last order and top suggestion.

    Tier 'A' is the top 20% of an area's accounts by revenue and 'B' is the rest of the top 50%. Accounts
    without valid coordinates count towards the tiers but are excluded from the output.

    Returns one row per account with an area and valid coordinates: its coordinates, order count, revenue, last
    order time, top suggestion and tier.
    """
    sales = read_sales(spark, source)
    staging = stage_revenue(sales)
    customers = account_activity(sales, staging)
    top_suggestions = build_area_lists(
        filter_accounts_with_area(sales.accounts), staging, staging, list_length=1
    )
    top_suggestions = top_suggestions.selectExpr(
        "customer_id", "product_id AS first_suggestion"
    )
    pins = (
        with_tiers(customers)
        .filter(has_valid_coordinates())
        .join(top_suggestions, "customer_id", "left")
    )
    return pins.select(*customers.columns, "first_suggestion", "tier")
