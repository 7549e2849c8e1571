"""Suggestions for shops that are registered under several accounts."""

from pyspark.sql import DataFrame, SparkSession

from nextshelf.functions.money import total_revenue
from nextshelf.operators.unowned import top_unowned_items
from nextshelf.plans.refresh.prepare import (
    PAIR_KEYS,
    filter_purchases,
    get_order_lines_between,
    with_area,
)
from nextshelf.plans.refresh.process import (
    LIST_LENGTH,
    compute_area_popularity,
    popularity_order,
)
from nextshelf.plans.upkeep.duplicates import duplicate_groups
from nextshelf.sources.reader import Sales, read_sales
from nextshelf.sources.scratch import materialize


def shop_lists(
    sales: Sales, shops: DataFrame, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Return the most popular products in each account's area, excluding any ordered under its `master_id`.

    Lists are computed once per shop and area and then joined back to the accounts. This avoids the fan-out
    of joining a shop's purchased products to each of its accounts.
    """
    shops = materialize(shops.select("customer_id", "master_id"))
    purchased = materialize(
        get_order_lines_between(sales.lines, sales.headers)
        .groupBy(*PAIR_KEYS)
        .agg(total_revenue())
    )
    shop_products = (
        purchased.join(shops, "customer_id")
        .select("master_id", "product_id")
        .distinct()
    )
    accounts = with_area(shops, sales.accounts)
    shop_areas = accounts.select("master_id", "area_id").distinct()
    shop_suggestions = top_unowned_items(
        shop_areas,
        shop_products.join(shop_areas, "master_id"),
        compute_area_popularity(filter_purchases(purchased, sales)),
        owner=["master_id"],
        group=["area_id"],
        item="product_id",
        order=popularity_order(),
        count=list_length,
        rank="suggest_rank",
    )
    account_suggestions = accounts.join(
        materialize(shop_suggestions), ["master_id", "area_id"]
    )
    return account_suggestions.select(
        "customer_id", "master_id", "area_id", "suggest_rank", "product_id", "buyers"
    )


def suggest_for_merged_shops(spark: SparkSession, source: str) -> DataFrame:
    """Build suggestion lists that exclude products a shop already orders under another account.

    Accounts linked by phone or tax number are treated as one shop. An order from any of them excludes the
    product, even if that account has no area. Popularity is computed as in the process step.

    Returns one row per customer and rank, with the shop's lowest account id, the product and its buyer count.
    """
    sales = read_sales(spark, source)
    return shop_lists(sales, duplicate_groups(sales.accounts))
