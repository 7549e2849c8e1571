"""Suggestions based on purchases net of cancellations and returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nextshelf.functions.money import total_revenue
from nextshelf.functions.text import normalize_text
from nextshelf.plans.refresh.prepare import (
    PAIR_KEYS,
    filter_purchases,
    get_order_lines_between,
    filter_accounts_with_area,
)
from nextshelf.plans.refresh.process import build_area_lists
from nextshelf.sources.reader import Sales, read_sales
from nextshelf.sources.scratch import materialize


def prepare_uncancelled(sales: Sales) -> DataFrame:
    """Aggregate revenue per customer and product, excluding cancelled orders.

    `sent_back` flags fully returned products: at least one return, and non-null quantities summing to zero or less.
    """
    uncancelled_orders = sales.headers.filter(
        ~normalize_text("status").eqNullSafe("cancelled")
    )
    is_fully_returned = expr(
        "(min(quantity) < 0 AND sum(quantity) <= 0) IS TRUE AS sent_back"
    )
    totals = (
        get_order_lines_between(sales.lines, uncancelled_orders)
        .groupBy(*PAIR_KEYS)
        .agg(total_revenue(), is_fully_returned)
    )
    return filter_purchases(totals, sales)


def suggest_net_of_returns(spark: SparkSession, source: str) -> DataFrame:
    """Suggest popular products after excluding cancelled orders and fully returned purchases.

    Cancelled orders are ignored, so their products can still be suggested. A fully returned purchase does not
    count towards the product's popularity, and the product is not suggested to that customer again.

    Returns one row per customer and rank, with the product and its buyer count in the area, net of returns.
    """
    sales = read_sales(spark, source)
    purchases = materialize(prepare_uncancelled(sales))
    return build_area_lists(
        filter_accounts_with_area(sales.accounts),
        purchases,
        purchases.filter("NOT sent_back"),
    )
