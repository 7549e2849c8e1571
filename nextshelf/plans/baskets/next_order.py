"""Find the products that buyers of a given product purchase for the first time in their next order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from nextshelf.operators.cooccurrence import count_cross_cooccurrences
from nextshelf.operators.ranking import top_n
from nextshelf.operators.windows import with_previous
from nextshelf.plans.refresh.prepare import PAIR_KEYS, purchases
from nextshelf.sources.reader import read_sales
from nextshelf.sources.scratch import materialize


def follow_on_products(purchase_lines: DataFrame, count: int) -> DataFrame:
    """Rank each product's follow-on products by how many accounts first bought them in the next order.

    An account has only one first purchase per product, so counting orders equals counting distinct accounts.
    """
    items = purchase_lines.filter("order_ts IS NOT NULL").select(
        "order_id", "order_ts", *PAIR_KEYS
    )
    items = materialize(items.distinct())
    orders = items.select("customer_id", "order_ts", "order_id").distinct()
    order_sequence = with_previous(
        orders, "previous", ["customer_id"], ["order_ts", "order_id"]
    )
    first_purchases = top_n(
        items, PAIR_KEYS, ["order_ts", "order_id"], 1, "try_no"
    ).select("order_id", "product_id")
    next_items = first_purchases.join(
        order_sequence.filter("previous IS NOT NULL"), "order_id"
    )
    next_items = materialize(next_items.select("previous.order_id", "product_id"))
    transitions = count_cross_cooccurrences(
        items.select("order_id", "product_id"), next_items
    )
    transitions = transitions.selectExpr(
        "item AS product_id", "partner AS next_product_id", "together AS customers"
    )
    ranked = top_n(
        transitions,
        ["product_id"],
        [desc("customers"), "next_product_id"],
        count,
        "next_rank",
    )
    # Materialize now, while tasks are sized for the orders, rather than lazily when the caller reads the result.
    return materialize(
        ranked.select("product_id", "next_rank", "next_product_id", "customers")
    )


def next_order_products(spark: SparkSession, source: str, count: int = 10) -> DataFrame:
    """For each product, find the most common first-time purchases in its buyers' next orders.

    Each account's orders are sorted by timestamp and then by id. Orders without a timestamp are ignored.

    Returns up to `count` ranked rows per product, with the next product and the transition's account count.
    """
    return follow_on_products(purchases(read_sales(spark, source)), count)
