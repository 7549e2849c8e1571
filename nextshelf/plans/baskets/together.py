"""Mine association rules and frequent bundles from products that are ordered together."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from nextshelf.operators.cooccurrence import symmetrize_pairs, count_cooccurrences
from nextshelf.operators.itemsets import frequent_itemsets
from nextshelf.sources.reader import read_table
from nextshelf.sources.scratch import materialize


def build_order_baskets(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct non-null order-product pairs and the basket count. Unknown ids are retained."""
    basket_items = materialize(
        lines.select("order_id", "product_id").dropna().distinct()
    )
    return basket_items, basket_items.select("order_id").distinct().count()


def add_on_rules(lines: DataFrame, min_baskets: int) -> DataFrame:
    """Compute association rules for product pairs that co-occur in at least `min_baskets` baskets.

    `confidence` is the fraction of the product's baskets that contain the partner. `lift` is the confidence
    divided by the fraction of all baskets that contain the partner.
    """
    basket_items, basket_count = build_order_baskets(lines)
    pair_count = col("together")
    item_count = col("item_baskets")
    partner_count = col("partner_baskets")
    return symmetrize_pairs(count_cooccurrences(basket_items, min_baskets)).select(
        col("item").alias("product_id"),
        col("partner").alias("partner_id"),
        pair_count,
        (pair_count / item_count).alias("confidence"),
        (
            pair_count
            * float(basket_count)
            / (item_count.cast("double") * partner_count)
        ).alias("lift"),
    )


def mine_bundles(lines: DataFrame, min_baskets: int, min_support: float) -> DataFrame:
    """Find frequent itemsets of two or more products that meet both `min_baskets` and `min_support`."""
    basket_items, basket_count = build_order_baskets(lines)
    min_count = max(min_baskets, ceil(Fraction(str(min_support)) * basket_count))
    return frequent_itemsets(basket_items, min_count).select(
        array_join(col("items").cast("array<string>"), ",").alias("bundle"),
        size("items").alias("bundle_size"),
        "baskets",
        (col("baskets") / basket_count).alias("support"),
    )


def bought_together_rules(
    spark: SparkSession, source: str, min_baskets: int = 5
) -> DataFrame:
    """Find association rules for suggesting add-ons during order entry.

    Returns both directions of each product pair that co-occurs in at least `min_baskets` orders, with the
    co-occurrence count, confidence and lift.
    """
    return add_on_rules(read_table(spark, source, "order_lines"), min_baskets)


def frequent_bundles(
    spark: SparkSession, source: str, min_baskets: int = 5, min_support: float = 0.001
) -> DataFrame:
    """Find product sets of any size that are ordered together frequently enough to sell as bundles.

    A set must appear in at least `min_baskets` orders and at least a `min_support` fraction of all orders.

    Returns one row per set with its comma-separated product ids, size, order count and support.
    """
    return mine_bundles(
        read_table(spark, source, "order_lines"), min_baskets, min_support
    )
