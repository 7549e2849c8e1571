"""Products that a customer buys regularly and is due to reorder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, desc, expr, size, sort_array

from nextshelf.functions.dates import DateLike, days_until
from nextshelf.operators.ranking import top_n
from nextshelf.plans.refresh.prepare import (
    PAIR_KEYS,
    filter_purchases,
    get_order_lines_between,
)
from nextshelf.plans.refresh.process import LIST_LENGTH
from nextshelf.sources.reader import Sales, read_sales

MIN_ORDER_DAYS = 3

# After this many median reorder intervals without an order, assume the customer has stopped buying the product.
MAX_OVERDUE_INTERVALS = 3


def due_products(
    sales: Sales, as_of: DateLike, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Return each account's most frequently ordered products that are due for reorder.

    A product becomes due once `usual_gap`, the median days between orders, has elapsed. Distinct order days
    are collected into one array per customer and product, so its size is bounded by the date range regardless
    of order volume.
    """
    lines = get_order_lines_between(
        sales.lines.filter("quantity > 0"), sales.headers, end=as_of
    )
    intervals = expr("transform(slice(ages, 2, size(ages)), (age, i) -> age - ages[i])")
    reorder_stats = (
        lines.groupBy(*PAIR_KEYS)
        .agg(sort_array(collect_set(days_until("order_ts", as_of))).alias("ages"))
        .filter(size("ages") >= MIN_ORDER_DAYS)
        .withColumn("gaps", sort_array(intervals))
        .selectExpr(
            *PAIR_KEYS,
            "bigint(size(ages)) AS order_days",
            "(get(gaps, int((size(gaps) - 1) / 2)) + get(gaps, int(size(gaps) / 2))) / 2 AS usual_gap",
            "ages[0] AS days_since",
        )
    )
    due_reorders = filter_purchases(
        reorder_stats.filter(
            f"days_since BETWEEN usual_gap AND {MAX_OVERDUE_INTERVALS} * usual_gap"
        ),
        sales,
    )
    lists = top_n(
        due_reorders,
        ["customer_id"],
        [desc("order_days"), "product_id"],
        list_length,
        "suggest_rank",
    )
    return lists.select(
        "customer_id",
        "suggest_rank",
        "product_id",
        "order_days",
        "usual_gap",
        "days_since",
    )


def suggest_reorder(
    spark: SparkSession, source: str, as_of: DateLike = "2025-01-01"
) -> DataFrame:
    """Suggest the products that each customer is due to reorder as of a date.

    A product is due if it was ordered on at least three distinct days, and between one and three median
    reorder intervals have elapsed since the last order. Returns do not count as orders.

    Returns one row per customer and rank, with the product, the number of order days, the median interval and
    the days since the last order.
    """
    return due_products(read_sales(spark, source), as_of)
