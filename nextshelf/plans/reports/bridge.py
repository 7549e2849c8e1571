"""Revenue bridge: each area's year-over-year revenue change, broken down by cause."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, zeroifnull

from nextshelf.functions.money import REVENUE_TYPE
from nextshelf.plans.refresh.prepare import (
    PAIR_KEYS,
    filter_purchases,
    get_order_lines_between,
)
from nextshelf.sources.reader import Sales, read_sales
from nextshelf.sources.scratch import materialize


def build_revenue_bridge(sales: Sales, year: int) -> DataFrame:
    """Aggregate customers, customer-product pairs and revenue for `year` and the prior year, by area and cause.

    Pairs are pre-aggregated by customer and trend, so the window that detects new and lost customers
    processes at most five rows per customer, even for the largest accounts.
    """
    old = col("old_revenue")
    new = col("new_revenue")
    lines = get_order_lines_between(
        sales.lines, sales.headers, f"{year - 1}-01-01", f"{year + 1}-01-01"
    )
    pair_revenue = lines.groupBy(*PAIR_KEYS).agg(
        F.sum(when(F.year("order_ts") < year, col("revenue"))).alias("old_revenue"),
        F.sum(when(F.year("order_ts") == year, col("revenue"))).alias("new_revenue"),
    )
    trend = (
        when(old.isNull(), "added_product")
        .when(new.isNull(), "dropped_product")
        .when(new > old, "grown")
        .when(new < old, "shrunk")
        .otherwise("flat")
    )
    revenues = F.sum(old).alias("old_revenue"), F.sum(new).alias("new_revenue")
    trends = filter_purchases(pair_revenue, sales).groupBy(
        "area_id", "customer_id", trend.alias("trend")
    )
    trends = trends.agg(count("*").alias("pairs"), *revenues)

    customer_window = Window.partitionBy("customer_id")
    cause = (
        when(count(old).over(customer_window) == 0, "new_customer")
        .when(count(new).over(customer_window) == 0, "lost_customer")
        .otherwise(col("trend"))
    )
    causes = trends.withColumn("cause", cause).groupBy("area_id", "cause")
    causes = causes.agg(
        count_distinct("customer_id").alias("customers"),
        F.sum("pairs").alias("pairs"),
        *revenues,
    )
    old = zeroifnull(old).cast(REVENUE_TYPE)
    new = zeroifnull(new).cast(REVENUE_TYPE)
    return causes.withColumns(
        {
            "old_revenue": old,
            "new_revenue": new,
            "revenue_change": (new - old).cast(REVENUE_TYPE),
        }
    )


def area_revenue_bridge(
    spark: SparkSession, source: str, year: int = 2024
) -> DataFrame:
    """Break down each area's year-over-year revenue change in `year`, to show the contribution of cross-selling.

    Each customer-product pair is assigned the first matching cause: 'new_customer' or 'lost_customer' if the
    customer has purchases in only one of the years, 'added_product' or 'dropped_product' if the pair does, and
    otherwise 'grown', 'shrunk' or 'flat'.

    Returns one row per area and cause, with customer and pair counts and both years' revenue. The revenue
    changes sum to the area's total change.
    """
    return materialize(build_revenue_bridge(read_sales(spark, source), year))
