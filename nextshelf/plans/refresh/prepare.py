"""Prepare step: aggregate raw order lines into purchases per customer and product.

A purchase is an order line with a matching product, a matching order and an account that has a sales area.
Lines are not deduplicated, and are included regardless of order status or the sign of the amount.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, lit, when

from nextshelf.errors import StaleStagingError
from nextshelf.functions.dates import DateLike, in_time_range
from nextshelf.functions.money import line_revenue, total_revenue
from nextshelf.sources.folders import Folder
from nextshelf.sources.reader import Sales, read_sales
from nextshelf.sources.scratch import materialize, output_folder
from nextshelf.sources.sizing import sized_for
from nextshelf.sources.tables import Table

PAIR_KEYS = ["customer_id", "product_id"]


class StagingSplit(NamedTuple):
    """Staging tables split at a cutoff time, without order counts."""

    before: DataFrame
    first_bought_since: DataFrame
    overall: DataFrame


def filter_accounts_with_area(accounts: DataFrame) -> DataFrame:
    """Return accounts that have a sales area. All others are excluded from purchases and suggestions."""
    return accounts.filter("area_id IS NOT NULL")


def with_area(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add each customer's `area_id`, dropping rows whose customer has no sales area."""
    return df.join(
        filter_accounts_with_area(accounts).select("customer_id", "area_id"),
        "customer_id",
    )


def get_order_lines_between(
    lines: DataFrame,
    headers: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Return the lines ordered in [`start`, `end`), with `customer_id`, `order_ts` and `revenue` added."""
    orders = headers.filter(in_time_range("order_ts", start, end)).select(
        "order_id", "customer_id", "order_ts"
    )
    return lines.withColumn("revenue", line_revenue()).join(orders, "order_id")


def filter_purchases(df: DataFrame, sales: Sales) -> DataFrame:
    """Filter order lines or their customer-product aggregates to purchases, and add `area_id`."""
    return with_area(df.join(sales.products, "product_id", "semi"), sales.accounts)


def purchases(
    sales: Sales, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Return one row per purchased line. Orders with a null timestamp are included only if neither bound is set."""
    orders = with_area(
        sales.headers.filter(in_time_range("order_ts", start, end)), sales.accounts
    )
    lines = sales.lines.join(sales.products, "product_id", "semi").withColumn(
        "revenue", line_revenue()
    )
    return lines.join(
        orders.select("order_id", "customer_id", "area_id", "order_ts"), "order_id"
    )


def order_id_range_filter(df: DataFrame) -> Column:
    """Build a range predicate covering all order IDs in `df`. Enables file skipping when IDs increase over time."""
    min_id, max_id = df.agg(F.min("order_id"), F.max("order_id")).first()
    return col("order_id").between(lit(min_id), lit(max_id))


def get_batch_purchases(lines: DataFrame, sales: Sales) -> DataFrame:
    """Return the purchases in a stored batch of lines.

    Only the batch's order headers are joined to accounts, which keeps the lines out of that join.
    """
    order_ids = lines.select("order_id").distinct()
    headers = sales.headers.filter(order_id_range_filter(lines)).join(
        order_ids, "order_id", "semi"
    )
    return purchases(replace(sales, lines=lines, headers=headers))


def prepare(
    sales: Sales, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Build the staging table: order count and revenue per customer and purchased product.

    Lines are aggregated before the join to accounts to limit skew: an account with a large share of all
    orders contributes only one row per product.
    """
    totals = (
        get_order_lines_between(sales.lines, sales.headers, start, end)
        .groupBy(*PAIR_KEYS)
        .agg(count_distinct("order_id").alias("order_count"), total_revenue())
    )
    columns = ["customer_id", "area_id", "product_id", "order_count", "revenue"]
    return filter_purchases(totals, sales).select(*columns)


def stage_revenue(
    sales: Sales, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Return the staging table without order counts, materialized for reuse."""
    return materialize(prepare(sales, start, end).drop("order_count"))


def stage_pairs(
    sales: Sales, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Return the purchased customer-product pairs with their area, materialized for reuse."""
    return materialize(prepare(sales, start, end).drop("order_count", "revenue"))


def split_staging_at_cutoff(sales: Sales, cutoff: DateLike) -> StagingSplit:
    """Stage the pairs bought before `cutoff`, first bought on or after it, and overall, in one scan of the lines."""
    totals = (
        get_order_lines_between(sales.lines, sales.headers)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum(when(in_time_range("order_ts", end=cutoff), col("revenue"))).alias(
                "revenue_before"
            ),
            bool_or(in_time_range("order_ts", start=cutoff)).alias("bought_since"),
        )
    )
    staged = materialize(filter_purchases(totals, sales))
    keys = ["area_id", *PAIR_KEYS]
    return StagingSplit(
        before=staged.filter("revenue_before IS NOT NULL").selectExpr(
            *keys, "revenue_before AS revenue"
        ),
        first_bought_since=staged.filter(
            "revenue_before IS NULL AND bought_since"
        ).select(*keys),
        overall=staged.select(*keys, "revenue"),
    )


def staging_table(folder: Folder) -> Table:
    """Return the staging table in an output folder."""
    return Table(folder / "staging", keys=PAIR_KEYS)


def require_current_areas(folder: Folder, accounts: DataFrame) -> None:
    """Raise `StaleStagingError` if an account staged in `folder` is no longer in its staged area.

    Using a stale table would count the account in two areas and suggest products it already buys.
    """
    staging = staging_table(folder)
    join_keys = ["customer_id", "area_id"]
    if not staging.exists():
        return
    stale_accounts = (
        staging.read().select(*join_keys).distinct().join(accounts, join_keys, "anti")
    )
    with sized_for(stale_accounts):
        stale_count = stale_accounts.count()
    if stale_count:
        raise StaleStagingError(
            f"{stale_count} accounts in {staging.folder.path} have moved or left; stage them anew"
        )


def suggest_prepare(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Rebuild the staging table of customer purchases.

    Only orders in [`start`, `end`) are included; omit either to leave that side unbounded. The table is fully
    overwritten, and a failed run leaves the previous version readable.

    Returns one row per customer and purchased product, with its area, distinct order count and revenue.
    """
    staging = prepare(read_sales(spark, source), start, end)
    return staging_table(output_folder(spark, output)).replace(staging).read()
