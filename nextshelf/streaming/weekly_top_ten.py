"""Streaming top ten best sellers per area and week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nextshelf.functions.dates import days_interval, week_start
from nextshelf.functions.money import total_revenue
from nextshelf.operators.partitions import prune_to_batch_partitions
from nextshelf.plans.refresh.prepare import get_batch_purchases
from nextshelf.plans.refresh.views import rank_top_products
from nextshelf.sources.folders import Folder
from nextshelf.sources.reader import read_sales
from nextshelf.sources.scratch import materialize, output_folder
from nextshelf.sources.tables import Table
from nextshelf.streaming.feeds import BATCHES, process_available_batches, open_feed

WEEK_KEYS = ["area_id", "week_start"]


def weekly_top_ten(folder: Folder) -> Table:
    """Return the table of the top ten products per area and week."""
    return Table(folder / "weekly_top_ten", keys=WEEK_KEYS)


def late_purchases_table(folder: Folder) -> Table:
    """Return the quarantine table for purchases that arrived too late or have no order timestamp."""
    return Table(folder / "set_aside")


def update_weekly_top_ten(purchases: DataFrame, folder: Folder, batch: int) -> None:
    """Merge the batch's `in_time` purchases into the weekly totals and re-rank the affected weeks.

    Totals are kept for all products, since a return can move any of them into the top ten.
    """
    late_purchases_table(folder).append(
        purchases.filter("NOT in_time").drop("in_time"), batch
    )
    deltas = purchases.filter("in_time").withColumn(
        "week_start", week_start("order_ts")
    )
    deltas = deltas.selectExpr(*WEEK_KEYS, "product_id", "revenue", "1L AS line_count")
    totals = Table(
        folder / "weekly_totals", keys=WEEK_KEYS, partition_by=["week_start"]
    )
    weeks = materialize(deltas.select(*WEEK_KEYS).distinct())

    def filter_to_weeks(df: DataFrame) -> DataFrame:
        return prune_to_batch_partitions(df, weeks, "week_start").join(
            weeks, WEEK_KEYS, "semi"
        )

    merged = (
        deltas.unionByName(filter_to_weeks(totals.read_or_empty(deltas)))
        .groupBy(*WEEK_KEYS, "product_id")
        .agg(total_revenue(), F.sum("line_count").alias("line_count"))
    )
    ranked = rank_top_products(
        filter_to_weeks(totals.upsert(merged, batch=batch).read()),
        ["revenue"],
        per=WEEK_KEYS,
    )
    ranked = ranked.select(
        *WEEK_KEYS, "product_rank", "product_id", "revenue", "line_count"
    )
    weekly_top_ten(folder).upsert(ranked, batch=batch)


def stream_weekly_top_ten(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = BATCHES,
    max_late_days: int = 14,
) -> DataFrame:
    """Maintain the weekly best sellers, quarantining lines loaded more than `max_late_days` after the order.

    Lateness is based on each row's timestamps rather than a watermark, so batching cannot change the result.

    Returns one row per area, week (starting Monday) and rank, with the product, its revenue and its line count.
    """
    sales = read_sales(spark, source)
    folder = output_folder(spark, output)
    is_on_time = (
        col("loaded_ts") <= col("order_ts") + days_interval(max_late_days)
    ).eqNullSafe(True)

    def process_batch(lines: DataFrame, batch: int) -> None:
        update_weekly_top_ten(
            materialize(get_batch_purchases(lines, sales)).withColumn(
                "in_time", is_on_time
            ),
            folder,
            batch,
        )

    process_available_batches(
        open_feed(source, "order_lines", folder, batches), folder, process_batch
    )
    return weekly_top_ten(folder).read()
