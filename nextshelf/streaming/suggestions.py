"""Incrementally update suggestions from the stream of order lines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from nextshelf.operators.partitions import prune_to_batch_partitions
from nextshelf.plans.refresh.prepare import (
    PAIR_KEYS,
    get_batch_purchases,
    require_current_areas,
    staging_table,
)
from nextshelf.plans.refresh.process import suggest, suggestion_table
from nextshelf.plans.upkeep.incremental import compute_order_totals, stage_purchases
from nextshelf.sources.folders import Folder
from nextshelf.sources.reader import read_sales
from nextshelf.sources.scratch import materialize, output_folder
from nextshelf.streaming.feeds import BATCHES, process_available_batches, open_feed


def update_suggestions(
    purchases: DataFrame, accounts: DataFrame, folder: Folder, batch: int
) -> None:
    """Stage a batch of purchases and recompute suggestions for the affected areas.

    A purchase can change any suggestion in its area, but none in other areas. Both tables are partitioned by
    area, so a small batch neither reads nor writes the other areas' rows.
    """
    purchases = compute_order_totals(purchases)
    stage_purchases(purchases, folder, batch)
    areas = materialize(purchases.select("area_id").distinct())
    table = staging_table(folder)
    staging = prune_to_batch_partitions(table.read(), areas, "area_id").select(
        "area_id", *PAIR_KEYS, "revenue"
    )
    if len(table.live_folders()) > 1:
        staging = materialize(staging)
    suggestions = suggest(
        staging, prune_to_batch_partitions(accounts, areas, "area_id")
    )
    target_table = replace(
        suggestion_table(folder), keys=["area_id"], partition_by=["area_id"]
    )
    target_table.upsert(suggestions, removed=areas, batch=batch)


def stream_suggestions(
    spark: SparkSession, source: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Maintain the staging and suggestion tables from the stream of order lines, with no lateness limit.

    The other tables are treated as static, so a line's header must exist by the time the line is read. If a
    staged account has changed area since the last run, the job fails and must be rerun with a new `output`.

    Returns the stored suggestions, which match a full refresh regardless of how the lines were batched.
    """
    sales = read_sales(spark, source)
    folder = output_folder(spark, output)
    require_current_areas(folder, sales.accounts)

    def process_batch(lines: DataFrame, batch: int) -> None:
        update_suggestions(
            get_batch_purchases(lines, sales), sales.accounts, folder, batch
        )

    feed = open_feed(source, "order_lines", folder, batches)
    process_available_batches(
        feed.select("order_id", "product_id", "price", "discount"),
        folder,
        process_batch,
    )
    suggestions = suggestion_table(folder).read()
    return suggestions.select(
        "customer_id", "area_id", "suggest_rank", "product_id", "buyers"
    )
