"""Incremental updates to the staging table from newly arrived order headers and lines.

Writes are idempotent: each one carries a batch number, and a table skips any batch it has already committed.
A partially failed batch can therefore be retried safely.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from nextshelf.functions.dates import DateLike
from nextshelf.functions.money import line_revenue, total_revenue
from nextshelf.operators.partitions import prune_to_batch_partitions
from nextshelf.plans.refresh.prepare import (
    PAIR_KEYS,
    order_id_range_filter,
    filter_accounts_with_area,
    require_current_areas,
    staging_table,
)
from nextshelf.sources.arrivals import IncrementalFeed, FeedOffset
from nextshelf.sources.folders import Folder, Journal
from nextshelf.sources.reader import Sales, read_sales
from nextshelf.sources.scratch import materialize, output_folder, scratch_scope
from nextshelf.sources.tables import Table

STAGING_KEYS = ["customer_id", "area_id", "product_id"]
ORDER = ["order_id", "customer_id"]
ORDER_PRODUCT_KEYS = ["order_id", "product_id"]

# A batch is large if it reaches both this row count and this fraction of the staging table. Stored as a delta,
# it would be too large to broadcast, and every later read would shuffle the whole table to apply it.
LARGE_BATCH_ROWS = 100_000
LARGE_BATCH_SHARE = 0.1


def compute_order_totals(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum and materialize revenue per order and product. Needs no shuffle directly after a join on `order_id`."""
    return materialize(
        lines.groupBy("order_id", *STAGING_KEYS, *extra_keys).agg(total_revenue())
    )


def stage_purchases(purchases: DataFrame, folder: Folder, batch: int) -> None:
    """Merge a batch of purchases, as returned by `compute_order_totals`, into the staging table.

    A small batch upserts only the affected rows. A large batch rewrites the table as a new version.
    """
    staging = replace(
        staging_table(folder), keys=STAGING_KEYS, partition_by=["area_id"]
    )
    if staging.holds(batch):
        return
    deltas = _compute_staging_deltas(purchases, Table(folder / "counted_orders"), batch)
    existing = staging.read_or_empty(deltas)
    if purchases.count() >= max(
        LARGE_BATCH_ROWS, LARGE_BATCH_SHARE * staging.stored_rows()
    ):
        # One shuffle serves both the merge and the write partitioned by area, and sorted rows compress far better.
        sort_keys = ["area_id", *PAIR_KEYS]
        merged = _aggregate_staging_rows(
            _aggregate_staging_rows(deltas)
            .unionByName(existing)
            .repartitionByRange(*sort_keys)
        )
        staging.replace(merged.sortWithinPartitions(*sort_keys), batch, clustered=True)
    else:
        existing = prune_to_batch_partitions(existing, purchases, "area_id")
        existing = existing.join(
            purchases.select(*STAGING_KEYS).distinct(), STAGING_KEYS, "semi"
        )
        staging.upsert(
            _aggregate_staging_rows(deltas.unionByName(existing)), batch=batch
        )


def _compute_staging_deltas(
    purchases: DataFrame, counted_orders: Table, batch: int
) -> DataFrame:
    """Compute a batch's order count and revenue deltas for the staging table.

    An order's lines may span batches. To avoid double counting, each batch records its (order, product) pairs
    in `counted_orders` and cancels the count of any pair seen in an earlier batch.
    """
    orders = purchases.select("order_id", *STAGING_KEYS, lit(batch).alias("batch"))
    deltas = purchases.selectExpr(*STAGING_KEYS, "1L AS order_count", "revenue")
    if counted_orders.exists():
        previous = counted_orders.read().filter(
            (col("batch") < batch) & order_id_range_filter(purchases)
        )
        reversals = orders.join(previous, ORDER_PRODUCT_KEYS, "semi").selectExpr(
            *STAGING_KEYS, "-1L AS order_count"
        )
        deltas = deltas.unionByName(reversals, allowMissingColumns=True)
    counted_orders.append(orders, batch)
    return deltas.withColumns({"first_batch": lit(batch), "last_batch": lit(batch)})


def _aggregate_staging_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*STAGING_KEYS).agg(
        F.sum("order_count").alias("order_count"),
        total_revenue(),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )


def apply_arrivals(new_sales: Sales, folder: Folder, batch: int) -> None:
    """Stage one batch, where `new_sales` contains only the newly arrived lines and headers.

    Lines are buffered in a separate table until their header arrives. That table is written last, so it acts
    as the batch's commit marker, and a retry of a failed batch sees the same pending lines.
    """
    pending_lines = Table(folder / "waiting_lines")
    orders = Table(folder / "arrived_orders")
    if pending_lines.holds(batch):
        return
    orders.append(new_sales.headers.select(*ORDER), batch)
    lines = new_sales.lines.select(*ORDER_PRODUCT_KEYS, line_revenue().alias("revenue"))
    lines = lines.unionByName(pending_lines.read_or_empty(lines))
    headers = (
        orders.read()
        .filter(order_id_range_filter(lines))
        .withColumn("has_header", lit(True))
    )
    headers = headers.join(
        filter_accounts_with_area(new_sales.accounts).select("customer_id", "area_id"),
        "customer_id",
        "left",
    )
    with scratch_scope(folder.spark):
        order_totals = compute_order_totals(
            lines.join(headers, "order_id", "left"), "has_header"
        )
        purchases = order_totals.filter("area_id IS NOT NULL").join(
            new_sales.products, "product_id", "semi"
        )
        stage_purchases(purchases, folder, batch)
        pending_lines.replace(
            order_totals.filter("has_header IS NULL").select(*lines.columns), batch
        )


def plan_batch_offsets(
    feeds: Sequence[IncrementalFeed], folder: Folder, cuts: Sequence[DateLike]
) -> list[list[FeedOffset]]:
    """Return the per-feed end offsets of every batch: those from earlier runs, followed by any new ones.

    Each feed has its own offset, so one may lag behind another. Offsets are journaled before they are used,
    so a batch number always refers to the same rows.
    """
    journal = Journal(folder / "_batches")
    end_offsets = [
        [FeedOffset(*end) for end in record["ends"]] for record in journal.records()
    ]
    current_offsets = end_offsets[-1] if end_offsets else [FeedOffset()] * len(feeds)
    for feed, offset in zip(feeds, current_offsets):
        feed.require_unchanged(offset)
    for cutoff in (
        *sorted(datetime.fromisoformat(str(cutoff)) for cutoff in cuts),
        None,
    ):
        current_offsets = [
            feed.advance(offset, cutoff) for feed, offset in zip(feeds, current_offsets)
        ]
        if not end_offsets or current_offsets != end_offsets[-1]:
            journal.add({"ends": current_offsets})
            end_offsets.append(current_offsets)
    return end_offsets


def suggest_prepare_incremental(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cuts: tuple[DateLike, ...] = ("2024-07-01", "2024-10-01"),
) -> DataFrame:
    """Merge rows that arrived since the last run into the staging table, instead of rebuilding it.

    A backlog is split into batches at the arrival times in `cuts`. A line is counted in the first batch where
    both it and its header are available. Either feed may lag, and a load may arrive in parts. Lines are
    evaluated once, against the accounts and products at processing time. The job fails, and must be rerun with
    a new `output`, if a staged account changes area or a row arrives that is older than its feed's offset.

    Returns the same rows as a full rebuild, each with the first and last batch that contributed to it.
    """
    sales = read_sales(spark, source)
    folder = output_folder(spark, output)
    require_current_areas(folder, sales.accounts)
    line_feed = IncrementalFeed(sales.lines, "loaded_ts", folder / "newest_lines")
    header_feed = IncrementalFeed(
        sales.headers.select(*ORDER, "received_ts"),
        "received_ts",
        folder / "newest_orders",
    )
    end_offsets = plan_batch_offsets([line_feed, header_feed], folder, cuts)
    for batch, (start, end) in enumerate(
        pairwise([[FeedOffset(), FeedOffset()], *end_offsets]), start=1
    ):
        new_lines, new_headers = map(
            IncrementalFeed.between, (line_feed, header_feed), start, end
        )
        apply_arrivals(
            replace(sales, lines=new_lines, headers=new_headers), folder, batch
        )
    return staging_table(folder).read()
