"""Match streaming offers to the orders that follow them.

A stream-stream join would produce every offer-order pair for a hot account and product key, and without a
watermark could never emit unmatched offers. Instead, both feeds are stored on arrival, and each micro-batch
runs a forward as-of join for only the offers it can affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from nextshelf.functions.dates import days_interval, month_start
from nextshelf.operators.asof import asof_join
from nextshelf.operators.partitions import prune_to_batch_partitions
from nextshelf.plans.refresh.prepare import PAIR_KEYS, order_id_range_filter
from nextshelf.plans.reports.offers import FOLLOW_UP_DAYS
from nextshelf.sources.folders import Folder
from nextshelf.sources.reader import read_table
from nextshelf.sources.scratch import materialize, output_folder
from nextshelf.sources.tables import Table
from nextshelf.streaming.feeds import BATCHES, process_available_batches, open_feed

OFFER_COLUMNS = ["offer_id", *PAIR_KEYS, "offered_ts"]
HEADER_COLUMNS = ["order_id", "customer_id", "order_ts"]
ORDER_COLUMNS = ["order_id", *PAIR_KEYS, "order_ts"]


def match_first_following_order(offers: DataFrame, orders: DataFrame) -> DataFrame:
    """Match each offer to the customer's first order of the product in the follow-up window, or nulls if none."""
    matched = asof_join(
        offers,
        orders,
        "next",
        keys=PAIR_KEYS,
        time="offered_ts",
        event=["order_ts", "order_id"],
        forward=True,
    )
    order = when(
        col("next.order_ts") < col("offered_ts") + days_interval(FOLLOW_UP_DAYS),
        col("next"),
    )
    return matched.select(
        *OFFER_COLUMNS,
        order["order_id"].alias("order_id"),
        order["order_ts"].alias("order_ts"),
    )


def offer_matches(folder: Folder) -> Table:
    """Return the matches table, with one current row per offer, partitioned by the offer's `month`."""
    return Table(
        folder / "offer_matches", keys=["month", "offer_id"], partition_by=["month"]
    )


def update_matches(
    new_offers: DataFrame, new_orders: DataFrame, folder: Folder, batch: int
) -> None:
    """Upsert matches for new offers and for stored offers that the new orders may affect."""
    ordered_products = Table(folder / "ordered_products", partition_by=["month"])
    ordered_products.append(_with_month(new_orders, "order_ts"), batch)
    matches = offer_matches(folder)
    stored_offers = matches.read_or_empty(_with_month(new_offers, "offered_ts"))
    affected_offers = filter_to_follow_up_window(
        stored_offers, "offered_ts", new_orders, "order_ts"
    )
    offers = materialize(
        new_offers.unionByName(affected_offers.select(*OFFER_COLUMNS)).distinct()
    )
    candidate_orders = filter_to_follow_up_window(
        ordered_products.read(), "order_ts", offers, "offered_ts"
    )
    matches.upsert(
        _with_month(
            match_first_following_order(offers, candidate_orders), "offered_ts"
        ),
        batch=batch,
    )


def stream_offer_orders(
    spark: SparkSession, source: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Track which offers were followed by an order, regardless of late or out-of-order arrival.

    Returns one row per offer, with the customer's first order of that product within two weeks, if any.
    """
    folder = output_folder(spark, output)
    offers = open_feed(source, "offers", folder, batches).select(*OFFER_COLUMNS)
    headers = (
        open_feed(source, "order_headers", folder, batches)
        .select(*HEADER_COLUMNS)
        .dropna()
    )
    lines = read_table(spark, source, "order_lines").filter("product_id IS NOT NULL")

    def process_batch(df: DataFrame, batch: int) -> None:
        orders = df.filter("offer_id IS NULL").select(*HEADER_COLUMNS)
        items = (
            orders.join(lines.filter(order_id_range_filter(orders)), "order_id")
            .select(*ORDER_COLUMNS)
            .distinct()
        )
        update_matches(
            df.filter("offer_id IS NOT NULL").select(*OFFER_COLUMNS),
            materialize(items),
            folder,
            batch,
        )

    process_available_batches(
        offers.unionByName(headers, allowMissingColumns=True), folder, process_batch
    )
    return offer_matches(folder).read().drop("month")


def filter_to_follow_up_window(
    stored_df: DataFrame, ts_col: str, batch_df: DataFrame, batch_ts_col: str
) -> DataFrame:
    """Filter `stored_df` to the batch's time range per customer and product, plus or minus `FOLLOW_UP_DAYS`.

    Month partitions are pruned first, which avoids rescanning a high-volume account's full history.
    """
    earliest = col(batch_ts_col) - days_interval(FOLLOW_UP_DAYS)
    latest = col(batch_ts_col) + days_interval(FOLLOW_UP_DAYS)
    timestamps = batch_df.select(
        explode(array(earliest, batch_ts_col, latest)).alias("reach")
    )
    stored_df = prune_to_batch_partitions(
        stored_df, _with_month(timestamps, "reach"), "month"
    )
    bounds = batch_df.groupBy(*PAIR_KEYS).agg(
        F.min(earliest).alias("earliest"), F.max(latest).alias("latest")
    )
    filtered_df = stored_df.join(materialize(bounds), PAIR_KEYS).filter(
        f"{ts_col} BETWEEN earliest AND latest"
    )
    return filtered_df.select(*stored_df.columns)


def _with_month(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn("month", month_start(ts_col))
