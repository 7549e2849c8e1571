"""Offer acceptance rates over a four-week sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, try_divide, window

from nextshelf.plans.refresh.prepare import with_area
from nextshelf.sources.reader import read_table
from nextshelf.sources.scratch import materialize, output_folder
from nextshelf.sources.tables import Table
from nextshelf.streaming.feeds import BATCHES, process_available_batches, open_feed

# Spark aligns windows to 1970-01-01, a Thursday; a four-day offset starts them on Monday.
FOUR_WEEKS_FROM_MONDAY = {
    "windowDuration": "28 days",
    "slideDuration": "7 days",
    "startTime": "4 days",
}

WINDOW_KEYS = ["area_id", "window_start"]
COUNT_COLUMNS = ["offer_count", "answered", "accepted_count"]


def compute_acceptance_counts(offers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count total, answered and accepted offers per area and window. `offers` must already be deduplicated."""
    return (
        with_area(offers, accounts)
        .groupBy("area_id", window("offered_ts", **FOUR_WEEKS_FROM_MONDAY))
        .agg(
            count("*").alias("offer_count"),
            count("accepted").alias("answered"),
            count_if("accepted").alias("accepted_count"),
        )
        .selectExpr("area_id", "date(window.start) AS window_start", *COUNT_COLUMNS)
    )


def update_acceptance_counts(
    offers: DataFrame, accounts: DataFrame, metrics: Table, batch: int
) -> None:
    """Merge a batch of previously unseen offers into the stored metrics for their windows.

    Accounts are joined per batch because Spark cannot split a skewed customer key in the streaming query.
    """
    deltas = materialize(compute_acceptance_counts(offers, accounts))
    stored = (
        metrics.read_or_empty(deltas)
        .join(deltas, WINDOW_KEYS, "semi")
        .select(*deltas.columns)
    )
    merged = (
        deltas.unionByName(stored)
        .groupBy(*WINDOW_KEYS)
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )
    metrics.upsert(
        merged.withColumn("acceptance_rate", try_divide("accepted_count", "answered")),
        batch=batch,
    )


def stream_offer_acceptance(
    spark: SparkSession, source: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Maintain four-week acceptance metrics per area from an offer feed that may contain duplicates.

    No watermark is used, because duplicates can arrive arbitrarily late and late offers must still be counted.

    Returns one row per area and 28-day window starting on a Monday, including incomplete windows, with the counts
    of distinct, answered and accepted offers and the acceptance rate.
    """
    accounts = read_table(spark, source, "accounts")
    folder = output_folder(spark, output)
    metrics = Table(folder / "acceptance_windows", keys=WINDOW_KEYS)
    offers = open_feed(source, "offers", folder, batches).dropDuplicates(["offer_id"])
    offers = offers.select("customer_id", "offered_ts", "accepted")
    process_available_batches(
        offers,
        folder,
        lambda df, batch: update_acceptance_counts(df, accounts, metrics, batch),
    )
    return metrics.read()
