"""Acceptance rates for repeat offers of a product to the same customer, by time since the previous offer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, expr, when

from nextshelf.functions.dates import epoch_day
from nextshelf.operators.windows import with_previous
from nextshelf.plans.refresh.prepare import PAIR_KEYS
from nextshelf.sources.reader import read_table

PREVIOUS_RESPONSE_SQL = """
    CASE WHEN previous IS NULL THEN 'never_offered'
         WHEN previous.accepted THEN 'accepted'
         WHEN NOT previous.accepted THEN 'declined'
         ELSE 'unanswered' END AS last_answer
"""


def compute_repeat_offer_acceptance(
    offers: DataFrame, wait_bands: Sequence[int]
) -> DataFrame:
    """Compute acceptance of distinct offers by the customer-product pair's previous response and days between offers."""
    sort_keys = ["offered_ts", "offer_id", "accepted"]
    offer_history = with_previous(
        offers.select(*PAIR_KEYS, *sort_keys).distinct(),
        "previous",
        PAIR_KEYS,
        sort_keys,
    )
    wait_days = epoch_day("offered_ts") - epoch_day("previous.offered_ts")
    wait_band = coalesce(
        *(
            when(wait_days >= days, days)
            for days in sorted({0, *wait_bands}, reverse=True)
        )
    )
    return offer_history.groupBy(
        expr(PREVIOUS_RESPONSE_SQL), wait_band.alias("min_wait_days")
    ).agg(
        count("*").alias("offer_count"),
        count("accepted").alias("answered"),
        avg(col("accepted").cast("int")).alias("acceptance_rate"),
    )


def offer_repeat_response(
    spark: SparkSession, source: str, wait_bands: tuple[int, ...] = (7, 30, 90, 180)
) -> DataFrame:
    """Report acceptance of repeat offers, to help choose a cooldown period for declined products.

    Returns one row per previous response and band of days since the previous offer (labeled by its lower bound),
    with the offer count, response count and acceptance rate. First-time offers are reported in a separate row.
    """
    return compute_repeat_offer_acceptance(
        read_table(spark, source, "offers"), wait_bands
    )
