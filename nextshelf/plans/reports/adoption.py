"""Compare time to reorder for products first purchased after an offer with those purchased organically."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    nullifzero,
    product,
    to_date,
    when,
)

from nextshelf.functions.dates import DateLike, days_interval, days_until
from nextshelf.plans.refresh.prepare import (
    PAIR_KEYS,
    filter_purchases,
    get_order_lines_between,
)
from nextshelf.plans.reports.offers import FOLLOW_UP_DAYS
from nextshelf.sources.reader import Sales, read_sales, read_table
from nextshelf.sources.scratch import materialize

GROUP_KEYS = ["area_id", "pitched"]


def build_reorder_observations(
    sales: Sales, offers: DataFrame, end: DateLike
) -> DataFrame:
    """Build one observation per account and product purchased before `end`.

    Each has `pitched` and `reordered` flags, and the days until reorder or censoring in `lasted`. Purchases and
    offers are joined separately to the first-purchase row, avoiding a many-to-many join between them.
    """
    lines = get_order_lines_between(
        sales.lines.filter("quantity > 0"), sales.headers, end=end
    )
    daily_purchases = lines.groupBy(*PAIR_KEYS, to_date("order_ts").alias("day")).agg(
        F.min("order_ts").alias("order_ts")
    )
    daily_purchases = materialize(daily_purchases)
    first_purchases = materialize(
        filter_purchases(
            daily_purchases.groupBy(*PAIR_KEYS).agg(F.min("order_ts").alias("start")),
            sales,
        )
    )

    start_ts = col("start")
    offered_ts = col("offered_ts")
    attributed_offers = offers.join(first_purchases, PAIR_KEYS).filter(
        (offered_ts <= start_ts)
        & (start_ts < offered_ts + days_interval(FOLLOW_UP_DAYS))
    )
    orders = daily_purchases.join(first_purchases, PAIR_KEYS).select(
        *first_purchases.columns, datediff("day", to_date(start_ts)).alias("after")
    )
    events = orders.unionByName(
        attributed_offers.select(*first_purchases.columns), allowMissingColumns=True
    )
    days_to_reorder = F.min(nullifzero("after"))
    return events.groupBy(*first_purchases.columns).agg(
        bool_or(col("after").isNull()).alias("pitched"),
        days_to_reorder.isNotNull().alias("reordered"),
        coalesce(days_to_reorder, days_until("start", end) - 1).alias("lasted"),
    )


def reorder_rates(observations: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the reorder rate within each horizon.

    Observations are pre-aggregated by duration, so each window partition has at most one row per day.
    """
    daily_counts = observations.groupBy(*GROUP_KEYS, "lasted").agg(
        count("*").alias("ended"), count_if("reordered").alias("again")
    )
    at_risk = F.sum("ended").over(
        Window.partitionBy(*GROUP_KEYS).orderBy(desc("lasted"))
    )
    reorders_in_horizon = when(
        col("lasted") <= col("horizon_days"), col("again")
    ).otherwise(0)
    return (
        daily_counts.withColumn("still_open", at_risk)
        .withColumn("horizon_days", explode(lit(sorted(set(horizons)))))
        .groupBy(*GROUP_KEYS, "horizon_days")
        .agg(
            F.sum("ended").alias("trials"),
            F.sum(reorders_in_horizon).alias("reordered"),
            (1 - product(1 - reorders_in_horizon / col("still_open"))).alias(
                "reorder_rate"
            ),
        )
    )


def offer_lasting_adoption(
    spark: SparkSession,
    source: str,
    end: DateLike = "2025-01-01",
    horizons: tuple[int, ...] = (30, 90, 180, 365),
) -> DataFrame:
    """Compare reorder rates for first purchases that followed an offer with all other first purchases.

    An observation starts at an account's first order of a product with a positive quantity. It is `pitched` if
    the product was offered in the preceding two weeks. It ends on the next day with such an order, or is
    right-censored on the day before `end`, so recent purchases count only for the time they were observed.

    Returns one row per area, `pitched` flag and horizon in days, with the observation count (`trials`), reorder
    count and reorder rate.
    """
    observations = build_reorder_observations(
        read_sales(spark, source), read_table(spark, source, "offers"), end
    )
    return materialize(reorder_rates(observations, horizons))
