"""Conversion and A/B test reports for the suggestions offered to customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from nextshelf.functions.dates import days_interval, month_start
from nextshelf.functions.money import total_revenue
from nextshelf.operators.asof import asof_join
from nextshelf.plans.refresh.prepare import (
    PAIR_KEYS,
    get_order_lines_between,
    with_area,
)
from nextshelf.sources.reader import read_tables
from nextshelf.sources.scratch import materialize

# Attribution window: an order is attributed to an offer if it is placed within this many days of it.
FOLLOW_UP_DAYS = 14
LOGIC_VERSIONS = ("old", "new")


def compute_monthly_conversion(
    offers: DataFrame, order_lines: DataFrame, follow_up_days: int
) -> DataFrame:
    """Compute conversions and attributed revenue per area and offer month. `offers` must be deduplicated.

    Uses last-touch attribution: an order line counts only toward the latest offer for its customer and product.
    """
    offers = materialize(offers.select("offer_id", "area_id", "offered_ts", *PAIR_KEYS))
    offered_pair_sales = (
        order_lines.filter("order_ts IS NOT NULL")
        .join(materialize(offers.select(*PAIR_KEYS).distinct()), PAIR_KEYS, "semi")
        .groupBy(*PAIR_KEYS, "order_ts")
        .agg(total_revenue())
    )
    attributed_revenue = (
        asof_join(
            offered_pair_sales,
            offers,
            "offer",
            keys=PAIR_KEYS,
            time="order_ts",
            event=["offered_ts", "offer_id"],
        )
        .filter(
            col("order_ts") < col("offer.offered_ts") + days_interval(follow_up_days)
        )
        .groupBy(col("offer.offer_id").alias("offer_id"))
        .agg(total_revenue())
    )
    return (
        offers.join(attributed_revenue, "offer_id", "left")
        .groupBy("area_id", month_start("offered_ts").alias("offer_month"))
        .agg(
            count("*").alias("offer_count"),
            count("revenue").alias("converted"),
            (count("revenue") / count("*")).alias("conversion_rate"),
            total_revenue(),
        )
    )


def get_experiment_responses(offers: DataFrame) -> DataFrame:
    """Return the distinct offers that were made under the old or new logic and received a response."""
    in_experiment = col("logic_version").isin(*LOGIC_VERSIONS)
    return offers.filter(in_experiment & col("accepted").isNotNull()).distinct()


def compute_customer_acceptance(responses: DataFrame) -> DataFrame:
    """Compute the acceptance `rate` of each customer who responded under exactly one `logic_version`."""
    return (
        responses.groupBy("customer_id")
        .agg(
            expr("avg(int(accepted)) AS rate"),
            expr("bool_or(logic_version = 'old') AS had_old"),
            expr("bool_or(logic_version = 'new') AS had_new"),
        )
        .filter("had_old <> had_new")
        .selectExpr("customer_id", "if(had_new, 'new', 'old') AS logic_version", "rate")
    )


def compare_versions(customer_rates: DataFrame, group_column: str) -> DataFrame:
    """Compare the logic versions' mean acceptance rates by `group_column`, plus an overall row where it is null.

    The unit of assignment is the customer, not the offer, so the standard error uses per-customer rates.
    """
    metrics = [
        expr(
            f"{aggregate}(rate) FILTER (WHERE logic_version = '{version}') AS {version}_{name}"
        )
        for aggregate, name in (
            ("count", "customers"),
            ("avg", "rate"),
            ("var_samp", "variance"),
        )
        for version in LOGIC_VERSIONS
    ]
    variance = "try_divide(old_variance, old_customers) + try_divide(new_variance, new_customers)"
    grouped = customer_rates.groupBy(group_column).agg(*metrics)
    return grouped.unionByName(
        customer_rates.agg(*metrics), allowMissingColumns=True
    ).selectExpr(
        group_column,
        "old_customers",
        "new_customers",
        "old_rate",
        "new_rate",
        "try_divide(new_rate, old_rate) AS lift",
        f"sqrt({variance}) AS standard_error",
    )


def offer_conversion(
    spark: SparkSession, source: str, follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Attribute sales to recent offers, and report conversion and revenue by area and month.

    An order line is attributed to the latest offer for its customer and product within `follow_up_days` before
    the order, regardless of the customer's response to that offer.

    Returns one row per area and offer month, with the offer count, conversions and attributed revenue.
    """
    table_names = ("offers", "accounts", "order_lines", "order_headers")
    offers, accounts, lines, headers = read_tables(spark, source, *table_names)
    offers = with_area(
        offers.select("offer_id", "offered_ts", *PAIR_KEYS).distinct(), accounts
    )
    return compute_monthly_conversion(
        offers, get_order_lines_between(lines, headers), follow_up_days
    )


def offer_version_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare acceptance rates under the old and new suggestion logic, to inform the rollout decision.

    Each customer contributes one observation: the share of their answered offers that they accepted. Customers
    who responded under both versions are excluded.

    Returns one row per area plus an overall row, with each version's customer count and mean rate, the lift
    (ratio of the rates), and the standard error of their difference.
    """
    offers, accounts = read_tables(spark, source, "offers", "accounts")
    responses = get_experiment_responses(
        offers.select("offer_id", "customer_id", "logic_version", "accepted")
    )
    return compare_versions(
        with_area(compute_customer_acceptance(responses), accounts), "area_id"
    )
