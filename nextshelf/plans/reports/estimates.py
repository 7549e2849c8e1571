"""Approximations with known error for metrics that are expensive to compute exactly at scale."""

from math import ceil, log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from nextshelf.functions.dates import month_start
from nextshelf.plans.refresh.prepare import (
    filter_accounts_with_area,
    purchases,
    stage_revenue,
)
from nextshelf.plans.refresh.process import suggest_for_accounts
from nextshelf.plans.refresh.views import rank_top_products
from nextshelf.sources.reader import read_sales
from nextshelf.sources.scratch import materialize, output_folder
from nextshelf.sources.tables import Table

# Probability that a single estimated share is off by more than the allowed error.
PREVIEW_FAILURE_PROBABILITY = 1e-9

# Each HyperLogLog sketch has 2 ** 14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a spend quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"spend_p25": 0.25, "spend_p50": 0.5, "spend_p90": 0.9}


def preview_top_ten(
    staging: DataFrame, accounts: DataFrame, max_error: float
) -> DataFrame:
    """Estimate each area's most suggested products from a deterministic sample of its accounts.

    Hoeffding's bound gives the sample size for `max_error`, independent of area size; smaller areas are
    included in full. Suggestions for sampled accounts are exact, so every product returned is actually suggested.
    """
    sample_size = ceil(log(2 / PREVIEW_FAILURE_PROBABILITY) / (2 * max_error**2))
    accounts = filter_accounts_with_area(accounts).select("customer_id", "area_id")
    uniform_hash = xxhash64("customer_id") / 2.0**64 + 0.5
    sample_rates = materialize(
        accounts.groupBy("area_id").agg((sample_size / count("*")).alias("chance"))
    )
    sample = materialize(
        accounts.join(sample_rates, "area_id")
        .filter(uniform_hash <= col("chance"))
        .drop("chance")
    )
    shares = (
        suggest_for_accounts(sample, staging)
        .groupBy("area_id", "product_id")
        .agg(count("*").alias("given"))
        .join(sample.groupBy("area_id").agg(count("*").alias("sampled")), "area_id")
        .withColumn("estimated_share", col("given") / col("sampled"))
    )
    ranked = rank_top_products(shares, ["estimated_share"])
    return ranked.select("area_id", "product_rank", "product_id", "estimated_share")


def build_monthly_summaries(
    purchase_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the exact `line_count` and a HyperLogLog sketch of `buyers` per area, category and month."""
    return (
        purchase_lines.join(products.select("product_id", "category"), "product_id")
        .dropna(subset=["order_ts", "category"])
        .groupBy("area_id", "category", month_start("order_ts").alias("order_month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )


def estimate_rolling_buyers(summaries: DataFrame, months: int) -> DataFrame:
    """Estimate distinct buyers over a rolling window of `months` months ending at each monthly summary."""
    return (
        summaries.withColumn("ahead", explode(sequence(lit(0), lit(months - 1))))
        .groupBy(
            "area_id",
            "category",
            add_months("order_month", "ahead").alias("order_month"),
        )
        .agg(
            expr("sum(line_count) FILTER (WHERE ahead = 0) AS line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
        )
        .filter("line_count IS NOT NULL")
    )


def estimate_spend_quantiles(staging: DataFrame) -> DataFrame:
    """Compute each product's buyer count and approximate quantiles of spend per buyer.

    The sketch uses doubles, which cannot represent every decimal amount, so each estimate is mapped back to
    the corresponding exact amount.
    """
    spend = col("revenue").cast("double")
    estimates = percentile_approx(spend, list(QUANTILES.values()), QUANTILE_ACCURACY)
    product_quantiles = materialize(
        staging.groupBy("product_id").agg(estimates.alias("estimates"))
    )
    exact_amounts = (
        F.min(when(spend == col("estimates")[index], col("revenue"))).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    buyer_spend = staging.join(product_quantiles, "product_id")
    # Materialize now, while the skew-handling settings for best sellers apply, rather than when the caller reads.
    return materialize(
        buyer_spend.groupBy("product_id").agg(
            count("*").alias("buyers"), *exact_amounts
        )
    )


def approx_top_ten_preview(
    spark: SparkSession, source: str, max_error: float = 0.05
) -> DataFrame:
    """Preview each area's ten most suggested products without generating suggestions for every customer.

    Suggestions are generated for a deterministic sample of each area's accounts, sized to meet `max_error`.

    Returns one row per area and rank, with the product and the estimated share of accounts it is suggested to.
    """
    sales = read_sales(spark, source)
    return preview_top_ten(stage_revenue(sales), sales.accounts, max_error)


def approx_rolling_buyers(
    spark: SparkSession, source: str, output: str | None = None, months: int = 3
) -> DataFrame:
    """Store compact monthly buyer sketches, and estimate rolling distinct buyers from the sketches alone.

    Returns one row per area, category and month with purchases: the month's exact line count, and the distinct
    buyers over the `months` months ending with it, estimated with a standard error under 1%.
    """
    sales = read_sales(spark, source)
    table = Table(output_folder(spark, output) / "buyer_summaries")
    return estimate_rolling_buyers(
        table.replace(build_monthly_summaries(purchases(sales), sales.products)).read(),
        months,
    )


def approx_product_spend_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate typical spend per buyer for each product, to gauge the value of a suggestion.

    Returns one row per purchased product, with its exact buyer count and observed spend amounts that
    approximate the 25th, 50th and 90th percentiles.
    """
    return estimate_spend_quantiles(stage_revenue(read_sales(spark, source)))
